"""Tests for column expressions. All malformed values here are synthetic."""

from __future__ import annotations

import csv
import io
import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from tallyweave.functions import arrays, numbers, recode, statistics, text
from tallyweave.functions.cell_types import inferred_type
from tallyweave.functions.csv_records import split_raw_fields, unquote


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function to a list of values."""

    def run(func, values):
        df = spark.createDataFrame(pa.table({"value": values}))
        return [row[0] for row in df.select(func(F.col("value"))).collect()]

    return run


def test_strip_removes_all_unicode_whitespace_and_nothing_else(evaluate):
    padded = [f"{space}a b{space}" for space in text.WHITE_SPACE]
    assert set(evaluate(text.strip, padded)) == {"a b"}
    unchanged = ["\u200ba", "\x1fa", "", None]
    assert evaluate(text.strip, [*unchanged, " \t "]) == [*unchanged, ""]


def test_equals_ignore_case_matches_casefold(evaluate):
    cells = [
        " RESIGNATION\n",
        "re\u017fignation",
        "res\u0131gnation",
        "R\xe9signation",
        "Resign",
    ]
    matches = evaluate(lambda col: text.equals_ignore_case(col, "Resignation"), cells)
    assert matches == [cell.strip().casefold() == "resignation" for cell in cells]


def test_null_if_missing_requires_exact_case_sensitive_match(evaluate):
    assert evaluate(text.null_if_missing, list(text.MISSING_MARKERS)) == [None] * 19
    assert evaluate(text.null_if_missing, ["none", " NA", "Null"]) == [
        "none",
        " NA",
        "Null",
    ]


def test_to_number_parses_only_ascii_decimals(evaluate):
    good = {
        "7": 7,
        "03": 3,
        "+3": 3,
        "-0.5": -0.5,
        ".5": 0.5,
        "5.": 5,
        "1e1": 10,
        "\u30004\n": 4,
    }
    bad = [
        "3,5",
        "5f",
        "1d",
        "1_0",
        "0x4",
        "\uff14",
        "NaN",
        "inf",
        ".",
        "e1",
        "\x004",
        "",
        None,
    ]
    assert evaluate(numbers.to_number, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_clip_preserves_null_and_normalises_negative_zero(evaluate):
    clipped = evaluate(
        lambda x: numbers.clip(x, 0, 10), [-1.0, -0.0, 4.5, math.inf, None]
    )
    assert list(map(str, clipped)) == ["0.0", "0.0", "4.5", "10.0", "None"]


def test_round_half_even_scales_before_rounding(evaluate):
    values = [0.25, 0.75, 1279 / 2000 * 100]
    rounded = evaluate(lambda x: numbers.round_half_even(x, 1), values)
    assert rounded == [round(value * 10) / 10 for value in values]


def test_yes_no_flag_parses_by_column_type(evaluate):
    words = [
        " YES ",
        "y",
        "Provided",
        "Not Available",
        "none",
        "None",
        "maybe",
        "1.0",
        None,
    ]
    assert evaluate(recode.yes_no_flag, words) == [
        1,
        1,
        1,
        0,
        0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(lambda x: recode.yes_no_flag(x, BooleanType()), [True, False]) == [
        1,
        0,
    ]
    flags = evaluate(
        lambda x: recode.yes_no_flag(x, DoubleType()), [1.0, 0.0, 2.0, math.nan]
    )
    assert flags == [1, 0, None, None]


def test_ordinal_encode_matches_labels_exactly_and_passes_numbers_through(evaluate):
    codes = {"Low": 1, "High": 3}
    labels = evaluate(
        lambda x: recode.ordinal_encode(x, codes), ["Low", "High", "low", "2"]
    )
    levels = evaluate(
        lambda x: recode.ordinal_encode(x, codes, DoubleType()), [2.5, math.nan]
    )
    assert (labels, levels) == ([1, 3, None, None], [2.5, None])


def test_quadrant_labels_value_at_threshold_as_high(evaluate):
    labels = evaluate(
        lambda x: recode.quadrant(x, x, (5, 3), ("X", "Y")), [2.9, 3.0, 5.0, None]
    )
    assert labels == ["Low X, Low Y", "Low X, High Y", "High X, High Y", None]


def test_tags_match_by_substring_across_the_joined_list(evaluate):
    tag_lists = [
        ["Trap"],
        ["music therapy"],
        ["hip", None, "hop"],
        ["hip-hop"],
        [],
        None,
    ]
    matches = evaluate(
        lambda tags: arrays.tags_match(tags, ["hip hop", "RAP"]), tag_lists
    )
    assert matches == [True, True, True, False, False, False]


def test_array_functions_drop_null_and_empty_elements(evaluate):
    records = [[{"id": "b"}, None, {"id": ""}, {"id": None}, {"id": "b"}], None]
    assert evaluate(lambda x: arrays.pluck(x, "id"), records) == [["b", "b"], []]
    tags = [[" Rap", "rap", None, " ", "Folk"], None]
    assert evaluate(arrays.clean_tags, tags) == [["folk", "rap"], []]
    assert evaluate(arrays.join_tags, tags) == [" Rap, rap,  , Folk", ""]


def test_wilson_interval(evaluate):
    counts = [[10, 40], [0, 10], [10, 10], [0, 0]]
    bounds = evaluate(
        lambda x: F.array(*statistics.wilson_interval(x[0], x[1])), counts
    )
    assert bounds[0] == pytest.approx([0.141870, 0.401943], abs=1e-6)
    assert bounds[1] == [0.0, pytest.approx(0.277540, abs=1e-6)]
    assert bounds[2] == [pytest.approx(0.722460, abs=1e-6), 1.0]
    assert bounds[3] == [None, None]


def test_chi_square_p_value_is_accurate_in_extreme_tail(evaluate):
    cases = {
        (4.32, 1): math.erfc(math.sqrt(2.16)),
        (1000.0, 1): math.erfc(math.sqrt(500)),
        (1300.0, 2): math.exp(-650),
        (1390.0, 2): 0.0,
        (1e13, 1): 0.0,
        (0.0, 3): 1.0,
        (0.0, 0): 1.0,
    }
    inputs = [*map(list, cases), [None, 1]]
    *p_values, null_result = evaluate(
        lambda x: statistics.chi_square_p_value(x[0], x[1]), inputs
    )
    assert p_values == pytest.approx(list(cases.values()), rel=1e-11, abs=0)
    assert null_result is None


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\\r\n\U0001f600'), min_size=1), min_size=20
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_and_unquote_round_trip_csv_writer_output(evaluate, records, quoting):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = list(map(to_csv_line, records))
    assert (
        evaluate(lambda line: F.transform(split_raw_fields(line), unquote), lines)
        == records
    )


def test_split_returns_null_for_malformed_quotes_and_parses_long_records(evaluate):
    lines = ['a,"cut', 'a"b', '"a"b', '"' + 'x""' * 50_000 + '"' + ',""' * 20_000]
    assert evaluate(lambda line: F.array_size(split_raw_fields(line)), lines) == [
        None
    ] * 3 + [20_001]


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        (["1", " +2\xa0", None], "long"),
        (["1", "9223372036854775808"], "double"),
        (["1", "2.5"], "double"),
        (["TRUE", "false"], "boolean"),
        (["true", " false"], "string"),
        (["true", "1"], "string"),
        ([None], "double"),
    ],
)
def test_inferred_type_fits_every_cell(evaluate, cells, expected):
    assert evaluate(inferred_type, pa.array(cells, pa.string())) == [expected]
