"""Tests for contingency tables, scales, linear fits and summaries against hand-computed values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave.operators import contingency, fourfold
from tallyweave.operators.scales import ScaleRule, tabulate_low, with_low_flag
from tallyweave.operators.summaries import histogram, value_shares
from tallyweave.operators.trend import linear_fit, moments, pool_moments, trend_line
from tests.comparison import rows

# Maps 2x2 cell counts to the Yates-corrected chi-square statistic, p-value and effect size.
YATES_CORRECTED_RESULTS = {
    (30, 10, 20, 20): (4.32, 0.037667, 0.232379),
    (10, 10, 10, 11): (0.0, 1.0, 0.0),
    (5, 0, 7, 0): (None, None, None),
    (5, 3, 0, 0): (0.0, 1.0, None),
    (6, 0, 0, 6): (8.333333, 0.003892, 0.833333),
}


def make_contingency_tables(spark, *counts):
    return spark.createDataFrame(
        list(counts), ", ".join(f"{c} long" for c in fourfold.COUNTS)
    )


def test_yates_corrected_chi_square_on_regular_and_degenerate_tables(spark):
    for row in fourfold.with_chi_square_test(
        make_contingency_tables(spark, *YATES_CORRECTED_RESULTS)
    ).collect():
        result = [row[name] for name in fourfold.TEST_COLUMNS]
        assert result == pytest.approx(YATES_CORRECTED_RESULTS[row[:4]], abs=1e-6)


def test_long_format_chi_square_matches_fourfold_results(spark):
    cells = [
        (list(counts), i // 2, i % 2, count)
        for counts in YATES_CORRECTED_RESULTS
        for i, count in enumerate(counts)
        if sum(counts[i // 2 * 2 :][:2])
    ]
    df = spark.createDataFrame(cells, "counts array<int>, a int, b int, observed long")
    test_rows = contingency.chi_square_test(
        df, "a", "b", ["counts"], correction=True
    ).collect()
    assert len(test_rows) == len(YATES_CORRECTED_RESULTS)
    for row in test_rows:
        result = [row[name] for name in fourfold.TEST_COLUMNS]
        assert result == pytest.approx(
            YATES_CORRECTED_RESULTS[tuple(row.counts)], abs=1e-6
        )


def test_counts_in_the_trillions_do_not_overflow(spark):
    counts = (30, 10, 20, 20)
    tables = make_contingency_tables(
        spark, counts, tuple(count * 10**11 for count in counts)
    )
    small, large = fourfold.with_chi_square_test(tables, correction=False).collect()
    assert (small.chi_square, small.p_value) == pytest.approx(
        (16 / 3, 0.020921), abs=1e-6
    )
    assert (large.chi_square, large.cramers_v) == pytest.approx(
        (16e11 / 3, small.cramers_v)
    )


def test_sparse_chi_square_matches_dense_computation(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(30), rng.randrange(12)) for _ in range(150)]
    dense = np.zeros((30, 12))
    np.add.at(dense, tuple(zip(*pairs)), 1)
    dense = dense[dense.any(axis=1)]
    expected = np.outer(dense.sum(axis=1), dense.sum(axis=0)) / dense.sum()

    df = spark.createDataFrame([*pairs, (None, 1), (1, None)], "a int, b int")
    result = contingency.chi_square_test(
        contingency.crosstab(df, "a", "b"), "a", "b"
    ).first()
    assert result.chi_square == pytest.approx(
        ((dense - expected) ** 2 / expected).sum()
    )
    assert (result.n, result.dof) == (150, (len(dense) - 1) * 11)

    padded = contingency.crosstab(df, "a", "b", domain=range(12))
    cells = contingency.with_residuals(contingency.with_margins(padded, "a", "b"))
    totals = cells.agg(
        F.count("*"), *map(F.sum, ["expected", "contribution", "row_share"])
    ).first()
    assert totals == pytest.approx((dense.size, 150, result.chi_square, len(dense)))


def test_chart_data_includes_empty_groups(spark):
    table = make_contingency_tables(spark, (0, 0, 3, 1))
    bars = fourfold.rate_error_bars(table).select(
        "exposed", "percent", F.isnull("error_below")
    )
    assert rows(bars) == [(False, 0.0, True), (True, 25.0, False)]
    stack = fourfold.stacked_composition(table).select(
        "exposed", "positive", "percentage", "base"
    )
    assert rows(stack) == [
        (False, False, None, None),
        (False, True, None, None),
        (True, False, 75.0, 0.0),
        (True, True, 25.0, 75.0),
    ]


def test_low_flag_marks_one_on_ordinal_scale_and_up_to_three_otherwise(spark):
    scales = {"codes": [0, 1, 2, 3], "six": [0, 1, 2, 3, 4, 5], "slider": [1, 2.5, 4]}
    scales["huge"] = [1, 2, 65, 1e30]
    levels = [
        (name, float(level)) for name, values in scales.items() for level in values
    ]
    flagged = with_low_flag(
        spark.createDataFrame(levels, "name string, x double"), "x", ["name"]
    )
    low_df = (
        flagged.filter("low")
        .groupBy("name", "scale")
        .agg(F.sort_array(F.collect_list("x")))
    )
    assert rows(low_df) == [
        ("codes", "ordinal", [1]),
        ("huge", "continuous", [1, 2]),
        ("six", "continuous", [0, 1, 2, 3]),
        ("slider", "continuous", [1, 2.5]),
    ]


def test_null_exposure_rows_affect_scale_inference_but_are_not_counted(spark):
    df = spark.createDataFrame(
        [(1.0, True), (2.0, False), (9.0, None)], "x double, e boolean"
    )
    assert rows(tabulate_low(df, "x", F.col("e"))) == [("continuous", 0, 1, 0, 1)]
    wider_rule = ScaleRule(top_code=10)
    assert rows(tabulate_low(df, "x", F.col("e"), rule=wider_rule)) == [
        ("ordinal", 1, 0, 0, 1)
    ]


def test_linear_fit_requires_two_distinct_x_values(spark):
    points = [
        ("fit", x, y) for x, y in [(2, 1), (5, 2), (4, 3), (10, 5), (0, 4), (7, None)]
    ]
    points += [("single", 1, 1), ("upright", 3, 1), ("upright", 3, 2)]
    df = spark.createDataFrame(points, "name string, x int, y int")
    group_moments = moments(df, "x", "y", ["name"])
    fits = linear_fit(group_moments).select("name", "slope", "intercept")
    assert rows(fits) == [
        ("fit", pytest.approx(0.193662, abs=1e-6), pytest.approx(2.186620, abs=1e-6)),
        ("single", None, None),
        ("upright", None, None),
    ]
    line = trend_line(group_moments, "x", "y", points=3, by=["name"]).select(
        "name", "x"
    )
    assert rows(line) == [("fit", 0), ("fit", 5), ("fit", 10)]


def test_pooled_moments_are_numerically_stable_with_large_offset(spark):
    df = spark.range(100).selectExpr(
        "id % 7 AS part", "1e8 + id / 100 AS x", "3 + id / 50 AS y"
    )
    fit = linear_fit(pool_moments(moments(df, "x", "y", ["part"]))).first()
    assert (fit.n, fit.slope) == (100, pytest.approx(2))


def test_shares_are_rounded_percentages(spark):
    df = spark.createDataFrame([("a",)] + [("b",)] * 15, "x string")
    assert rows(value_shares(df, "x")) == [("a", 1, 6.2), ("b", 15, 93.8)]


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        ([2, 2, 3, 2, 1, 0], "long"),
        ([4, 4], "long"),
        ([-1.5, 0.26, 3.1, math.nan], "double"),
    ],
)
def test_histogram_matches_numpy(spark, values, kind):
    df = spark.createDataFrame([(value,) for value in [*values, None]], f"x {kind}")
    _, starts, ends, counts = zip(*rows(histogram(df, "x")))
    expected, edges = np.histogram(
        [value for value in values if not math.isnan(value)], 20
    )
    assert list(counts) == list(expected)
    assert [*starts, ends[-1]] == pytest.approx(edges)
