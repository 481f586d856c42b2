"""Test source mixing against hand-computed targets and the analytical form of the optimum."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tallyweave.llm.mixing import mix, with_copies
from tests.llm.corpora import row_multiset, documents, edge_case_rows

SIZED_DOCS_SCHEMA = "doc_id LONG, source STRING, size LONG"


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(8)
    counts = {"B": 1500, "a": 300, "b": 20, "é": 200, None: 400}
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [
        (n, source, int(rng.lognormvariate(4, 1))) for n, source in enumerate(sources)
    ]
    return spark.createDataFrame([*rows, rows[0], (None, "a", None)], SIZED_DOCS_SCHEMA)


@pytest.fixture(scope="module")
def mixed(sized) -> list:
    return with_copies(sized, (1, 2, 3)).collect()


def test_excess_from_capped_source_is_redistributed_by_weight(mixed):
    sizes = Counter()
    targets = {row.source: row.target for row in mixed}
    for row in mixed:
        sizes[row.source] += row.size
    unit = (sizes.total() - 3 * sizes["b"]) / 6
    expected = {
        "B": unit,
        "a": 2 * unit,
        "b": 3 * sizes["b"],
        "é": unit,
        None: 2 * unit,
    }
    assert targets == pytest.approx(expected)
    assert all(row.source_size == sizes[row.source] for row in mixed)


def test_rates_are_exponential_in_size_and_copies_meet_targets(mixed):
    for source in {row.source for row in mixed}:
        rows = [row for row in mixed if row.source == source]
        tilts = [
            math.log(r.rate) / r.size for r in rows if r.size and 0.01 < r.rate < 3
        ] or [0]
        assert min(tilts) == pytest.approx(max(tilts), rel=1e-3)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-3
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in mixed
    )
    assert {row.copies for row in mixed if row.size == 0} == {1}


def test_rates_match_reference_bisection(mixed):
    def compute_rates(rows: list, tilt: float) -> list[float]:
        return [math.exp(min(tilt * row.size, math.log(3))) for row in rows]

    for source in {row.source for row in mixed}:
        rows, low, high = [row for row in mixed if row.source == source], -50.0, 50.0
        for _ in range(80):
            tilt = (low + high) / 2
            total_size = sum(
                rate * row.size for rate, row in zip(compute_rates(rows, tilt), rows)
            )
            low, high = (tilt, high) if total_size < rows[0].target else (low, tilt)
        assert [row.rate for row in rows] == pytest.approx(
            compute_rates(rows, high), abs=1e-4
        )


def test_mix_is_independent_of_partitioning(sized, mixed):
    assert row_multiset(with_copies(sized.repartition(5), (1, 2, 3))) == Counter(
        map(tuple, mixed)
    )


def test_named_weights_upsample_rows_and_drop_unlisted_sources(spark):
    unlisted_rows = [(doc_id, text, "unnamed") for doc_id, text in edge_case_rows(0)]
    weighted_row = (50, "one two", None)
    result_df = mix(
        documents(spark, [*unlisted_rows, weighted_row], "source STRING"), {None: 1.0}
    )
    assert row_multiset(result_df) == row_multiset(
        documents(spark, [*unlisted_rows[:3], *[weighted_row] * 3], "source STRING")
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 0)]])
def test_empty_or_zero_size_input(spark, rows):
    result_df = with_copies(spark.createDataFrame(rows, SIZED_DOCS_SCHEMA), (1, 2, 3))
    assert row_multiset(result_df) == Counter((*row, 0, 0.0, 1.0, 1) for row in rows)
