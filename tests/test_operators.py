"""Tests for joins, deduplication, ranking and pair generation, including skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave.operators import joins, partners, ranking
from tallyweave.operators.columns import MissingColumnsError, select_columns
from tallyweave.operators.dedup import dedup_by_max_count, dedup_first, dedup_last
from tallyweave.operators.pairs import cooccurrence_edges
from tallyweave.operators.ranking import number_rows, top_k, running_total_by_group
from tallyweave.workspace import clone_session, stage
from tests.comparison import executed_plan, rows


def test_select_columns_resolves_aliases_and_fills_missing_optional_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", "The.B", "extra"])
    selected = select_columns(df, ["a", "b"], ["c"], {"b": "The.B"})
    assert selected.first().asDict() == {"a": 1, "b": 2, "c": None}
    with pytest.raises(MissingColumnsError, match="lacks c or The C"):
        select_columns(df, ["a", "c"], headings={"c": "The C"})


def test_lookup_matches_null_keys_and_attaches_totals(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "key string")
    with_counts = joins.lookup(df, df.groupBy("key").count(), ["key"])
    total = df.agg(F.count("*").alias("total"))
    assert rows(joins.lookup(with_counts, total, [])) == [
        (None, 2, 3),
        (None, 2, 3),
        ("a", 1, 3),
    ]


def test_lookup_of_aggregate_uses_skew_join(spark):
    session = clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        },
    )
    df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = joins.lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        joined.groupBy("key").agg(F.sum(F.expr("id * count")))
    )


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_failed_units_are_broadcast_only_within_the_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = session.createDataFrame(
        [(1, None), (1, ""), (2, None)], "unit int, error string"
    )
    valid_df = joins.drop_failed_units(df, ["unit"], "error")
    assert rows(valid_df) == [(2, None)]
    assert ("BroadcastHashJoin" in executed_plan(valid_df)) == (limit > 0)


def test_deduplication_keeps_whole_rows(spark):
    records = [
        ("k", 1, 5, None),
        ("k", 2, 9, "b"),
        ("k", 3, 9, "c"),
        ("k", 4, -(2**63), None),
    ]
    df = spark.createDataFrame(
        records * 2, "key string, place int, votes long, name string"
    )
    assert rows(dedup_first(df, ["key"], ["place"], n=F.count("*"))) == [
        (*records[0], 8)
    ]
    assert rows(dedup_last(df, ["key"], ["place"])) == [records[3]]
    assert rows(dedup_by_max_count(df, ["key"], "votes", ["place"], keep=["name"])) == [
        ("k", "b")
    ]


def test_rows_are_numbered_across_range_partitions(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(1000).selectExpr("id", "if(id % 3 = 0, 0, id % 17) AS score")
    numbered = number_rows(df, [F.desc("score"), "id"])
    assert numbered.select(F.spark_partition_id()).distinct().count() > 1
    ordered = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert rows(numbered.select("position", "id")) == [
        (n, r.id) for n, r in enumerate(ordered, 1)
    ]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    top = top_k(df, [F.desc("id")], 2, ["side"])
    assert rows(top) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in executed_plan(top)


def test_global_top_k_ranks_start_at_one_in_each_union_branch(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    top_two, all_ranked = (top_k(session.range(20), [F.desc("id")], k) for k in (2, 50))
    expected = [(19, 1), (18, 2), *((20 - rank, rank) for rank in range(1, 21))]
    assert rows(top_two.union(all_ranked)) == sorted(expected)


def test_running_total_accumulates_across_blocks(spark):
    positions = sorted(random.Random(1).sample(range(-300_000, 300_000), 50))
    records = [(key, position, position % 7) for key in "ab" for position in positions]
    df = spark.createDataFrame(records, "key string, place int, amount int")
    totals = list(accumulate((position % 7 for position in positions), initial=0))[:-1]
    result = running_total_by_group(df, ["key"], "place", "amount", "before")
    assert [row[-1] for row in rows(result)] == totals * 2


@pytest.mark.parametrize("tile_size", [1, 4, 64])
def test_cooccurrence_counts_each_pair_once_for_any_tile_size(spark, tile_size):
    rng = random.Random(tile_size)
    lists = [rng.choices(range(40), k=size) for size in (0, 1, 2, 2, 4, 5, 8, 9, 70)]
    lists += [list(range(150)), [3, 3], None]
    expected = Counter(
        pair for ids in lists for pair in combinations(sorted(set(ids or [])), 2)
    )
    df = spark.createDataFrame([(ids,) for ids in lists], "ids array<int>")
    edges = cooccurrence_edges(df, "ids", tile_size=tile_size)
    assert rows(edges) == sorted((*pair, weight) for pair, weight in expected.items())


def expected_top_partners(memberships, k, excluded_pairs):
    priors = {member: prior for _, member, _, prior in memberships}
    pair_weights = Counter()
    for (group, member, weight, _), (other_group, partner, _, _) in permutations(
        memberships, 2
    ):
        if group == other_group and (member, partner) not in excluded_pairs:
            pair_weights[member, partner] += weight
    expected = []
    for member in priors:
        scores = {
            p: weight + priors[p]
            for (m, p), weight in pair_weights.items()
            if m == member
        }
        ranked = sorted((-score, -priors[p], p) for p, score in scores.items())
        expected += [
            (member, p, -score, rank)
            for rank, (score, _, p) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    ("long_group", "weighted", "max_entries"),
    [
        (1, False, 1000),
        (12, False, 1000),
        (1000, False, 90),
        (12, True, 20),
        (1000, True, 1000),
    ],
)
def test_top_partners_are_exact_for_any_group_and_member_skew_thresholds(
    spark, monkeypatch, long_group, weighted, max_entries
):
    monkeypatch.setattr(partners, "MAX_ENTRIES_PER_MEMBER", max_entries)
    session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
    rng = random.Random(long_group)
    priors = {f"m{i}": rng.randrange(4) * weighted for i in range(70)}
    memberships = [
        (group, member, group % 3 if weighted else 1, priors[member])
        for group, size in enumerate([15, 60, 30, 1, *rng.choices(range(2, 11), k=25)])
        for member in rng.sample(sorted(priors), size)
    ]
    df = session.createDataFrame(
        memberships, "group int, member string, weight int, prior int"
    )
    if weighted:
        excluded_pairs = set(
            rng.sample(list(permutations([*priors, "outsider"], 2)), 400)
        )
        exclude_df = session.createDataFrame(
            sorted(excluded_pairs), "member string, partner string"
        )
    else:
        df = df.drop("weight", "prior")
        excluded_pairs = set()
        exclude_df = None
    result = partners.top_partners(df, 3, exclude_df, long_group)
    assert rows(result) == expected_top_partners(memberships, 3, excluded_pairs)


def test_member_gets_partners_when_all_top_candidates_are_excluded(spark):
    memberships = [(0, member, 1, 0) for member in range(40)] + [
        (1, 5, 1, 0),
        (1, 39, 1, 0),
    ]
    excluded_pairs = {(39, partner) for partner in range(35)} | {(7, 0)}
    df = spark.createDataFrame(
        memberships, "group int, member int, weight int, prior int"
    )
    exclude_df = spark.createDataFrame(
        sorted(excluded_pairs), "member int, partner int"
    )
    result = partners.top_partners(df, 2, exclude_df, long_group=10)
    assert rows(result) == expected_top_partners(memberships, 2, excluded_pairs)


def test_large_overlapping_groups_are_exact_without_materializing_all_pairs(
    spark, monkeypatch
):
    staged_row_counts = []

    def stage_spy(input_df):
        table = stage(input_df)
        staged_row_counts.append(table.count())
        return table

    monkeypatch.setattr(partners, "stage", stage_spy)
    incidence = np.random.default_rng(1).random((3000, 16)) < 0.5
    df = spark.createDataFrame(np.argwhere(incidence).tolist(), "member int, group int")
    overlap = incidence.astype(float) @ incidence.T - 99 * np.eye(3000)
    top_ids = np.argsort(-overlap, axis=1, kind="stable")[:, :10].tolist()
    expected = [
        (m, p, overlap[m, p], n)
        for m in range(3000)
        for n, p in enumerate(top_ids[m], 1)
    ]
    assert rows(partners.top_partners(df, 10)) == sorted(
        row for row in expected if row[2]
    )
    assert max(staged_row_counts) <= 11 * 3000


def test_tile_pairs_that_cannot_reach_top_k_are_pruned(spark, monkeypatch):
    tile_pair_counts = []

    def scored_spy(tiles, depth, original_scored=partners._scored):
        tile_pair_counts.append(tiles.count())
        return original_scored(tiles, depth)

    monkeypatch.setattr(partners, "_scored", scored_spy)
    incidence = np.random.default_rng(2).random((3000, 14)) < np.linspace(0.1, 0.7, 14)
    df = spark.createDataFrame(np.argwhere(incidence).tolist(), "member int, group int")
    overlap = incidence.astype(float) @ incidence.T - 99 * np.eye(3000)
    top_ids = np.argsort(-overlap, axis=1, kind="stable")[:, :3].tolist()
    expected = [
        (m, p, overlap[m, p], n)
        for m in range(3000)
        for n, p in enumerate(top_ids[m], 1)
    ]
    result = partners.top_partners(df, 3, long_group=40)
    assert rows(result) == sorted(row for row in expected if row[2])
    total_tile_pairs = (np.ceil(np.unique(incidence, axis=0).sum(0) / 40) ** 2).sum()
    assert sum(tile_pair_counts) < total_tile_pairs / 5


def test_consecutive_runs_are_merged_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_RUN_BLOCK", 4)
    runs = [
        ("a", 0, 0),
        ("a", 2, 13),
        ("a", 15, 16),
        ("a", 18, 18),
        ("b", 1, 2),
        ("b", 4, 7),
    ]
    records = [
        (key, pos, pos) for key, first, last in runs for pos in range(first, last + 1)
    ]
    df = spark.createDataFrame(records, "key string, at long, total long")
    result = ranking.consecutive_runs(df, ["key"], "at", total=F.sum)
    assert rows(result) == [(key, a, b, sum(range(a, b + 1))) for key, a, b in runs]


@pytest.mark.parametrize("wanted", [0, 3, 1500])
def test_matching_filters_by_small_and_large_key_sets(spark, wanted):
    keys = spark.range(wanted).selectExpr("id * 2 AS id")
    assert rows(joins.matching(spark.range(4000), keys.union(keys), ["id"])) == rows(
        keys
    )
