"""Tests for betweenness centrality in single-hub blocks against a brute-force reference."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest

from tallyweave.graph import betweenness, lots, path_counts
from tallyweave.graph.bypasses import HubBlock
from tests import brute_force
from tests.brute_force import as_graph, build_adjacency

# A wheel graph in which some rim vertices have no edge to the hub and some have a leaf attached.
WHEEL = build_adjacency(
    [
        *pairwise([*range(150), 0]),
        *(("hub", n) for n in range(150) if n % 7 > 2),
        *((n, f"tail{n}") for n in range(0, 150, 9)),
    ]
)


def make_hub_block(
    hub: int, edges: np.ndarray, mass: np.ndarray
) -> tuple[HubBlock, path_counts.GraphBatch]:
    batch = path_counts.GraphBatch(edges, mass, np.zeros(len(mass), np.int64))
    return HubBlock(edges, mass, batch.distances(hub)), batch


@pytest.mark.parametrize("seed", range(12))
def test_dependencies_are_exact_for_arbitrary_hub(seed):
    rng, n = np.random.default_rng(seed), 40
    tree = [(rng.integers(vertex), vertex) for vertex in range(1, n)]
    extra_edges = [sorted(rng.choice(n, 2, replace=False)) for _ in range(seed**2)]
    edges = np.unique([*tree, *extra_edges], axis=0).T
    hub = rng.integers(n)
    ones = np.ones(n)
    exact = brute_force.betweenness(build_adjacency(edges.T.tolist()))
    expected = [exact[str(vertex)] * (n - 1) * (n - 2) for vertex in range(n)]
    block, source_groups = make_hub_block(hub, edges, ones)[0], np.array_split(
        rng.permutation(n), 3
    )
    for mirrored in (False, True):
        actual = sum(
            block.dependencies(sources, ones, mirrored) for sources in source_groups
        )
        assert actual == pytest.approx(expected, rel=1e-12, abs=0)

    (block, batch), weight = make_hub_block(
        hub, edges, rng.integers(1, 9, n)
    ), rng.random(n)
    sampled = block.dependencies(source_groups[0], weight)
    assert sampled == pytest.approx(
        batch.dependencies(source_groups[0], weight), rel=1e-12, abs=1e-9
    )


def test_cost_per_source_does_not_grow_with_wheel_size():
    def source_cost(n: int) -> int:
        edges = [*pairwise([*range(n), 0]), *((n, vertex) for vertex in range(n))]
        return make_hub_block(n, np.array(edges).T, np.ones(n + 1))[0].effort(0)

    assert source_cost(100) == source_cost(10_000) == 4


def test_shards_avoid_full_traversal_of_hub_block_per_source(spark, monkeypatch):
    monkeypatch.delattr(path_counts.GraphBatch, "_dependencies")
    monkeypatch.setattr(lots, "MIN_WORK_PER_LANE", 30_000)
    scored_df = betweenness.with_betweenness(as_graph(spark, WHEEL)).vertices
    actual = dict(scored_df.select("id", "betweenness").collect())
    assert actual == pytest.approx(brute_force.betweenness(WHEEL), rel=1e-12, abs=0)


def test_shard_receives_block_packed_into_few_rows(spark, monkeypatch):
    def checked_search(rows, search_blocks=path_counts.search_blocks):
        assert len(rows) < 100 and rows["lanes"][0].as_py() > 1
        return search_blocks(rows)

    monkeypatch.setattr(path_counts, "search_blocks", lambda rows: checked_search(rows))
    monkeypatch.setattr(lots, "MIN_WORK_PER_LANE", 30_000)
    scored_df = betweenness.with_betweenness(as_graph(spark, WHEEL)).vertices
    actual = dict(scored_df.select("id", "betweenness").collect())
    assert actual == pytest.approx(brute_force.betweenness(WHEEL), rel=1e-12, abs=0)


def test_estimate_uses_numeric_ids_internally_and_returns_original_ids(
    spark, monkeypatch
):
    def checked_split(edges, split_into_blocks=betweenness.split_into_blocks):
        assert edges.dtypes == [("source", "bigint"), ("target", "bigint")]
        return split_into_blocks(edges)

    monkeypatch.setattr(betweenness, "split_into_blocks", checked_split)
    monkeypatch.setattr(lots, "MIN_WORK_PER_LANE", 30_000)
    scored_df = betweenness.with_estimated_betweenness(
        as_graph(spark, WHEEL), 145, 0.05, 0.3
    ).vertices
    actual = dict(scored_df.select("id", "betweenness").collect())
    exact = brute_force.betweenness(WHEEL)
    assert actual != pytest.approx(exact) and actual == pytest.approx(
        exact, rel=0.1, abs=0.01
    )
    assert all(actual[vertex] == 0 for vertex, value in exact.items() if value == 0)
