"""Tests for betweenness centrality in multi-hub blocks against a brute-force reference."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyweave.graph import approaches, betweenness, lots, path_counts
from tallyweave.graph.approaches import MultiHubBlock
from tallyweave.graph.bypasses import HubBlock
from tests import brute_force
from tests.brute_force import as_graph, build_adjacency


def make_many_hub_block(
    hubs: np.ndarray, edges: np.ndarray, mass: np.ndarray
) -> MultiHubBlock:
    batch = path_counts.GraphBatch(edges, mass, np.zeros(len(mass), np.int64))
    return MultiHubBlock(
        edges, mass, np.array(list(batch.distances_from(hubs))), batch.steps
    )


def ring_with_hubs(n: int) -> list[tuple[int, int]]:
    """Return the edges of an ``n``-vertex ring linked round-robin to hubs ``n`` to ``n + 2``."""
    return [
        *pairwise([*range(n), 0]),
        *((vertex, n + vertex % 3) for vertex in range(n)),
    ]


@pytest.mark.parametrize("arcs_per_search", [20, 10_000])
@pytest.mark.parametrize("seed", range(16))
def test_dependencies_are_exact_for_arbitrary_hubs(monkeypatch, seed, arcs_per_search):
    monkeypatch.setattr(approaches, "ARCS_PER_SEARCH", arcs_per_search)
    rng, n = np.random.default_rng(seed), 40
    tree = [(rng.integers(vertex), vertex) for vertex in range(1, n)]
    extra_edges = [sorted(rng.choice(n, 2, replace=False)) for _ in range(seed**2)]
    edges = np.unique([*tree, *extra_edges], axis=0).T
    hubs = rng.permutation(n)[: 1 + seed % 7]
    source_groups = np.split(rng.permutation(n), [1, 15])

    def sum_dependencies(mass: np.ndarray) -> np.ndarray:
        return sum(
            map(make_many_hub_block(hubs, edges, mass).dependencies, source_groups)
        )

    exact = brute_force.betweenness(build_adjacency(edges.T.tolist()))
    expected = [exact[str(vertex)] * (n - 1) * (n - 2) for vertex in range(n)]
    assert sum_dependencies(np.ones(n)) == pytest.approx(expected, rel=1e-12, abs=1e-12)

    mass = rng.integers(1, 9, n)
    baseline = path_counts.GraphBatch(edges, mass, np.zeros(n, np.int64)).dependencies(
        np.arange(n), mass
    )
    assert sum_dependencies(mass) == pytest.approx(baseline, rel=1e-12, abs=1e-10)


def test_cost_per_source_does_not_grow_with_ring_size():
    def source_cost(n: int) -> float:
        return make_many_hub_block(
            n + np.arange(3), np.array(ring_with_hubs(n)).T, np.ones(n + 3)
        ).effort(0)

    assert source_cost(30_000) <= source_cost(300) < 20


def test_shards_do_not_traverse_paths_through_secondary_hubs(spark, monkeypatch):
    monkeypatch.delattr(path_counts.GraphBatch, "_dependencies")
    monkeypatch.delattr(HubBlock, "dependencies")
    monkeypatch.setattr(lots, "MIN_WORK_PER_LANE", 30_000)
    monkeypatch.setattr(path_counts, "_HUB_DEGREE", 2)
    # The "crew" vertices in this clique have hub-level degree but lie on no shortest path.
    clique_edges = combinations([0, 7, *(f"crew{n}" for n in range(12))], 2)
    leaf_edges = ((n, f"tail{n}") for n in (5, 7, 90, 301))
    adjacency = build_adjacency(
        [*ring_with_hubs(300), (300, 301), *clique_edges, *leaf_edges]
    )
    scored_df = betweenness.with_betweenness(as_graph(spark, adjacency)).vertices
    actual = dict(scored_df.select("id", "betweenness").collect())
    assert actual == pytest.approx(brute_force.betweenness(adjacency), rel=1e-12, abs=0)
