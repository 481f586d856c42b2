"""Check graph metrics against known values and brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace
from functools import reduce
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.graph import adjacency, betweenness, forest, lots, rounds, sweeps
from tallyweave.graph.blocks import cut_vertices
from tallyweave.graph.cohesion import core_numbers, dominated_vertices, local_clustering
from tallyweave.graph.communities import detect_communities
from tallyweave.graph.components import connected_components, min_reachable_labels
from tallyweave.graph.distances import pairs_within_distance, with_distances
from tallyweave.graph.model import Graph, degree_table, graph_summary
from tallyweave.graph.pagerank import pagerank
from tallyweave.workspace import get_shuffle_partitions, clone_session
from tests import brute_force
from tests.brute_force import as_graph, build_adjacency, random_graph
from tests.comparison import executed_plan, rows

SAMPLE = random_graph(seed=1, vertices=45, edges=50)
SHAPES = {
    "path": build_adjacency(pairwise(range(5))),
    "star": build_adjacency((0, leaf) for leaf in range(1, 5)),
    "square": build_adjacency([(0, 1, 9), (1, 2, 1), (2, 3, 4), (3, 0, 1)]),
    "pair": build_adjacency([(0, 1)]),
    "single": build_adjacency([], [0]),
}
# Cycles of two to six vertices, each attached to a vertex of an earlier cycle.
RINGS = [
    [f"c{n // 3}.0", *(f"c{n}.{i}" for i in range(n % 5 + 1))] for n in range(1, 15)
]
CACTUS = build_adjacency(
    pair for cycle in RINGS for pair in pairwise([*cycle, cycle[0]])
)


@pytest.fixture
def counted_rounds(monkeypatch) -> list:
    """Return a list that records one checkpoint call per join iteration."""
    calls, checkpoint = [], rounds.checkpoint
    monkeypatch.setattr(
        rounds, "checkpoint", lambda df: calls.append(df) or checkpoint(df)
    )
    return calls


@pytest.fixture(params=["plain", "salted"])
def sample(request, spark, monkeypatch):
    """Return the sample graph, either as is or with a hub and small partitions to force salting."""
    if request.param == "plain":
        return SAMPLE, as_graph(spark, SAMPLE)
    monkeypatch.setattr(adjacency, "MIN_ARCS_PER_PARTITION", 10)
    edges = [(a, b, weight) for a in SAMPLE for b, weight in SAMPLE[a].items()]
    skewed = build_adjacency([*edges, *(("hub", f"fan{n}") for n in range(40))], SAMPLE)
    return skewed, as_graph(spark, skewed)


def combine_graphs(spark, graphs: dict) -> Graph:
    def union_all(attr: str) -> DataFrame:
        dfs = (
            getattr(as_graph(spark, neighbours), attr).withColumn("name", F.lit(name))
            for name, neighbours in graphs.items()
        )
        return reduce(DataFrame.union, dfs)

    return Graph(union_all("vertices"), union_all("edges"), ("name",)).staged()


def values(df: DataFrame, column: str) -> dict:
    return dict(df.select("id", column).collect())


def test_degrees_and_summary_of_small_graphs(spark):
    graph = combine_graphs(spark, SHAPES)
    centrality_df = (
        degree_table(graph).filter("id = '0'").select("name", "degree_centrality")
    )
    expected = {"path": 0.25, "star": 1, "square": 2 / 3, "pair": 1, "single": 1}
    assert dict(centrality_df.collect()) == expected
    summaries = {row[0]: row[1:] for row in rows(graph_summary(graph))}
    assert summaries["path"] == (5, 4, "1", 1.6, 0.4)
    assert summaries["single"] == (1, 0, "0", 0.0, 0.0)


def test_filters_keep_vertices_and_drop_dangling_edges(spark):
    square = as_graph(spark, SHAPES["square"])
    assert rows(square.with_min_weight(4).edges) == [("0", "1", 9), ("2", "3", 4)]
    assert rows(square.subgraph(F.col("id") != "0").edges) == [
        ("1", "2", 1),
        ("2", "3", 4),
    ]
    assert rows(square.with_min_weight(5).endpoints()) == [("0",), ("1",)]


@pytest.mark.parametrize("arcs_per_part", [7, 1000])
def test_betweenness_is_independent_of_partitioning(spark, monkeypatch, arcs_per_part):
    monkeypatch.setattr(betweenness, "MAX_ARCS_PER_PART", arcs_per_part)
    graphs = {**SHAPES, "sample": SAMPLE, "cactus": CACTUS}
    scored = betweenness.with_betweenness(
        combine_graphs(spark, graphs)
    ).vertices.collect()
    actual = {
        name: {r.id: r.betweenness for r in scored if r.name == name} for name in graphs
    }
    assert actual["path"] == pytest.approx(
        {"0": 0, "1": 0.5, "2": 2 / 3, "3": 0.5, "4": 0}
    )
    assert list(actual["square"].values()) == pytest.approx([1 / 6] * 4)
    for name, neighbours in graphs.items():
        assert actual[name] == pytest.approx(
            brute_force.betweenness(neighbours), rel=1e-12, abs=0
        )


def test_sweeps_reuse_partitioned_arcs_and_shuffle_only_messages(spark, monkeypatch):
    monkeypatch.setattr(betweenness, "MAX_ARCS_PER_PART", 40)
    monkeypatch.setattr(betweenness, "CELLS_PER_PART", 1)
    calls = []

    def spy_sweep(partitioned, messages_df, sweep=sweeps.PartitionedArcs.sweep):
        calls.append(partitioned)
        if len(calls) == 1:
            step_df = partitioned.step(
                messages_df.checkpoint(), sweeps.brandes.advance, distance=0
            )
            assert re.match(
                r".*\nFlatMapCoGroups.*\n:- InMemoryTableScan", executed_plan(step_df)
            )
            chained_df = partitioned.step(step_df, sweeps.brandes.advance, distance=1)
            assert executed_plan(chained_df).count("InMemoryTableScan") == 2
            assert (
                max(n for _, n in partitioned._arcs.groupBy("part").count().collect())
                < 70
            )
        return sweep(partitioned, messages_df)

    monkeypatch.setattr(sweeps.PartitionedArcs, "sweep", spy_sweep)
    fan = build_adjacency([*pairwise(range(70)), *(("hub", n) for n in range(70))])
    scored_df = betweenness.with_betweenness(as_graph(spark, fan)).vertices
    assert values(scored_df, "betweenness") == pytest.approx(
        brute_force.betweenness(fan)
    )
    assert len(calls) == 2 and calls[0] is calls[1]


def test_blocks_that_fit_in_one_task_are_searched_in_parallel_without_sweeps(
    spark, monkeypatch
):
    monkeypatch.delattr(sweeps.PartitionedArcs, "sweep")
    monkeypatch.setattr(lots, "MIN_WORK_PER_LANE", 100_000)
    cycle = build_adjacency((f"r{n}", f"r{(n + 1) % 200}") for n in range(200))
    neighbours = random_graph(seed=3, vertices=300, edges=900) | CACTUS | cycle
    scored_df = betweenness.with_betweenness(as_graph(spark, neighbours)).vertices
    expected = brute_force.betweenness(neighbours)
    assert values(scored_df, "betweenness") == pytest.approx(expected, rel=1e-12, abs=0)


def test_only_graphs_above_size_threshold_are_split(spark, monkeypatch, counted_rounds):
    graphs = {"sample": SAMPLE, "cactus": CACTUS, None: SHAPES["path"]}
    exact = {
        name: brute_force.betweenness(neighbours) for name, neighbours in graphs.items()
    }
    expected = {(name, v): value for name in exact for v, value in exact[name].items()}
    graph = combine_graphs(spark, graphs)

    def compute_scores() -> dict:
        scored = betweenness.with_betweenness(graph).vertices.collect()
        return {(row.name, row.id): row.betweenness for row in scored}

    assert (
        compute_scores() == pytest.approx(expected, rel=1e-12, abs=0)
        and not counted_rounds
    )
    monkeypatch.setattr(betweenness, "MAX_UNSPLIT_ARCS", 8)
    assert (
        compute_scores() == pytest.approx(expected, rel=1e-12, abs=0) and counted_rounds
    )


def test_cut_vertices_match_brute_force_vertex_removal(spark, monkeypatch):
    monkeypatch.setattr(forest, "_CHUNK_BITS", 3)
    monkeypatch.setattr(rounds, "MIN_ROWS_PER_PARTITION", 200)
    neighbours = random_graph(seed=9, vertices=300, edges=260) | CACTUS
    expected = []
    for vertex in neighbours:
        sizes = brute_force.component_sizes_without(neighbours, vertex)
        separated_pairs = sum(a * b for a, b in combinations(sizes, 2))
        expected.append(
            (vertex, len(sizes), sum(sizes) - max(sizes, default=0), separated_pairs)
        )
    assert rows(cut_vertices(as_graph(spark, neighbours))) == sorted(expected)


def test_betweenness_of_long_chain_takes_few_iterations(spark, counted_rounds):
    chain = as_graph(spark, build_adjacency(pairwise(range(3000))))
    actual = values(
        betweenness.with_betweenness(chain, normalized=False).vertices, "betweenness"
    )
    assert actual == {str(n): n * (2999 - n) for n in range(3000)}
    assert len(counted_rounds) < 40


def test_iteration_partitions_exceed_default_parallelism_only_for_large_inputs(spark):
    df = clone_session(spark, {"spark.sql.shuffle.partitions": "10000"}).range(1)
    cores = spark.sparkContext.defaultParallelism
    for count, expected in (
        (100, 1),
        (cores * 100_000, cores),
        (cores * 600_000, 3 * cores),
    ):
        assert (
            get_shuffle_partitions(rounds.tune_for_iterations(df, count).sparkSession)
            == expected
        )


def test_unnormalised_betweenness_counts_unordered_pairs(spark):
    star = betweenness.with_betweenness(
        as_graph(spark, SHAPES["star"]), normalized=False
    )
    assert values(star.vertices, "betweenness")["0"] == 6


def test_sampled_betweenness_is_accurate_and_deterministic(spark):
    graph = as_graph(spark, random_graph(seed=2, vertices=6000, edges=6000)).staged()
    exact = values(betweenness.with_betweenness(graph).vertices, "betweenness")
    estimate = values(
        betweenness.with_estimated_betweenness(graph).vertices, "betweenness"
    )
    assert estimate != exact
    assert all(
        abs(estimate[v] - value) <= 0.01 + value / 10 for v, value in exact.items()
    )
    assert all(estimate[v] == 0 for v, value in exact.items() if value == 0)
    assert sum(estimate.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    repartitioned = replace(graph, edges=graph.edges.repartition(5))
    rerun = betweenness.with_estimated_betweenness(repartitioned)
    assert values(rerun.vertices, "betweenness") == estimate


def test_sampled_betweenness_is_independent_of_partitioning(spark, monkeypatch):
    def estimate() -> dict:
        graph = betweenness.with_estimated_betweenness(
            as_graph(spark, SAMPLE), 15, relative=9
        )
        return values(graph.vertices, "betweenness")

    unpartitioned = estimate()
    monkeypatch.setattr(betweenness, "MAX_ARCS_PER_PART", 30)
    assert estimate() == pytest.approx(unpartitioned) != brute_force.betweenness(SAMPLE)


@pytest.mark.parametrize("rim", [False, True], ids=["star", "wheel"])
def test_small_components_do_not_exhaust_sample_budget(spark, rim):
    spokes = [("hub", f"v{n}") for n in range(1000)]
    cycle = [(f"v{n}", f"v{(n + 1) % 1000}") for n in range(1000)] * rim
    neighbours = build_adjacency(
        [*spokes, *cycle, *((f"a{n}", f"b{n}") for n in range(20_000))]
    )
    graph = betweenness.with_estimated_betweenness(as_graph(spark, neighbours).staged())
    two_hop_pairs = 1000 * (999 - 2 * rim)
    total = sum(values(graph.vertices, "betweenness").values())
    assert total == pytest.approx(two_hop_pairs / (41_000 * 40_999))


def test_sample_size_grows_until_tolerance_is_met(spark):
    graph = as_graph(spark, random_graph(seed=8, vertices=3000, edges=5000)).staged()
    exact = values(betweenness.with_betweenness(graph).vertices, "betweenness")
    result = betweenness.with_estimated_betweenness(
        graph, 64, absolute=0.005, relative=0.3
    )
    estimate = values(result.vertices, "betweenness")
    assert estimate != exact
    assert all(
        abs(estimate[v] - value) <= 0.005 + 0.3 * value for v, value in exact.items()
    )


def test_only_frontier_vertices_send_messages_to_neighbours(spark):
    with adjacency.Adjacency(
        as_graph(spark, SHAPES["star"]), frontier_only=True
    ) as adj:
        messages_df = adj.send(
            adj.degrees.selectExpr("id", "id AS sender", "id = '1' AS fresh")
        )
        assert rows(messages_df.filter("NOT own").select("sender", "id")) == [
            ("1", "0")
        ]
        assert messages_df.filter("own").count() == 5


@pytest.mark.parametrize("frontier_only", [False, True])
def test_superstep_shuffles_only_messages(spark, frontier_only):
    with adjacency.Adjacency(
        as_graph(spark, random_graph(3, 6000, 6000)), frontier_only
    ) as adj:
        initial_df = adj.send(adj.degrees.selectExpr("id", "degree > 1 AS fresh"))
        state_df = (
            initial_df.groupBy("id")
            .count()
            .selectExpr("*", "count > 2 AS fresh")
            .checkpoint()
        )
        plan = executed_plan(adj.send(state_df).groupBy("id").sum("count"))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_hub_arcs_are_salted_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(adjacency, "MIN_ARCS_PER_PARTITION", 10)
    star = as_graph(spark, build_adjacency(("hub", leaf) for leaf in range(800)))
    with adjacency.Adjacency(star) as adj:
        messages_df = adj.send(adj.degrees.filter("id = 'hub'"))
        sizes = [
            n for _, n in messages_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 801 and max(sizes) < 400


def test_superstep_tasks_exceed_parallelism_only_when_arcs_exceed_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(adjacency, "MIN_ARCS_PER_PARTITION", 1)
    parallelism = max(spark.sparkContext.defaultParallelism, 8)
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(5 * parallelism)}
    )
    chain = as_graph(session, build_adjacency(pairwise(range(10 * parallelism))))

    def count_tasks() -> int:
        with adjacency.Adjacency(chain) as adj:
            return adj.send(adj.degrees).rdd.getNumPartitions()

    assert count_tasks() == parallelism
    monkeypatch.setattr(adjacency, "MAX_ARCS_PER_PARTITION", 15)
    assert count_tasks() == 2 * parallelism


def test_distances_and_path_counts(sample):
    neighbours, graph = sample
    actual_df = with_distances(graph, graph.vertices.filter("id = '7'")).vertices
    reachable = brute_force.search(neighbours, "7")
    assert rows(actual_df) == sorted(
        (v, *reachable.get(v, (None, 0))) for v in neighbours
    )


def test_pagerank(sample):
    neighbours, graph = sample
    expected = brute_force.pagerank(neighbours)
    assert values(pagerank(graph), "pagerank") == pytest.approx(expected, rel=1e-3)


def test_pagerank_messages_use_numeric_vertex_ids(spark, monkeypatch):
    id_types, send = set(), adjacency.Adjacency.send

    def spy_send(adj, scores_df):
        id_types.add(dict(scores_df.dtypes)["id"])
        return send(adj, scores_df)

    monkeypatch.setattr(adjacency.Adjacency, "send", spy_send)
    assert rows(pagerank(as_graph(spark, SHAPES["pair"]))) == [("0", 0.5), ("1", 0.5)]
    assert id_types == {"bigint"}


def test_core_numbers(sample):
    neighbours, graph = sample
    assert values(core_numbers(graph), "core_number") == brute_force.core_numbers(
        neighbours
    )


def test_triangles(spark):
    neighbours = random_graph(seed=4, vertices=30, edges=140)
    expected = {
        vertex: sum(b in neighbours[a] for a, b in combinations(adjacent, 2))
        for vertex, adjacent in neighbours.items()
    }
    assert (
        values(local_clustering(as_graph(spark, neighbours)), "triangles") == expected
    )


def test_connected_components_handle_long_chain(spark):
    neighbours = SAMPLE | build_adjacency(pairwise(f"link{n}" for n in range(600)))
    expected = []
    for vertex in neighbours:
        members = brute_force.search(neighbours, vertex)
        edge_count = sum(len(neighbours[member]) for member in members) // 2
        expected.append((vertex, min(members), len(members), edge_count))
    assert rows(connected_components(as_graph(spark, neighbours))) == sorted(expected)


def test_min_reachable_labels_converge_quickly_on_chains_and_stars(
    spark, counted_rounds
):
    ids = random.Random(7).sample(range(1000), 400)
    groups = ids[:250], range(1000, 1250), ids[250:]
    pairs = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((ids[250], v) for v in groups[2]),
    ] * 2
    edges_df = spark.createDataFrame(pairs, "source LONG, target LONG")
    labels_df = min_reachable_labels(rounds.tune_for_iterations(edges_df, 5_000))
    assert rows(labels_df) == sorted((v, min(group)) for group in groups for v in group)
    assert len(counted_rounds) <= 10


def test_pairs_within_distance_is_accurate_and_deterministic(spark, monkeypatch):
    neighbours = random_graph(seed=5, vertices=1200, edges=1500)
    lengths = Counter(
        d for v in neighbours for d, _ in brute_force.search(neighbours, v).values()
    )
    exact = list(
        accumulate(lengths[distance] for distance in range(1, max(lengths) + 1))
    )
    actual = rows(pairs_within_distance(as_graph(spark, neighbours)))
    distances, estimates = map(list, zip(*actual))
    assert distances == list(range(1, len(actual) + 1)) and estimates == sorted(
        estimates
    )
    assert estimates == pytest.approx(exact[: len(actual)], rel=0.1)
    assert exact[len(actual) - 1] >= 0.99 * exact[-1]
    monkeypatch.setattr(adjacency, "MIN_ARCS_PER_PARTITION", 10)
    assert rows(pairs_within_distance(as_graph(spark, neighbours))) == actual


def test_dominated_vertices_match_closed_neighbourhood_containment(spark):
    neighbours = random_graph(seed=4, vertices=30, edges=50) | CACTUS
    closed_adj = {
        vertex: {vertex, *adjacent} for vertex, adjacent in neighbours.items()
    }
    expected = [
        (v,)
        for v, members in closed_adj.items()
        if any(
            members < closed_adj[w] or (members == closed_adj[w] and v < w)
            for w in members
        )
    ]
    graph = as_graph(spark, neighbours)
    assert rows(dominated_vertices(graph, graph.with_degrees().vertices)) == sorted(
        expected
    )


def test_leaf_vertices_send_sketches_only_once(spark, monkeypatch):
    send_counts = Counter()
    send = adjacency.Adjacency.send

    def spy_send(adj, sketches_df):
        send_counts.update(vertex for (vertex,) in sketches_df.select("id").collect())
        return send(adj, sketches_df)

    monkeypatch.setattr(adjacency.Adjacency, "send", spy_send)
    assert rows(pairs_within_distance(as_graph(spark, SHAPES["star"]))) == [
        (1, 8),
        (2, 20),
    ]
    assert [send_counts[str(leaf)] for leaf in range(1, 5)] == [1] * 4


def planted_partition_graph(
    size: int, inside: float, across: float
) -> brute_force.Neighbours:
    rng = random.Random(6)
    pairs = combinations(range(8 * size), 2)
    edge_probs = {
        (a, b): inside if a // size == b // size else across for a, b in pairs
    }
    return build_adjacency(
        pair for pair, prob in edge_probs.items() if rng.random() < prob
    )


@pytest.mark.parametrize(
    "neighbours",
    [
        SAMPLE | build_adjacency(combinations([f"crew{n}" for n in range(50)], 2)),
        planted_partition_graph(25, inside=0.4, across=0.01),
        planted_partition_graph(50, inside=0.2, across=0.015),
        build_adjacency((n, n + 1, n + 100) for n in range(150)),
    ],
    ids=["sample and clique", "clear scenes", "faint scenes", "sloping chain"],
)
def test_communities_are_connected_with_modularity_close_to_louvain(spark, neighbours):
    actual = detect_communities(as_graph(spark, neighbours)).collect()
    labels = {row.id: row.community_id for row in actual}
    intra_adj = {
        v: {w: 1 for w in neighbours[v] if labels[w] == labels[v]} for v in neighbours
    }
    for row in actual:
        members = brute_force.search(intra_adj, row.id)
        assert (row.community_id, row.community_size) == (min(members), len(members))
    modularity = brute_force.modularity(neighbours, labels)
    assert modularity >= brute_force.louvain_modularity(neighbours) - 0.15


@pytest.mark.parametrize("vertices", [[], ["a", "b"]])
def test_metrics_on_graph_without_edges(spark, vertices):
    graph = as_graph(spark, build_adjacency([], vertices))
    assert rows(pagerank(graph)) == [(v, 0.5) for v in vertices]
    assert rows(core_numbers(graph)) == [(v, 0, 0) for v in vertices]
    assert rows(detect_communities(graph)) == [(v, v, 1) for v in vertices]
    estimated = betweenness.with_estimated_betweenness(graph)
    assert rows(estimated.vertices) == [(v, 0) for v in vertices]
    assert rows(pairs_within_distance(graph)) == []
