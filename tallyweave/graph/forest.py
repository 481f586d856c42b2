"""Rooted spanning forests, built in a number of rounds independent of tree depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.graph.model import Graph
from tallyweave.graph.rounds import end_round
from tallyweave.operators.joins import lookup
from tallyweave.workspace import run_with_metrics

DOUBLINGS_PER_ROUND = 7

# A hub's arcs are sorted in chunks of at most 2**16.
_CHUNK_BITS = 16


def rooted_forest(edges: DataFrame) -> DataFrame:
    """Return each endpoint's ``id`` with its ``component`` and spanning-tree ``parent``.

    Euler tour positions give each vertex an interval from ``first`` to ``last`` that contains the
    intervals of its descendants and no others. A subtree of n vertices spans 2n - 1 positions.
    A root has a null parent and an unbounded interval starting at 0.
    """
    arcs_expr = "stack(2, 2 * edge, source, target, 2 * edge + 1, target, source)"
    arcs = spanning_forest(edges).selectExpr(f"{arcs_expr} AS (arc, origin, id)")
    arcs, metrics = run_with_metrics(end_round, arcs, arcs=F.count("*"))
    ranked_arcs = arcs.join(
        _rank_tour_arcs(_build_euler_tour(arcs), metrics["arcs"]), "arc"
    )
    return ranked_arcs.groupBy("id", "component").agg(
        F.expr("min(position) AS first"),
        F.expr(f"if(min(position) = 0, {2**62}, max(position)) AS last"),
        F.expr("if(min(position) = 0, NULL, max_by(origin, position)) AS parent"),
    )


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of a spanning forest, each with a unique numeric id in ``edge``.

    In each round, every cluster selects its minimum-cost edge and follows the selected edges for a
    few hops to find its new cluster (Boruvka, 1926). Edges incident to hubs cost the least, so most
    of a graph with hubs is contracted in one round.
    """
    graph = Graph(edges, edges.select("source", "target"))
    degrees = graph.arcs().groupBy("id").agg(F.expr("count(*) AS degree"))
    cost_expr = """struct(
        -int(log2(greatest(source_degree, target_degree))), xxhash64(source, target),
        monotonically_increasing_id() AS edge, source, target) AS priced"""
    links = graph.edges_with(degrees, "degree").selectExpr(
        "source", "target", cost_expr
    )
    selected_edges = [links.limit(0).select("priced")]
    while True:
        links, metrics = run_with_metrics(end_round, links, links=F.count("*"))
        if not metrics["links"]:
            forest_edges = reduce(DataFrame.union, selected_edges)
            return forest_edges.select(
                "priced.edge", "priced.source", "priced.target"
            ).distinct()
        clusters = end_round(_merge_clusters(links))
        selected_edges.append(clusters.select("priced"))
        labelled_links = Graph(clusters, links).edges_with(clusters, "label")
        by_cluster_pair = labelled_links.filter("source_label != target_label").groupBy(
            F.expr("least(source_label, target_label) AS source"),
            F.expr("greatest(source_label, target_label) AS target"),
        )
        links = by_cluster_pair.agg(F.expr("min(priced) AS priced"))


def _merge_clusters(links: DataFrame) -> DataFrame:
    """Return each cluster's minimum-cost edge and the ``label`` four hops along such edges.

    Each chain ends at two clusters that selected the same edge, and resolves to the smaller id.
    """
    min_edges = (
        Graph(links, links)
        .arcs()
        .groupBy("id")
        .agg(
            F.expr("min(priced) AS priced"),
            F.expr("min_by(neighbour, priced) AS label"),
        )
    )
    for label_expr in ("if(next = id, least(id, label), next)", "next"):
        joined = lookup(
            min_edges, min_edges.selectExpr("id", "label AS next"), {"label": "id"}
        )
        min_edges = joined.selectExpr("id", "priced", f"{label_expr} AS label")
    return min_edges


def _build_euler_tour(arcs: DataFrame) -> DataFrame:
    """Pair each incoming ``arc`` with ``next``, the outgoing arc on the vertex's following edge."""
    chunked = arcs.selectExpr("id", "arc", f"shiftright(arc, {_CHUNK_BITS}) AS chunk")
    window = "OVER (PARTITION BY id ORDER BY chunk)"
    chunks = (
        chunked.groupBy("id", "chunk")
        .agg(F.expr("min(arc) AS head"))
        .selectExpr(
            "id",
            "chunk",
            f"coalesce(lead(head) {window}, first(head) {window}) AS next_head",
        )
    )
    next_arc = (
        "coalesce(lead(arc) OVER (PARTITION BY id, chunk ORDER BY arc), next_head)"
    )
    return chunked.join(chunks, ["id", "chunk"]).selectExpr(
        "arc", f"{next_arc} ^ 1 AS next"
    )


def _rank_tour_arcs(tour: DataFrame, arcs: int) -> DataFrame:
    """Return each arc's ``component`` (its tour's smallest arc) and ``position`` (steps to it).

    Uses list ranking by pointer jumping (Wyllie, 1979). Each arc tracks the tour segment starting
    at it, and an aggregation on the shared endpoint joins adjacent segments, doubling their length.
    """
    endpoints_expr = (
        """stack(2, next, true, arc, arc, false, next) AS (meeting, early, far_end)"""
    )
    has_new_min = "min(if(early, NULL, component)) < min(if(early, component, NULL))"
    doubling_aggs = [
        F.expr("max(if(early, far_end, NULL)) AS arc"),
        F.expr("max(if(early, NULL, far_end)) AS next"),
        F.expr("min(component) AS component"),
        F.expr(
            f"if({has_new_min}, sum(if(early, steps, position)), max(if(early, position, NULL)))"
        ).alias("position"),
        F.expr("sum(steps) AS steps"),
        F.expr(f"{has_new_min} AS changed"),
    ]
    segments = tour.selectExpr("*", "arc AS component", "0L AS position", "1L AS steps")
    for remaining in range(arcs.bit_length(), 0, -DOUBLINGS_PER_ROUND):
        for _ in range(min(remaining, DOUBLINGS_PER_ROUND)):
            endpoints = segments.selectExpr(
                endpoints_expr, "component", "position", "steps"
            )
            segments = endpoints.groupBy("meeting").agg(*doubling_aggs)
        segments, metrics = run_with_metrics(
            end_round, segments, changed=F.count_if("changed")
        )
        if not metrics["changed"]:
            break
    return segments.select("arc", "component", "position")
