"""Per-vertex cohesion metrics: k-core decomposition and triangle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.graph.adjacency import Adjacency
from tallyweave.graph.model import Graph
from tallyweave.operators.joins import lookup
from tallyweave.workspace import stage


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``id, degree, core_number``, the largest k such that the vertex is in a k-core.

    Each vertex's estimate starts at its degree and is repeatedly updated to the largest k for which
    k neighbours have an estimate of at least k (Montresor, De Pellegrini and Miorandi 2013). This
    computes all cores at once. Neighbours are pre-aggregated by estimate. The number of distinct
    estimates is only about the square root of the edge count, so even a hub's window is small.
    """
    count_aggs = [
        F.expr("count_if(NOT own) AS neighbours"),
        F.expr("bool_or(own) AS own"),
    ]
    running_count = F.sum("neighbours").over(
        Window.partitionBy("id").orderBy(F.desc("core"))
    )
    update_aggs = [
        F.expr("max(least(core, at_least)) AS core"),
        F.expr("max(if(own, core, NULL)) AS previous"),
    ]

    def update_cores(messages: DataFrame) -> DataFrame:
        counts = messages.groupBy("id", "core").agg(*count_aggs)
        return (
            counts.withColumn("at_least", running_count).groupBy("id").agg(*update_aggs)
        )

    with Adjacency(graph) as adjacency:
        initial_cores = adjacency.degrees.selectExpr("id", "degree AS core")
        cores, _ = adjacency.iterate(
            initial_cores, update_cores, F.expr("core < previous")
        )
    joined = adjacency.degrees.join(cores, "id")
    return joined.selectExpr("id", "degree", "int(core) AS core_number")


def local_clustering(graph: Graph) -> DataFrame:
    """Compute local clustering coefficients, returning ``id, degree, triangles, clustering``.

    Each edge is directed towards its higher-degree endpoint. This bounds out-degree by the square
    root of twice the edge count and leaves hubs with almost no outgoing edges, so a hub's neighbour
    pairs are never enumerated. Each triangle is found once, as a common out-neighbour of an edge's
    endpoints.
    """
    degrees = stage(graph.with_degrees().vertices.select("id", "degree"))
    triangle_vertices = _find_triangles(_orient_by_degree(graph, degrees)).selectExpr(
        "explode(array(low, middle, high)) id"
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(
        F.count("*").alias("triangles")
    )
    clustering = F.expr("if(degree < 2, 0D, 2D * triangles / (degree * (degree - 1D)))")
    vertex_stats = degrees.join(triangle_counts, "id", "left").fillna({"triangles": 0})
    return vertex_stats.withColumn("clustering", clustering)


def dominated_vertices(graph: Graph, degrees: DataFrame) -> DataFrame:
    """Return the ``id`` of each vertex that has a neighbour adjacent to all its other neighbours.

    When vertices dominate each other, the one with the greatest id is excluded.
    """
    oriented_edges = stage(_orient_by_degree(graph, degrees))
    sides_expr = "stack(3, low, middle, low, high, middle, high) AS (id, high)"
    overlaps = (
        _find_triangles(oriented_edges)
        .selectExpr(sides_expr)
        .union(oriented_edges)
        .groupBy("id", "high")
        .count()
    )
    max_overlaps = overlaps.groupBy("id").agg(F.max("count").alias("most"))
    return max_overlaps.join(degrees, "id").filter("most = degree").select("id")


def _orient_by_degree(graph: Graph, degrees: DataFrame) -> DataFrame:
    return graph.edges_with(degrees, "degree").selectExpr(
        "if(source_degree <= target_degree, source, target) AS low",
        "if(source_degree <= target_degree, target, source) AS high",
    )


def _find_triangles(oriented_edges: DataFrame) -> DataFrame:
    adjacency_lists = oriented_edges.groupBy("low").agg(
        F.collect_list("high").alias("highs")
    )
    return lookup(
        adjacency_lists.filter("size(highs) > 1").selectExpr(
            "*", "explode(highs) AS middle"
        ),
        adjacency_lists.selectExpr("low AS middle", "highs AS further"),
        ["middle"],
        "inner",
    ).selectExpr("low", "middle", "explode(array_intersect(highs, further)) AS high")
