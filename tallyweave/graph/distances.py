"""Hop distances: exact single-source distances and approximate all-pairs counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.graph.adjacency import Adjacency
from tallyweave.graph.cohesion import dominated_vertices
from tallyweave.graph.model import Graph
from tallyweave.workspace import checkpoint

# 2**11 registers per sketch give a standard error of 2.3%.
SKETCH_BITS = 11

_SKETCH_BULK = 5


def with_distances(graph: Graph, origins: DataFrame) -> Graph:
    """Add each vertex's ``distance`` from the nearest ``id`` in ``origins``.

    ``shortest_paths`` counts the paths of that length, as a double because it can overflow a long.
    Unreachable vertices have a null distance and 0 paths.
    """
    update_aggs = [
        F.expr("min(distance + int(NOT own)) AS distance"),
        F.expr("coalesce(max(if(own, paths, NULL)), sum(paths)) AS paths"),
        F.expr("NOT bool_or(own) AS fresh"),
    ]
    with Adjacency(graph, frontier_only=True) as adjacency:
        visited, _ = adjacency.iterate(
            origins.selectExpr("id", "0 AS distance", "1D AS paths", "true AS fresh"),
            lambda messages: messages.groupBy("id").agg(*update_aggs),
            F.col("fresh"),
        )
    distances = visited.selectExpr("id", "distance", "paths AS shortest_paths")
    return graph.annotated(distances, shortest_paths=0.0)


def pairs_within_distance(graph: Graph, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate the number of ordered vertex pairs within each ``distance``, starting at 1.

    Each vertex keeps a HyperLogLog sketch of its reachable vertices and merges in its neighbours'
    sketches on every iteration (Boldi, Rosa and Vigna 2011), so pairs are never materialised. The
    output ends at the last distance that increases ``pairs_within``.

    Sketches stay in their partitions and are sent only when they have just changed. Dominated
    vertices stop sending after the first iteration, because their neighbours receive the same
    information from the dominating vertex.
    """
    merged_expr = "coalesce(hll_union(sketch, heard), sketch)"
    # Merging a sketch with itself drops the running estimate, which depends on input order.
    size_expr = "if(merged = sketch, 0, hll_sketch_estimate(hll_union(merged, merged)))"

    def merge_sketches(state: DataFrame) -> DataFrame:
        return state.selectExpr("*", f"{merged_expr} AS merged").selectExpr(
            "id",
            "relays",
            "merged AS sketch",
            "relays AND merged != sketch AS fresh",
            f"array_append(sizes, greatest({size_expr}, array_max(sizes))) AS sizes",
        )

    with Adjacency(graph, bulk=_SKETCH_BULK) as adjacency:
        initial_sketch = F.hll_sketch_agg(F.xxhash64("id"), sketch_bits).alias("sketch")
        initial_state = (
            adjacency.degrees.filter("degree > 0").groupBy("id").agg(initial_sketch)
        )
        dominated = dominated_vertices(graph, adjacency.degrees).withColumn(
            "relays", F.lit(False)
        )
        initial_state = checkpoint(
            initial_state.join(dominated, "id", "left").fillna({"relays": True})
        )
        final_state = adjacency.spread(
            initial_state.selectExpr("*", "true AS fresh", "array(1L) AS sizes"),
            F.expr("hll_union_agg(sketch) AS heard"),
            merge_sketches,
            F.expr("element_at(sizes, -1) > element_at(sizes, -2)"),
        )

    max_distance = final_state.selectExpr(
        "max(array_position(sizes, array_max(sizes))) - 1"
    ).scalar()
    return (
        final_state.selectExpr("posexplode(sizes) AS (distance, size)")
        .filter(F.col("distance").between(1, max_distance))
        .groupBy("distance")
        .agg(F.expr("double(sum(CAST(size - 1 AS DECIMAL(20)))) AS pairs_within"))
    )
