"""Split a graph at its cut vertices into biconnected components (Tarjan and Vishkin, 1985).

A biconnected component, or *block*, is a maximal subgraph that stays connected when any one vertex
is removed. Two spanning tree edges are in the same block if they lie on a common cycle, which can
be tested using the tree's Euler tour intervals. Blocks are therefore computed as connected
components over the tree edges, without traversing any path one vertex at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.graph.components import apply_labels, min_reachable_labels
from tallyweave.graph.forest import rooted_forest
from tallyweave.graph.model import Graph
from tallyweave.graph.rounds import end_round, tune_for_iterations
from tallyweave.operators.joins import lookup

_SEGMENT_KEYS = ["component", "level", "segment"]


def split_into_blocks(edges: DataFrame) -> Graph:
    """Return one graph per ``block``. Each edge is in one block, and each cut vertex in several.

    Each vertex has its ``degree`` within the block, its ``component_size``, and its ``mass``: the
    number of vertices that can reach the block only through it, including itself.
    """
    forest = end_round(rooted_forest(edges)).selectExpr("id", "struct(*) AS end")
    # Either ``upper`` is an ancestor of ``lower``, or neither is an ancestor of the other.
    oriented_edges = (
        Graph(forest, edges.select("source", "target"))
        .edges_with(forest, "end")
        .selectExpr(
            "if(source_end.first < target_end.first, source_end, target_end) AS upper",
            "if(source_end.first < target_end.first, target_end, source_end) AS lower",
        )
    )
    oriented_edges = end_round(oriented_edges)
    labels = min_reachable_labels(end_round(_link_tree_edges_by_cycle(oriented_edges)))
    block_edges = apply_labels(
        oriented_edges.withColumn("block", F.col("lower.id")), labels, "block"
    ).selectExpr(
        "block",
        "upper.component",
        "upper.id AS upper",
        "lower.id AS lower",
        "if(lower.parent = upper.id, (lower.last - lower.first) div 2 + 1, 0) AS below",
    )
    block_edges = end_round(block_edges)

    sizes = block_edges.groupBy("component").agg(
        F.expr("count_if(below > 0) + 1 AS component_size")
    )
    # Mass is a vertex's subtree size minus those of its children in the block. The block's root
    # has only the negative terms, which ``pmod`` then subtracts from the component size.
    members = (
        block_edges.selectExpr(
            "*", "stack(2, lower, below, upper, -below) AS (id, change)"
        )
        .groupBy("component", "block", "id")
        .agg(F.expr("sum(change) AS rest"), F.expr("count(*) AS degree"))
    )
    vertices = lookup(members, sizes, ["component"]).selectExpr(
        "block", "id", "degree", "component_size", "pmod(rest, component_size) AS mass"
    )
    endpoints = "least(upper, lower) AS source", "greatest(upper, lower) AS target"
    return Graph(
        end_round(vertices), block_edges.selectExpr("block", *endpoints), ("block",)
    )


def cut_vertices(graph: Graph) -> DataFrame:
    """Measure how removing each vertex on its own would fragment its connected component.

    ``pieces`` counts the resulting components: 0 for an isolated vertex, and 1 if the remainder
    stays connected. ``cut_off`` counts the vertices outside the largest of them, and
    ``broken_pairs`` counts the unordered pairs that become disconnected.
    """
    if graph.by:
        raise ValueError("this measure takes a single graph")
    blocks = split_into_blocks(tune_for_iterations(graph.edges, graph.edges.count()))
    fragments = blocks.vertices.selectExpr(
        "id", "mass", "component_size - mass AS size"
    )
    removal_stats = fragments.groupBy("id").agg(
        F.expr("count(*) AS pieces"),
        F.expr("sum(size) - max(size) AS cut_off"),
        F.expr("sum(CAST(size AS DECIMAL(19)) * (mass - 1)) div 2 AS broken_pairs"),
    )
    scored = graph.annotated(removal_stats, pieces=0, cut_off=0, broken_pairs=0)
    return scored.vertices.select(*removal_stats.columns)


def _link_tree_edges_by_cycle(oriented_edges: DataFrame) -> DataFrame:
    """Link tree edges that lie on a common cycle, identifying each by its child vertex.

    An edge where neither endpoint is an ancestor of the other links their two parent edges. A tree
    edge is linked to its parent edge if some edge from the child's subtree leaves the parent's
    subtree.
    """
    endpoints = "upper.id AS source", "lower.id AS target"
    cross_edges = oriented_edges.filter("lower.first > upper.last").selectExpr(
        *endpoints
    )
    # As in a segment tree, a subtree's interval splits into at most two aligned segments per level.
    segments = (
        oriented_edges.filter("lower.parent = upper.id AND upper.first > 0")
        .selectExpr("*", f"explode({_levels('lower.last - lower.first + 1')}) AS level")
        .selectExpr(
            "*",
            "shiftright(lower.first - 1, level) + 1 AS low",
            "shiftright(lower.last + 1, level) AS high",
        )
        .selectExpr("*", "stack(2, low % 2, low, high % 2, high - 1) AS (odd, segment)")
        .filter("low < high AND odd = 1")
        .selectExpr(
            *endpoints,
            "upper.first",
            "upper.last",
            "upper.component",
            "level",
            "segment",
        )
    )
    bounds = lookup(
        segments, _segment_reach_bounds(oriented_edges), _SEGMENT_KEYS, "inner"
    )
    return cross_edges.union(
        bounds.filter("lowest < first OR highest > last")["source", "target"]
    )


def _segment_reach_bounds(oriented_edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` positions adjacent to each Euler tour segment."""
    both_directions = (
        "stack(2, upper.first, lower.first, lower.first, upper.first) AS (at, to)"
    )
    return (
        oriented_edges.selectExpr("upper.component", both_directions)
        .filter("at > 0")
        .groupBy("component", "at")
        .agg(F.expr("min(to) AS lowest"), F.expr("max(to) AS highest"))
        .selectExpr("*", f"explode({_levels('at')}) AS level")
        .groupBy("component", "level", F.expr("shiftright(at, level) AS segment"))
        .agg(F.expr("min(lowest) AS lowest"), F.expr("max(highest) AS highest"))
    )


def _levels(value_expr: str) -> str:
    return f"sequence(0, length(bin({value_expr})) - 1)"
