"""Weighted PageRank."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.graph.adjacency import Adjacency
from tallyweave.graph.model import Graph


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 9e-4) -> DataFrame:
    """Return ``id, pagerank``, each vertex's stationary probability under a random walk.

    With probability ``damping`` the walk follows an edge chosen by weight. Otherwise, and always
    from an isolated vertex, it teleports to a random vertex.

    Ranks are proportional to the scores that solve ``score = 1 - damping + damping * inflow``.
    Once no residual exceeds ``tolerance * (1 - damping)``, every score is within the relative
    ``tolerance`` of its limit. The same holds for the ranks, as each iteration preserves the sum
    of the scores. An undirected graph allows over-relaxation by a fixed factor (Golub and Varga
    1961), which needs about a third as many iterations as plain power iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))

    def get_state(column: str) -> str:
        return f"max(if(own, {column}, NULL))"

    score_expr = (
        f"{1 - damping}D + {damping}D * sum(if(own, 0, score * weight / strength))"
    )
    update_aggs = [
        F.expr(f"{get_state('strength')} AS strength"),
        F.expr(
            f"{relaxation}D * ({score_expr}) + {1 - relaxation}D * {get_state('previous')} AS score"
        ),
        F.expr(f"{get_state('score')} AS previous"),
        F.expr(f"{score_expr} AS solved"),
    ]
    initial_score = f"if(degree = 0, {1 - damping}D, 1D)"
    # Numeric ids are cheaper than strings to hash, sort and shuffle over dozens of iterations.
    graph = graph.numbered()
    with Adjacency(graph) as adjacency:
        scores, _ = adjacency.iterate(
            adjacency.degrees.selectExpr(
                "id",
                "weighted_degree AS strength",
                f"{initial_score} AS score",
                f"{initial_score} AS previous",
            ),
            lambda messages: messages.groupBy("id").agg(*update_aggs),
            F.expr("abs(solved - previous)") > tolerance * (1 - damping),
        )
    total = scores.agg(F.sum("solved")).scalar()
    joined = scores.join(graph.vertices, "id")
    return joined.select(
        F.col("name").alias("id"), (F.col("solved") / total).alias("pagerank")
    )
