"""Modularity-based community detection by parallel merging of adjacent communities."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.graph.components import connected_components, aggregate_by_label
from tallyweave.graph.model import Graph
from tallyweave.operators.dedup import dedup_last
from tallyweave.operators.joins import lookup
from tallyweave.workspace import run_with_metrics, stage

# After this many passes, merges are ranked by gain divided by the target's volume. Otherwise all
# members of a large clique keep proposing the same target, which accepts only a few per pass.
_GREEDY_PASSES = 4


def detect_communities(graph: Graph, min_gain: float = 0.02) -> DataFrame:
    """Return each vertex's ``community_id`` (the smallest member id) and ``community_size``.

    Starting from singletons, adjacent communities are merged to increase weighted modularity. If
    early merges misassign many vertices, local moves reassign them, and any community this
    disconnects is split, so every community is connected. Each phase stops when the remaining gain
    is at most ``min_gain``. Ties are broken by hash, so the result is deterministic.
    """
    volumes, metrics = run_with_metrics(
        stage,
        graph.with_degrees().vertices.selectExpr("id", "weighted_degree AS volume"),
        total=F.expr("greatest(sum(volume), 1)"),
    )
    labels = stage(_merge_communities(graph, volumes, metrics["total"], min_gain))
    refined_labels = _refine_by_local_moves(graph, labels, metrics["total"], min_gain)
    if refined_labels is None:
        return aggregate_by_label(
            labels, community_id=F.min("id"), community_size=F.count("*")
        )
    internal_edges = graph.edges_with(refined_labels, "label").filter(
        "source_label = target_label"
    )
    components = connected_components(
        Graph(volumes, internal_edges.select(*graph.edges.columns)).staged()
    )
    return components.drop("component_edges").toDF(
        "id", "community_id", "community_size"
    )


def _merge_communities(
    graph: Graph, volumes: DataFrame, total_volume: int, min_gain: float
) -> DataFrame:
    """Merge communities into their best neighbours, contracting the graph after each pass."""
    edges = graph.edges_with(volumes, "volume")
    labels = volumes.selectExpr("id", "id AS label", "volume")
    gain = _modularity_gain("source_volume", "target_volume", total_volume)
    for pass_no in count():
        edges, metrics = run_with_metrics(
            stage, edges, attainable=F.sum(F.greatest(gain, F.lit(0.0)))
        )
        if (metrics["attainable"] or 0) <= min_gain:
            break
        merges = stage(
            _accept_merges(
                _propose_merges(edges.filter(gain > 0), total_volume, pass_no),
                total_volume,
            )
        )
        edges = _contract_edges(edges, merges)
        joined = lookup(labels, merges.select("guest", "host"), {"label": "guest"})
        labels = joined.selectExpr("id", "coalesce(host, label) AS label", "volume")
    return labels


def _refine_by_local_moves(
    graph: Graph, labels: DataFrame, total_volume: int, min_gain: float
) -> DataFrame | None:
    """Reassign vertices while modularity improves; return the labels, or None if it never does."""
    best_labels, best_modularity = None, -math.inf
    for iteration in count():
        assignments, metrics = run_with_metrics(
            stage,
            _find_best_communities(graph, labels, total_volume),
            modularity=F.expr(
                f"coalesce(sum(fit - pow(volume, 2) / {total_volume}) / {total_volume}, 0)"
            ),
            attainable=F.expr(f"coalesce(2 * sum(best_fit - fit) / {total_volume}, 0)"),
        )
        if metrics["modularity"] <= best_modularity + min_gain / 10:
            break
        best_labels = labels if iteration else None
        best_modularity = metrics["modularity"]
        if metrics["attainable"] <= min_gain:
            break
        labels = assignments.select("id", "label", "volume")
    return best_labels


def _find_best_communities(
    graph: Graph, labels: DataFrame, total_volume: int
) -> DataFrame:
    """Return each vertex's best community as ``label``.

    ``best_fit`` and ``fit`` are the vertex's observed minus expected edge weight to that community
    and to its current one, respectively.
    """
    community_weights = (
        lookup(graph.arcs(), labels.drop("volume"), {"neighbour": "id"})
        .selectExpr("id", "label", "weight", "false AS own")
        .union(labels.selectExpr("id", "label", "0", "true"))
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("weight"), F.bool_or("own").alias("own"))
    )
    community_volumes = labels.groupBy("label").agg(
        F.sum("volume").alias("label_volume")
    )
    fit_expr = f"weight - double(volume) * (label_volume - if(own, volume, 0)) / {total_volume}"
    return (
        lookup(
            lookup(community_weights, community_volumes, ["label"]),
            labels.drop("label"),
            ["id"],
        )
        .withColumn("fit", F.expr(fit_expr))
        .groupBy("id", "volume")
        .agg(
            F.expr("max_by(label, struct(fit, own, label)) AS label"),
            F.expr("max(fit) AS best_fit"),
            F.expr("max(if(own, fit, NULL)) AS fit"),
        )
    )


def _modularity_gain(volume: str, other_volume: str, total_volume: int) -> Column:
    """Return the modularity gain from merging two communities connected by ``weight``."""
    return F.expr(
        f"2 * (weight - double({volume}) * ({other_volume}) / {total_volume}) / {total_volume}"
    )


def _propose_merges(edges: DataFrame, total_volume: int, pass_no: int) -> DataFrame:
    """Propose merging each community (``guest``) into its best neighbour (``host``).

    A proposal is kept only if the target is the larger of the two and is not itself moving. Gains
    and volumes are compared by log-scale bucket and then by hash. Otherwise a monotonic gradient
    would make each community wait for the next, allowing only one merge per pass.
    """
    candidates = edges.selectExpr(
        "weight",
        f"xxhash64({pass_no}, source, target) AS luck",
        "stack(2, source, source_volume, target, target_volume,"
        " target, target_volume, source, source_volume) AS (guest, volume, host, host_volume)",
    )
    gain = _modularity_gain("volume", "host_volume", total_volume)
    score = gain if pass_no < _GREEDY_PASSES else gain / F.col("host_volume")
    proposals = dedup_last(
        candidates, ["guest"], [F.floor(F.log2(score) * 4), "luck"]
    ).filter(
        f"(floor(log2(volume)), xxhash64({pass_no}, guest))"
        f" < (floor(log2(host_volume)), xxhash64({pass_no}, host))"
    )
    return lookup(proposals, proposals.select("guest"), {"host": "guest"}, "left_anti")


def _accept_merges(proposals: DataFrame, total_volume: int) -> DataFrame:
    """Keep proposals whose gain stays positive given the other merges into the same target.

    Each target always accepts the proposal with the highest weight-to-volume ratio, so every pass
    makes progress.
    """
    target_stats = proposals.groupBy("host").agg(
        F.expr("sum(volume) AS arriving"),
        F.expr("max_by(guest, struct(weight / volume, guest)) AS closest"),
    )
    adjusted_gain = _modularity_gain(
        "volume", "host_volume + (arriving - volume) / 2", total_volume
    )
    is_accepted = (adjusted_gain > 0) | F.expr("guest = closest")
    merges = lookup(proposals, target_stats, ["host"]).filter(is_accepted)
    return merges.select("guest", "volume", "host", "host_volume")


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply the merges and aggregate the edges between the resulting communities."""
    merged_volumes = merges.groupBy("host").agg(
        F.expr("max(host_volume) + sum(volume) AS volume")
    )
    members = merges.select("guest", "host").union(
        merged_volumes.select("host", "host")
    )
    merge_mapping = lookup(members, merged_volumes, ["host"])
    for endpoint in ("source", "target"):
        fields = f"coalesce(host, {endpoint}) AS id, coalesce(volume, {endpoint}_volume) AS volume"
        joined = lookup(edges, merge_mapping, {endpoint: "guest"})
        edges = joined.withColumn(endpoint, F.expr(f"struct({fields})")).drop(
            "host", "volume"
        )
    return (
        edges.filter("source.id != target.id")
        .selectExpr(
            "least(source, target) AS low", "greatest(source, target) AS high", "weight"
        )
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr(
            "low.id AS source",
            "high.id AS target",
            "weight",
            "low.volume AS source_volume",
            "high.volume AS target_volume",
        )
    )
