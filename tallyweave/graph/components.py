"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.graph.model import Graph
from tallyweave.graph.rounds import end_round, tune_for_iterations
from tallyweave.operators.joins import lookup
from tallyweave.workspace import run_with_metrics


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``component_id`` (smallest member id), component size and edge count."""
    if graph.by:
        raise ValueError("this measure takes a single graph")
    labels = min_reachable_labels(tune_for_iterations(graph.edges, graph.edges.count()))
    self_labelled = graph.with_degrees().vertices.withColumn("label", F.col("id"))
    return aggregate_by_label(
        apply_labels(self_labelled, labels, "label"),
        component_id=F.min("id"),
        component_size=F.count("*"),
        component_edges=F.expr("sum(degree) div 2"),
    )


def aggregate_by_label(labelled: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate vertices by ``label`` and join the results back to each ``id``."""
    label_stats = labelled.groupBy("label").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return lookup(labelled, label_stats, ["label"]).select("id", *aggregates)


def min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``id`` with its smallest reachable id as ``label``.

    Each round reconnects a vertex's higher-id neighbours to its minimum neighbour (large-star),
    then its lower-id neighbours (small-star). Neither step increases the edge count or changes
    connectivity, and even a long chain converges to a star around its smallest id in roughly
    logarithmically many rounds. Only aggregations and joins are used, so no task has to hold a
    hub's adjacency list.
    """
    endpoint_exprs = "greatest(source, target) AS high", "least(source, target) AS low"
    links = edges.filter("source != target").selectExpr(*endpoint_exprs)
    changed = True
    while changed:
        large_star = lookup(links, _min_neighbours(links), {"low": "high"}).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star = lookup(
            large_star, _min_neighbours(large_star), ["high"]
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low > lowest AS moved",
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            F.expr("bool_or(moved) AS moved")
        )
        links, metrics = run_with_metrics(
            end_round, deduplicated, moved=F.count_if("moved")
        )
        changed = metrics["moved"]
    return links.selectExpr(
        "explode(array(high, low)) AS id", "low AS label"
    ).distinct()


def apply_labels(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the ids in ``column`` with their labels, leaving unmatched ids unchanged."""
    joined = lookup(
        df, labels.select("id", F.col("label").alias("_label")), {column: "id"}
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.expr("min(low) AS lowest"))
