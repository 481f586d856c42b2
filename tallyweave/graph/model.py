"""The graph type and non-iterative graph metrics."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.joins import lookup
from tallyweave.workspace import checkpoint, stage


@dataclass(frozen=True)
class Graph:
    """A simple undirected graph, or one such graph for each value of the ``by`` columns.

    ``vertices`` has one row per ``id``, with optional attributes. ``edges`` has one row per edge,
    with ``source < target`` and a positive ``weight``. Both endpoints must be in ``vertices``.
    """

    vertices: DataFrame
    edges: DataFrame
    by: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        """The columns that identify a vertex."""
        return [*self.by, "id"]

    def arcs(self) -> DataFrame:
        """Return each edge in both directions, as ``id, neighbour`` plus its other columns."""
        arcs_expr = "stack(2, source, target, target, source) AS (id, neighbour)"
        return self.edges.selectExpr("* EXCEPT (source, target)", arcs_expr)

    def endpoints(self) -> DataFrame:
        """Return the keys of vertices with at least one edge."""
        return self.arcs().select(*self.key).distinct()

    def edges_with(self, attributes: DataFrame, *columns: str) -> DataFrame:
        """Join vertex attributes onto the edges as ``source_<column>`` and ``target_<column>``."""
        edges = self.edges
        for endpoint in ("source", "target"):
            prefixed = attributes.select(
                *self.key, *(F.col(c).alias(f"{endpoint}_{c}") for c in columns)
            )
            edges = lookup(edges, prefixed, dict(zip([*self.by, endpoint], self.key)))
        return edges

    def with_min_weight(self, min_weight: int) -> Graph:
        """Drop edges with a weight below ``min_weight``, keeping all vertices."""
        return replace(self, edges=self.edges.filter(F.col("weight") >= min_weight))

    def subgraph(self, condition: Column) -> Graph:
        """Return the subgraph induced by the vertices that match ``condition``."""
        vertices = self.vertices.filter(condition)
        edges = self.edges
        keys = vertices.select(*self.key)
        for endpoint in ("source", "target"):
            edges = lookup(
                edges, keys, dict(zip([*self.by, endpoint], self.key)), "left_semi"
            )
        return Graph(vertices, edges, self.by)

    def staged(self) -> Graph:
        """Materialise the graph, staging vertices and edges in one table to share computation."""
        combined = stage(
            self.vertices.unionByName(self.edges, allowMissingColumns=True)
        )
        return Graph(
            combined.filter("id IS NOT NULL").select(*self.vertices.columns),
            combined.filter("id IS NULL").select(*self.edges.columns),
            self.by,
        )

    def numbered(self) -> Graph:
        """Materialise the graph with a numeric surrogate ``id`` and the original id as ``name``."""
        ids = self.vertices.select(
            *self.key, F.monotonically_increasing_id().alias("number")
        )
        ids = checkpoint(ids)
        edges = self.edges_with(ids, "number").selectExpr(
            *self.by,
            "least(source_number, target_number) AS source",
            "greatest(source_number, target_number) AS target",
            "weight",
        )
        return Graph(
            ids.selectExpr(*self.by, "number AS id", "id AS name"),
            stage(edges),
            self.by,
        )

    def annotated(self, attributes: DataFrame, **defaults: float) -> Graph:
        """Left-join ``attributes`` onto the vertices, filling nulls from ``defaults``."""
        vertices = self.vertices.join(attributes, self.key, "left")
        return replace(
            self, vertices=vertices.fillna(defaults) if defaults else vertices
        )

    def with_vertex_count(self) -> Graph:
        """Add the graph's ``vertex_count`` to every vertex."""
        counts = self.vertices.groupBy(*self.by).agg(F.count("*").alias("vertex_count"))
        return replace(self, vertices=lookup(self.vertices, counts, self.by))

    def with_degrees(self) -> Graph:
        """Add ``degree`` and ``weighted_degree`` to every vertex."""
        degree_aggs = (
            F.count("*").alias("degree"),
            F.sum("weight").alias("weighted_degree"),
        )
        degrees = self.arcs().groupBy(*self.key).agg(*degree_aggs)
        return self.annotated(degrees, degree=0, weighted_degree=0)


def degree_table(graph: Graph) -> DataFrame:
    """Return the vertices with ``degree``, ``weighted_degree`` and ``degree_centrality``.

    Degrees are computed eagerly. Centrality is the fraction of other vertices that are neighbours,
    or 1 in a single-vertex graph.
    """
    centrality = F.expr("if(vertex_count = 1, 1D, degree / (vertex_count - 1))")
    degree_graph = replace(graph, vertices=checkpoint(graph.with_degrees().vertices))
    vertices = degree_graph.with_vertex_count().vertices
    return vertices.withColumn("degree_centrality", centrality).drop("vertex_count")


def graph_summary(graph: Graph) -> DataFrame:
    """Return ``vertex_count, edge_count, average_degree, density`` and ``top_id`` per graph.

    ``top_id`` is the highest-degree vertex, with ties broken by smallest id. An ungrouped graph
    produces one row even if it is empty.
    """
    stats = (
        graph.with_degrees()
        .vertices.groupBy(*graph.by)
        .agg(
            F.expr("count(*) AS vertex_count"),
            F.expr("coalesce(sum(degree) div 2, 0) AS edge_count"),
            F.expr("min_by(id, struct(-degree, id)) AS top_id"),
        )
    )
    return with_density(stats)


def with_density(counts: DataFrame) -> DataFrame:
    """Add ``average_degree`` and ``density``, derived from ``vertex_count`` and ``edge_count``."""
    return counts.selectExpr(
        "*",
        "try_divide(2D * edge_count, vertex_count) AS average_degree",
        "coalesce(try_divide(2D * edge_count, vertex_count * (vertex_count - 1D)), 0) AS density",
    )
