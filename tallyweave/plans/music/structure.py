"""Network structure metrics: centrality, distances, components, k-cores and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import join_tags
from tallyweave.graph.betweenness import with_betweenness, with_estimated_betweenness
from tallyweave.graph.blocks import cut_vertices
from tallyweave.graph.cohesion import core_numbers, local_clustering
from tallyweave.graph.communities import detect_communities
from tallyweave.graph.components import connected_components
from tallyweave.graph.distances import pairs_within_distance, with_distances
from tallyweave.graph.model import Graph
from tallyweave.graph.pagerank import pagerank
from tallyweave.operators.joins import with_totals
from tallyweave.operators.ranking import top_k
from tallyweave.plans.music.network import NetworkSettings, read_graph
from tallyweave.workspace import checkpoint

TOP_CONNECTORS = 20
REPEAT_COLLABORATORS = NetworkSettings(min_weight=2, genre_filter=False)


def centrality_table(graph: Graph) -> DataFrame:
    """Return betweenness, degree, weighted degree and genres for each artist in a staged graph."""
    return (
        with_betweenness(graph)
        .with_degrees()
        .vertices.select(
            *graph.by,
            F.col("id").alias("artist_id"),
            "artist_name",
            "betweenness",
            "degree",
            "weighted_degree",
            join_tags("genres").alias("genres"),
        )
    )


def rank_by_betweenness(centrality: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of a ``centrality_table`` by betweenness.

    Values are compared to nine decimal places, and ties are broken by ``artist_id``.
    """
    top_artists = top_k(centrality, [F.round("betweenness", 9).desc(), "artist_id"], k)
    return top_artists.select(
        "position", "artist_id", "artist_name", "betweenness", "degree"
    )


def artist_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact, normalised betweenness centrality of each hip-hop artist."""
    vertices = with_betweenness(_read_staged_graph(spark, data_dir)).vertices
    return vertices.selectExpr("id AS artist_id", "betweenness")


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hip-hop artist's betweenness at a cost linear in the graph size."""
    vertices = with_estimated_betweenness(_read_staged_graph(spark, data_dir)).vertices
    return vertices.selectExpr("id AS artist_id", "betweenness AS betweenness_estimate")


def top_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hip-hop artists by betweenness centrality."""
    return rank_by_betweenness(
        centrality_table(_read_staged_graph(spark, data_dir)), TOP_CONNECTORS
    )


def repeat_collaborator_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centrality across all genres, using only edges with at least two shared tracks."""
    graph = read_graph(spark, data_dir, REPEAT_COLLABORATORS).staged()
    return centrality_table(graph).drop("genres")


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the hip-hop collaboration graph."""
    return _rename_to_artist_id(
        connected_components(_read_staged_graph(spark, data_dir))
    )


def network_cut_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cut vertex metrics: how removing each hip-hop artist would split their component.

    Returns the number of resulting components (``pieces``), of artists outside the largest one
    (``cut_off``), and of artist pairs that become disconnected (``broken_pairs``).
    """
    return _rename_to_artist_id(cut_vertices(_read_staged_graph(spark, data_dir)))


def paths_from_top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances and shortest path counts from the highest-degree hip-hop artist."""
    graph = _read_staged_graph(spark, data_dir)
    by_degree = graph.with_degrees().vertices.orderBy(F.desc("degree"), "id")
    origin = checkpoint(by_degree.limit(1).select("id"))
    distances = with_totals(
        with_distances(graph, origin).vertices, origin.toDF("origin_id")
    )
    return distances.selectExpr(
        "id AS artist_id", "origin_id", "distance", "shortest_paths"
    )


def approx_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hip-hop artist pairs within each path length."""
    return pairs_within_distance(_read_staged_graph(spark, data_dir))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of each hip-hop artist."""
    return _rename_to_artist_id(pagerank(_read_staged_graph(spark, data_dir)))


def artist_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each hip-hop artist."""
    return _rename_to_artist_id(core_numbers(_read_staged_graph(spark, data_dir)))


def artist_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each hip-hop artist."""
    return _rename_to_artist_id(local_clustering(_read_staged_graph(spark, data_dir)))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the hip-hop collaboration graph."""
    return _rename_to_artist_id(detect_communities(_read_staged_graph(spark, data_dir)))


def _read_staged_graph(spark: SparkSession, data_dir: str) -> Graph:
    return read_graph(spark, data_dir).staged()


def _rename_to_artist_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "artist_id")
