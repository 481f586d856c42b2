"""Build, summarize and export the artist collaboration graph."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import join_tags, pluck
from tallyweave.functions.text import is_present
from tallyweave.graph.model import Graph, degree_table, graph_summary, with_density
from tallyweave.operators.joins import lookup
from tallyweave.operators.ranking import top_k
from tallyweave.operators.summaries import histogram
from tallyweave.plans.music.artists import HIP_HOP_KEYWORDS, is_hip_hop, read_directory
from tallyweave.plans.music.downloads import filter_successful_pages
from tallyweave.plans.music.playlists import CRAWL_KEYS
from tallyweave.plans.music.tracks import (
    collaboration_pairs,
    dedup_tracks,
    explode_named_credits,
    read_tracks,
)
from tallyweave.sources.csv_files import export_csv
from tallyweave.sources.graphml import read_graphml, write_graphml
from tallyweave.sources.tables import read_table
from tallyweave.workspace import new_staging_path

# Leaderboard row limits, and node size and label settings for the network plot.
LEADERBOARDS = {"weighted_degree": 20, "degree_centrality": 10}
BASE_NODE_SIZE, NODE_SIZE_PER_TRACK = 200, 30
LABELLED_NODES = 30

SWEPT_WEIGHTS = range(1, 6)


@dataclass(frozen=True)
class NetworkSettings:
    """Edges need ``min_weight`` shared tracks; ``genre_filter`` filters artists by ``keywords``."""

    min_weight: int = 1
    genre_filter: bool = True
    keywords: tuple[str, ...] = HIP_HOP_KEYWORDS


HIP_HOP = NetworkSettings()
ALL_GENRES = NetworkSettings(genre_filter=False)


def artist_graph(
    tracks: DataFrame,
    directory: DataFrame,
    settings: NetworkSettings = HIP_HOP,
    by: Sequence[str] = (),
) -> Graph:
    """Build the artist graph from deduplicated ``tracks``, adding ``artist_name`` and ``genres``.

    Every artist credited by name is a vertex, even without collaborators. An id that is never
    named is included only as an edge endpoint and has no genres, so the genre filter always
    removes it.
    """
    named_ids = explode_named_credits(tracks).select(*by, "id").distinct()
    graph = Graph(named_ids, collaboration_pairs(tracks, by), tuple(by))
    graph = graph.with_min_weight(settings.min_weight)
    if settings.genre_filter:
        matched_artists = lookup(named_ids, directory, {"id": "artist_id"}, "inner")
        return Graph(matched_artists, graph.edges, graph.by).subgraph(
            is_hip_hop(settings.keywords)
        )
    ids = named_ids.withColumn("named", F.lit(True)).join(
        graph.endpoints(), graph.key, "full"
    )
    return Graph(
        _with_artist_details(ids.fillna({"named": False}), directory),
        graph.edges,
        graph.by,
    )


def read_graph(
    spark: SparkSession, data_dir: str, settings: NetworkSettings = HIP_HOP
) -> Graph:
    """Build the ``artist_graph`` from all stored downloads."""
    return artist_graph(
        read_tracks(spark, data_dir), read_directory(spark, data_dir), settings
    )


def export_graphml(graph: Graph, path: str) -> str:
    """Write an artist graph as GraphML, copying the name to each attribute graph tools expect."""
    name = F.col("artist_name")
    nodes = graph.vertices.select(
        "id",
        name.alias("name"),
        join_tags("genres").alias("genres"),
        name.alias("label"),
        name,
    )
    return write_graphml(nodes, graph.edges, path)


def leaderboards(degrees: DataFrame) -> DataFrame:
    """Return the top rows of a ``degree_table`` per ``LEADERBOARDS`` metric; break ties by id."""
    rankings = (
        top_k(degrees, [F.desc(metric), "id"], limit).selectExpr(
            f"'{metric}' AS board",
            "position",
            "id AS artist_id",
            "artist_name",
            f"double({metric}) AS score",
        )
        for metric, limit in LEADERBOARDS.items()
    )
    return reduce(DataFrame.union, rankings)


def plot_nodes(degrees: DataFrame) -> DataFrame:
    """Compute ``node_size`` from a ``degree_table``; label the top artists by weighted degree."""
    top_artists = degrees.orderBy(F.desc("weighted_degree"), "id").limit(LABELLED_NODES)
    labels = F.broadcast(top_artists.selectExpr("id", "artist_name AS label"))
    return degrees.join(labels, "id", "left").selectExpr(
        "id AS artist_id",
        "weighted_degree",
        f"{BASE_NODE_SIZE} + {NODE_SIZE_PER_TRACK} * weighted_degree AS node_size",
        "label",
    )


def chart_tables(degrees: DataFrame) -> dict[str, DataFrame]:
    """Build the source tables for a network's charts from its ``degree_table``."""
    return {
        "degree_histogram": histogram(degrees, "degree", count="artists"),
        "leaderboards": leaderboards(degrees),
        "plot_nodes": plot_nodes(degrees),
    }


def artist_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all named or collaborating artists, with directory details and a hip-hop flag."""
    has_multiple_artists = F.size(F.array_distinct(pluck("artists", "id"))) > 1
    flags = (
        read_tracks(spark, data_dir)
        .withColumn("has_company", has_multiple_artists)
        .select("has_company", F.inline("artists"))
        .filter(is_present("id"))
        .groupBy("id")
        .agg(
            (F.count_if(is_present("name")) > 0).alias("named"),
            F.bool_or("has_company").alias("collaborates"),
        )
        .filter("named OR collaborates")
    )
    return _with_artist_details(flags, read_directory(spark, data_dir)).select(
        F.col("id").alias("artist_id"),
        "artist_name",
        join_tags("genres").alias("genres"),
        is_hip_hop().alias("hip_hop"),
        "named",
        "collaborates",
    )


def artist_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hip-hop artist's degree, weighted degree and degree centrality."""
    degrees = degree_table(read_graph(spark, data_dir))
    return degrees.drop("genres").withColumnRenamed("id", "artist_id")


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hip-hop graph's vertex and edge counts, average degree and density as one row."""
    return graph_summary(read_graph(spark, data_dir)).drop("top_id")


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hip-hop graph's degree distribution in 20 equal-width bins."""
    return histogram(
        degree_table(read_graph(spark, data_dir)), "degree", count="artists"
    )


def artist_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hip-hop artists by weighted degree and by degree centrality."""
    return leaderboards(degree_table(read_graph(spark, data_dir)))


def network_plot_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network plot's node sizes, with labels for the top artists by weighted degree."""
    return plot_nodes(degree_table(read_graph(spark, data_dir)))


def network_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph size with and without the genre filter, at each minimum weight from 1 to 5.

    All ten graphs are subgraphs of the unfiltered graph, so a single pass over its edges computes
    all ten degrees for each vertex.
    """
    graph = read_graph(spark, data_dir, ALL_GENRES).staged()
    artists = graph.vertices.select("id", "named", is_hip_hop().alias("hip_hop"))
    arcs = lookup(
        graph.arcs(), artists.selectExpr("id", "hip_hop AS kept"), {"neighbour": "id"}
    )
    degree_aggs, size_exprs = [], []
    for genre_filter in (False, True):
        for min_weight in SWEPT_WEIGHTS:
            degree_col = f"degree_{genre_filter}_{min_weight}"
            is_edge = f"weight >= {min_weight}" + (" AND kept" if genre_filter else "")
            is_vertex = "hip_hop" if genre_filter else f"(named OR {degree_col} > 0)"
            degree_aggs.append(F.expr(f"count_if({is_edge}) AS {degree_col}"))
            size_exprs.append(
                f"struct({genre_filter} AS genre_filter, {min_weight} AS min_weight,"
                f" count_if({is_vertex}) AS vertex_count,"
                f" coalesce(sum(if({is_vertex}, {degree_col}, 0)) div 2, 0) AS edge_count,"
                f" count_if({is_vertex} AND {degree_col} = 0) AS isolated)"
            )
    vertices = artists.join(arcs.groupBy("id").agg(*degree_aggs), "id", "left").fillna(
        0
    )
    totals = vertices.selectExpr(f"array({', '.join(size_exprs)}) AS sizes")
    return with_density(totals.select(F.inline("sizes")))


def crawl_network_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, density and most connected artist of each crawl's hip-hop graph."""
    pages = read_table(spark, data_dir, "playlist_pages")
    tracks = dedup_tracks(filter_successful_pages(pages), by=CRAWL_KEYS)
    graph = artist_graph(
        tracks, read_directory(spark, data_dir), by=CRAWL_KEYS
    ).staged()
    summaries = (
        pages.select(*CRAWL_KEYS)
        .distinct()
        .join(graph_summary(graph), CRAWL_KEYS, "left")
    )
    filled = summaries.fillna(0, ["vertex_count", "edge_count", "density"])
    return filled.withColumn("top_artist_id", F.col("top_id")).drop("top_id")


def edge_list_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weighted edges of the hip-hop graph as CSV."""
    output_dir = output_dir or new_staging_path(spark, "network")
    return export_csv(read_graph(spark, data_dir).edges, f"{output_dir}/edges")


def graphml_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hip-hop graph as GraphML and return its elements as parsed from the document."""
    output_dir = output_dir or new_staging_path(spark, "network")
    path = export_graphml(read_graph(spark, data_dir), f"{output_dir}/network.graphml")
    return read_graphml(spark, path).selectExpr(
        "kind",
        "id",
        "coalesce(target, '') AS target",
        "data.label AS label",
        "data.genres AS genres",
        "bigint(data.weight) AS weight",
    )


def _with_artist_details(artists: DataFrame, directory: DataFrame) -> DataFrame:
    """Add directory details for ``named`` artists; others get their id as name and empty genres."""
    return lookup(artists, directory, {"id": "artist_id"}).withColumns(
        {
            "artist_name": F.expr("coalesce(if(named, artist_name, NULL), id)"),
            "genres": F.expr("coalesce(if(named, genres, NULL), array())"),
        }
    )
