"""Compare collaboration across genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import clean_tags
from tallyweave.functions.text import is_present
from tallyweave.graph.model import with_density
from tallyweave.operators import fourfold
from tallyweave.operators.joins import lookup
from tallyweave.plans.music.artists import is_hip_hop, read_directory
from tallyweave.plans.music.tracks import (
    collaboration_pairs,
    is_collaboration,
    explode_named_credits,
    read_tracks,
)


def genre_network_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of each genre's collaboration subgraph.

    Each edge counts towards the genres its endpoints share, which avoids building per-genre graphs.
    """
    tracks = read_tracks(spark, data_dir)
    tags = read_directory(spark, data_dir).select(
        "artist_id", clean_tags("genres").alias("genres")
    )
    artists = lookup(
        explode_named_credits(tracks).select("id").distinct(), tags, {"id": "artist_id"}
    )
    edges = collaboration_pairs(tracks)
    for endpoint in ("source", "target"):
        edges = lookup(
            edges,
            artists.withColumnRenamed("genres", f"{endpoint}_genres"),
            {endpoint: "id"},
        )
    counts = (
        artists.selectExpr("genres", "false AS is_edge")
        .union(
            edges.selectExpr("array_intersect(source_genres, target_genres)", "true")
        )
        .selectExpr("is_edge", "explode_outer(genres) AS genre")
        .filter("genre IS NOT NULL")
        .groupBy("genre")
        .agg(
            F.expr("count_if(NOT is_edge) AS vertex_count"),
            F.expr("count_if(is_edge) AS edge_count"),
        )
    )
    return with_density(counts)


def genre_collaboration_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collaboration rates for hip-hop and other lead artists with a chi-square test."""
    leads = read_tracks(spark, data_dir).select(
        F.get("artists.id", 0).alias("artist_id"),
        is_collaboration().alias("collaboration"),
    )
    flags = read_directory(spark, data_dir).select(
        "artist_id", is_hip_hop().alias("hip_hop")
    )
    counts = (
        leads.filter(is_present("artist_id"))
        .groupBy("artist_id", "collaboration")
        .count()
    )
    flagged = counts.join(flags, "artist_id", "left").fillna(False)
    crosstab = fourfold.tabulate(
        flagged, F.col("hip_hop"), F.col("collaboration"), weight="count"
    )
    return fourfold.explode_groups(fourfold.with_chi_square_test(crosstab)).selectExpr(
        "exposed AS hip_hop",
        "total AS tracks",
        "positives AS collaborations",
        "rate AS collaboration_rate",
        *fourfold.TEST_COLUMNS,
    )
