"""Deduplicated tracks and their artist credits.

A track can occur many times within and across playlists, with conflicting values. Deduplication
keeps the *first occurrence*, even if a later one is more complete. Duplicate pages cannot change
which occurrence is first, so they are removed only in queries that count occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import list_size, pluck
from tallyweave.functions.text import is_present
from tallyweave.operators.dedup import dedup_first
from tallyweave.operators.joins import lookup, with_totals
from tallyweave.operators.pairs import cooccurrence_edges
from tallyweave.operators.partners import top_partners
from tallyweave.plans.music.downloads import (
    download_totals,
    filter_successful_pages,
    read_successful_pages,
    report_failed_downloads,
)
from tallyweave.plans.music.playlists import CRAWL_KEYS
from tallyweave.sources.csv_files import export_csv
from tallyweave.sources.responses import extract_track_occurrences
from tallyweave.sources.tables import read_table
from tallyweave.workspace import new_staging_path, run_concurrently

ARRIVAL_ORDER = ("response_id", "item_pos")
FREQUENT_SHARE = 0.005
RELATED_ARTISTS = 10


def dedup_tracks(
    pages: DataFrame,
    fields: Sequence[str] = ("artists",),
    by: Sequence[str] = (),
    page_order: Sequence[str] = (),
) -> DataFrame:
    """Return ``track_id`` and ``fields`` from each track's first occurrence per ``by`` group.

    Occurrences are ordered by the page columns in ``page_order`` and then by arrival order.
    """
    occurrences = extract_track_occurrences(
        pages, fields, carry=list(dict.fromkeys([*by, *page_order]))
    )
    return dedup_first(
        occurrences, [*by, "track_id"], [*page_order, *ARRIVAL_ORDER], keep=fields
    )


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated tracks and their artist credits from the stored downloads."""
    return dedup_tracks(read_successful_pages(spark, data_dir))


def is_collaboration() -> Column:
    """Return whether a track has two or more artist credits, including invalid ones."""
    return list_size("artists") >= 2


def explode_named_credits(tracks: DataFrame) -> DataFrame:
    """Explode to one row per credit with both an ``id`` and a ``name``, keeping track columns."""
    return tracks.select("*", F.inline_outer("artists")).filter(
        "id != '' AND name != ''"
    )


def collaboration_pairs(tracks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count shared tracks per artist pair, as ``source, target, weight`` edges."""
    return cooccurrence_edges(
        tracks.filter(is_collaboration()), pluck("artists", "id"), by
    )


def collaboration_tracks(tracks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return collaboration tracks with arrays of their artist ids and names.

    The two arrays are filtered independently, so their positions may not align.
    """
    return tracks.filter(is_collaboration()).select(
        *by,
        "track_id",
        "track_name",
        pluck("artists", "id").alias("artist_ids"),
        pluck("artists", "name").alias("artist_names"),
    )


def collaboration_tracks_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct tracks with two or more credits as CSV and report failed downloads."""
    output_dir = output_dir or new_staging_path(spark, "tracks")
    pages = read_table(spark, data_dir, "playlist_pages")
    tracks = collaboration_tracks(
        dedup_tracks(filter_successful_pages(pages), ["track_name", "artists"])
    )
    exported_tracks, _ = run_concurrently(
        spark,
        lambda: export_csv(tracks, f"{output_dir}/collaboration_tracks"),
        lambda: report_failed_downloads(pages, output_dir),
    )
    return exported_tracks


def collaboration_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared tracks per artist pair across all genres."""
    return collaboration_pairs(read_tracks(spark, data_dir))


def first_track_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's first occurrence with its occurrence and playlist counts."""
    pages = read_successful_pages(spark, data_dir)
    occurrences = extract_track_occurrences(
        pages, ["track_name", "credits"], ["playlist_id"], distinct=True
    )
    playlist_tracks = dedup_first(
        occurrences, ["track_id", "playlist_id"], ARRIVAL_ORDER, copies=F.count("*")
    )
    return dedup_first(
        playlist_tracks,
        ["track_id"],
        ARRIVAL_ORDER,
        keep=["track_name", "playlist_id", *ARRIVAL_ORDER, "credits"],
        copies=F.sum("copies"),
        playlists=F.count("*"),
    )


def credited_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per artist id and credited name, and name variants per id."""
    tracks = read_tracks(spark, data_dir).selectExpr(
        "size(artists) = 1 AS solo", "array_distinct(artists) AS artists"
    )
    name_variants = (
        explode_named_credits(tracks)
        .groupBy(F.col("id").alias("artist_id"), F.col("name").alias("credited_name"))
        .agg(F.count("*").alias("tracks"), F.count_if("solo").alias("solo_tracks"))
    )
    variant_counts = name_variants.groupBy("artist_id").agg(
        F.count("*").alias("spellings")
    )
    return lookup(name_variants, variant_counts, ["artist_id"])


def crawl_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per crawl at each pipeline stage, from playlists to named artists."""
    pages = read_table(spark, data_dir, "playlist_pages")
    download_counts = (
        download_totals(pages)
        .groupBy(*CRAWL_KEYS)
        .agg(
            F.expr("count(*) AS playlists"),
            F.expr("count(error_text) AS failed_playlists"),
            F.expr("sum(if(error_text IS NULL, item_count, 0)) AS item_count"),
        )
    )
    tracks = dedup_tracks(filter_successful_pages(pages), by=CRAWL_KEYS)
    track_counts = tracks.groupBy(*CRAWL_KEYS).agg(
        F.count("*").alias("distinct_tracks"),
        F.count_if(is_collaboration()).alias("collaboration_tracks"),
    )
    artist_counts = (
        explode_named_credits(tracks)
        .groupBy(*CRAWL_KEYS)
        .agg(F.count_distinct("id", "name").alias("named_artists"))
    )
    return (
        download_counts.join(track_counts, CRAWL_KEYS, "left")
        .join(artist_counts, CRAWL_KEYS, "left")
        .fillna(0)
    )


def frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists credited on at least 0.5% of all playlist items.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch. A null artist
    is added to every item as a sentinel, so its count gives the total number of items.
    """
    pages = read_table(spark, data_dir, "playlist_pages").filter("error_text IS NULL")
    counts = (
        extract_track_occurrences(pages, ["artists"], distinct=True)
        .selectExpr("explode_outer(array_union(artists.id, array(NULL))) AS artist_id")
        .groupBy("artist_id")
        .agg(F.count("*").alias("listings"))
    )
    total = counts.selectExpr("max(listings) AS total_items")
    artist_item_count = F.when(is_present("artist_id"), F.col("listings"))
    return with_totals(counts, total).filter(
        artist_item_count / F.col("total_items") >= FREQUENT_SHARE
    )


def playlist_related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten related artists, ranked by shared playlist count."""
    memberships = (
        extract_track_occurrences(
            read_successful_pages(spark, data_dir), ["artists"], ["playlist_id"]
        )
        .selectExpr("playlist_id AS group", "explode(artists.id) AS member")
        .filter(is_present("member"))
        .distinct()
    )
    return top_partners(memberships, RELATED_ARTISTS).selectExpr(
        "member AS artist_id",
        "position",
        "partner AS related_id",
        "score AS shared_playlists",
    )
