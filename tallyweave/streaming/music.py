"""Streaming jobs that update the page, track and search tables while the collector runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import non_empty_values
from tallyweave.operators.dedup import dedup_first
from tallyweave.operators.joins import lookup
from tallyweave.plans.music.artists import is_hip_hop, read_directory
from tallyweave.plans.music.playlists import best_hits
from tallyweave.plans.music.tracks import ARRIVAL_ORDER, is_collaboration
from tallyweave.sources.incremental import IncrementalTable, upsert_by_keys
from tallyweave.sources.json_pages import parse_pages
from tallyweave.sources.responses import (
    page_size,
    extract_search_hits,
    extract_track_occurrences,
)
from tallyweave.sources.tables import PAGE_ITEMS, stream_table
from tallyweave.streaming.batches import run_batches
from tallyweave.workspace import new_staging_path, stage

_PAGE_SCHEMA = (
    "response_id LONG, playlist_id STRING, page_no INT, fetched_at TIMESTAMP_NTZ"
)
_WEEKLY_COUNTS = ("item_count", "collaborations", "hip_hop_items")


def page_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of successfully parsed pages."""
    schema = f"{_PAGE_SCHEMA}, next_url STRING, items {PAGE_ITEMS}"
    return IncrementalTable(spark, f"{folder}/pages", schema)


def quarantine_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of invalid response bodies and their error messages."""
    schema = f"{_PAGE_SCHEMA}, error_text STRING, body STRING"
    return IncrementalTable(spark, f"{folder}/quarantine", schema)


def maintain_page_tables(
    raw_pages: DataFrame, folder: str, poll_interval: str | None = None
) -> DataFrame:
    """Deduplicate responses and append each to ``page_table`` or ``quarantine_table``.

    Returns the ingestion status of each response, with item and track counts for loaded pages.
    """
    spark = raw_pages.sparkSession
    pages = page_table(spark, folder)
    quarantine = quarantine_table(spark, folder)

    def write_batch(batch_id: int, parsed: DataFrame) -> None:
        parsed.persist()
        try:
            pages.add(batch_id, parsed.filter("error_text IS NULL"))
            quarantine.add(batch_id, parsed.filter("error_text IS NOT NULL"))
        finally:
            parsed.unpersist()

    stream = parse_pages(raw_pages.dropDuplicates(["response_id"]))
    run_batches(stream, write_batch, folder, poll_interval=poll_interval)
    page_columns = ["response_id", "playlist_id", "page_no"]
    loaded = pages.read().select(
        *page_columns,
        F.lit("loaded").alias("status"),
        page_size().alias("item_count"),
        F.size(non_empty_values("items.track.id")).alias("track_count"),
    )
    rejected = quarantine.read().selectExpr(*page_columns, "'quarantined' AS status")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def track_registry_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of each track's first occurrence and occurrence count."""
    return IncrementalTable(
        spark,
        f"{folder}/registry",
        "track_id STRING, track_name STRING, playlist_id STRING, response_id LONG, item_pos INT,"
        " copies LONG",
        upsert_by_keys("track_id"),
    )


def maintain_track_registry(
    pages: DataFrame, folder: str, poll_interval: str | None = None
) -> DataFrame:
    """Incrementally update ``track_registry_table`` from a stream of pages.

    Failed pages are skipped and cause no retractions. A late-arriving occurrence that was fetched
    earlier replaces the current first occurrence. Each track's row is kept in Spark's state store,
    and a micro-batch reads and upserts only the tracks it contains.
    """
    successful_pages = pages.filter("error_text IS NULL")
    occurrences = extract_track_occurrences(
        successful_pages, ["track_name"], ["playlist_id"], distinct=True
    )
    registry = dedup_first(
        occurrences, ["track_id"], ARRIVAL_ORDER, copies=F.count("*")
    )
    table = track_registry_table(pages.sparkSession, folder)
    run_batches(registry, table.add, folder, "update", poll_interval)
    return table.read()


def weekly_items_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of weekly item, collaboration and hip-hop item counts."""
    schema = "week_start DATE, " + ", ".join(f"{name} LONG" for name in _WEEKLY_COUNTS)
    return IncrementalTable(spark, f"{folder}/weeks", schema, snapshots=True)


def maintain_hip_hop_share(
    pages: DataFrame,
    artist_directory: DataFrame,
    folder: str,
    poll_interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``weekly_items_table`` and return it with each week's hip-hop share.

    Genres come from a snapshot of ``artist_directory`` taken when the job starts.
    """
    hip_hop_artists = stage(
        artist_directory.filter(is_hip_hop()).selectExpr("artist_id", "1L AS hip_hop")
    )
    table = weekly_items_table(pages.sparkSession, folder)

    def write_batch(batch_id: int, credits: DataFrame) -> None:
        items = (
            lookup(credits, hip_hop_artists, ["artist_id"])
            .groupBy("week_start", *ARRIVAL_ORDER)
            .agg(
                F.expr("1L AS item_count"),
                F.expr("max(bigint(collaboration)) AS collaborations"),
                F.expr("coalesce(max(hip_hop), 0) AS hip_hop_items"),
            )
        )
        grouped_by_week = (
            items.drop(*ARRIVAL_ORDER)
            .unionByName(table.read(before=batch_id))
            .groupBy("week_start")
        )
        table.add(
            batch_id,
            grouped_by_week.agg(*(F.sum(name).alias(name) for name in _WEEKLY_COUNTS)),
        )

    successful_pages = pages.filter("error_text IS NULL")
    pages_with_week = successful_pages.withColumn(
        "week_start", F.trunc("fetched_at", "week")
    )
    credits = extract_track_occurrences(
        pages_with_week, ["artists"], ["week_start"], distinct=True
    ).select(
        "week_start",
        *ARRIVAL_ORDER,
        is_collaboration().alias("collaboration"),
        F.explode_outer("artists.id").alias("artist_id"),
    )
    run_batches(credits, write_batch, folder, poll_interval=poll_interval)
    return table.read().withColumn(
        "hip_hop_share", F.expr("hip_hop_items / item_count")
    )


def best_hits_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of each playlist's most followed search hit and its search position."""
    return IncrementalTable(
        spark,
        f"{folder}/best_hits",
        "playlist_id STRING, name STRING, followers LONG, tracks LONG, crawl_id LONG,"
        " search_term STRING, term_pos INT, hit_pos INT",
        upsert_by_keys("playlist_id"),
    )


def maintain_best_search_hits(
    responses: DataFrame, folder: str, poll_interval: str | None = None
) -> DataFrame:
    """Incrementally update ``best_hits_table``, keeping the best hits in Spark's state store."""
    table = best_hits_table(responses.sparkSession, folder)
    top_hits = best_hits(
        extract_search_hits(responses, distinct=False).drop("owner", "description")
    )
    run_batches(top_hits, table.add, folder, "update", poll_interval)
    return table.read().drop("term_pos", "hit_pos")


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw JSON pages into a typed page table and a quarantine table."""
    raw_pages = stream_table(spark, data_dir, "raw_pages")
    return maintain_page_tables(
        raw_pages, output_dir or new_staging_path(spark, "page-stream")
    )


def stream_track_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream downloaded pages into a registry of all tracks seen."""
    pages = stream_table(spark, data_dir, "playlist_pages")
    return maintain_track_registry(
        pages, output_dir or new_staging_path(spark, "track-stream")
    )


def stream_hip_hop_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream downloaded pages into the weekly share of items that credit a hip-hop artist."""
    pages = stream_table(spark, data_dir, "playlist_pages")
    output_dir = output_dir or new_staging_path(spark, "share-stream")
    return maintain_hip_hop_share(pages, read_directory(spark, data_dir), output_dir)


def stream_best_search_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream search responses into a table of each playlist's best hit."""
    responses = stream_table(spark, data_dir, "search_responses")
    return maintain_best_search_hits(
        responses, output_dir or new_staging_path(spark, "search-stream")
    )
