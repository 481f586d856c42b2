"""Playlist download queries. A download is all pages fetched for one playlist in one crawl.

An error on any page fails the whole download, because a playlist with missing pages would be
indistinguishable from a shorter playlist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.operators.joins import drop_failed_units
from tallyweave.operators.ranking import running_total_by_group
from tallyweave.plans.music.playlists import failed_searches
from tallyweave.sources.outputs import write_rejects
from tallyweave.sources.responses import (
    DOWNLOAD_KEYS,
    get_latest_lookups,
    page_items,
    page_size,
    project_pages,
)
from tallyweave.sources.tables import read_table
from tallyweave.workspace import checkpoint, new_staging_path

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
COVERAGE_SKETCH_BITS = 14


def filter_successful_pages(pages: DataFrame) -> DataFrame:
    """Return the pages of downloads that have no errors."""
    return drop_failed_units(pages, DOWNLOAD_KEYS, "error_text")


def read_successful_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``playlist_pages``, excluding failed downloads."""
    return filter_successful_pages(read_table(spark, data_dir, "playlist_pages"))


def download_totals(pages: DataFrame) -> DataFrame:
    """Return each download's first ``error_text`` (if any) and ``item_count``, ignoring duplicates.

    ``pages`` may have a precomputed ``size`` column instead of ``items``.
    """
    size_col = "size" if "size" in pages.columns else page_size()
    sizes = pages.select(*DOWNLOAD_KEYS, "response_id", "error_text", size_col)
    return (
        sizes.distinct()
        .groupBy(*DOWNLOAD_KEYS)
        .agg(
            F.expr(
                "min_by(error_text, if(error_text IS NULL, NULL, response_id)) AS error_text"
            ),
            F.sum("size").alias("item_count"),
        )
    )


def report_failed_downloads(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write downloads dropped by ``filter_successful_pages`` to ``failed_downloads`` and warn."""
    failed = download_totals(pages).filter("error_text IS NOT NULL")
    return write_rejects(
        failed, f"{output_dir}/failed_downloads", "failed downloads were skipped"
    )


def page_offsets(pages: DataFrame) -> DataFrame:
    """Return the ``response_id`` and item ``offset`` for each page of a successful download.

    Pages fetched more than once are deduplicated to the first response. Offsets are a running
    total over page sizes, which avoids sorting the items.
    """
    sizes = pages.select(
        *DOWNLOAD_KEYS, "page_no", "response_id", "error_text", page_size()
    )
    deduped = (
        filter_successful_pages(sizes)
        .groupBy(*DOWNLOAD_KEYS, "page_no")
        .agg(
            F.min("response_id").alias("response_id"),
            F.min_by("size", "response_id").alias("size"),
        )
    )
    return running_total_by_group(
        checkpoint(deduped), DOWNLOAD_KEYS, "page_no", "size", "offset"
    )


def playlist_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each download into item rows, with 1-based positions from ``page_offsets``."""
    pages = read_table(spark, data_dir, "playlist_pages")
    projected = project_pages(pages, ["track_name", "credits"], distinct=True)
    return page_items(projected.join(page_offsets(pages), "response_id")).selectExpr(
        *DOWNLOAD_KEYS,
        "offset + item_pos + 1 AS position",
        "page_no",
        "track_id",
        "track_name",
        "credits",
    )


def audit_pagination(pages: DataFrame) -> DataFrame:
    """Return each download's ``status`` (complete, incomplete or failed), page and item counts."""
    successful_response_id = F.expr("if(error_text IS NULL, response_id, NULL)")
    pages = pages.groupBy(*DOWNLOAD_KEYS, "page_no").agg(
        F.expr("bool_or(error_text IS NOT NULL) AS failed"),
        F.min_by(page_size(), successful_response_id).alias("size"),
        F.min_by(F.expr("coalesce(next_url, '') = ''"), successful_response_id).alias(
            "is_last"
        ),
    )
    status_expr = """
        CASE WHEN bool_or(failed) THEN 'failed'
             WHEN min(page_no) = 0 AND max(page_no) = count(*) - 1
                  AND min(if(is_last, page_no, NULL)) = max(page_no) THEN 'complete'
             ELSE 'incomplete' END"""
    return pages.groupBy(*DOWNLOAD_KEYS).agg(
        F.expr(status_expr).alias("status"),
        F.expr("count(size) AS page_count"),
        F.expr("coalesce(sum(size), 0) AS item_count"),
    )


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each download's pagination and reconcile its item count with the reported total."""
    pagination = audit_pagination(read_table(spark, data_dir, "playlist_pages"))
    expected_counts = (
        read_table(spark, data_dir, "playlist_lookups")
        .filter("error_text IS NULL")
        .groupBy(*DOWNLOAD_KEYS)
        .agg(F.max_by("tracks.total", "response_id").alias("announced"))
    )
    audited = pagination.join(expected_counts, list(DOWNLOAD_KEYS), "left")
    return audited.withColumn("shortfall", F.expr("announced - item_count"))


def fetch_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all failed lookups, searches and downloads to one table, with lost item counts."""
    lookups = get_latest_lookups(
        read_table(spark, data_dir, "playlist_lookups")
    ).selectExpr(
        "'lookup' AS stage",
        "crawl_id",
        "playlist_id AS unit",
        "error_text",
        "0L AS lost_items",
    )
    searches = failed_searches(
        read_table(spark, data_dir, "search_responses")
    ).selectExpr("'search'", "crawl_id", "string(term_pos)", "error_text", "0L")
    downloads = download_totals(
        read_table(spark, data_dir, "playlist_pages")
    ).selectExpr("'download'", "crawl_id", "playlist_id", "error_text", "item_count")
    failures = lookups.union(searches).union(downloads).filter("error_text IS NOT NULL")
    output_dir = output_dir or new_staging_path(spark, "failures")
    return write_rejects(failures, f"{output_dir}/fetch_failures", "requests failed")


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of fetched playlists, tracks and artists.

    A single scan builds one HyperLogLog sketch per month and entity type. Sketches are mergeable,
    so the cumulative counts need only those few rows.
    """
    # Sketches ignore empty strings, so prefix playlist ids to ensure an empty id is counted.
    id_exprs = {
        "playlists": "array('#' || playlist_id)",
        "tracks": "items.track.id",
        "artists": "flatten(array_compact(items.track.artists)).id",
    }
    map_args = ", ".join(f"'{kind}', {expr}" for kind, expr in id_exprs.items())
    sketches = (
        read_table(spark, data_dir, "playlist_pages")
        .filter("error_text IS NULL")
        .selectExpr(
            "trunc(fetched_at, 'month') AS month_start", f"explode(map({map_args}))"
        )
        .selectExpr("month_start", "key AS kind", "explode_outer(value) AS id")
        .groupBy("month_start", "kind")
        .agg(F.hll_sketch_agg("id", COVERAGE_SKETCH_BITS).alias("sketch"))
    )
    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("month_start")
    )
    estimates = sketches.withColumn("so_far", cumulative).selectExpr(
        "month_start",
        "kind",
        "stack(2, 'month', hll_sketch_estimate(sketch), 'to date', hll_sketch_estimate(so_far))"
        " AS (scope, estimate)",
    )
    pivot_cols = [
        F.expr(f"max(if(kind = '{kind}', estimate, 0)) AS {kind}") for kind in id_exprs
    ]
    return estimates.groupBy("month_start", "scope").agg(*pivot_cols)
