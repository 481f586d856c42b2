"""Plan collector requests for data missing from the network job's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators.joins import exclude_existing_keys, lookup
from tallyweave.operators.ranking import number_rows
from tallyweave.plans.music.downloads import audit_pagination
from tallyweave.plans.music.network_job import Crawls, read_selected_tracks
from tallyweave.plans.music.tracks import explode_named_credits
from tallyweave.sources.outputs import write_table
from tallyweave.sources.responses import DOWNLOAD_KEYS, extract_artist_entries
from tallyweave.workspace import new_staging_path, run_concurrently

ARTISTS_PER_LOOKUP = 50


def plan_refetch(
    crawls: Crawls, output_dir: str, per_lookup: int = ARTISTS_PER_LOOKUP
) -> DataFrame:
    """Write and return the ``refetch_plan``: ``kind, request_no, id, crawl_id, cause``.

    Each selected playlist gets one request if its download in that crawl is "failed", "incomplete"
    or "absent". Artists credited by name but never looked up are batched, up to ``per_lookup`` per
    request. Requests are numbered from 1 within each kind, ordered by id.
    """
    selection, tracks = read_selected_tracks(crawls, output_dir)
    pagination_status = audit_pagination(crawls.playlist_pages).select(
        *DOWNLOAD_KEYS, "status"
    )
    downloads = lookup(
        selection.select(*DOWNLOAD_KEYS).distinct(), pagination_status, DOWNLOAD_KEYS
    )
    incomplete_downloads = downloads.fillna({"status": "absent"}).filter(
        "status != 'complete'"
    )
    fetched_artists = extract_artist_entries(crawls.artist_batches).selectExpr(
        "artist_id AS id"
    )
    missing_artists = exclude_existing_keys(
        explode_named_credits(tracks).select("id").distinct(), fetched_artists, ["id"]
    )
    playlist_requests, artist_requests = run_concurrently(
        tracks.sparkSession,
        lambda: number_rows(incomplete_downloads, DOWNLOAD_KEYS).selectExpr(
            "'playlist'", "position", "playlist_id", "crawl_id", "status"
        ),
        lambda: number_rows(missing_artists, ["id"]).selectExpr(
            "'artist'", f"(position - 1) div {per_lookup} + 1", "id", "NULL", "'absent'"
        ),
    )
    plan = playlist_requests.union(artist_requests).toDF(
        "kind", "request_no", "id", "crawl_id", "cause"
    )
    return write_table(plan, f"{output_dir}/refetch_plan")


def crawl_refetch_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan the downloads and artist lookups needed to complete the network job's input."""
    return plan_refetch(
        Crawls.read(spark, data_dir), output_dir or new_staging_path(spark, "refetch")
    )
