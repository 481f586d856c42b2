"""Reports for playlist curators: each playlist's network contribution and track history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.joins import outer_join_all, lookup
from tallyweave.operators.pairs import cooccurrence_edges
from tallyweave.operators.ranking import consecutive_runs, number_rows
from tallyweave.plans.music.artists import read_directory
from tallyweave.plans.music.downloads import (
    audit_pagination,
    page_offsets,
    read_successful_pages,
)
from tallyweave.plans.music.network import artist_graph
from tallyweave.plans.music.tracks import dedup_tracks
from tallyweave.sources.outputs import write_table
from tallyweave.sources.responses import DOWNLOAD_KEYS, page_items, project_pages
from tallyweave.sources.tables import read_table
from tallyweave.workspace import new_staging_path, stage

_PLAYLIST_KEYS = ["playlist_id"]


def playlist_network_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each playlist's total and exclusive contribution to the hip-hop network.

    ``tracks`` counts a playlist's distinct tracks across all crawls, excluding failed downloads.
    Artist credits come from each track's first occurrence in any playlist. A playlist contributes
    the network artists credited on its tracks and the edges between artists who share one of those
    tracks. ``sole_artists`` and ``sole_edges`` count those that no other playlist contributes.
    """
    pages = read_successful_pages(spark, data_dir)
    tracks = stage(dedup_tracks(pages))
    vertices = artist_graph(tracks, read_directory(spark, data_dir)).vertices.select(
        "id"
    )
    credits = tracks.selectExpr("track_id", "explode(artists.id) AS id")
    network_credits = lookup(credits, vertices, ["id"], "left_semi").groupBy("track_id")
    track_artists = network_credits.agg(F.collect_set("id").alias("members"))

    track_ids = pages.selectExpr(
        "playlist_id", "explode_outer(items.track.id) AS track_id"
    )
    playlist_tracks = stage(lookup(track_ids.distinct(), track_artists, ["track_id"]))
    track_counts = playlist_tracks.groupBy(*_PLAYLIST_KEYS).agg(
        F.expr("count_if(track_id != '') AS tracks"),
        F.expr("count(members) AS hip_hop_tracks"),
    )
    artists = playlist_tracks.selectExpr(
        "playlist_id", "explode(members) AS id"
    ).distinct()
    edges = cooccurrence_edges(playlist_tracks, "members", _PLAYLIST_KEYS)
    contributions = _count_total_and_exclusive(artists, ["id"], "artists")
    contributions += _count_total_and_exclusive(edges, ["source", "target"], "edges")
    counts = outer_join_all([track_counts, *contributions], _PLAYLIST_KEYS).fillna(0)
    return counts.select(
        *track_counts.columns, "artists", "edges", "sole_artists", "sole_edges"
    )


def build_track_intervals(pages: DataFrame) -> DataFrame:
    """Return one row per interval: a maximal run of playlist snapshots that contain a track.

    Snapshots are complete downloads in crawl order. A failed, incomplete or missing download
    neither closes nor extends an interval, while an empty snapshot closes all open intervals. Each
    row has the first and last crawl ID, the number of ``snapshots``, the track's ``best_position``,
    and ``left_crawl_id``, the crawl ID of the next snapshot if there is one.
    """
    complete_downloads = (
        audit_pagination(pages).filter("status = 'complete'").select(*DOWNLOAD_KEYS)
    )
    snapshots = number_rows(complete_downloads, ["playlist_id", "crawl_id"], "snapshot")
    offsets = lookup(page_offsets(pages), snapshots, DOWNLOAD_KEYS, "inner")
    items = page_items(
        project_pages(pages, [], distinct=True).join(offsets, "response_id")
    )
    snapshot_tracks = (
        items.filter("track_id != ''")
        .groupBy("playlist_id", "track_id", "snapshot")
        .agg(
            F.expr("min(crawl_id) AS first_crawl_id"),
            F.expr("max(crawl_id) AS last_crawl_id"),
            F.expr("min(offset + item_pos + 1) AS best_position"),
        )
    )
    agg_funcs = {
        "first_crawl_id": F.min,
        "last_crawl_id": F.max,
        "best_position": F.min,
    }
    intervals = consecutive_runs(
        snapshot_tracks, ["playlist_id", "track_id"], "snapshot", **agg_funcs
    )
    next_snapshots = snapshots.selectExpr(
        "playlist_id", "snapshot - 1 AS last", "crawl_id AS next"
    )
    return lookup(intervals, next_snapshots, ["playlist_id", "last"]).selectExpr(
        *("playlist_id", "track_id", "first_crawl_id", "last_crawl_id"),
        "next AS left_crawl_id",
        "last - first + 1 AS snapshots",
        "best_position",
    )


def playlist_track_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each playlist's track history: additions, removals, duration and best position."""
    output_dir = output_dir or new_staging_path(spark, "history")
    intervals = build_track_intervals(read_table(spark, data_dir, "playlist_pages"))
    return write_table(intervals, f"{output_dir}/track_history")


def _count_total_and_exclusive(
    playlist_items: DataFrame, item_keys: Sequence[str], name: str
) -> list[DataFrame]:
    """Count total and exclusive items per playlist, given one row per playlist and item."""
    playlists_per_item = playlist_items.groupBy(*item_keys).agg(
        F.expr("count(*) AS playlists"), F.expr("min(playlist_id) AS playlist_id")
    )
    dfs_by_metric = {
        name: playlist_items,
        f"sole_{name}": playlists_per_item.filter("playlists = 1"),
    }
    return [
        df.groupBy(*_PLAYLIST_KEYS).agg(F.count("*").alias(n))
        for n, df in dfs_by_metric.items()
    ]
