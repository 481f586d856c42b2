"""Parse batches of raw JSON pages and merge them incrementally into stored edge weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import pluck
from tallyweave.operators.joins import drop_failed_units
from tallyweave.plans.music.tracks import collaboration_pairs, dedup_tracks, read_tracks
from tallyweave.sources.incremental import IncrementalTable
from tallyweave.sources.json_pages import parse_pages
from tallyweave.sources.outputs import write_rejects, write_table
from tallyweave.sources.responses import extract_track_occurrences
from tallyweave.sources.tables import CREDITS, read_table
from tallyweave.workspace import new_staging_path, run_concurrently, stage


def parse_delivery(raw_pages: DataFrame) -> DataFrame:
    """Deduplicate, parse and stage raw pages, retaining ``body`` only for failed pages."""
    parsed = parse_pages(raw_pages.dropDuplicates(["response_id"]))
    return stage(
        parsed.withColumn("body", F.expr("if(error_text IS NULL, NULL, body)"))
    )


def filter_valid_playlists(parsed: DataFrame) -> DataFrame:
    """Return the parsed pages of playlists that have no invalid page."""
    return drop_failed_units(parsed, ["playlist_id"], "error_text")


class EdgeStore:
    """Incremental store of collaboration edge weights and the tracks already counted in them."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.seen = IncrementalTable(
            spark, f"{store_dir}/seen_tracks", f"track_id STRING, artists {CREDITS}"
        )
        self.edges = IncrementalTable(
            spark,
            f"{store_dir}/edge_weights",
            "source STRING, target STRING, weight BIGINT, added BIGINT",
            merge=lambda df: df.groupBy("source", "target").agg(
                F.sum("weight").alias("weight"), F.sum("added").alias("added")
            ),
        )

    def merge(self, tracks: DataFrame) -> None:
        """Add previously unseen tracks to the edge weights. ``tracks`` must be deduplicated.

        The first merge is the initial load; later merges also count towards ``added``. A merge
        commits only once its edges are fully written. If it fails before then, the next merge
        reuses its load number, ignoring and overwriting the tracks recorded under that number.
        """
        load_id = self.edges.next_load()
        new_tracks = tracks.join(
            self.seen.read(before=load_id), "track_id", "left_anti"
        )
        pairs = collaboration_pairs(
            self.seen.add(load_id, new_tracks.select("track_id", "artists"))
        )
        self.edges.add(
            load_id, pairs.withColumn("added", F.col("weight") * int(load_id > 0))
        )


def page_json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON pages into an items table, excluding playlists with any invalid page."""
    output_dir = output_dir or new_staging_path(spark, "delivery")
    parsed = parse_delivery(read_table(spark, data_dir, "raw_pages"))
    page_keys = ["playlist_id", "page_no"]
    items = extract_track_occurrences(
        filter_valid_playlists(parsed), ["track_name", "artists"], page_keys
    ).select(
        "response_id",
        "item_pos",
        *page_keys,
        "track_id",
        "track_name",
        pluck("artists", "id").alias("artist_ids"),
    )
    rejects = parsed.filter("error_text IS NOT NULL").select(
        "response_id", *page_keys, "error_text", "body"
    )
    failed_playlists = rejects.groupBy("playlist_id").agg(
        F.count("*").alias("bad_pages")
    )
    written_items, *_ = run_concurrently(
        spark,
        lambda: write_table(items, f"{output_dir}/items"),
        lambda: write_rejects(
            rejects, f"{output_dir}/quarantined_pages", "pages were quarantined"
        ),
        lambda: write_rejects(
            failed_playlists, f"{output_dir}/lost_playlists", "playlists were lost"
        ),
    )
    return written_items


def edge_weights_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of raw pages into the stored edge weights, counting only new tracks.

    An empty store is first bootstrapped from the downloaded pages.
    """
    store = EdgeStore(spark, output_dir or new_staging_path(spark, "edge-store"))

    def bootstrap_store() -> None:
        if store.edges.next_load() == 0:
            store.merge(read_tracks(spark, data_dir))

    raw_pages = read_table(spark, data_dir, "raw_pages")
    _, parsed = run_concurrently(
        spark, bootstrap_store, lambda: parse_delivery(raw_pages)
    )
    store.merge(dedup_tracks(filter_valid_playlists(parsed)))
    return store.edges.read()
