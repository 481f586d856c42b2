"""Maintain collaboration edge weights, with retractions for late data and failed downloads.

Spark's state store holds the earliest known occurrence of each track. New tracks, and duplicates
of tracks whose first occurrence is still valid, therefore need no lookup in the stored history.
A counted occurrence is retracted when an earlier one arrives late or an error invalidates its
entire download. To handle these cases, the job also stores all occurrences, the failed downloads
and the counted occurrences, and looks up only the affected tracks and downloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import non_empty_values
from tallyweave.operators.dedup import dedup_first
from tallyweave.operators.joins import exclude_existing_keys, lookup, matching
from tallyweave.operators.pairs import cooccurrence_edges
from tallyweave.plans.music.tracks import ARRIVAL_ORDER
from tallyweave.sources.incremental import IncrementalTable
from tallyweave.sources.responses import DOWNLOAD_KEYS, extract_track_occurrences
from tallyweave.sources.tables import stream_table
from tallyweave.streaming.batches import run_batches
from tallyweave.workspace import checkpoint, new_staging_path, run_concurrently

_TRACK = ["track_id"]
_DOWNLOAD = "crawl_id BIGINT, playlist_id STRING"
_COPY = f"track_id STRING, {_DOWNLOAD}, response_id BIGINT, item_pos INT, artist_ids ARRAY<STRING>"


def edge_weights_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of shared track counts per artist pair. Pairs with weight 0 are dropped."""
    schema = "source STRING, target STRING, weight BIGINT"
    return IncrementalTable(spark, f"{folder}/edges", schema, _sum_weight_deltas)


def extract_page_events(pages: DataFrame) -> DataFrame:
    """Convert pages into events tagged by ``kind``.

    "copy" is a track occurrence, "error" is a failed page, and "first" is a track's earliest known
    occurrence. "first" events are a streaming aggregate and include the total count as ``copies``.
    """
    occurrences = extract_track_occurrences(pages, ["artists"], DOWNLOAD_KEYS)
    occurrence_keys = extract_track_occurrences(pages, [], DOWNLOAD_KEYS)
    events_by_kind = {
        "copy": occurrences.withColumn("artist_ids", F.col("artists.id")).drop(
            "artists"
        ),
        "error": pages.filter("error_text IS NOT NULL").select(*DOWNLOAD_KEYS),
        "first": dedup_first(
            occurrence_keys, _TRACK, ARRIVAL_ORDER, copies=F.count("*")
        ),
    }
    events, *remaining_dfs = (
        df.withColumn("kind", F.lit(kind)) for kind, df in events_by_kind.items()
    )
    for df in remaining_dfs:
        events = events.unionByName(df, allowMissingColumns=True)
    return events


class EdgeWeightStore:
    """Manages the edge weight job's state tables and its output table, ``edges``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.copies = IncrementalTable(spark, f"{folder}/copies", _COPY)
        self.failures = IncrementalTable(spark, f"{folder}/failures", _DOWNLOAD)
        self.counted = IncrementalTable(
            spark, f"{folder}/counted", f"{_COPY}, weight BIGINT"
        )
        self.edges = edge_weights_table(spark, folder)

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Apply a micro-batch from ``extract_page_events``. Replaying a batch is idempotent."""
        try:
            events.persist().count()
            occurrences = events.filter("kind = 'copy'").sortWithinPartitions(*_TRACK)
            new_occurrences, new_failures = run_concurrently(
                events.sparkSession,
                lambda: self.copies.add(batch_id, occurrences),
                lambda: self.failures.add(
                    batch_id, events.filter("kind = 'error'").distinct()
                ),
            )
            changes = self._changes(
                batch_id, new_occurrences, new_failures, events.filter("kind = 'first'")
            )
            changes = self.counted.add(batch_id, changes.sortWithinPartitions(*_TRACK))
        finally:
            events.unpersist()
        artist_ids = non_empty_values("artist_ids")
        edge_deltas = cooccurrence_edges(changes, artist_ids, weight=F.col("weight"))
        self.edges.add(batch_id, edge_deltas.filter("weight != 0"))

    def _changes(
        self,
        batch_id: int,
        new_occurrences: DataFrame,
        new_failures: DataFrame,
        first_occurrences: DataFrame,
    ) -> DataFrame:
        """Return newly counted occurrences with ``weight`` 1 and retracted ones with -1."""
        failures = self.failures.read(before=batch_id + 1)
        candidates = new_occurrences
        previously_counted = new_occurrences.limit(0)
        if batch_id:
            seen_tracks = _get_previously_seen_tracks(
                new_occurrences, first_occurrences, failures
            )
            changelog = self.counted.read(before=batch_id)
            invalidated = checkpoint(
                _sum_weight_deltas(matching(changelog, new_failures, DOWNLOAD_KEYS))
            )
            to_recheck = _sum_weight_deltas(
                matching(changelog, seen_tracks.filter("disputed"), _TRACK)
            )
            previously_counted = checkpoint(
                invalidated.union(to_recheck).distinct().drop("weight")
            )
            fallback_candidates = matching(
                self.copies.read(before=batch_id), invalidated, _TRACK
            )
            new_candidates = exclude_existing_keys(
                new_occurrences, seen_tracks.filter("NOT disputed"), _TRACK
            )
            candidates = new_candidates.union(previously_counted).union(
                fallback_candidates
            )
        earliest_valid = dedup_first(
            exclude_existing_keys(candidates, failures, DOWNLOAD_KEYS),
            _TRACK,
            ARRIVAL_ORDER,
        )
        retractions = previously_counted.selectExpr("*", "-1L AS weight")
        return _sum_weight_deltas(
            earliest_valid.selectExpr("*", "1L AS weight").unionByName(retractions)
        )


def maintain_edge_weights(
    pages: DataFrame, folder: str, poll_interval: str | None = None
) -> DataFrame:
    """Incrementally update ``edge_weights_table`` from a stream of pages."""
    store = EdgeWeightStore(pages.sparkSession, folder)
    run_batches(
        extract_page_events(pages), store.apply, folder, "update", poll_interval
    )
    return store.edges.read()


def stream_edge_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream downloaded pages into collaboration edge weights, retracting failed downloads."""
    pages = stream_table(spark, data_dir, "playlist_pages")
    return maintain_edge_weights(
        pages, output_dir or new_staging_path(spark, "edge-stream")
    )


def _get_previously_seen_tracks(
    occurrences: DataFrame, first_occurrences: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return the tracks in this batch that also appeared in an earlier batch.

    ``disputed`` is true if the track's first occurrence is in this batch or in a failed download.
    """
    agg_exprs = F.expr("count(*) AS own"), F.expr("min(response_id) AS earliest")
    batch_stats = occurrences.groupBy(*_TRACK).agg(*agg_exprs)
    failure_flags = failures.distinct().selectExpr("*", "true AS failed")
    seen_tracks = lookup(
        first_occurrences.join(batch_stats, _TRACK).filter("copies > own"),
        failure_flags,
        DOWNLOAD_KEYS,
    )
    needs_recheck = "response_id = earliest OR failed IS NOT NULL AS disputed"
    return checkpoint(seen_tracks.selectExpr(*_TRACK, needs_recheck))


def _sum_weight_deltas(rows: DataFrame) -> DataFrame:
    """Sum ``weight``, grouping by all other columns except ``load``, and drop zero totals."""
    keys = rows.drop("weight", "load").columns
    return (
        rows.groupBy(*keys).agg(F.sum("weight").alias("weight")).filter("weight != 0")
    )
