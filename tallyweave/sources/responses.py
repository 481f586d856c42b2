"""Flatten nested API responses from the music service.

Spark does not guarantee row order, so each exploded element includes its position in the response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import list_size
from tallyweave.functions.text import is_present
from tallyweave.operators.dedup import dedup_last
from tallyweave.sources.tables import SCHEMAS

HITS_PER_TERM = 20

# Composite key of a download: one playlist within one crawl.
DOWNLOAD_KEYS = ("crawl_id", "playlist_id")

_ITEM_FIELDS = {
    "track_id": "items.track.id",
    "track_name": "items.track.name",
    "artists": "items.track.artists",
    "credits": "transform(items.track.artists, artists -> coalesce(array_size(artists), 0))",
}


def build_seed_table(
    spark: SparkSession, crawl_id: int, entries: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a crawl's curated playlist table from ``(playlist id, name, type)`` entries.

    Entry order and duplicates are preserved.
    """
    rows = [(crawl_id, position, *entry) for position, entry in enumerate(entries)]
    return spark.createDataFrame(rows, SCHEMAS["curated_playlists"])


def page_size() -> Column:
    """Return a page's item count as ``size``, reading only one nested field."""
    return list_size(_ITEM_FIELDS["track_id"]).alias("size")


def project_pages(
    pages: DataFrame,
    fields: Sequence[str],
    carry: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Select ``response_id``, the ``carry`` columns and the requested item ``fields``.

    ``track_id`` is always included. ``fields`` may contain ``track_name``, ``artists`` and
    ``credits`` (the length of the artists array); unselected fields are not read. ``distinct``
    deduplicates redelivered pages by ``response_id``, which requires a shuffle.
    """
    tracks = F.arrays_zip(
        *(F.expr(_ITEM_FIELDS[f]).alias(f) for f in ("track_id", *fields))
    )
    projected_pages = pages.select("response_id", *carry, tracks.alias("tracks"))
    return (
        projected_pages.dropDuplicates(["response_id"]) if distinct else projected_pages
    )


def page_items(projected_pages: DataFrame) -> DataFrame:
    """Explode ``project_pages`` output to one row per item with ``item_pos``, keeping nulls."""
    items = projected_pages.selectExpr("*", "posexplode(tracks) AS (item_pos, track)")
    return items.selectExpr("* EXCEPT (tracks, track)", "track.*")


def extract_track_occurrences(
    pages: DataFrame,
    fields: Sequence[str],
    carry: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Return one row per page item that has a track ID. See ``project_pages`` for parameters."""
    return page_items(project_pages(pages, fields, carry, distinct)).filter(
        is_present("track_id")
    )


def extract_search_hits(
    responses: DataFrame, hits_per_term: int = HITS_PER_TERM, distinct: bool = True
) -> DataFrame:
    """Return one row per playlist in the first ``hits_per_term`` results of each successful search.

    Missing totals default to 0, the owner to "Unknown" and the description to an empty string.
    """
    successful_responses = responses.filter("error_text IS NULL")
    if distinct:
        successful_responses = successful_responses.dropDuplicates(
            ["crawl_id", "term_pos"]
        )
    return (
        successful_responses.selectExpr(
            "*", "posexplode(playlists.items) AS (hit_pos, hit)"
        )
        .filter((F.col("hit_pos") < hits_per_term) & is_present("hit.id"))
        .selectExpr(
            "crawl_id",
            "term_pos",
            "hit_pos",
            "search_term",
            "hit.id AS playlist_id",
            "hit.name AS name",
            "coalesce(hit.followers.total, 0) AS followers",
            "coalesce(hit.owner.display_name, 'Unknown') AS owner",
            "coalesce(hit.description, '') AS description",
            "coalesce(hit.tracks.total, 0) AS tracks",
        )
    )


def get_latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return the latest lookup per crawl and playlist, with ``error_text, followers, tracks``.

    Totals default to 0 for successful lookups and are null for failed ones.
    """
    flattened = lookups.selectExpr(
        *DOWNLOAD_KEYS,
        "response_id",
        "error_text",
        "if(error_text IS NULL, coalesce(followers.total, 0), NULL) AS followers",
        "if(error_text IS NULL, coalesce(tracks.total, 0), NULL) AS tracks",
    )
    return dedup_last(flattened, DOWNLOAD_KEYS, ["response_id"])


def extract_artist_entries(batches: DataFrame) -> DataFrame:
    """Return ``artist_id, artist_name, genres, batch_no, entry_pos`` for each entry with an ID.

    A null name falls back to the ID, and ``genres`` is an array with nulls removed.
    """
    return (
        batches.selectExpr("batch_no", "posexplode(artists) AS (entry_pos, entry)")
        .filter(is_present("entry.id"))
        .selectExpr(
            "entry.id AS artist_id",
            "coalesce(entry.name, entry.id) AS artist_name",
            "coalesce(array_compact(entry.genres), array()) AS genres",
            "batch_no",
            "entry_pos",
        )
    )
