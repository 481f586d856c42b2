"""Artist directory: the latest name and genres returned by the API for each artist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.arrays import clean_tags, tags_match
from tallyweave.operators.dedup import dedup_last
from tallyweave.operators.joins import lookup
from tallyweave.operators.pairs import cooccurrence_edges
from tallyweave.sources.incremental import IncrementalTable
from tallyweave.sources.responses import extract_artist_entries
from tallyweave.sources.tables import read_table
from tallyweave.workspace import new_staging_path

# An artist is classified as hip-hop if their genres contain any of these keywords.
HIP_HOP_KEYWORDS = ("hip hop", "rap", "trap")

_DIRECTORY_SCHEMA = "artist_id STRING, artist_name STRING, genres ARRAY<STRING>, batch_no BIGINT, entry_pos INT"


def is_hip_hop(keywords: Sequence[str] = HIP_HOP_KEYWORDS) -> Column:
    """Return a predicate that is true when ``genres`` matches any of ``keywords``."""
    return tags_match("genres", keywords)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate to the latest entry per artist, by batch number and position in the batch."""
    return dedup_last(entries, ["artist_id"], ["batch_no", "entry_pos"])


def artist_directory(batches: DataFrame) -> DataFrame:
    """Return ``artist_id, artist_name, genres`` from each artist's latest entry."""
    return latest_entries(extract_artist_entries(batches)).drop("batch_no", "entry_pos")


def read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored lookup batches and build the ``artist_directory``."""
    return artist_directory(read_table(spark, data_dir, "artist_batches"))


def upsert_directory(batches: DataFrame, path: str) -> DataFrame:
    """Upsert ``batches`` into the artist directory at ``path`` and return the updated table.

    The entry with the highest batch number takes precedence, so loads are idempotent and may
    arrive late or out of order.
    """
    table = IncrementalTable(
        batches.sparkSession, path, _DIRECTORY_SCHEMA, latest_entries
    )
    table.add(table.next_load(), latest_entries(extract_artist_entries(batches)))
    return table.read().drop("entry_pos")


def artist_directory_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all lookup batches into the stored artist directory.

    The newer half of the batch number range is loaded first so that readers see current entries
    early. The older half then backfills artists who have not been looked up since.
    """
    path = f"{output_dir or new_staging_path(spark, 'artists')}/artist_directory"
    batches = read_table(spark, data_dir, "artist_batches")
    (midpoint,) = batches.selectExpr(
        "min(batch_no) div 2 + max(batch_no) div 2"
    ).first()
    is_recent = F.col("batch_no") > F.lit(midpoint)
    upsert_directory(batches.filter(is_recent), path)
    return upsert_directory(batches.filter(~is_recent), path)


def genre_cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre co-occurrence edges with artist counts for the pair and for each genre."""
    artist_genres = read_directory(spark, data_dir).select(
        clean_tags("genres").alias("genres")
    )
    genre_counts = (
        artist_genres.selectExpr("explode(genres) AS genre").groupBy("genre").count()
    )
    edges = cooccurrence_edges(artist_genres, "genres").toDF(
        "genre_a", "genre_b", "weight"
    )
    for suffix in "ab":
        edges = lookup(
            edges,
            genre_counts.toDF("genre", f"artists_{suffix}"),
            {f"genre_{suffix}": "genre"},
        )
    return edges
