"""Select each crawl's playlists from its curated list and search results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.operators.dedup import dedup_by_max_count
from tallyweave.operators.joins import exclude_existing_keys, lookup
from tallyweave.operators.ranking import number_rows, top_k, running_total_by_group
from tallyweave.sources.outputs import write_rejects, write_table
from tallyweave.sources.responses import (
    DOWNLOAD_KEYS,
    get_latest_lookups,
    extract_search_hits,
)
from tallyweave.sources.tables import read_table
from tallyweave.workspace import new_staging_path, run_concurrently, stage

CRAWL_KEYS = ["crawl_id"]
HIT_ORDER = ("crawl_id", "term_pos", "hit_pos")

# Crawls with fewer than MIN_PLAYLISTS reachable curated playlists also consider their top
# SEARCH_RESULTS search results.
MIN_PLAYLISTS = 5
SEARCH_RESULTS = 10


def curated_entries(curated: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join curated entries to their latest lookup and add ``status`` and a ``repeated`` flag.

    The status is "reachable", "failed" or "no lookup".
    """
    status = F.expr("if(error_text IS NULL, 'reachable', 'failed')")
    latest_lookups = get_latest_lookups(lookups).withColumn("status", status)
    first_positions = curated.groupBy(*DOWNLOAD_KEYS).agg(
        F.min("list_pos").alias("first_pos")
    )
    statuses = first_positions.join(latest_lookups, list(DOWNLOAD_KEYS), "left").fillna(
        {"status": "no lookup"}
    )
    is_duplicate = F.expr("playlist_id IS NOT NULL AND list_pos > first_pos")
    return (
        lookup(curated, statuses, DOWNLOAD_KEYS)
        .withColumn("repeated", is_duplicate)
        .drop("first_pos")
    )


def failed_searches(searches: DataFrame) -> DataFrame:
    """Return one row per failed search."""
    failed = searches.filter("error_text IS NOT NULL")
    return failed.select("crawl_id", "term_pos", "search_term", "error_text").distinct()


def best_hits(
    hits: DataFrame,
    /,
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the hit with the most followers for each playlist, breaking ties by earliest hit."""
    return dedup_by_max_count(
        hits, [*by, "playlist_id"], "followers", HIT_ORDER, keep, **aggregates
    )


def select_playlists(
    entries: DataFrame,
    searches: DataFrame,
    min_playlists: int = MIN_PLAYLISTS,
    search_results: int = SEARCH_RESULTS,
) -> DataFrame:
    """Select each crawl's playlists and number them in read order.

    Reachable ``curated_entries`` come first, including duplicates. If a crawl has fewer than
    ``min_playlists`` of them, its top ``search_results`` hits by followers are appended. Hits that
    are already selected are excluded after that limit is applied, so they still count towards it.
    """
    reachable = entries.filter("status = 'reachable'")
    curated = running_total_by_group(
        reachable, CRAWL_KEYS, "list_pos", F.lit(1), "taken"
    ).withColumn("position", F.col("taken") + 1)

    counts = entries.groupBy(*CRAWL_KEYS).agg(
        F.expr("count_if(status = 'reachable') AS taken")
    )
    crawls_below_min = counts.filter(F.col("taken") < min_playlists)
    hits = extract_search_hits(
        lookup(searches, crawls_below_min, CRAWL_KEYS, "left_semi"), distinct=False
    )
    deduped_hits = best_hits(
        hits, ["name", "followers", "tracks"], CRAWL_KEYS, first_seen=_first_seen()
    )
    top_hits = top_k(
        deduped_hits, [F.desc("followers"), "first_seen"], search_results, CRAWL_KEYS
    )
    hit_rank = F.row_number().over(Window.partitionBy(*CRAWL_KEYS).orderBy("position"))
    fallback = (
        exclude_existing_keys(top_hits, reachable, DOWNLOAD_KEYS)
        .join(crawls_below_min, CRAWL_KEYS)
        .withColumns(
            {
                "position": F.col("taken") + hit_rank,
                "playlist_name": F.col("name"),
                "playlist_type": F.lit("Search Result"),
            }
        )
    )

    detail_cols = [
        "playlist_id",
        "playlist_name",
        "playlist_type",
        "followers",
        "tracks",
    ]
    columns = [*CRAWL_KEYS, F.col("position").cast("int"), *detail_cols]
    return curated.select(*columns).union(fallback.select(*columns))


def run_selection(
    curated: DataFrame, lookups: DataFrame, searches: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the ``selection``, reporting unreachable playlists and failed searches."""
    entries = stage(curated_entries(curated, lookups))
    unreachable = entries.filter("status != 'reachable'").drop("followers", "tracks")
    selection, *_ = run_concurrently(
        curated.sparkSession,
        lambda: write_table(
            select_playlists(entries, searches), f"{output_dir}/selection"
        ),
        lambda: write_rejects(
            unreachable,
            f"{output_dir}/unreachable_playlists",
            "curated playlists are unreachable",
        ),
        lambda: write_rejects(
            failed_searches(searches),
            f"{output_dir}/failed_searches",
            "searches failed",
        ),
    )
    return selection


def playlist_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each crawl's reachable curated playlists, adding search hits if there are too few."""
    table_names = ("curated_playlists", "playlist_lookups", "search_responses")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return run_selection(*tables, output_dir or new_staging_path(spark, "selection"))


def curated_playlist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each curated entry's lookup status and duplicate flag for list maintainers."""
    curated = read_table(spark, data_dir, "curated_playlists")
    entries = curated_entries(curated, read_table(spark, data_dir, "playlist_lookups"))
    status_cols = ["status", "error_text", "followers", "tracks", "repeated"]
    return entries.select("crawl_id", "list_pos", "playlist_id", *status_cols)


def search_hit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten search responses to one row per playlist hit, tagged with the search term."""
    return extract_search_hits(read_table(spark, data_dir, "search_responses"))


def search_playlist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all playlists in the search results by followers, breaking ties by earliest hit."""
    deduped_hits = best_hits(
        search_hit_rows(spark, data_dir),
        ["name", "followers", "owner", "search_term"],
        hits=F.count("*"),
        first_seen=_first_seen(),
    )
    return number_rows(deduped_hits, [F.desc("followers"), "first_seen"]).drop(
        "first_seen"
    )


def _first_seen() -> Column:
    return F.min(F.struct(*HIT_ORDER))
