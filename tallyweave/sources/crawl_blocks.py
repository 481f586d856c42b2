"""Tables partitioned by crawl id range, so that jobs can prune the files of unrelated crawls."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.sources.files import safe_overwrite_writer

# One partition per crawl would create millions of small files, so ids that differ only in this
# many low-order bits share a partition.
CRAWL_BLOCK_BITS = 14
MAX_RANGES = 128

_SPAN_BITS = 16

# An inclusive (low, high) range of crawl ids.
CrawlRange = tuple[int, int]


def with_crawl_block(df: DataFrame) -> DataFrame:
    """Add the ``crawl_block`` partition column."""
    return df.withColumn("crawl_block", F.shiftright("crawl_id", CRAWL_BLOCK_BITS))


def write_by_crawl(df: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at ``path``, partitioned by crawl block and sorted by crawl."""
    # Sorting by the row hash as well spreads an oversized crawl across multiple tasks.
    sorted_df = with_crawl_block(df).orderBy(
        "crawl_block", "crawl_id", F.xxhash64(*df.columns)
    )
    safe_overwrite_writer(sorted_df, path).partitionBy("crawl_block").parquet(path)


def filter_by_crawl_ranges(df: DataFrame, ranges: Sequence[CrawlRange]) -> DataFrame:
    """Filter to the given crawl id ranges using predicates that are pushed down to the scan.

    This prunes ``crawl_id`` or ``crawl_block`` partitions and, in any Parquet table, skips row
    groups and pages whose ids fall outside the ranges.
    """
    for column, bits in (("crawl_id", 0), ("crawl_block", CRAWL_BLOCK_BITS)):
        if column in df.columns:
            bounds = dict.fromkeys((low >> bits, high >> bits) for low, high in ranges)
            predicates = (
                f"{column} >= {low}L AND {column} <= {high}L" for low, high in bounds
            )
            df = df.filter(" OR ".join(predicates) or "false")
    return df


def compute_covering_ranges(
    df: DataFrame, low: int | None, high: int | None
) -> list[CrawlRange]:
    """Return at most ``MAX_RANGES`` ranges covering the crawl ids, which span ``low`` to ``high``.

    The widest gaps are excluded. Finding them collects at most 65,537 id buckets to the driver.
    """
    if low is None or high is None:
        return []
    bucket = F.shiftright("crawl_id", max((high - low).bit_length() - _SPAN_BITS, 0))
    buckets = sorted(
        df.groupBy(bucket).agg(F.min("crawl_id"), F.max("crawl_id")).collect()
    )
    gaps = [
        (prev[2], curr[1]) for prev, curr in pairwise(buckets) if curr[1] > prev[2] + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [low, *(bound for gap in sorted(widest_gaps) for bound in gap), high]
    return list(zip(bounds[::2], bounds[1::2]))
