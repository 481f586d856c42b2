"""Row deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName


def dedup_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    keep: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the first row for each key in ascending ``order``, preserving its null values.

    ``keep`` limits the columns retained, and ``aggregates`` are computed over all rows of the key.
    This uses an aggregation rather than a window, so each task shuffles only one candidate per
    key regardless of how many duplicates it reads.
    """
    row = F.min_by(_payload_struct(df, keys, keep), F.struct(*order))
    return _aggregate_by_key(df, keys, row, aggregates)


def dedup_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    keep: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Like ``dedup_first``, but return the last row for each key."""
    row = F.max_by(_payload_struct(df, keys, keep), F.struct(*order))
    return _aggregate_by_key(df, keys, row, aggregates)


def dedup_by_max_count(
    df: DataFrame,
    keys: Sequence[str],
    count: str,
    order: Sequence[str],
    keep: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest integer ``count`` for each key.

    Ties are broken by ascending ``order``.
    """
    return dedup_first(df, keys, [F.bitwise_not(count), *order], keep, **aggregates)


def _payload_struct(df: DataFrame, keys: Sequence[str], keep: Sequence[str]) -> Column:
    return F.struct(*(keep or [name for name in df.columns if name not in keys]))


def _aggregate_by_key(
    df: DataFrame, keys: Sequence[str], row: Column, aggregates: dict[str, Column]
) -> DataFrame:
    aliased = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(row.alias("_row"), *aliased)
        .select(*keys, "_row.*", *aggregates)
    )
