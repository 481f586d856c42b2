"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import quoted
from tallyweave.workspace import checkpoint, run_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
MAX_PUSHED_VALUES = 1_000
PREFILTER_WORDS = 1 << 22
_BYTES_PER_ROW = 48


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key.

    ``on`` lists the join keys, or maps key columns in ``rows`` to those in ``table``. The join is
    null-safe. With no keys, ``table`` must be a single row, which is added to every input row.

    No broadcast hint is applied: Spark broadcasts the table if it is small, and otherwise splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, which a table
    just aggregated on the key does not. Null-safe equality hashes differently from grouping, so it
    forces that shuffle and keeps the join eligible for skew optimization.
    """
    if not on:
        return with_totals(rows, table)
    keys = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {name: f"_lookup_{name}" for name in keys.values()}
    condition = " AND ".join(
        f"{quoted(left)} <=> {quoted(aliases[right])}" for left, right in keys.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row using a scalar subquery."""
    with_struct = rows.withColumn("_totals", totals.select(F.struct("*")).scalar())
    return with_struct.select("*", "_totals.*").drop("_totals")


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, which may contain duplicate keys."""
    return lookup(rows, existing.select(*keys).distinct(), keys, "left_anti")


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` to the keys in ``wanted``, with a few false positives and no false negatives.

    Use this before joining wide rows to a table that may be too large to broadcast. The keys are
    hashed into a bitmap that is broadcast as at most ``PREFILTER_WORDS`` 64-bit words, so ``rows``
    is not shuffled. ``how="left_anti"`` returns the exact complement.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(PREFILTER_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, how)


def matching(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large stored table to ``wanted``. The join keys must be non-null.

    Up to ``MAX_PUSHED_VALUES`` values of the first key are pushed down to the scan, enabling data
    skipping with Parquet statistics. Above that limit, ``prefilter_by_keys`` is used instead.
    """
    wanted = wanted.select(*keys).distinct()
    values = [
        value
        for (value,) in wanted.select(keys[0]).distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    if len(values) > MAX_PUSHED_VALUES:
        return lookup(prefilter_by_keys(rows, wanted, keys), wanted, keys, "left_semi")
    return lookup(rows.filter(F.col(keys[0]).isin(values)), wanted, keys, "left_semi")


def drop_failed_units(
    rows: DataFrame, unit_keys: Sequence[str], error: str
) -> DataFrame:
    """Drop every row of each unit of work in which any row has a non-null ``error``.

    The failed units are computed and sized first, reading only the key and error columns. If they
    fit in ``MAX_BROADCAST_BYTES`` they are broadcast; without the hint, Spark would shuffle all
    rows before discovering that it could broadcast. Above that size a regular join is used.
    """
    failed_units = rows.filter(F.isnotnull(error)).select(*unit_keys).distinct()
    return lookup(
        rows, broadcast_if_small(failed_units, unit_keys), unit_keys, "left_anti"
    )


def broadcast_if_small(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Eagerly checkpoint ``table`` and add a broadcast hint if it fits in ``MAX_BROADCAST_BYTES``.

    The size estimate assumes the table holds only ``keys`` and a few numeric columns.
    """
    estimated_bytes = F.sum(F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_ROW)
    checkpointed, metrics = run_with_metrics(checkpoint, table, size=estimated_bytes)
    return (
        F.broadcast(checkpointed)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else checkpointed
    )


def outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that each have one row per key."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), dfs)
