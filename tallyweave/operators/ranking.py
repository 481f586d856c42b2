"""Row numbering and running totals that avoid moving a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName
from tallyweave.operators.joins import lookup
from tallyweave.workspace import checkpoint

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_PLACE_BITS = 33
_RUN_BLOCK = 1 << 16


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group, sorted by ``order``, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so a large group shuffles at most
    ``k`` rows per task. When ``by`` is set, this only holds for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    if not by:
        row_index = F.monotonically_increasing_id().cast("int")
        return (
            df.orderBy(*order)
            .limit(k)
            .coalesce(1)
            .withColumn("position", row_index + 1)
        )
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number to a table of any size. ``order`` should have no ties.

    The sort range-partitions the rows, and a checkpoint fixes the partition boundaries. Only the
    per-partition row counts are collected to the driver, to compute each partition's offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    start = _partition_offset(sorted_df, F.count("*")) + 1
    row_index = F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1)
    return sorted_df.withColumn(name, start + row_index).drop("_id")


def running_total(
    df: DataFrame, order: Sequence[ColumnOrName], amount: str, name: str
) -> DataFrame:
    """Sort a table of any size and add the sum of an integer ``amount`` over all preceding rows.

    As in ``number_rows``, only one total per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _PLACE_BITS).cast("int")
    window = (
        Window.partitionBy(partition_id)
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.zeroifnull(F.sum(amount).over(window))
    return sorted_df.withColumn(
        name, _partition_offset(sorted_df, F.sum(amount)) + local_sum
    ).drop("_id")


def _partition_offset(sorted_df: DataFrame, total: Column) -> Column:
    partition_id = F.shiftright("_id", _PLACE_BITS).cast("int")
    totals = dict(sorted_df.groupBy(partition_id).agg(F.zeroifnull(total)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]


def running_total_by_group(
    df: DataFrame, by: Sequence[str], order: str, amount: ColumnOrName, name: str
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group (0 for the first row).

    ``order`` must be a 32-bit integer that is unique within a group. Its upper 16 bits split the
    group into blocks. One window runs within each block and another over the block totals, so no
    window partition exceeds 65,536 rows.
    """

    def sum_preceding(value: ColumnOrName, keys: Sequence[str], position: str):
        window = Window.partitionBy(*keys).orderBy(position)
        return F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    block_keys = [*by, "_block"]
    with_block = df.withColumn("_block", F.shiftright(order, 16))
    block_offsets = (
        with_block.groupBy(*block_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(*block_keys, sum_preceding("_amount", by, "_block").alias("_start"))
    )
    local_sums = with_block.withColumn(name, sum_preceding(amount, block_keys, order))
    joined = lookup(local_sums, block_offsets, block_keys)
    return joined.withColumn(name, F.col(name) + F.col("_start")).drop(
        "_block", "_start"
    )


def consecutive_runs(
    df: DataFrame,
    by: Sequence[str],
    position: str,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Return the ``first`` and ``last`` position of each consecutive run (gaps and islands).

    Positions must be non-negative and unique within each ``by`` group. ``agg_funcs`` maps extra
    columns to aggregate functions that can be reapplied to their own partial results. Runs are
    first found within blocks of 65,536 positions, then only those at a block boundary are merged.
    """
    bounds = (F.col(position).alias(bound) for bound in ("first", "last"))
    runs, agg_funcs = df.select(*by, *bounds, *agg_funcs), {
        "first": F.min,
        "last": F.max,
        **agg_funcs,
    }
    at_boundary = f"first % {_RUN_BLOCK} = 0 OR (last + 1) % {_RUN_BLOCK} = 0"
    cumulative_length = F.expr("sum(last - first + 1)").over(
        Window.partitionBy(*by, "_in").orderBy("first")
    )
    for partition_expr in (
        f"first div {_RUN_BLOCK}",
        f"if({at_boundary}, NULL, first)",
    ):
        gaps = runs.withColumn("_in", F.expr(partition_expr)).withColumn(
            "_gaps", F.col("last") - cumulative_length
        )
        merged = gaps.groupBy(*by, "_in", "_gaps").agg(
            *(f(n).alias(n) for n, f in agg_funcs.items())
        )
        runs = merged.drop("_in", "_gaps")
    return runs
