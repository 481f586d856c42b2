"""Descriptive summaries: means, shares, quantiles and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyweave.functions.numbers import null_if_nan, round_half_even
from tallyweave.operators.joins import with_totals


def group_summary(
    df: DataFrame, by: Sequence[str], means: Sequence[str], count: str = "count"
) -> DataFrame:
    """Per group, ``avg_<column>`` for each of ``means`` and the number of rows."""
    averages = [F.avg(name).alias(f"avg_{name}") for name in means]
    return df.groupBy(*by).agg(*averages, F.count("*").alias(count))


def value_shares(
    df: DataFrame,
    column: str,
    count: str = "count",
    weight: Column | int = 1,
    digits: int = 1,
) -> DataFrame:
    """Each value that occurs, with its rows' total ``weight`` and its rounded ``percentage``."""
    counts = df.groupBy(column).agg(F.sum(F.lit(weight)).alias(count))
    share = F.col(count) / counts.agg(F.sum(count)).scalar()
    return counts.withColumn("percentage", round_half_even(share * 100, digits))


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
    count: str = "count",
    rank_error: float = 0.001,
) -> DataFrame:
    """A row per group and ``measure`` with the group's size and a column per named quantile.

    Tasks exchange fixed-size sketches. Each quantile is a value of the group whose rank is off
    by at most ``rank_error`` of the group's size.
    """
    levels = list(quantiles.values())
    accuracy = round(1 / rank_error)
    sketched = df.groupBy(*by).agg(
        F.count("*").alias(count),
        *(F.percentile_approx(name, levels, accuracy).alias(name) for name in measures),
    )
    values = [
        F.col("_values")[place].alias(name) for place, name in enumerate(quantiles)
    ]
    long = sketched.unpivot([*by, count], list(measures), "measure", "_values")
    return long.select(*by, "measure", count, *values)


def histogram(
    df: DataFrame, column: str, bins: int = 20, count: str = "count"
) -> DataFrame:
    """Equal-width bins from the least to the greatest value: ``bin_no, bin_start, bin_end``.

    Empty bins are kept and the last bin includes its end. If all values are equal, the range is
    widened by 0.5 each way. Integers are binned in exact arithmetic. No values give no bins.
    """
    whole = isinstance(df.schema[column].dataType, IntegralType)
    value = F.col(column).cast("long") if whole else null_if_nan(column)
    values = df.groupBy(value.alias("value")).count().filter("value IS NOT NULL")
    # The total makes both readers of ``values`` need the same columns, so they share its shuffle.
    extent = values.selectExpr(
        "min(value) AS low", "max(value) AS high", "sum(count) AS total"
    )

    scaled = f"(value - low) * {bins}"
    place = f"{scaled} div (high - low)" if whole else f"floor({scaled} / (high - low))"
    bin_no = F.expr(f"int(if(low = high, {bins // 2}, least({place}, {bins - 1})))")
    filled = (
        with_totals(values, extent)
        .groupBy("low", "high", "total", bin_no.alias("bin_no"))
        .agg(F.sum("count").alias("count"))
        .groupBy("low", "high", "total")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
    )
    return filled.selectExpr(
        "counts",
        "low - if(low = high, 0.5D, 0D) AS start",
        "high + if(low = high, 0.5D, 0D) AS end",
        f"explode(sequence(0, {bins - 1})) AS bin_no",
    ).select(
        "bin_no",
        F.expr(f"start + bin_no * (end - start) / {bins}").alias("bin_start"),
        F.expr(
            f"if(bin_no = {bins - 1}, end, start + (bin_no + 1) * (end - start) / {bins})"
        ).alias("bin_end"),
        F.expr("coalesce(try_element_at(counts, bin_no), 0)").alias(count),
    )
