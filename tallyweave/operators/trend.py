"""Ordinary least squares linear regression from mergeable moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.joins import lookup


def moments(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's sufficient statistics for a linear fit in a single aggregation.

    Returns ``n, mean_x, mean_y, min_x, max_x`` and the centred sums of products ``sxx, sxy``.
    Rows where ``x`` or ``y`` is null are ignored.
    """
    paired_x = F.when(F.isnotnull(y), F.col(x))
    return df.groupBy(*by).agg(
        F.regr_count(y, x).alias("n"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
        F.min(paired_x).alias("min_x"),
        F.max(paired_x).alias("max_x"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
    )


def pool_moments(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up ``moments`` to a coarser grouping without rescanning the source rows."""
    pooled_means = moments_df.groupBy(*by).agg(
        F.expr("sum(n * mean_x) / sum(n) AS centre_x"),
        F.expr("sum(n * mean_y) / sum(n) AS centre_y"),
    )
    return (
        lookup(moments_df, pooled_means, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("max(centre_x) AS mean_x"),
            F.expr("max(centre_y) AS mean_y"),
            F.expr("min(min_x) AS min_x"),
            F.expr("max(max_x) AS max_x"),
            F.expr("sum(sxx + n * (mean_x - centre_x) * (mean_x - centre_x)) AS sxx"),
            F.expr("sum(sxy + n * (mean_x - centre_x) * (mean_y - centre_y)) AS sxy"),
        )
    )


def linear_fit(moments_df: DataFrame) -> DataFrame:
    """Add ``slope`` and ``intercept`` to ``moments``; null with under two distinct x values."""
    with_slope = moments_df.withColumn(
        "slope", F.expr("if(min_x < max_x, try_divide(sxy, sxx), NULL)")
    )
    return with_slope.withColumn("intercept", F.expr("mean_y - slope * mean_x"))


def trend_line(
    moments_df: DataFrame, x: str, y: str, points: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a line from each group's ``moments`` and evaluate it evenly across the range of x.

    Returns ``point_no, <x>, fitted_<y>, slope, intercept``. Groups with no valid fit are omitted.
    """
    if points < 2:
        raise ValueError("a line needs at least two points")
    fits = linear_fit(moments_df).filter("slope IS NOT NULL")
    x_value = F.expr(f"min_x + point_no * (max_x - min_x) / {points - 1}")
    fitted = F.col("intercept") + F.col("slope") * x_value
    return fits.selectExpr(
        "*", f"explode(sequence(0, {points - 1})) AS point_no"
    ).select(
        *by,
        "point_no",
        x_value.alias(x),
        fitted.alias(f"fitted_{y}"),
        "slope",
        "intercept",
    )
