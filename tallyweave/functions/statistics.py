"""Closed-form statistics over pre-aggregated counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName, as_column

Z_95 = 1.96
MIN_P_VALUE = 1e-300


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds of a rate; both are null for zero trials.

    To avoid rounding error, the lower bound is pinned to 0 at rate 0 and the upper to 1 at rate 1.
    """
    k = as_column(successes).cast("double")
    n = F.nullif(as_column(trials).cast("double"), F.lit(0.0))
    midpoint, denominator = k + z * z / 2, n + z * z
    margin = F.sqrt(k * (n - k) / n + z * z / 4) * z
    lower = F.when(k / n == 0, 0.0).otherwise((midpoint - margin) / denominator)
    upper = F.when(k == n, 1.0).otherwise((midpoint + margin) / denominator)
    return lower, upper


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper-tail probability, or 1 for zero degrees of freedom.

    Spark SQL has no incomplete gamma function, so this calls the one in Commons Math, which
    ships with Spark. Values below ``MIN_P_VALUE`` are returned as 0.
    """
    statistic = as_column(statistic)
    dof = as_column(dof)
    upper_tail = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        dof / 2.0,
        statistic / 2.0,
    ).cast("double")
    # Spark re-evaluates reflect() in each branch; a single-element array ensures it runs only once.
    p_values = F.transform(
        F.array(upper_tail), lambda p: F.when(p < MIN_P_VALUE, 0.0).otherwise(p)
    )
    return F.when(
        statistic.isNotNull(), F.when(dof == 0, 1.0).when(dof > 0, p_values[0])
    )


def cramers_v(
    statistic: ColumnOrName, n: ColumnOrName, min_dimension: ColumnOrName
) -> Column:
    """Return the Cramer's V effect size, or null if the contingency table has one row or column."""
    return F.sqrt(
        F.try_divide(statistic, as_column(n) * (as_column(min_dimension) - 1.0))
    )
