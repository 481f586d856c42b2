"""2x2 contingency tables of exposure by outcome, each stored as one row of four counts.

All statistics for a table can be derived from its row, so testing any number of segments takes
one aggregation and no joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.statistics import (
    Z_95,
    chi_square_p_value,
    cramers_v,
    wilson_interval,
)
from tallyweave.operators.contingency import with_residuals

COUNTS = (
    "unexposed_negative",
    "unexposed_positive",
    "exposed_negative",
    "exposed_positive",
)
TEST_COLUMNS = ("chi_square", "p_value", "cramers_v")


def cell_counts(
    exposed: Column, positive: Column, weight: str | None = None
) -> dict[str, Column]:
    """Build an aggregate for each of ``COUNTS``, ignoring rows where either condition is null.

    For pre-aggregated input, ``weight`` names the column holding the number of cases per row.
    """

    def count_cell(cell: Column) -> Column:
        return (
            F.zeroifnull(F.sum(F.when(cell, F.col(weight))))
            if weight
            else F.count_if(cell)
        )

    cells = [
        group & outcome
        for group in (~exposed, exposed)
        for outcome in (~positive, positive)
    ]
    return dict(zip(COUNTS, map(count_cell, cells)))


def tabulate(
    df: DataFrame,
    exposed: Column,
    positive: Column,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Build one 2x2 table per segment. Without ``by``, return exactly one, even for empty input."""
    counts = cell_counts(exposed, positive, weight)
    return df.groupBy(*by).agg(*(count.alias(name) for name, count in counts.items()))


def with_margins(tables: DataFrame) -> DataFrame:
    """Add the four marginal totals and the grand total ``n``."""
    return tables.withColumns(
        {
            "all_unexposed": F.expr("unexposed_negative + unexposed_positive"),
            "all_exposed": F.expr("exposed_negative + exposed_positive"),
            "all_negative": F.expr("unexposed_negative + exposed_negative"),
            "all_positive": F.expr("unexposed_positive + exposed_positive"),
            "n": F.expr(" + ".join(COUNTS)),
        }
    )


def with_chi_square_test(
    tables: DataFrame, correction: bool | Column = True
) -> DataFrame:
    """Add the totals, ``dof`` and ``TEST_COLUMNS`` for a chi-square test of the non-empty groups.

    The test columns are null unless both outcomes occur. A single group has statistic 0, p-value 1
    and a null effect size. ``correction`` applies Yates's continuity correction.
    """
    determinant = F.expr(
        "CAST(unexposed_negative AS DECIMAL(19)) * exposed_positive"
        " - CAST(unexposed_positive AS DECIMAL(19)) * exposed_negative"
    )
    deviation = F.abs(determinant).cast("double") / F.col("n")
    corrected = F.greatest(
        deviation - F.when(F.lit(correction), 0.5).otherwise(0.0), F.lit(0.0)
    )
    inverse_expected = F.expr(
        "pow(n, 3) / (double(all_unexposed) * all_exposed * all_negative * all_positive)"
    )
    statistic = F.when(
        F.expr("all_negative > 0 AND all_positive > 0"),
        F.when(F.expr("dof = 1"), F.pow(corrected, 2) * inverse_expected).otherwise(
            0.0
        ),
    )
    return (
        with_margins(tables)
        .withColumn("dof", F.expr("int(all_unexposed > 0 AND all_exposed > 0)"))
        .withColumn("chi_square", statistic)
        .withColumn("p_value", chi_square_p_value("chi_square", "dof"))
        .withColumn("cramers_v", cramers_v("chi_square", "n", F.expr("dof + 1")))
    )


def cochran_mantel_haenszel_test(tables: DataFrame) -> DataFrame:
    """Run one Cochran-Mantel-Haenszel test across all tables, with continuity correction.

    Only ``strata`` with both groups and both outcomes contribute to ``n``, the common
    ``odds_ratio``, ``chi_square`` and ``p_value``. ``crude_odds_ratio`` pools all tables.
    """
    d, c, b, a = (F.col(name).cast("double") for name in COUNTS)
    n = a + b + c + d
    margin_product = (a + b) * (c + d) * (a + c) * (b + d)

    def sum_strata(value: Column) -> Column:
        return F.sum(F.when(margin_product > 0, value))

    deviation = F.greatest(F.abs(sum_strata((a * d - b * c) / n)) - 0.5, F.lit(0.0))
    summary = tables.agg(
        F.count_if(margin_product > 0).alias("strata"),
        F.zeroifnull(sum_strata(F.expr(" + ".join(COUNTS)))).alias("n"),
        F.try_divide(sum_strata(a * d / n), sum_strata(b * c / n)).alias("odds_ratio"),
        (deviation * deviation / sum_strata(margin_product / (n * n * (n - 1)))).alias(
            "chi_square"
        ),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias(
            "crude_odds_ratio"
        ),
    )
    p_value = chi_square_p_value("chi_square", F.lit(1)).alias("p_value")
    return summary.select(*summary.columns[:-1], p_value, "crude_odds_ratio")


def explode_groups(tables: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Unpivot to one row per group, adding ``exposed, negatives, positives, total, rate``."""
    groups = tables.selectExpr(
        "*",
        "stack(2, false, unexposed_negative, unexposed_positive,"
        " true, exposed_negative, exposed_positive) AS (exposed, negatives, positives)",
    ).selectExpr(
        "*",
        "negatives + positives AS total",
        "try_divide(positives, negatives + positives) AS rate",
    )
    return groups if keep_empty else groups.filter("total > 0")


def explode_cells(tables: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Unpivot to one row per cell (``exposed, positive``), with marginal totals and residuals."""
    cells = explode_groups(with_margins(tables), keep_empty).selectExpr(
        "*",
        "total AS row_total",
        "stack(2, false, negatives, all_negative, true, positives, all_positive)"
        " AS (positive, observed, column_total)",
    )
    return with_residuals(cells)


def rate_error_bars(tables: DataFrame, z: float = Z_95) -> DataFrame:
    """Return each group's rate as ``percent``, with its Wilson interval and error bar lengths.

    An empty group is reported as 0 percent with null bounds.
    """
    lower, upper = wilson_interval("positives", "total", z)
    intervals = explode_groups(tables, keep_empty=True).withColumns(
        {
            "percent": F.expr("coalesce(rate * 100, 0)"),
            "lower_percent": lower * 100,
            "upper_percent": upper * 100,
        }
    )
    return intervals.selectExpr(
        "*",
        "percent - lower_percent AS error_below",
        "upper_percent - percent AS error_above",
    )


def stacked_composition(tables: DataFrame) -> DataFrame:
    """Return each cell's ``percentage`` of its group and its ``base`` offset in a stacked bar.

    The negative outcome is at the bottom. Both values are null for an empty group.
    """
    return explode_cells(tables, keep_empty=True).selectExpr(
        "*",
        "try_divide(observed, total) * 100 AS percentage",
        "try_divide(if(positive, negatives, 0), total) * 100 AS base",
    )
