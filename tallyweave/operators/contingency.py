"""Contingency tables of any shape, stored in long format with one row per cell.

Either dimension may have high cardinality: marginal totals are aggregated and joined back to the
cells, and the chi-square test needs only the non-empty cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.statistics import chi_square_p_value, cramers_v
from tallyweave.operators.joins import lookup


def wide_crosstab(
    df: DataFrame, row_keys: Sequence[str], column: str, aliases: Mapping[Any, str]
) -> DataFrame:
    """Group by ``row_keys`` and pivot the listed values of ``column`` into counts, 0 if absent."""
    counts = [
        F.count_if(F.col(column) == value).alias(name)
        for value, name in aliases.items()
    ]
    return df.filter(F.col(column).isin(*aliases)).groupBy(*row_keys).agg(*counts)


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    domain: Sequence[Any] | None = None,
) -> DataFrame:
    """Compute the ``observed`` count of each cell, dropping rows where either label is missing.

    If ``domain`` is given, only those values of ``column`` are counted, and every table row gets
    a cell for each value, even if its count is zero.
    """
    labelled = df.dropna(subset=[row, column])
    if domain is None:
        return labelled.groupBy(*by, row, column).agg(F.count("*").alias("observed"))
    aliases = {value: f"_count_{index}" for index, value in enumerate(domain)}
    cells = [
        F.struct(F.lit(value).alias(column), F.col(name).alias("observed"))
        for value, name in aliases.items()
    ]
    pivoted = wide_crosstab(labelled, [*by, row], column, aliases)
    return pivoted.select(*by, row, F.inline(F.array(*cells)))


def with_margins(
    cells: DataFrame, row: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_total``, ``column_total``, the grand total ``n`` and the table's dimensions.

    ``row_share`` is the cell's fraction of its row total. ``cells`` is scanned several times, so
    materialize it first if it is expensive to compute.
    """
    row_totals = cells.groupBy(*by, row).agg(F.sum("observed").alias("row_total"))
    column_totals = cells.groupBy(*by, column).agg(
        F.sum("observed").alias("column_total")
    )
    table_stats = cells.groupBy(*by).agg(
        F.sum("observed").alias("n"),
        F.count_distinct(row).alias("row_count"),
        F.count_distinct(column).alias("column_count"),
    )
    cells = lookup(cells, row_totals, [*by, row])
    cells = lookup(cells, column_totals, [*by, column])
    return lookup(cells, table_stats, by).withColumn(
        "row_share", F.try_divide("observed", "row_total")
    )


def with_residuals(cells: DataFrame) -> DataFrame:
    """Add ``expected``, the Pearson ``residual`` and its square to cells with marginal totals.

    The squared residuals, ``contribution``, sum to the uncorrected chi-square statistic. Both
    ``residual`` and ``contribution`` are null where the expected count is zero.
    """
    return (
        cells.withColumn(
            "expected", F.expr("try_divide(double(row_total) * column_total, n)")
        )
        .withColumn(
            "residual", F.expr("try_divide(observed - expected, sqrt(expected))")
        )
        .withColumn("contribution", F.expr("residual * residual"))
    )


def chi_square_test(
    cells: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    correction: bool = False,
) -> DataFrame:
    """Test each table for independence and return ``n, chi_square, dof, p_value, cramers_v``.

    A missing cell has a count of zero and contributes its expected count. Those contributions sum
    to ``n`` minus the expected counts of the cells present, so a sparse table is never densified.

    ``correction`` applies Yates's continuity correction to 2x2 tables. The statistic is null for
    a table with an all-zero row or column.
    """
    sums = (
        with_residuals(with_margins(cells, row, column, by))
        .groupBy(*by, "n", "row_count", "column_count")
        .agg(
            F.expr("if(min(expected) > 0, sum(contribution), NULL) AS listed"),
            F.expr("sum(CAST(row_total AS DECIMAL(19)) * column_total) AS covered"),
            F.expr("max(abs(observed - expected)) AS gap"),
        )
        .withColumn("dof", F.expr("(row_count - 1) * (column_count - 1)"))
    )
    statistic = F.expr(
        "listed + try_divide(double(CAST(n AS DECIMAL(19)) * n - covered), n)"
    )
    if correction:
        # |observed - expected| is equal in all cells of a 2x2 table, so one factor corrects all.
        statistic *= F.expr(
            "if(dof = 1 AND gap > 0, pow(greatest(1 - 0.5D / gap, 0), 2), 1)"
        )
    return sums.withColumn("chi_square", statistic).select(
        *by,
        "n",
        "chi_square",
        "dof",
        chi_square_p_value("chi_square", "dof").alias("p_value"),
        cramers_v("chi_square", "n", F.least("row_count", "column_count")).alias(
            "cramers_v"
        ),
    )
