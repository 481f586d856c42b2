"""Infer a question's scale type from the data and classify low responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.fourfold import COUNTS, cell_counts
from tallyweave.operators.joins import lookup


@dataclass(frozen=True)
class ScaleRule:
    """Thresholds for inferring the scale type and classifying a value as low.

    A scale is ordinal if it has at most ``max_levels`` distinct values, all integers in
    0..``top_code``. On an ordinal scale only ``low_code`` is low; otherwise any value at or below
    ``low_threshold`` is low.
    """

    max_levels: int = 5
    top_code: int = 5
    low_code: int = 1
    low_threshold: float = 3.0

    def __post_init__(self) -> None:
        if not (0 <= self.top_code < 63 and 0 <= self.max_levels < 64):
            raise ValueError("an ordinal scale has fewer than 64 codes")

    def is_ordinal(self, level: Column) -> Column:
        """Return an aggregate that checks whether the non-null levels form an ordinal scale.

        Each valid code sets one bit and any other value sets all bits, so the distinct count only
        needs a 64-bit mask as aggregation state.
        """
        code = level.try_cast("int")
        is_valid_code = level.between(0, self.top_code) & (level == code)
        code_bit = F.call_function("shiftleft", F.lit(1).cast("long"), code)
        bitmask = F.when(is_valid_code, code_bit).when(level.isNotNull(), -1)
        return F.bit_count(F.zeroifnull(F.bit_or(bitmask))) <= self.max_levels


DEFAULT_RULE = ScaleRule()


def with_low_flag(
    df: DataFrame,
    level_col: str,
    by: Sequence[str] = (),
    rule: ScaleRule = DEFAULT_RULE,
) -> DataFrame:
    """Add each group's inferred ``scale`` and a per-row ``low`` flag based on that scale."""
    value = F.col(level_col)
    scales = df.groupBy(*by).agg(_scale_name(rule.is_ordinal(value)))
    is_low = F.when(F.col("scale") == "ordinal", value == rule.low_code)
    return lookup(df, scales, by).withColumn(
        "low", is_low.otherwise(value <= rule.low_threshold)
    )


def tabulate_low(
    df: DataFrame,
    level_col: str,
    exposed: Column,
    by: Sequence[str] = (),
    rule: ScaleRule = DEFAULT_RULE,
    weight: str | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return each group's ``scale`` and its 2x2 contingency table of exposure by low level.

    Rows with null exposure are used to infer the scale but are excluded from the counts. Counts
    are computed for both scale types and the matching set is selected, so the input is read once.
    """
    value = F.col(level_col)
    is_ordinal = rule.is_ordinal(value)
    ordinal_counts = cell_counts(exposed, value == rule.low_code, weight)
    continuous_counts = cell_counts(exposed, value <= rule.low_threshold, weight)
    counts = {
        name: F.when(is_ordinal, ordinal_counts[name]).otherwise(
            continuous_counts[name]
        )
        for name in COUNTS
    }
    agg_exprs = [
        column.alias(name) for name, column in {**counts, **aggregates}.items()
    ]
    return df.groupBy(*by).agg(_scale_name(is_ordinal), *agg_exprs)


def _scale_name(is_ordinal: Column) -> Column:
    return F.when(is_ordinal, "ordinal").otherwise("continuous").alias("scale")
