"""Filtering, cleaning and classification of leavers in HR exports.

A *leaver* is a row with a reason for leaving and two parseable scores; duplicate rows are kept.
A *resigner* is a leaver whose reason is "resignation", ignoring case and surrounding whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyweave.functions.numbers import clip, is_number, parse_number
from tallyweave.functions.recode import quadrant
from tallyweave.functions.text import equals_ignore_case, has_value
from tallyweave.operators.columns import select_columns
from tallyweave.sources.tables import read_table

REASON = "reason_for_leaving"
STRESS = "stress_level_score"
SATISFACTION = "job_satisfaction_score"

# Maps each required column to its header in CSV exports.
COLUMN_ALIASES = {
    REASON: "ReasonForLeaving",
    STRESS: "StressLevelScore",
    SATISFACTION: "JobSatisfactionScore",
}

SCORES = ("stress", "satisfaction")
RESIGNATION = "resignation"

# The valid range of both scores, and the inclusive thresholds for high stress and satisfaction.
SCORE_RANGE = (0.0, 10.0)
QUADRANT_THRESHOLDS = (5.0, 3.0)


def resigned(reason_col: str = "reason") -> Column:
    """Return whether the reason in ``reason_col`` is a resignation."""
    return equals_ignore_case(reason_col, RESIGNATION)


def leaver_quadrant(thresholds: tuple[float, float] = QUADRANT_THRESHOLDS) -> Column:
    """Return a leaver's ``quadrant`` label, such as "Low Stress, High Satisfaction"."""
    return quadrant(*SCORES, thresholds, ("Stress", "Satisfaction")).alias("quadrant")


def leavers(records: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the leavers with their raw ``reason`` and clamped ``stress`` and ``satisfaction``.

    The export may use the table's column names or the CSV headers. ``extra_cols`` lists additional
    columns to pass through.
    """
    return (
        select_columns(records, [*extra_cols, *COLUMN_ALIASES], headings=COLUMN_ALIASES)
        .filter(has_value(REASON) & is_number(STRESS) & is_number(SATISFACTION))
        .select(*extra_cols, REASON, parse_number(STRESS), parse_number(SATISFACTION))
        .toDF(*extra_cols, "reason", *SCORES)
        .withColumns({name: clip(name, *SCORE_RANGE) for name in SCORES})
    )


def read_leavers(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the stored HR exports and clean them with ``leavers``."""
    return leavers(read_table(spark, data_dir, "attrition_records"), extra_cols)
