"""Recoding of the remote-work survey responses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName
from tallyweave.functions.numbers import clip, to_number
from tallyweave.functions.recode import ordinal_encode, recode_values, yes_no_flag
from tallyweave.operators import fourfold
from tallyweave.operators.columns import select_columns, apply_column_mapping
from tallyweave.sources.csv_files import is_parquet, read_dataset, with_inferred_types
from tallyweave.sources.tables import read_table

STRESS = "stress_level"
ACCESS = "access_to_mental_health_resources"
SUPPORT = "company_support_for_remote_work"
BALANCE = "work_life_balance_rating"

# Maps each column name to its header in CSV exports.
HEADINGS = {
    STRESS: "Stress_Level",
    ACCESS: "Access_to_Mental_Health_Resources",
    SUPPORT: "Company_Support_for_Remote_Work",
    BALANCE: "Work_Life_Balance_Rating",
}

# Ordinal codes for the stress labels, and display labels for the access groups and outcomes.
STRESS_CODES = {"Low": 1, "Medium": 2, "High": 3}
ACCESS_GROUPS = {False: "No Access", True: "Access"}
OUTCOMES = {False: "Not Low Stress", True: "Low Stress"}


def access_group(has_access: ColumnOrName = "exposed") -> Column:
    """Map a boolean column to its ``access_group`` label."""
    return recode_values(has_access, ACCESS_GROUPS).alias("access_group")


def outcome(is_low: ColumnOrName = "positive") -> Column:
    """Map a boolean column to its ``outcome`` label."""
    return recode_values(is_low, OUTCOMES).alias("outcome")


def is_low_stress() -> Column:
    """Return whether the ordinal-encoded stress answer is "Low", or null if it is missing."""
    return F.col("stress") == STRESS_CODES["Low"]


def select_answer_columns(
    responses: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the four answer columns under their canonical names. Only stress is required."""
    return select_columns(
        responses, [*extra_columns, STRESS], [ACCESS, SUPPORT, BALANCE], HEADINGS
    )


def recode(responses: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Recode each response to ``stress``, boolean ``access``, ``support`` and ``balance``.

    Stress and access are recoded according to their column types. Negative stress is clipped to 0,
    and unrecognised answers become null. ``extra_columns`` are passed through unchanged.
    """
    answers = select_answer_columns(responses, extra_columns)
    stress = ordinal_encode(STRESS, STRESS_CODES, answers.schema[STRESS].dataType)
    return answers.select(
        *extra_columns,
        stress.alias("stress"),
        yes_no_flag(ACCESS, answers.schema[ACCESS].dataType)
        .cast("boolean")
        .alias("access"),
        to_number(SUPPORT).alias("support"),
        to_number(BALANCE).alias("balance"),
    ).withColumn("stress", clip("stress", low=0))


def low_stress_tables(answers: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Build 2x2 contingency tables of access vs. "Low" stress, excluding rows missing either."""
    return fourfold.tabulate(answers, F.col("access"), is_low_stress(), group_by)


def read_answers(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read and recode the ``survey_responses`` table."""
    return recode(read_table(spark, data_dir, "survey_responses"), extra_columns)


def open_responses(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the answer columns from Parquet or CSV, inferring column types for CSV.

    ``column_mapping`` maps canonical column names to the names used in the input.
    """
    answers = select_answer_columns(
        apply_column_mapping(read_dataset(spark, path), column_mapping or {})
    )
    return answers if is_parquet(path) else with_inferred_types(answers)
