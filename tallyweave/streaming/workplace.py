"""Streaming jobs that update the workplace study tables from HR exports and survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.statistics import wilson_interval
from tallyweave.operators import fourfold
from tallyweave.operators.summaries import group_summary
from tallyweave.plans.workplace.leavers import SCORES, leavers
from tallyweave.plans.workplace.respondents import (
    access_group,
    low_stress_tables,
    recode,
)
from tallyweave.sources.incremental import IncrementalTable, upsert_by_keys
from tallyweave.sources.tables import stream_table
from tallyweave.streaming.batches import run_batches
from tallyweave.workspace import new_staging_path


def attrition_summary_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of leaver counts and mean scores per employer and reason for leaving."""
    return IncrementalTable(
        spark,
        f"{folder}/summary",
        "employer_id LONG, reason STRING, leavers LONG, avg_stress DOUBLE, avg_satisfaction DOUBLE",
        upsert_by_keys("employer_id", "reason"),
    )


def maintain_attrition_summary(
    records: DataFrame, folder: str, poll_interval: str | None = None
) -> DataFrame:
    """Incrementally update ``attrition_summary_table``, upserting only the changed groups."""
    leaver_records = leavers(records, ["employer_id"])
    summary = group_summary(
        leaver_records, ["employer_id", "reason"], SCORES, count="leavers"
    )
    table = attrition_summary_table(records.sparkSession, folder)
    run_batches(summary, table.add, folder, "update", poll_interval)
    return table.read()


def weekly_low_stress_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the table of weekly low-stress rates and Wilson intervals per access group."""
    return IncrementalTable(
        spark,
        f"{folder}/weeks",
        "week_start DATE, access_group STRING, respondents LONG, low_stress LONG, rate DOUBLE,"
        " lower_bound DOUBLE, upper_bound DOUBLE",
        snapshots=True,
    )


def maintain_weekly_low_stress(
    responses: DataFrame, folder: str, poll_interval: str | None = None
) -> DataFrame:
    """Incrementally update ``weekly_low_stress_table`` from a stream of survey responses.

    Responses are deduplicated by ``response_id``. Late arrivals count toward their submission week.
    """
    deduped_responses = (
        recode(
            responses.filter("submitted_at IS NOT NULL"),
            ["response_id", "submitted_at"],
        )
        .selectExpr(
            "response_id",
            "trunc(submitted_at, 'week') AS week_start",
            "stress",
            "access",
        )
        .dropDuplicates(["response_id"])
    )
    lower, upper = wilson_interval("positives", "total")
    weekly_rates = fourfold.explode_groups(
        low_stress_tables(deduped_responses, ["week_start"])
    ).select(
        "week_start",
        access_group(),
        F.col("total").alias("respondents"),
        F.col("positives").alias("low_stress"),
        "rate",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
    )
    table = weekly_low_stress_table(responses.sparkSession, folder)
    run_batches(weekly_rates, table.add, folder, "complete", poll_interval)
    return table.read()


def association_test_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the one-row table of access vs. low stress 2x2 counts and chi-square test results."""
    return IncrementalTable(
        spark,
        f"{folder}/test",
        "no_access_not_low LONG, no_access_low LONG, access_not_low LONG, access_low LONG,"
        " chi_square DOUBLE, p_value DOUBLE, cramers_v DOUBLE",
        snapshots=True,
    )


def maintain_association_test(
    responses: DataFrame, folder: str, poll_interval: str | None = None
) -> DataFrame:
    """Update ``association_test_table`` per micro-batch. Return zero counts if none has run."""
    spark = responses.sparkSession

    def compute_association_test(df: DataFrame) -> DataFrame:
        return fourfold.with_chi_square_test(low_stress_tables(recode(df))).selectExpr(
            "unexposed_negative AS no_access_not_low",
            "unexposed_positive AS no_access_low",
            "exposed_negative AS access_not_low",
            "exposed_positive AS access_low",
            *fourfold.TEST_COLUMNS,
        )

    table = association_test_table(spark, folder)
    run_batches(
        compute_association_test(responses),
        table.add,
        folder,
        "complete",
        poll_interval,
    )
    if table.next_load() == 0:
        return compute_association_test(spark.createDataFrame([], responses.schema))
    return table.read()


def stream_attrition_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream HR exports into an attrition summary per employer and reason for leaving."""
    records = stream_table(spark, data_dir, "attrition_records")
    return maintain_attrition_summary(
        records, output_dir or new_staging_path(spark, "attrition-stream")
    )


def stream_weekly_low_stress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream survey responses into weekly low-stress rates per access group."""
    responses = stream_table(spark, data_dir, "survey_responses")
    return maintain_weekly_low_stress(
        responses, output_dir or new_staging_path(spark, "weekly-stream")
    )


def stream_association_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream survey responses into a running chi-square test of access vs. low stress."""
    responses = stream_table(spark, data_dir, "survey_responses")
    return maintain_association_test(
        responses, output_dir or new_staging_path(spark, "test-stream")
    )
