"""End-to-end workplace study: runs the attrition job, then the association job."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.columns import apply_column_mapping
from tallyweave.operators.joins import with_totals
from tallyweave.plans.report import Report
from tallyweave.plans.workplace import leavers, respondents
from tallyweave.plans.workplace.association import run_association_job
from tallyweave.plans.workplace.attrition import run_attrition_job
from tallyweave.sources.csv_files import read_csv, read_dataset
from tallyweave.sources.tables import table_path
from tallyweave.workspace import checkpoint, new_staging_path, run_concurrently

log = logging.getLogger(__name__)

METHODS = ("yates", "pearson")


@dataclass(frozen=True)
class StudySettings:
    """Study configuration: the cohort to profile, score thresholds and chi-square method.

    ``cohort`` is a reason for leaving, matched ignoring case and surrounding whitespace.
    ``columns`` maps canonical column names to the names used in the inputs.
    """

    cohort: str = leavers.RESIGNATION
    stress_cut: float = leavers.QUADRANT_THRESHOLDS[0]
    satisfaction_cut: float = leavers.QUADRANT_THRESHOLDS[1]
    method: str = METHODS[0]
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(f"the method must be one of {METHODS}")
        if unknown := self.columns.keys() - {
            *leavers.COLUMN_ALIASES,
            *respondents.HEADINGS,
        }:
            raise ValueError(f"the study has no columns named {sorted(unknown)}")


# The configurations compared by ``workplace_study_findings``.
COMPARED_RUNS = {
    "default": StudySettings(),
    "custom": StudySettings("layoff", 7, 4, "pearson"),
}


def run_workplace_study(
    spark: SparkSession,
    attrition_path: str,
    responses_path: str,
    output_dir: str,
    charts: bool = False,
    settings: StudySettings = COMPARED_RUNS["default"],
) -> Report:
    """Run both jobs, write to one directory and log the ``findings``, including the test result.

    Each input is a Parquet table or CSV with a header. Both are checked for malformed records and
    required columns before anything is written, and a failure in the first job aborts the run.
    Set ``charts`` to also write the chart data. The report contains the jobs' tables, ``findings``
    and a ``written`` manifest (``table_name, row_count, column_count``) read from the output files.
    """

    def get_column_mapping(aliases: Mapping[str, str]) -> dict[str, str]:
        return {
            name: source for name, source in settings.columns.items() if name in aliases
        }

    records = apply_column_mapping(
        read_dataset(spark, attrition_path), get_column_mapping(leavers.COLUMN_ALIASES)
    )
    responses = respondents.open_responses(
        spark, responses_path, get_column_mapping(respondents.HEADINGS)
    )
    thresholds = settings.stress_cut, settings.satisfaction_cut
    report = run_attrition_job(
        records, output_dir, charts, settings.cohort, thresholds
    ).merged(
        run_association_job(responses, output_dir, charts, settings.method == "yates")
    )
    findings = with_totals(
        report.tables["cohort_findings"], report.tables["test_result"]
    )
    findings = checkpoint(findings)
    log.info("findings: %s", findings.first().asDict())
    shapes = (
        _table_shape(read_csv(spark, path, checked=False), name)
        for name, path in report.paths.items()
    )
    summary_tables = {"findings": findings, "written": reduce(DataFrame.union, shapes)}
    return report.merged(Report(summary_tables, {}))


def workplace_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the workplace study on the stored tables and list its output tables."""
    output_dir = output_dir or new_staging_path(spark, "workplace-study")
    return run_workplace_study(spark, *_input_paths(data_dir), output_dir).tables[
        "written"
    ]


def workplace_study_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the default (resignation) and custom (layoff) studies and return their findings."""
    output_dir = output_dir or new_staging_path(spark, "workplace-studies")

    def compute_findings(run_name: str) -> DataFrame:
        paths = *_input_paths(data_dir), f"{output_dir}/{run_name}"
        report = run_workplace_study(spark, *paths, settings=COMPARED_RUNS[run_name])
        return report.tables["findings"].select(F.lit(run_name).alias("run"), "*")

    jobs = (partial(compute_findings, run_name) for run_name in COMPARED_RUNS)
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


def _input_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, name) for name in ("attrition_records", "survey_responses")
    ]


def _table_shape(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    )
