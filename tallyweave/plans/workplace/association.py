"""Association analysis of access to mental-health resources and low stress."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.text import normalize_text, null_if_missing
from tallyweave.operators import fourfold
from tallyweave.operators.contingency import chi_square_test, crosstab
from tallyweave.operators.fourfold import TEST_COLUMNS
from tallyweave.operators.scales import tabulate_low, with_low_flag
from tallyweave.plans.report import Report
from tallyweave.plans.workplace.respondents import (
    access_group,
    is_low_stress,
    low_stress_tables,
    open_responses,
    outcome,
    read_answers,
    recode,
)
from tallyweave.sources.csv_files import write_csv_tables
from tallyweave.sources.tables import read_table, table_path
from tallyweave.workspace import checkpoint, new_staging_path, stage

_CELL_TABLES = {
    "observed_counts": "observed",
    "expected_counts": "expected",
    "residuals": "residual",
    "cell_contributions": "contribution",
}


def run_association_job(
    responses: DataFrame, output_dir: str, charts: bool = True, correction: bool = True
) -> Report:
    """Test access against low stress and write the report tables as CSV into ``output_dir``.

    The stress scale is inferred from the responses. Five tables are always written, each with one
    row per access group present: ``low_stress_rates``, ``observed_counts``, ``expected_counts``,
    ``residuals`` and ``cell_contributions``. The report also contains ``association_test``,
    ``wilson_intervals`` and ``stress_composition``, which are written only if ``charts`` is true,
    and the single-row ``test_result``. ``correction`` enables Yates's continuity correction.
    """
    counts = tabulate_low(recode(responses), "stress", F.col("access"))
    contingency_table = checkpoint(fourfold.with_chi_square_test(counts, correction))
    rates = fourfold.explode_groups(contingency_table).select(
        access_group(),
        "scale",
        F.col("negatives").alias("not_low_stress"),
        F.col("positives").alias("low_stress"),
        "total",
        F.col("rate").alias("low_stress_rate"),
        "dof",
        *TEST_COLUMNS,
    )
    grouped_cells = fourfold.explode_cells(contingency_table).groupBy(
        "exposed", access_group()
    )
    core_tables = {"low_stress_rates": rates.drop("scale", "dof", *TEST_COLUMNS)}
    for name, value_col in _CELL_TABLES.items():
        pivoted = grouped_cells.agg(
            F.expr(f"max(if(positive, NULL, {value_col})) AS not_low_stress"),
            F.expr(f"max(if(positive, {value_col}, NULL)) AS low_stress"),
        )
        core_tables[name] = pivoted.sortWithinPartitions("exposed").drop("exposed")
    tables = {
        **core_tables,
        "association_test": rates,
        "wilson_intervals": _wilson_intervals(contingency_table),
        "stress_composition": _stress_composition(contingency_table),
    }
    result = contingency_table.selectExpr(
        "n", "chi_square", "if(n > 0, dof, NULL) AS dof", *TEST_COLUMNS[1:]
    )
    paths = write_csv_tables(tables if charts else core_tables, output_dir)
    return Report({**tables, "test_result": result}, paths)


def association_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the association job on the labelled responses; return group rates and test statistics."""
    return _run_association_test(spark, data_dir, "survey_responses", output_dir).drop(
        "scale"
    )


def pulse_association_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the association job on the typed pulse responses, inferring their numeric scale."""
    return _run_association_test(spark, data_dir, "pulse_responses", output_dir).drop(
        "total", "dof"
    )


def survey_recoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each response into analysis columns, with null for unrecognized answers."""
    return read_answers(spark, data_dir, ["response_id"]).select(
        "response_id",
        F.col("stress").cast("int").alias("stress_code"),
        is_low_stress().cast("int").alias("low_stress"),
        access_group("access"),
        "support",
        "balance",
    )


def pulse_flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low stress in pulse responses using each employer's scale; drop null stress levels."""
    id_cols = ["response_id", "employer_id"]
    answers = recode(read_table(spark, data_dir, "pulse_responses"), id_cols).dropna(
        subset="stress"
    )
    return with_low_flag(answers, "stress", ["employer_id"]).select(
        *id_cols,
        "stress",
        "scale",
        F.col("low").alias("low_stress"),
        access_group("access"),
    )


def low_stress_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of access against low stress, with and without Yates's correction."""
    contingency_table = low_stress_tables(read_answers(spark, data_dir))
    per_method = contingency_table.selectExpr(
        "*", "explode(array('pearson', 'yates')) AS method"
    )
    tests = fourfold.with_chi_square_test(
        per_method, correction=F.col("method") == "yates"
    )
    return tests.filter("n > 0").select(
        "method", "n", "chi_square", "dof", "p_value", "cramers_v"
    )


def low_stress_cell_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected counts and residuals to show which cells drive the result."""
    return fourfold.explode_cells(
        low_stress_tables(read_answers(spark, data_dir))
    ).select(
        access_group(),
        outcome(),
        "observed",
        F.col("row_total").alias("group_total"),
        F.col("column_total").alias("outcome_total"),
        "expected",
        "residual",
        "contribution",
    )


def low_stress_wilson_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each access group's low-stress percentage, 95% Wilson interval and error bars."""
    return _wilson_intervals(low_stress_tables(read_answers(spark, data_dir)))


def stress_composition_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments of a 100% stacked chart of low and not-low stress per access group."""
    return _stress_composition(low_stress_tables(read_answers(spark, data_dir)))


def employer_adjusted_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Cochran-Mantel-Haenszel test of access against low stress, controlling for employer."""
    strata_cols = ["employer_id"]
    tables = low_stress_tables(read_answers(spark, data_dir, strata_cols), strata_cols)
    return fourfold.cochran_mantel_haenszel_test(tables).withColumnRenamed(
        "strata", "employers"
    )


def survey_association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chi-square test and effect size for every pair of the five questions.

    Responses are pre-aggregated by answer combination, so only the distinct combinations are
    expanded into the ten question pairs.
    """

    def null_if_invalid_rating(name: str) -> Column:
        return F.when(F.col(name).isin(1, 2, 3, 4, 5), F.col(name))

    questions = {
        "access": F.col("access"),
        "balance": null_if_invalid_rating("balance"),
        "location": null_if_missing("work_location"),
        "stress": F.col("stress"),
        "support": null_if_invalid_rating("support"),
    }
    answers = read_answers(spark, data_dir, ["work_location"])
    answer_counts = answers.groupBy(
        *(expr.alias(name) for name, expr in questions.items())
    ).count()
    pairs = [
        f"'{a}', '{b}', string({a}), string({b})" for a, b in combinations(questions, 2)
    ]
    group_cols = ["question_a", "question_b"]
    cells = (
        answer_counts.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (question_a, question_b, a, b)",
            "count",
        )
        .dropna()
        .groupBy(*group_cols, "a", "b")
        .agg(F.sum("count").alias("observed"))
    )
    return chi_square_test(stage(cells), "a", "b", group_cols)


def industry_stress_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of access against all three stress levels for each industry.

    The continuity correction is applied to industries with only two observed levels.
    """
    industry = F.coalesce(normalize_text(null_if_missing("industry")), F.lit("unknown"))
    answers = read_answers(spark, data_dir, ["industry"]).withColumn(
        "industry", industry
    )
    cells = stage(crosstab(answers, "access", "stress", ["industry"]))
    return chi_square_test(cells, "access", "stress", ["industry"], correction=True)


def _run_association_test(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str | None
) -> DataFrame:
    responses = open_responses(spark, table_path(data_dir, table_name))
    report = run_association_job(
        responses, output_dir or new_staging_path(spark, "association")
    )
    return report.tables["association_test"]


def _wilson_intervals(contingency_table: DataFrame) -> DataFrame:
    return fourfold.rate_error_bars(contingency_table).select(
        access_group(),
        F.col("total").alias("respondents"),
        F.col("positives").alias("low_stress"),
        F.col("percent").alias("low_percent"),
        "lower_percent",
        "upper_percent",
        "error_below",
        "error_above",
    )


def _stress_composition(contingency_table: DataFrame) -> DataFrame:
    return fourfold.stacked_composition(contingency_table).select(
        access_group(),
        outcome(),
        F.col("observed").alias("respondents"),
        "percentage",
        "base",
    )
