"""Per-employer attrition and association analyses, computed for all employers in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.numbers import to_number
from tallyweave.functions.statistics import wilson_interval
from tallyweave.functions.text import has_value, normalize_text, null_if_missing
from tallyweave.operators import fourfold
from tallyweave.operators.contingency import (
    chi_square_test,
    crosstab,
    wide_crosstab,
    with_margins,
    with_residuals,
)
from tallyweave.operators.joins import outer_join_all, lookup
from tallyweave.operators.ranking import number_rows
from tallyweave.operators.scales import tabulate_low
from tallyweave.operators.trend import linear_fit, moments
from tallyweave.plans.workplace.leavers import (
    REASON,
    SATISFACTION,
    SCORE_RANGE,
    STRESS,
    leaver_quadrant,
    read_leavers,
    resigned,
)
from tallyweave.plans.workplace.respondents import (
    STRESS_CODES,
    low_stress_tables,
    read_answers,
    recode,
)
from tallyweave.sources.tables import read_table
from tallyweave.workspace import stage

EMPLOYER_KEYS = ["employer_id"]
RESIDUAL_THRESHOLD = 2.0

_QUADRANT_COLUMNS = {
    "Low Stress, Low Satisfaction": "low_low",
    "Low Stress, High Satisfaction": "low_high",
    "High Stress, Low Satisfaction": "high_low",
    "High Stress, High Satisfaction": "high_high",
}


def attrition_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped by each cleaning step and leavers with clamped scores, per employer."""
    records = read_table(spark, data_dir, "attrition_records").select(
        *EMPLOYER_KEYS,
        REASON,
        F.coalesce(has_value(REASON), F.lit(False)).alias("has_reason"),
        to_number(STRESS).alias("stress"),
        to_number(SATISFACTION).alias("satisfaction"),
    )
    is_leaver = F.expr("has_reason AND stress IS NOT NULL AND satisfaction IS NOT NULL")
    in_range = F.col("stress").between(*SCORE_RANGE) & F.col("satisfaction").between(
        *SCORE_RANGE
    )
    return records.groupBy(*EMPLOYER_KEYS).agg(
        F.count("*").alias("input_rows"),
        F.count_if(~F.col("has_reason")).alias("no_reason"),
        F.count_if(F.col("has_reason") & ~is_leaver).alias("bad_score"),
        F.count_if(is_leaver).alias("leavers"),
        F.count_if(is_leaver & ~in_range).alias("clamped"),
        F.count_if(is_leaver & resigned(REASON)).alias("resigners"),
    )


def employer_trend_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of satisfaction on stress for each employer's resigners."""
    resigners = read_leavers(spark, data_dir, EMPLOYER_KEYS).filter(resigned())
    return linear_fit(
        moments(resigners, "stress", "satisfaction", EMPLOYER_KEYS)
    ).selectExpr(
        *EMPLOYER_KEYS,
        "n AS resigners",
        "mean_x AS avg_stress",
        "mean_y AS avg_satisfaction",
        "slope",
        "intercept",
    )


def division_quadrant_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resigners by employer and division, pivoted on quadrant, with marginal totals."""
    resigners = read_leavers(spark, data_dir, [*EMPLOYER_KEYS, "division"]).filter(
        resigned()
    )
    division = F.coalesce(null_if_missing("division"), F.lit("Unknown")).alias(
        "division"
    )
    labelled = resigners.select(*EMPLOYER_KEYS, division, leaver_quadrant())
    counts = wide_crosstab(
        labelled, [*EMPLOYER_KEYS, "division"], "quadrant", _QUADRANT_COLUMNS
    )
    total = F.expr(" + ".join(_QUADRANT_COLUMNS.values()))
    division_counts = counts.withColumn("division_total", total)
    employer_totals = division_counts.groupBy(*EMPLOYER_KEYS).agg(
        F.sum("division_total").alias("employer_total")
    )
    rate = F.expr("high_low / division_total")
    return lookup(division_counts, employer_totals, EMPLOYER_KEYS).withColumn(
        "high_low_rate", rate
    )


def reason_quadrant_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of reason for leaving against quadrant for each employer."""
    leavers = read_leavers(spark, data_dir, EMPLOYER_KEYS)
    labelled = leavers.select(
        *EMPLOYER_KEYS, normalize_text("reason").alias("reason"), leaver_quadrant()
    )
    cells = stage(crosstab(labelled, "reason", "quadrant", EMPLOYER_KEYS))
    return chi_square_test(cells, "reason", "quadrant", EMPLOYER_KEYS)


def employer_association_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test access against low stress for each employer, regardless of sample size."""
    tests = fourfold.with_chi_square_test(_employer_contingency_tables(spark, data_dir))
    return tests.select(*EMPLOYER_KEYS, "n", "dof", *fourfold.TEST_COLUMNS)


def employer_low_stress_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employers by their low-stress rate's lower Wilson bound, to penalize small samples."""
    lower, upper = wilson_interval("all_positive", "n")
    rates = _employer_contingency_tables(spark, data_dir).select(
        *EMPLOYER_KEYS,
        F.col("n").alias("respondents"),
        F.col("all_positive").alias("low_stress"),
        F.expr("all_positive / n AS rate"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
    )
    return number_rows(rates, [F.round("lower_bound", 9).desc(), *EMPLOYER_KEYS])


def employer_stress_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employer's Pearson residuals against the overall stress level distribution."""
    responses = read_table(spark, data_dir, "survey_responses")
    cells = stage(
        crosstab(responses, "employer_id", "stress_level", domain=list(STRESS_CODES))
    )
    margins = with_margins(cells, "employer_id", "stress_level").filter(
        "column_total > 0"
    )
    return with_residuals(margins).selectExpr(
        *EMPLOYER_KEYS,
        "stress_level",
        "observed",
        "row_total AS employer_total",
        "column_total AS level_total",
        "expected",
        "residual",
        f"abs(residual) > {RESIDUAL_THRESHOLD} AS noteworthy",
    )


def employer_stress_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each employer's pulse stress scale and compute its low-stress rate on that scale."""
    answers = recode(read_table(spark, data_dir, "pulse_responses"), EMPLOYER_KEYS)
    tables = tabulate_low(
        answers,
        "stress",
        F.col("access"),
        EMPLOYER_KEYS,
        levels=F.count_distinct("stress"),
    )
    return fourfold.with_margins(tables.filter("levels > 0")).selectExpr(
        *EMPLOYER_KEYS,
        "scale",
        "levels",
        "n AS respondents",
        "all_positive AS low_stress",
        "try_divide(all_positive, n) AS low_stress_rate",
    )


def employer_access_and_resignation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employer's resignation rate among leavers with its access and low-stress rates."""
    attrition_rates = (
        read_leavers(spark, data_dir, EMPLOYER_KEYS)
        .groupBy(*EMPLOYER_KEYS)
        .agg(
            F.count("*").alias("leavers"),
            F.avg(resigned().cast("int")).alias("resignation_rate"),
        )
    )
    survey_rates = _employer_contingency_tables(spark, data_dir).selectExpr(
        *EMPLOYER_KEYS,
        "n AS respondents",
        "all_exposed / n AS access_rate",
        "all_positive / n AS low_stress_rate",
    )
    return outer_join_all([attrition_rates, survey_rates], EMPLOYER_KEYS).fillna(
        0, ["leavers", "respondents"]
    )


def _employer_contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = low_stress_tables(
        read_answers(spark, data_dir, EMPLOYER_KEYS), EMPLOYER_KEYS
    )
    return fourfold.with_margins(tables).filter("n > 0")
