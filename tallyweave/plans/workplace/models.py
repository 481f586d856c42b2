"""Logistic regression and k-means models that complement the fixed thresholds and 2x2 table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.models.kmeans import kmeans
from tallyweave.models.logistic import fit_logistic
from tallyweave.operators.columns import with_column_evaluated_once
from tallyweave.plans.workplace.leavers import (
    SCORES,
    leaver_quadrant,
    read_leavers,
    resigned,
)
from tallyweave.plans.workplace.respondents import is_low_stress, read_answers


def resignation_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resignation odds ratios among leavers, per point of stress and of satisfaction."""
    leavers = read_leavers(spark, data_dir).withColumn("resigned", resigned())
    return fit_logistic(leavers, SCORES, "resigned").odds_ratios(spark)


def low_stress_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low-stress odds ratio for access, controlling for support and balance."""
    answers = with_column_evaluated_once(
        read_answers(spark, data_dir), "recoded", F.struct("*")
    )
    training_data = (
        answers.select("recoded.*")
        .filter("support BETWEEN 1 AND 5 AND balance BETWEEN 1 AND 5")
        .dropna(subset=["stress", "access"])
        .withColumns({"access": F.col("access").cast("int"), "low": is_low_stress()})
    )
    return fit_logistic(
        training_data, ["access", "support", "balance"], "low"
    ).odds_ratios(spark)


def leaver_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leavers by their scores with k-means (k=4), initialized from the fixed quadrants."""
    clusters = kmeans(
        read_leavers(spark, data_dir), SCORES, k=4, start=leaver_quadrant()
    )
    return clusters.withColumnRenamed("members", "leavers")
