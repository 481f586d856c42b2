"""Tests for model fitting on small datasets with known results."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tallyweave.models import logistic
from tallyweave.models.kmeans import kmeans
from tallyweave.models.logistic import fit_logistic
from tallyweave.models.quality import evaluate_scores
from tallyweave.workspace import clone_session
from tests.brute_force import area_under_curve
from tests.comparison import rows


def fit_model(spark, examples, **options):
    df = spark.createDataFrame(examples, "x int, y boolean")
    return fit_logistic(df, ["x"], "y", **options)


def test_single_binary_feature_matches_contingency_table_odds_ratio(spark):
    examples = (
        [(0, False)] * 30 + [(0, True)] * 10 + [(1, False)] * 2 + [(1, True)] * 200
    )
    model = fit_model(spark, examples)
    assert model.coefficients == pytest.approx((math.log(1 / 3), math.log(300)))
    assert rows(model.odds_ratios(spark))[1] == ("x", pytest.approx(300), 242)


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [(1, True), (2, True)],
        [(3, True), (3, False)],
        [(1, False), (2, False), (3, True)],
        [(1, False), (2, False), (2, True), (3, True)],
    ],
    ids=["no rows", "one outcome", "constant feature", "separated", "nearly separated"],
)
def test_no_coefficients_without_a_unique_finite_optimum(spark, examples):
    model = fit_model(spark, examples)
    assert rows(model.odds_ratios(spark)) == [
        (t, None, len(examples)) for t in ("intercept", "x")
    ]


def test_collinear_features_have_no_unique_optimum(spark):
    df = spark.range(40).selectExpr(
        "id / 10 AS x", "id * 0.3D + 1 AS twin", "id % 3 = 0 AS y"
    )
    assert fit_logistic(df, ["x", "twin"], "y").coefficients is None


def test_ridge_penalty_gives_finite_optimum_on_separable_data(spark):
    intercept, slope = fit_model(
        spark, [(-1, False), (1, True)], ridge=1.0
    ).coefficients
    assert (intercept, slope) == pytest.approx((0, 2 / (1 + math.exp(slope))), abs=1e-7)


def test_evaluate_scores_computes_auc_and_brier_score(spark):
    rng = random.Random(1)
    scored = [
        (step / 8, rng.random() < step / 8) for step in rng.choices(range(9), k=200)
    ]
    df = spark.createDataFrame(scored, "s double, y boolean")
    metrics = evaluate_scores(df, "s", "y").first()
    assert metrics.auc == pytest.approx(area_under_curve(scored))
    assert metrics.brier == pytest.approx(sum((s - y) ** 2 for s, y in scored) / 200)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], []),
        ([0.1, 0.1, 0.1, 0.7], [(0, 0.1, 3), (1, 0.7, 1)]),
        ([0, 1, 10, 11, 50, 51], [(0, 0.5, 2), (1, 10.5, 2), (2, 50.5, 2)]),
    ],
)
def test_kmeans_adds_centroids_missing_from_initial_assignment(spark, points, expected):
    df = spark.createDataFrame([(float(x),) for x in points], "x double")
    assert rows(kmeans(df, ["x"], k=3, start=F.col("x") > 100)) == expected


def test_fit_raises_when_max_iterations_exceeded(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="2 passes"):
        fit_model(spark, [(0, False)] * 9 + [(0, True), (1, False)] + [(1, True)] * 9)


def test_auc_does_not_treat_nearly_equal_scores_as_ties(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    scored = [(0.5 + n * 1e-12, n % 5 < n // 20) for n in range(100)]
    metrics_df = evaluate_scores(
        session.createDataFrame(scored, "p double, y boolean"), "p", "y"
    )
    assert metrics_df.first().auc == pytest.approx(area_under_curve(scored), abs=1e-12)
