"""Logistic regression using Newton's method.

MLlib's solver takes dozens of passes and reports coefficients even for separable data, which has
no finite optimum. With a handful of features Newton's method needs about five passes, and its
Hessian reveals when there is no unique solution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions import quoted
from tallyweave.workspace import checkpoint, run_with_metrics

_MAX_PASSES = 80
_SETTLED_STEP = 1e-5
_FLAT_CURVATURE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model fitted to ``n`` rows.

    ``coefficients`` lists the intercept first, or is None if there is no unique finite optimum.
    """

    features: tuple[str, ...]
    coefficients: tuple[float, ...] | None
    n: int

    def probability(self) -> Column:
        """Return the probability predicted from the feature columns, or 0.5 if there is no fit."""
        if self.coefficients is None:
            return F.lit(0.5)
        intercept, *slopes = self.coefficients
        terms = (F.col(name) * slope for name, slope in zip(self.features, slopes))
        return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))

    def odds_ratios(self, spark: SparkSession) -> DataFrame:
        """Return ``term, odds_ratio, n`` for the intercept and each feature."""
        terms = ("intercept", *self.features)
        rows = [
            F.struct(F.lit(term).alias("term"), F.exp(F.lit(value)).alias("odds_ratio"))
            for term, value in zip(terms, self.coefficients or [None] * len(terms))
        ]
        n = F.lit(self.n).cast("long").alias("n")
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)), n)


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str, ridge: float = 0.0
) -> LogisticModel:
    """Fit a logistic regression of a boolean label on numeric features. Nulls are not allowed.

    Rows with identical features are pre-aggregated, so each pass scans a much smaller table.
    ``ridge`` is the L2 penalty on the standardized coefficients; 0 gives plain maximum likelihood.
    """
    features = tuple(features)
    label_counts = df.groupBy(*features).agg(
        F.count_if(label_col).alias("_yes"), F.count_if(~F.col(label_col)).alias("_no")
    )
    points, metrics = run_with_metrics(
        checkpoint,
        label_counts,
        n=F.expr("coalesce(sum(_yes + _no), 0)"),
        **{f"mean {name}": F.avg(name) for name in features},
        **{f"spread {name}": F.stddev_pop(name) for name in features},
    )
    if not metrics["n"]:
        return LogisticModel(features, None, 0)

    means = np.array([metrics[f"mean {name}"] for name in features])
    stddevs = np.array([metrics[f"spread {name}"] or 1.0 for name in features])
    standardized = [
        f"({quoted(f)} - {m}D) / {s}D" for f, m, s in zip(features, means, stddevs)
    ]
    optimum = _maximise_likelihood(points, ["1D", *standardized], ridge)
    if optimum is None:
        return LogisticModel(features, None, metrics["n"])
    slopes = optimum[1:] / stddevs
    # Round off floating-point noise that depends on the order in which task results are summed.
    coefficients = tuple(
        round(float(c), 8) for c in (optimum[0] - slopes @ means, *slopes)
    )
    return LogisticModel(features, coefficients, metrics["n"])


def _maximise_likelihood(
    points: DataFrame, inputs: list[str], ridge: float
) -> np.ndarray | None:
    """Run Newton's method from zero, halving any step that decreases the likelihood.

    Return None if there is no unique optimum. Raise ``ArithmeticError`` if the solver does not
    converge within ``_MAX_PASSES`` passes.
    """
    coefficients = step = np.zeros(len(inputs))
    best = -math.inf
    for _ in range(_MAX_PASSES):
        candidate = coefficients + step
        log_likelihood, gradient, neg_hessian = _log_likelihood_derivatives(
            points, inputs, candidate
        )
        log_likelihood -= ridge * (candidate @ candidate) / 2
        if log_likelihood < best * (1 + 1e-9):
            step = step / 2
            continue
        gradient -= ridge * candidate
        neg_hessian += ridge * np.eye(len(inputs))
        eigenvalues = np.linalg.eigvalsh(neg_hessian)
        is_separable = ridge == 0 and log_likelihood > math.log(0.5)
        if is_separable or eigenvalues[0] <= _FLAT_CURVATURE * eigenvalues[-1]:
            return None
        coefficients = candidate
        best = log_likelihood
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _SETTLED_STEP:
            return coefficients + step
    raise ArithmeticError(
        f"the logistic fit did not settle within {_MAX_PASSES} passes"
    )


def _log_likelihood_derivatives(
    points: DataFrame, inputs: list[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log-likelihood, its gradient and its negative Hessian in one aggregation."""
    size = len(inputs)
    upper = np.triu_indices(size)
    log_odds = " + ".join(f"{value}D * x{i}" for i, value in enumerate(coefficients))
    sums = (
        points.selectExpr(
            "_yes", "_no", *(f"{value} AS x{i}" for i, value in enumerate(inputs))
        )
        .selectExpr(
            "*", f"{log_odds} AS z", "1 / (1 + exp(-z)) AS p", "1 / (1 + exp(z)) AS q"
        )
        .selectExpr(
            "sum(_yes * least(z, 0) - _no * greatest(z, 0) - (_yes + _no) * log1p(exp(-abs(z))))",
            *(f"sum((_yes * q - _no * p) * x{i})" for i in range(size)),
            *(f"sum((_yes + _no) * p * q * x{i} * x{j})" for i, j in zip(*upper)),
        )
        .first()
    )
    neg_hessian = np.zeros((size, size))
    neg_hessian[upper] = neg_hessian.T[upper] = sums[size + 1 :]
    return sums[0], np.array(sums[1 : size + 1]), neg_hessian
