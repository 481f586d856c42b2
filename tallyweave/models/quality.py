"""Evaluation metrics for binary classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.ranking import running_total


def evaluate_scores(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Evaluate scores in [0, 1] and return one row of ``examples, positives, auc, brier``.

    ``auc`` is the exact probability that a positive scores higher than a negative, with ties
    counted as half. It is null unless both classes occur. ``brier`` is the mean squared error.
    """
    is_positive = F.col(label_col)
    score_counts = df.groupBy(F.col(score_col).alias("level")).agg(
        F.count_if(is_positive).alias("yes"), F.count_if(~is_positive).alias("no")
    )
    return running_total(score_counts, ["level"], "no", "below").selectExpr(
        "coalesce(sum(yes + no), 0) AS examples",
        "coalesce(sum(yes), 0) AS positives",
        "try_divide(sum(yes * (below + no / 2)), double(sum(yes)) * sum(no)) AS auc",
        "try_divide(sum(yes * pow(1 - level, 2) + no * pow(level, 2)), sum(yes + no)) AS brier",
    )
