"""Test hard negative mining against all-pairs scoring, and check the anchor tree's pruning."""

from __future__ import annotations

import math
import random
from collections import Counter
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import hard_negatives
from tallyweave.llm.hard_negatives import (
    AnchorTree,
    VectorBatch,
    ScoreWindow,
    mine_hard_negatives,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, row_multiset


def embeddings(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id LONG, label INT, embedding ARRAY<DOUBLE>")
    conflicting_cols = (
        f"'own' AS {name}"
        for name in [*CONFLICTING_COLUMNS, "vector", "anchor"]
        if name != "label"
    )
    return df.coalesce(3).selectExpr("*", *conflicting_cols)


def brute_force(rows: list[tuple], every: int) -> Counter:
    valid = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in sorted(
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[2])
        )
    }
    expected = Counter()
    for anchor, (label, vector) in valid.items():
        scores = {n: sum(map(mul, vector, valid[n][1])) for n in valid if n != anchor}
        ranked = (
            sorted(scores, key=lambda n: (-scores[n], n)) if anchor % every == 0 else []
        )
        for positive in [n for n in ranked if valid[n][0] == label][:5]:
            negatives, score = (n for n in ranked if valid[n][0] != label), scores[
                positive
            ]
            hard = [
                n for n in negatives if 30 * score <= 100 * scores[n] <= 90 * score
            ][:10]
            expected.update(
                (anchor, positive, r, n, score, scores[n])
                for r, n in enumerate(hard, 1)
            )
    return expected


@pytest.mark.parametrize("anchors_per_tree", [40, 4096])
def test_negatives_match_brute_force(spark, monkeypatch, anchors_per_tree):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TREE", anchors_per_tree)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_SLICE", 3 * anchors_per_tree)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(8)]
    rows = [
        (n, n % 4, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)])
        for n in range(300)
    ]
    rows += [(n, n % 3, [0.5 * x for x in centres[0]]) for n in range(-150, 0)]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [0.7],
        [0.3] * 9,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [3e5] * 6,
    ]
    rows += [(1000 + 5 * n, 1, vector) for n, vector in enumerate(edge_cases)]
    rows += [(None, 1, centres[0]), (2000, None, centres[0]), (2005, 9, centres[1])]
    rows += [(2010, 8, centres[2]), (2015, 8, [-x for x in centres[2]])]
    rows += [rows[0], (5, 3, centres[3])]
    result_df = mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") % 5 == 0)
    assert row_multiset(result_df) == brute_force(rows, every=5) != Counter()


@pytest.mark.parametrize("same_label", [True, False], ids=["positives", "negatives"])
def test_clustered_anchors_prune_most_candidates_with_full_recall(same_label):
    rng = np.random.default_rng(2)
    anchor_vectors = rng.integers(-100, 100, 16) + rng.integers(-1, 2, (200, 16))
    anchors = VectorBatch(-1 - np.arange(200), np.zeros(200, int), anchor_vectors)
    labels = np.full(5000, int(not same_label))
    candidates = VectorBatch(
        np.arange(5000), labels, rng.integers(-100, 100, (5000, 16))
    )
    window = ScoreWindow() if same_label else ScoreWindow(6_000, 18_000)
    actual = list(
        AnchorTree(anchors).rescored(candidates, [[window]] * 200, same_label, 10)
    )
    assert sorted(anchor_idx for anchor_idx, _, _ in actual) == list(range(200))
    assert sum(len(selected) for _, selected, _ in actual) < 0.15 * 200 * 5000
    for anchor_idx, selected, _ in actual:
        scores = candidates.matrix @ anchor_vectors[anchor_idx]
        in_window = np.flatnonzero((scores >= window.low) & (scores <= window.high))
        assert set(
            in_window[np.argsort(-scores[in_window], kind="stable")[:10]]
        ) <= set(selected)


def test_empty_input_or_no_anchors_returns_no_negatives(spark):
    assert mine_hard_negatives(embeddings(spark, []), F.lit(True)).collect() == []
    assert (
        mine_hard_negatives(embeddings(spark, [(1, 1, [1.0])]), F.lit(False)).collect()
        == []
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(embeddings(spark, [(1, 1, [1e30])]), F.lit(True))
