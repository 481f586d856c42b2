"""Tests for positive-unlabelled learning on mixtures with a known class prior."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm import quality
from tests.llm.corpora import documents, edge_case_rows, random_words


def good(rng: random.Random) -> str:
    sentences = (
        random_words(rng, rng.randint(4, 14)) for _ in range(rng.randint(2, 20))
    )
    return " ".join(" ".join(words).capitalize() + "." for words in sentences)


def junk(rng: random.Random) -> str:
    """Generate low-quality text by applying one of three deliberate corruptions."""
    words = good(rng).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)]
    )


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    rng = random.Random(1)
    trusted = [(n, good(rng)) for n in range(400)] + [(None, None)]
    web = [
        (n, (junk if n % 10 < 3 else good)(rng)) for n in range(1500)
    ] + edge_case_rows(2000)
    return quality.train_quality_model(
        documents(spark, trusted), documents(spark, web), 1000
    )


def test_detects_junk_without_negative_labels(model):
    rng = random.Random(2)
    assert model.prior == pytest.approx(0.7, abs=0.06)
    assert (model.score(pa.array([good(rng) for _ in range(300)])) >= 0.3).mean() > 0.99
    assert (model.score(pa.array([junk(rng) for _ in range(300)])) < 0.3).mean() > 0.99


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_prior_for_overlapping_classes(prior):
    rng = np.random.default_rng(3)
    num_features = quality.text_features(pa.array(["a"])).shape[1]
    positive, unlabelled = rng.normal(size=(2, 3000, num_features))
    unlabelled[rng.random(3000) >= prior, :4] += 2
    assert quality.estimate_prior(positive, unlabelled) == pytest.approx(
        prior, abs=0.06
    )


def test_training_uses_all_batches_and_learns_rare_junk_with_small_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "TEXTS_PER_LOT", 1_000)
    rng = random.Random(4)

    def numeric_text() -> str:
        return " ".join(str(rng.getrandbits(14)) for _ in range(rng.randint(40, 150)))

    web = [*(good(rng) for _ in range(3000)), *(junk(rng) for _ in range(900))]
    web += [numeric_text() for _ in range(20)]
    trusted_df = documents(spark, [(n, good(rng)) for n in range(300)])
    model = quality.train_quality_model(
        trusted_df, documents(spark, list(enumerate(web * 2))), 200
    )
    features = quality.text_features(pa.array(sorted(set(web))))
    assert model.center == pytest.approx(features.mean(0))
    assert model.scale == pytest.approx(features.std(0) + 0.01)
    assert model.prior == pytest.approx(3000 / len(features), abs=0.06)
    assert (model.score(pa.array([numeric_text() for _ in range(50)])) < 0.3).all()
    assert (model.score(pa.array([good(rng) for _ in range(300)])) >= 0.3).mean() > 0.98


def test_gradients_match_finite_differences_and_reverse_when_risk_is_negative():
    def risks(logits: np.ndarray) -> tuple[float, float]:
        pos_loss = np.logaddexp(0, -logits)
        neg_loss = np.logaddexp(0, logits)
        return (
            0.6 * pos_loss[:2].mean(),
            neg_loss[2:].mean() - 0.6 * neg_loss[:2].mean(),
        )

    def objective(logits: np.ndarray) -> float:
        pos_risk, neg_risk = risks(logits)
        return pos_risk + neg_risk if neg_risk >= 0 else -neg_risk

    for logits, sign in (([0.5, -1, 2, 0, 1], 1), ([4.0, 5, -2, 0, -1], -1)):
        logits = np.array(logits)
        grads = np.concatenate(
            quality.non_negative_risk_gradients(0.6)(logits[:2], logits[2:])
        )
        numeric = [
            (objective(logits + h) - objective(logits)) / 1e-6 for h in 1e-6 * np.eye(5)
        ]
        assert np.sign(risks(logits)[1]) == sign and grads == pytest.approx(
            numeric, abs=1e-5
        )


def test_edge_case_rows_have_valid_scores(spark, model):
    scored = quality.with_quality(documents(spark, edge_case_rows(0)), model).collect()
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert len(scored) == len(edge_case_rows(0)) and all(
        0 <= row.score <= 1 for row in scored
    )


def test_empty_training_set_gives_neutral_scores(spark):
    empty_df = documents(spark, [])
    empty_model = quality.train_quality_model(empty_df, empty_df)
    assert empty_model.score(pa.array(["a b", None])).tolist() == [0.5, 0]
    assert quality.with_quality(empty_df, empty_model).collect() == []
