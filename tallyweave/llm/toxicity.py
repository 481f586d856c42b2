"""Toxicity scoring of deobfuscated text.

The model is a logistic regression whose features (``cues``) are words and word prefixes that occur
far more often in toxic examples than in clean ones. Weights are non-negative, so padding a text
cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    Columns,
    map_batches,
    share,
    slice_by_bytes,
    with_text_columns,
)
from tallyweave.llm.deobfuscation import (
    CharacterModel,
    train_character_model,
    with_restored_text,
)
from tallyweave.llm.descent import minimize, sigmoid
from tallyweave.llm.samples import labelled_sample
from tallyweave.llm.scratch import materialize
from tallyweave.llm.words import (
    LOW_BYTE_MASKS,
    Words,
    index_in,
    offsets,
    plain,
    mix_bits,
    count_values,
)

MAX_EXAMPLES_PER_LABEL = 10_000

_PREFIX_LENGTHS = range(3, 9)
_MIN_FEATURE_DOCUMENTS = 2
_MIN_FEATURE_ODDS_RATIO = 4.0
_RIDGE, _LASSO = 0.05, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus hashed features and their weights."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _build_feature_matrix(
            self.characters.restore(texts), self.cues
        )
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
) -> ToxicityModel:
    """Train the character model on every ``text`` and the classifier on a bounded labelled sample.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean). Null labels and labels for
    unknown documents are ignored, and duplicates count once. If either class has no examples, no
    features are selected and every text scores the smoothed fraction of toxic examples. All
    significant features are kept, so selection needs no tie-breaking.
    """
    character_model = train_character_model(docs)
    sample = labelled_sample(docs, labels, max_examples_per_label)
    examples = materialize(with_restored_text(sample, character_model).drop("text"))
    vocabulary = _select_features(examples.rows)
    weights, bias = _fit_weights(examples.rows, vocabulary)
    examples.discard()
    return ToxicityModel(
        character_model, vocabulary[weights > 0], weights[weights > 0], bias
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the toxicity of the full ``text``, from 0 to 1.

    Null or empty text has no features and gets the lowest score. Rows are scored independently,
    without a shuffle.
    """
    broadcast_model = share(docs, model)
    return with_text_columns(
        docs, lambda texts: [broadcast_model.value.score(texts)], "score DOUBLE"
    )


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and feature hashes for each text's distinct words and their prefixes."""
    words = Words(plain(texts))
    hashes, text_indices = words.hashes(), words.owners()
    distinct = np.flatnonzero(
        ~pd.Index(hashes + text_indices.astype(np.uint64)).duplicated()
    )
    text_indices, lengths = (
        text_indices[distinct],
        (words.ends - words.starts)[distinct],
    )
    prefixes = words.eight_bytes(words.starts[distinct])
    pairs = [(text_indices, hashes[distinct])]
    for length in _PREFIX_LENGTHS:
        text_indices, prefixes, lengths = (
            values[lengths >= length] for values in (text_indices, prefixes, lengths)
        )
        pairs.append((text_indices, mix_bits(prefixes & LOW_BYTE_MASKS[length])))
    rows, features = map(np.concatenate, zip(*pairs))
    return rows, features.view(np.int64)


def _log_scaled_counts(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate (row, column) pairs into sparse entries with value ``1 + floor(log2(count))``."""
    cells, counts = count_values(rows << 32 | columns)
    return cells >> 32, cells & 0xFFFFFFFF, np.frexp(counts)[1]


def _build_feature_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, features = _extract_hashed_features(texts)
    columns = index_in(features, vocabulary)
    return _log_scaled_counts(rows[columns >= 0], columns[columns >= 0])


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select all features in the bounded sample that a likelihood-ratio test links to toxicity."""

    def count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in slice_by_bytes(batch["restored"]):
            rows, features = _extract_hashed_features(batch["restored"][chunk])
            codes, features = pd.factorize(features)
            rows, codes, values = _log_scaled_counts(rows, codes)
            is_toxic = batch["label"][chunk].to_numpy()[rows]
            sums = (
                np.bincount(codes, x)
                for x in (is_toxic, values * is_toxic, values * (1 - is_toxic))
            )
            yield features, *sums

    schema = "feature BIGINT, documents BIGINT, toxic BIGINT, clean BIGINT"
    partial_counts = materialize(
        map_batches(examples, count_features, schema),
        t=F.sum("toxic"),
        c=F.sum("clean"),
    )
    total_toxic = partial_counts.found["t"]
    total_clean = partial_counts.found["c"]
    if not total_toxic or not total_clean:
        return np.empty(0, np.int64)
    sum_exprs = (F.sum(name).alias(name) for name in ("documents", "toxic", "clean"))
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = toxic * F.log(
        toxic / (toxic + clean) / base_rate
    ) + F.zeroifnull(clean * F.log(clean / (toxic + clean) / (1 - base_rate)))
    selected = (
        partial_counts.rows.groupBy("feature")
        .agg(*sum_exprs)
        .where(F.col("documents") >= _MIN_FEATURE_DOCUMENTS)
        .where(
            toxic / total_toxic >= _MIN_FEATURE_ODDS_RATIO * (clean + 1) / total_clean
        )
        .where(log_likelihood_ratio >= np.log(partial_counts.count))
    )
    vocabulary = np.sort(selected.select("feature").toArrow()["feature"].to_numpy())
    partial_counts.discard()
    return vocabulary


def _fit_weights(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights."""

    def vectorize(texts: pa.Array) -> Columns:
        rows, columns, values = _build_feature_matrix(texts, vocabulary)
        bounds = offsets(np.bincount(rows, minlength=len(texts)))
        return [
            pa.ListArray.from_arrays(bounds, np.int32(array))
            for array in (columns, values)
        ]

    texts = examples.withColumnRenamed("restored", "text")
    vectorized = with_text_columns(
        texts, vectorize, "cues ARRAY<INT>, amounts ARRAY<INT>"
    )
    keys = ["label", "weight", "cues", "amounts"]
    table = vectorized.groupBy(keys).count().orderBy(keys).toArrow()
    labels = table["label"].to_numpy()
    sample_weights = table["weight"].to_numpy() * table["count"].to_numpy()
    columns, values = (table[name].combine_chunks() for name in ("cues", "amounts"))
    rows = columns.value_parent_indices().to_numpy()
    columns, values = columns.flatten().to_numpy(), values.flatten().to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        logits = bias + np.bincount(rows, weights[columns] * values, len(labels))
        errors = sample_weights * (sigmoid(logits) - labels)
        weight_gradients = (
            np.bincount(columns, errors[rows] * values, len(vocabulary))
            + _RIDGE * weights
            + _LASSO
        )
        # A pseudo-observation with label 0.5 keeps the bias finite.
        return np.append(weight_gradients, errors.sum() + sigmoid(bias) - 0.5)

    lower_bounds = np.append(np.zeros(len(vocabulary)), -np.inf)
    params = minimize(
        compute_gradient,
        np.zeros(len(vocabulary) + 1),
        steps=1_000,
        rate=0.1,
        lowest=lower_bounds,
    )
    return params[:-1], float(params[-1])
