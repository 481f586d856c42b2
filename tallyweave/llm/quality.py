"""A text quality classifier trained without negative labels, using positive-unlabelled learning.

Web text is a mixture of high-quality (positive) text, with class prior ``p``, and negative text.
The loss on negatives can thus be estimated as the loss on the mixture minus ``p`` times the loss on
positives. A small network minimises this unbiased risk with the non-negative correction of Kiryo
et al. (2017), and ``p`` comes from best-bin estimation (Garg et al., 2021).

Only the positives are sampled. The features of all unlabelled texts are materialized once, in
random shards. Each of a few passes runs gradient descent on every shard from the same parameters,
then averages the resulting parameters (Zinkevich et al., 2010). The feature scaling and the prior
are exact aggregates over all shards.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import Columns, map_batches, share, with_text_columns
from tallyweave.llm.descent import minimize, sigmoid
from tallyweave.llm.samples import bottom_k_sample, presample_by_hash
from tallyweave.llm.scratch import materialize
from tallyweave.llm.words import Words, ngram_hashes, count_values, encode_utf8

MAX_EXAMPLES = 20_000
TEXTS_PER_LOT = 4_096

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    string.punctuation,
    "\n",
)
_MEMBERSHIP = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)]
)
_FEATURES = len(_BYTE_CLASSES) + 8
_HIDDEN_UNITS = 16
_STEPS_PER_PASS = 75
_WEIGHT_DECAY = 0.3
# Learning rate per pass. The ranking model stops early, as overfitting degrades the prior estimate.
_RISK_RATES = (0.04, 0.04, 0.03, 0.01)
_RANKING_RATES = (0.01, 0.005)
_CONFIDENCE = 0.1

# Maps the positive and unlabelled logits to the gradient of the loss with respect to each.
_LossGradients = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A network over standardised :func:`text_features`, and the ``prior`` it was fitted with."""

    prior: float
    center: np.ndarray
    scale: np.ndarray
    parameters: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        features = text_features(texts)
        logits, _ = _forward(self.parameters, (features - self.center) / self.scale)
        return sigmoid(logits) * (features[:, 0] > 0)


class UnlabelledFeatures:
    """The :func:`text_features` of all distinct unlabelled texts, stored as one row per shard."""

    def __init__(self, docs: DataFrame) -> None:
        keyed = docs.select("text", F.xxhash64("text").alias("key")).dropna()
        features = materialize(_with_features(keyed).drop("text"))
        shard_id = F.pmod("key", F.lit(features.count // TEXTS_PER_LOT + 1))
        distinct = F.sort_array(F.collect_set(F.struct("key", "features")))["features"]
        shards = (
            features.rows.groupBy(shard_id)
            .agg(F.flatten(distinct).alias("matrix"))
            .select("matrix")
        )
        # Spark would pack shards into partitions by size, which understates their compute cost.
        repartitioned = shards.repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        self._lots = materialize(
            repartitioned, numbers=F.zeroifnull(F.sum(F.size("matrix")))
        )
        features.discard()

    def __len__(self) -> int:
        return self._lots.found["numbers"] // _FEATURES

    def mean(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to each shard's matrix and average the vectors, weighted by row count."""
        broadcast_func = share(self._lots.rows, func)

        def map_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
            for matrix in batch["matrix"]:
                rows = matrix.values.to_numpy().reshape(-1, _FEATURES)
                vector = broadcast_func.value(rows)
                yield np.arange(len(vector)), vector * len(rows)

        partials = map_batches(self._lots.rows, map_shards, "place LONG, part DOUBLE")
        # Decimal sums do not depend on row order, so the result is deterministic.
        totals = partials.groupBy("place").agg(
            F.expr("double(sum(CAST(part AS DECIMAL(38, 12))))")
        )
        weighted_mean = np.array(
            [total for _, total in sorted(totals.collect())]
        ) / len(self)
        broadcast_func.destroy()
        return weighted_mean


def train_quality_model(
    positive_docs: DataFrame,
    unlabelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    prior: float | None = None,
) -> QualityModel:
    """Fit the model on the full ``text`` of all unlabelled rows and ``max_examples`` positives.

    The fraction of positives in the unlabelled data is estimated unless ``prior`` is given. Texts
    are deduplicated and nulls are dropped. If either table has fewer than two texts, training is
    skipped and all texts with words score 0.5.
    """
    positives = _sample_features(positive_docs, max_examples)
    unlabelled = UnlabelledFeatures(unlabelled_docs)
    if min(len(positives), len(unlabelled)) < 2:
        return QualityModel(
            0.5, np.zeros(_FEATURES), np.ones(_FEATURES), 0 * _initial_parameters()
        )
    center, mean_squares = np.split(
        unlabelled.mean(lambda rows: np.hstack([rows, rows**2]).mean(0)), 2
    )
    scale = np.sqrt(np.maximum(mean_squares - center**2, 0)) + 0.01
    prior = (
        estimate_prior(positives, unlabelled, center, scale) if prior is None else prior
    )
    parameters = _fit(
        positives,
        unlabelled,
        center,
        scale,
        non_negative_risk_gradients(prior),
        _RISK_RATES,
    )
    return QualityModel(prior, center, scale, parameters)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column, from 0 to 1, computed from the full ``text``.

    A null or wordless text scores 0. Rows are scored independently and without a shuffle, and a
    task needs about 30 times the size of its longest text in memory.
    """
    return with_text_columns(docs, lambda texts: [model.score(texts)], "score DOUBLE")


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute language-agnostic length, character-class and repetition features for each text."""
    encoded = encode_utf8(texts)
    words = Words([text.lower() for text in encoded])
    hashes = words.hashes()
    text_indices = words.owners()
    word_lengths = words.ends - words.starts

    def mean_per_word(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(encoded)) / np.maximum(words.counts, 1)

    def count_ngram_repeats(n: int) -> tuple[np.ndarray, np.ndarray]:
        packed_keys = (
            text_indices.astype(np.uint64) << 40 | ngram_hashes(hashes, n) >> 24
        )
        distinct, counts = count_values(packed_keys[words.begin_ngram(n)])
        return (distinct >> 40).astype(np.int64), counts - 1

    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded
    ]
    histograms = np.reshape(histograms, (-1, 256))
    is_punctuation = _MEMBERSHIP[:, _BYTE_CLASSES.index(string.punctuation)]
    ratios = [
        histograms @ _MEMBERSHIP / np.maximum(histograms.sum(1, keepdims=True), 1),
        mean_per_word(
            text_indices,
            is_punctuation[np.frombuffer(words.data, np.uint8)[words.starts]],
        ),
        mean_per_word(text_indices, (word_lengths == 2) | (word_lengths == 3)),
        mean_per_word(
            text_indices, (hashes == np.roll(hashes, -1)) & words.begin_ngram(2)
        ),
        mean_per_word(*count_ngram_repeats(1)),
        mean_per_word(*count_ngram_repeats(2)),
        mean_per_word(*count_ngram_repeats(4)),
    ]
    log_lengths = np.log1p(
        np.column_stack([words.counts, mean_per_word(text_indices, word_lengths)])
    )
    return np.column_stack([log_lengths, np.sqrt(np.column_stack(ratios))])


def estimate_prior(
    positives: np.ndarray,
    unlabelled: UnlabelledFeatures | np.ndarray,
    center: np.ndarray | float = 0.0,
    scale: np.ndarray | float = 1.0,
) -> float:
    """Estimate the fraction of the unlabelled data that is distributed like the positives.

    Half the examples train a model to rank positives above unlabelled text. The top bin is assumed
    to hold only positives, so the prior is the fraction of held-out unlabelled examples in that bin
    divided by the fraction of held-out positives in it. The bin's threshold is chosen to minimise
    the upper confidence bound of this ratio.
    """

    def logistic_gradients(
        pos_logits: np.ndarray, unl_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return -sigmoid(-pos_logits) / len(pos_logits), sigmoid(unl_logits) / len(
            unl_logits
        )

    def sorted_holdout_scores(rows: np.ndarray) -> np.ndarray:
        return np.sort(_forward(parameters, (rows[1::2] - center) / scale)[0])

    def compute_tail_fractions(rows: np.ndarray) -> np.ndarray:
        scores = sorted_holdout_scores(rows)
        return (len(scores) - np.searchsorted(scores, [-np.inf, *thresholds])) / len(
            rows
        )

    parameters = _fit(
        positives,
        unlabelled,
        center,
        scale,
        logistic_gradients,
        _RANKING_RATES,
        every=2,
    )
    thresholds = sorted_holdout_scores(positives)
    holdout_frac, *tail_fracs = _mean(unlabelled, compute_tail_fractions)
    pos_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unl_tail = np.array(tail_fracs) / holdout_frac
    sizes = np.array([len(thresholds), holdout_frac * len(unlabelled)])
    error_margin = np.sqrt(np.log(4 / _CONFIDENCE) / (2 * sizes)).sum()
    best = np.argmin((unl_tail + error_margin) / pos_tail)
    return float(np.clip(unl_tail[best] / pos_tail[best], 0.01, 0.99))


def non_negative_risk_gradients(prior: float) -> _LossGradients:
    """Return the gradient function of the logistic risk with the non-negative correction.

    While the estimated risk on negatives is below zero, it returns that term's negated gradients.
    """

    def loss_gradients(
        pos_logits: np.ndarray, unl_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        neg_risk = (
            np.logaddexp(0, unl_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        pos_grad = -prior * sigmoid(pos_logits) / len(pos_logits)
        unl_grad = sigmoid(unl_logits) / len(unl_logits)
        if neg_risk < 0:
            return -pos_grad, -unl_grad
        return pos_grad - prior * sigmoid(-pos_logits) / len(pos_logits), unl_grad

    return loss_gradients


def _mean(
    features: UnlabelledFeatures | np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    return (
        features.mean(func)
        if isinstance(features, UnlabelledFeatures)
        else func(features)
    )


def _with_features(texts: DataFrame) -> DataFrame:
    return with_text_columns(
        texts, lambda t: [list(text_features(t))], "features ARRAY<DOUBLE>"
    )


def _sample_features(docs: DataFrame, max_examples: int) -> np.ndarray:
    features_df = _with_features(
        presample_by_hash(docs.select("text"), "text", max_examples).dropna()
    )
    sample = bottom_k_sample(features_df.drop("text"), max_examples).toArrow()
    return (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )


def _initial_parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.2, (_FEATURES + 2) * _HIDDEN_UNITS + 1)


def _forward(parameters: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits and the hidden activations.

    Each hidden unit has input weights, a bias and an output weight.
    """
    weights = parameters[:-1].reshape(-1, _HIDDEN_UNITS)
    hidden = np.maximum(np.einsum("rf,fu->ru", rows, weights[:-2]) + weights[-2], 0)
    return np.einsum("ru,u->r", hidden, weights[-1]) + parameters[-1], hidden


def _fit(
    positives: np.ndarray,
    unlabelled: UnlabelledFeatures | np.ndarray,
    center: np.ndarray | float,
    scale: np.ndarray | float,
    loss_gradients: _LossGradients,
    learning_rates: tuple[float, ...],
    every: int = 1,
) -> np.ndarray:
    """Train on rows taken with stride ``every``. Each shard uses its own sample of positives."""

    def fit_shard(rows: np.ndarray) -> np.ndarray:
        shuffled = np.random.default_rng(zlib.crc32(rows.tobytes())).permutation(
            positives[::every]
        )
        scaled = (
            (x - center) / scale for x in (shuffled[:TEXTS_PER_LOT], rows[::every])
        )
        return minimize(
            _make_gradient_fn(*scaled, loss_gradients), parameters, _STEPS_PER_PASS, lr
        )

    parameters = _initial_parameters()
    for lr in learning_rates:
        parameters = _mean(unlabelled, fit_shard)
    return parameters


def _make_gradient_fn(
    positives: np.ndarray, unlabelled: np.ndarray, loss_gradients: _LossGradients
) -> Callable:
    rows = np.concatenate([positives, unlabelled])
    with_bias = np.column_stack([rows, np.ones(len(rows))])

    def gradient(parameters: np.ndarray) -> np.ndarray:
        logits, hidden = _forward(parameters, rows)
        logit_grad = np.concatenate(
            loss_gradients(logits[: len(positives)], logits[len(positives) :])
        )
        output_weights = parameters[-1 - _HIDDEN_UNITS : -1]
        input_weight_grad = (
            with_bias.T @ (logit_grad[:, None] * (hidden > 0)) * output_weights
        )
        loss_grad = np.concatenate(
            [input_weight_grad.ravel(), logit_grad @ hidden, [logit_grad.sum()]]
        )
        return loss_grad + _WEIGHT_DECAY / len(positives) * parameters

    return gradient
