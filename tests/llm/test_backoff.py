"""Test backoff scores against a reference implementation using in-memory n-gram counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyweave.llm import backoff
from tallyweave.llm.backoff import backoff_scores
from tallyweave.workspace import clone_session
from tests.comparison import assert_same_rows, executed_plan, rows
from tests.llm.corpora import documents, edge_case_rows, tokenize_words


def brute_force(
    docs: list[tuple], corpus: list[tuple], order: int, own: int
) -> list[tuple]:
    counts = Counter()
    for words in (tokenize_words(text) for _, text in corpus):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(n))))

    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()] - own, 1)
        if counts[ngram] > own:
            return (counts[ngram] - own) / (counts[ngram[:-1]] - own)
        return 0.4 * score(ngram[1:])

    expected = []
    for doc_id, text in docs:
        words = tuple(tokenize_words(text))
        ends = range(1, len(words) + 1)
        total = sum(math.log10(score(words[max(end - order, 0) : end])) for end in ends)
        expected.append(
            (doc_id, len(words), total, 10 ** (-total / len(words)) if words else None)
        )
    return expected


def random_corpus(seed: int, vocabulary: str) -> list[tuple]:
    rng = random.Random(seed)
    return [(n, " ".join(rng.choices(vocabulary.split(), k=n % 17))) for n in range(60)]


@pytest.fixture(params=["large lots", "small lots"])
def sizes(request, monkeypatch):
    """Run with default sizes, then with batches so small that each one misses most buckets."""
    if request.param == "small lots":
        monkeypatch.setattr(backoff, "LOT_BYTES", 40)
        monkeypatch.setattr(backoff, "WORDS_PER_BUCKET", 50)


def test_self_scoring_uses_leave_one_out_counts(spark, sizes):
    docs = random_corpus(1, "a b c d e f g") + random_corpus(2, "d e f g h i")
    actual = rows(backoff_scores(documents(spark, docs), order=2))
    assert_same_rows(actual, brute_force(docs, docs, order=2, own=1))


def test_edge_case_rows_are_counted_and_scored(spark):
    docs = random_corpus(1, "The the cat, sat on a mat. dog É") + edge_case_rows(100)
    actual = rows(backoff_scores(documents(spark, docs)))
    assert_same_rows(actual, brute_force(docs, docs, order=3, own=1))


def test_uses_counts_from_reference_corpus(spark, sizes):
    docs = random_corpus(2, "a b c d unseen")
    corpus = random_corpus(3, "a b c d e f")
    actual = rows(
        backoff_scores(documents(spark, docs), documents(spark, corpus), order=4)
    )
    assert_same_rows(actual, brute_force(docs, corpus, order=4, own=0))


def test_score_matches_hand_computed_value(spark):
    scores_df = backoff_scores(
        documents(spark, [(1, "a b a z")]), documents(spark, [(1, "a b c a")])
    )
    expected = 2 / 4 * 1 / 2 * (0.4**2 * 2 / 4) * (0.4**3 / 4)
    assert scores_df.first()["log10_score"] == pytest.approx(math.log10(expected))


def test_empty_input_returns_no_scores(spark):
    assert backoff_scores(documents(spark, []), order=1).collect() == []


def test_count_join_uses_one_shuffle_and_preaggregates_hot_keys_per_batch(spark):
    session = clone_session(spark, backoff._SETTINGS)
    text = "concat_ws(' ', 'hot', id, id + 1, 'hot') AS text"
    batches = backoff._store_batches(
        session.range(0, 300, 1, 3).selectExpr("id AS doc_id", text)
    )
    ngrams_df = backoff.explode_ngrams(batches.rows, 1, buckets=5)
    counts_df = backoff.count_ngrams(ngrams_df)
    histogram = Counter(rows(counts_df["count", "lots"]))
    assert histogram == {(600, 3): 1, (2, 2): 2, (2, 1): 297, (1, 1): 2}
    result_df = backoff.cross_batch_counts(ngrams_df, counts_df, own=1)
    plan = executed_plan(result_df)
    assert Counter(count for row in result_df.collect() for count in row.counts) == {
        400: 3,
        1: 4,
    }
    assert (
        "ShuffledHashJoin" in plan
        and "HashAggregate" in plan
        and "ReusedExchange" in plan
    )
    assert plan.count("- Exchange") == 1 and plan.index("- Exchange") < plan.index(
        "Arrow"
    )
    assert not any(keyword in plan for keyword in ("Broadcast", "SinglePartition"))
