"""Tests for winnowing against its definition and its match detection guarantee."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyweave.llm import winnowing
from tests.comparison import executed_plan
from tests.llm.corpora import documents, edge_case_rows, random_words, split, text


@pytest.mark.parametrize("window", [1, 2, 4])
def test_selects_rightmost_minimum_per_window(spark, window):
    rng = random.Random(window)
    hash_lists = [[rng.randint(-2, 2) << 40 for _ in range(size)] for size in range(30)]
    hashes_df = spark.createDataFrame(
        [(hashes,) for hashes in hash_lists], "hashes ARRAY<LONG>"
    )
    minima_df = hashes_df.select(
        "hashes", winnowing.select_window_minima(F.col("hashes"), window)
    )
    for values, minima in minima_df.collect():
        starts = range(max(len(values) - window + 1, bool(values)))
        windows = (range(len(values))[start : start + window] for start in starts)
        selected = {
            min(reversed(positions), key=values.__getitem__) for positions in windows
        }
        assert list(map(tuple, minima)) == [
            (pos, values[pos]) for pos in sorted(selected)
        ]


def test_hashes_satisfy_rolling_recurrence(spark):
    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % 2**64

    words = F.lit(text(random.Random(1), 20))
    row = (
        spark.range(1)
        .select(*(winnowing.rolling_hashes(words, k) for k in (1, 5)))
        .first()
    )
    unigrams, ngrams = ([value % 2**64 for value in values] for values in row)
    expected = [
        rotate_left(ngrams[i], 1) ^ rotate_left(unigrams[i], 5) ^ unigrams[i + 5]
        for i in range(15)
    ]
    assert ngrams[1:] == expected


def test_shared_passage_of_guaranteed_length_matches_at_same_relative_offset(spark):
    rng, rows = random.Random(2), []
    for _ in range(60):
        shared, offsets = random_words(rng, 3 + 4 - 1), (
            rng.randrange(9),
            rng.randrange(9),
        )
        rows.append(
            (
                *offsets,
                *(
                    " ".join(random_words(rng, n) + shared + random_words(rng, n))
                    for n in offsets
                ),
            )
        )
    pairs = spark.createDataFrame(rows, "i INT, j INT, a STRING, b STRING")
    fingerprints_df = pairs.select(
        "i", "j", *(winnowing.winnow(F.col(name), 3, 4) for name in "ab")
    )
    for i, j, left, right in fingerprints_df.collect():
        assert {(pos - i, value) for pos, value in left} & {
            (pos - j, value) for pos, value in right
        }


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffles(spark):
    rows = [*edge_case_rows(0), (20, "One TWO"), (21, " one\ttwo\n"), (22, "two one")]
    docs = winnowing.with_fingerprints(
        documents(spark, rows).withColumn("marks", F.lit(1))
    )
    fingerprint = F.col("marks")
    summary_df = docs.select(
        "doc_id",
        F.size(fingerprint),
        winnowing.digest(fingerprint),
        winnowing.jaccard_similarity(fingerprint, fingerprint),
    )
    actual = {doc_id: rest for doc_id, *rest in summary_df.collect()}
    # All hashes tie in a run of one repeated letter, so each window selects its last position.
    assert [actual[doc_id][0] for doc_id in range(6)] == [0, 0, 0, 1, 1, 70_000 - 5]
    assert 0.35 < actual[6][0] / 30_000 < 0.45
    assert actual[0] == actual[1] and actual[20] == actual[21] != actual[22]
    assert {similarity for *_, similarity in actual.values()} == {1.0}
    assert not any(
        node in executed_plan(summary_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert winnowing.with_fingerprints(documents(spark, [])).collect() == []


def test_text_without_spaces_uses_character_ngrams(spark):
    rng = random.Random(3)
    base, other = (
        "".join(chr(rng.randrange(0x4E00, 0x5A00)) for _ in range(5_000)) for _ in "ab"
    )
    rows = [
        (base, base[:-1] + "😀"),
        (base, other[:2_501] + base[:2_500]),
        (base, other),
    ]
    left, right = (winnowing.winnow(F.col(name)) for name in "ab")
    pairs = spark.createDataFrame(rows, "a STRING, b STRING")
    actual = [
        value
        for (value,) in pairs.select(
            winnowing.jaccard_similarity(left, right)
        ).collect()
    ]
    assert actual == pytest.approx([1, 1 / 3, 0], abs=0.02)


def test_fingerprints_match_reference_and_round_trip_through_serialization(spark):
    def reference_winnow(words: list[str]) -> list[tuple]:
        ngram_hashes = []
        for start in range(max(len(words) - 2, bool(words))):
            value = 0
            for word in [*words[start : start + 3], None, None][:3]:
                value = (value << 1 | value >> 63) % 2**64 ^ hashes.get(word, 0) % 2**64
            ngram_hashes.append(value - (value >> 63 << 64))
        starts = range(max(len(ngram_hashes) - 3, bool(ngram_hashes)))
        windows = (
            reversed(range(len(ngram_hashes))[start : start + 4]) for start in starts
        )
        selected = {
            min(positions, key=lambda pos: ngram_hashes[pos] >> 31)
            for positions in windows
        }
        return [(pos, ngram_hashes[pos]) for pos in sorted(selected)]

    def tokenize(value: str | None) -> list[str]:
        return [
            token
            for word in split(value)
            for token in (word if len(word) > 20 else [word])
        ]

    rng = random.Random(4)
    texts = [None, "a b a b a b a b a b", *(text(rng, size) for size in range(12))]
    texts += [
        f"{text(rng, 9)} {'x😀' * 10}{'y' * extra}\n{text(rng, 9)}"
        for extra in range(3)
    ]
    words = spark.createDataFrame(
        [(word,) for doc in texts for word in tokenize(doc)], "w STRING"
    )
    hashes = dict(words.select("w", F.xxhash64("w")).collect())
    docs = winnowing.with_fingerprints(documents(spark, list(enumerate(texts))))
    round_trip = winnowing.parse_fingerprint(
        winnowing.serialize_fingerprint(F.col("marks"))
    )
    for value, fingerprint, parsed in docs.select(
        "text", "marks", round_trip
    ).collect():
        assert (
            list(map(tuple, fingerprint)) == reference_winnow(tokenize(value))
            and parsed == fingerprint
        )
