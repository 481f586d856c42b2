"""Test leak detection against brute-force edit distances for all item-document pairs."""

from __future__ import annotations

import random

import pytest

from tallyweave.llm.decontamination import SHARD_BYTES, with_leaks, without_leaks
from tests.llm.corpora import (
    row_multiset,
    distances,
    documents,
    apply_random_edits,
    edge_case_rows,
    tokenize_words,
    random_words,
)

ITEMS_SCHEMA = "item_id LONG, text STRING"


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 1_500])
def test_detects_exactly_the_items_within_edit_distance_threshold(spark, shard_bytes):
    rng = random.Random(4)
    items = {
        n: random_words(rng, size) for n, size in enumerate((3, 5, 9, 14, 20, 31, 70))
    }
    items[7] = items[4][:10] + random_words(rng, 10)
    rows = []
    for doc_id in range(120):
        item = items[doc_id % 8]
        edited = apply_random_edits(rng, item, rng.randint(0, len(item) // 3))
        words = (
            random_words(rng, rng.randint(0, 9))
            + edited
            + random_words(rng, rng.randint(0, 9))
        )
        rows.append((doc_id, rng.choice([" ", ",\n", " — "]).join(words).title()))
    item_rows = [(n, " ".join(words)) for n, words in items.items()]
    items_df = spark.createDataFrame(
        [*item_rows, item_rows[3], (20, None), (21, "?"), (22, "")], ITEMS_SCHEMA
    )

    actual = with_leaks(
        documents(spark, rows), items_df, shard_bytes=shard_bytes
    ).collect()
    for row in actual:
        words = tokenize_words(row.text)
        min_edits = {
            n: min(distances(item, words, anchored=False)) for n, item in items.items()
        }
        expected = [
            (n, edits) for n, edits in min_edits.items() if edits <= len(items[n]) // 5
        ]
        assert [(leak.item_id, leak.edits) for leak in row.leaks] == expected
        assert row.contaminated == bool(expected)
        for n, start, end, edits in row.leaks:
            assert distances(items[n], words[start:end], anchored=True)[-1] == edits
    assert 50 < sum(row.contaminated for row in actual) < 110


def test_preserves_clean_edge_case_rows_and_their_columns(spark):
    clean_rows = edge_case_rows(0)
    items_df = spark.createDataFrame(
        [(None, "what is the capital of nowhere")], ITEMS_SCHEMA
    )
    contaminated_row = (50, clean_rows[6][1] + " What is the capital of Nowhere?")
    clean_df = without_leaks(
        documents(spark, [*clean_rows, contaminated_row]), items_df
    )
    assert row_multiset(clean_df) == row_multiset(documents(spark, clean_rows))


def test_empty_tables(spark):
    empty_items_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert without_leaks(documents(spark, [(1, "a")]), empty_items_df).count() == 1
    assert without_leaks(documents(spark, []), empty_items_df).collect() == []
