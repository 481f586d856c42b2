"""Test packed key counts against in-memory counts, with one and three shuffle levels."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyweave.llm import key_counts
from tallyweave.llm.words import Words, ascii_lower
from tests.comparison import executed_plan
from tests.llm.corpora import documents, split, text


@pytest.mark.parametrize("levels", [1, 3])
@pytest.mark.parametrize("own_corpus", [True, False])
def test_word_counts_exclude_the_current_occurrence(
    spark, monkeypatch, levels, own_corpus
):
    if levels == 3:
        monkeypatch.setattr(key_counts, "BLOCK_BYTES", 100)
        monkeypatch.setattr(key_counts, "KEYS_PER_BUCKET", 40)
        monkeypatch.setattr(key_counts, "FAN_OUT", 3)

    def get_word_counts(ids, words, counts):
        return ids, pa.ListArray.from_arrays(words.bounds, counts[0].of(words.hashes()))

    rng = random.Random(levels)
    docs, ref_docs = ([(n, text(rng, n % 17)) for n in range(60)] for _ in range(2))
    blocks = key_counts.store_blocks(documents(spark, docs), ascii_lower)
    corpus = (
        None
        if own_corpus
        else key_counts.store_blocks(documents(spark, ref_docs), ascii_lower)
    )
    block_counts = key_counts.count_keys(blocks, Words.hashes, corpus)
    result_df = key_counts.map_counted_blocks(
        blocks, [block_counts], get_word_counts, "id LONG, n ARRAY<LONG>"
    )
    frequencies = Counter(
        word for _, doc in (docs if own_corpus else ref_docs) for word in split(doc)
    )
    expected = {
        n: [frequencies[word] - own_corpus for word in split(doc)] for n, doc in docs
    }
    assert dict(result_df.collect()) == expected


def test_shuffles_counts_but_not_blocks(spark):
    blocks = key_counts.store_blocks(
        documents(spark, [(1, "a b a"), (2, "b c")]), ascii_lower
    )
    block_counts = key_counts.count_keys(blocks, Words.hashes)
    result_df = key_counts.map_counted_blocks(
        blocks, [block_counts], lambda ids, *_: [ids], "id LONG"
    )
    assert executed_plan(result_df).count("Exchange hashpartitioning") == 1
