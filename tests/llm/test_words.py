"""Tests for executor-side text utilities against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm.batches import slice_by_bytes
from tallyweave.llm.edit_distance import best_occurrence, edit_distance
from tallyweave.llm.words import Words, plain
from tests.llm.corpora import distances

SYMBOLS = st.lists(st.integers(0, 3), max_size=80)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é \t\x0b\x1c ", max_size=30).map(str.encode), max_size=5)
)
def test_tokenization_matches_bytes_split(texts):
    words = Words(texts)
    assert words.spell(np.arange(len(words))) == [
        word for doc in texts for word in doc.split()
    ]
    assert words.counts.tolist() == [len(doc.split()) for doc in texts]


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = [
        b"a" * n + suffix for n in range(150) for suffix in (b"a", b"b", b"\x00", b"ba")
    ]
    first, second = np.split(Words([b" ".join(words), b"\n\n".join(words)]).hashes(), 2)
    assert first.tolist() == second.tolist() and len(set(first.tolist())) == len(words)


def test_normalization_lowercases_and_strips_punctuation():
    texts = plain(pa.array(["«Éé», it’s A-1!", None]))
    assert [doc.decode().split() for doc in texts] == [["éé", "it", "s", "a", "1"], []]


def test_slice_by_bytes_covers_all_values_and_splits_at_byte_budget():
    values = pa.array(["x" * 4, None, "x" * 50, "", "x" * 4, "x" * 4, "x" * 4])
    assert list(slice_by_bytes(values, 10)) == [slice(0, 3), slice(3, 6), slice(6, 7)]
    assert list(slice_by_bytes(pa.array([], pa.string()))) == []


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS)
def test_bit_parallel_edit_distance_matches_dynamic_programming(left, right):
    assert edit_distance(left, right) == distances(left, right, anchored=True)[-1]
    if left:
        edits, start, end = best_occurrence(left, right)
        assert edits == min(distances(left, right, anchored=False))
        assert edits == distances(left, right[start:end], anchored=True)[-1]
