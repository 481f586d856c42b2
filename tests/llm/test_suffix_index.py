"""Tests for substring deduplication against brute-force window counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm import suffix_index
from tallyweave.llm.suffix_index import SuffixIndex, remove_repeated_strings
from tallyweave.llm.suffixes import repeated_ranges, sample_pieces
from tests.comparison import executed_plan
from tests.llm.corpora import documents, edge_case_rows, text

TEXTS = st.lists(st.text("ab\x00", min_size=5, max_size=40).map(str.encode), min_size=1)


def duplicate_byte_masks(texts: list[bytes], size: int) -> list[bytearray]:
    """Return a mask per text marking the bytes covered by a window that occurs more than once."""
    counts = Counter(
        doc[i : i + size] for doc in texts for i in range(len(doc) - size + 1)
    )
    masks = [bytearray(len(doc)) for doc in texts]
    for doc, mask in zip(texts, masks):
        for i in range(len(doc) - size + 1):
            if counts[doc[i : i + size]] > 1:
                mask[i : i + size] = b"\x01" * size
    return masks


def collect_results(rows: list[tuple], size: int = 200) -> Counter:
    texts = [(doc or "").encode() for _, doc in rows]
    expected = Counter()
    for (doc_id, _), data, mask in zip(rows, texts, duplicate_byte_masks(texts, size)):
        spans = tuple(run.span() for run in re.finditer(b"\x01+", mask))
        retained = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\x00+", mask)
        )
        expected[doc_id, len(data), sum(mask), spans, retained] += 1
    return expected


def results(df) -> Counter:
    return Counter(
        (*r[:3], tuple(map(tuple, r.spans)), bytes(r.kept)) for r in df.collect()
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_full_suffix_sort_finds_duplicate_windows(texts, size):
    masks = [bytearray(len(doc)) for doc in texts]
    for doc_index, start, end in zip(*repeated_ranges(texts, size)):
        masks[doc_index][start:end] = b"\x01" * (end - start)
    assert masks == duplicate_byte_masks(texts, size)


def test_suffix_sampling_is_sparse_even_for_periodic_text():
    prose = text(random.Random(1), 20_000).encode()
    pieces = sample_pieces([prose, b"z" * 50_000, b"abc" * 9_000], 200)
    piece_counts = Counter(pieces.owner.tolist())
    assert piece_counts[0] < len(prose) / 70 and piece_counts[1] + piece_counts[2] < 10
    assert pieces.reach.sum() == len(prose) + 77_000 - 3 * 199


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = [text(rng, 150, "bb") for _ in range(20)]

    def pad(passage: str) -> str:
        return (
            f"{text(rng, rng.randint(0, 40))}{passage}{text(rng, rng.randint(0, 40))}"
        )

    for size, original in zip(range(190, 210), list(texts)):
        texts.append(pad(original.encode()[size : 2 * size].decode(errors="ignore")))
    boilerplate = text(rng, 60, "cc")
    line = text(rng, 20, "cc")
    half = text(rng, 100)
    texts += [
        pad(boilerplate[rng.randint(0, 90) : -rng.randint(1, 90)]) for _ in range(60)
    ]
    texts += [pad(line) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1].replace("ung ", "ong ", 1), half + half]
    texts += [
        "y" * 199,
        "x" * 200,
        "w" * 201,
        pad("abc" * 67),
        pad("de" * 101),
        pad("é" * 300),
    ]
    # These two texts would duplicate part of a third if matches could cross document boundaries.
    texts += [texts[2][-300:-150], texts[2][-150:]]
    return [*enumerate(texts), *edge_case_rows(1000), (3, text(rng, 90))]


@pytest.mark.parametrize("pieces_per_sort", [3, 512], ids=["in bands", "whole"])
def test_removes_all_bytes_in_duplicate_windows(
    spark, monkeypatch, corpus, pieces_per_sort
):
    monkeypatch.setattr(suffix_index, "PIECES_PER_SORT", pieces_per_sort)
    batches = 1 if pieces_per_sort == 3 else 4
    deduplicated_df = remove_repeated_strings(documents(spark, corpus), batches=batches)
    assert results(deduplicated_df) == collect_results(corpus)


def test_levels_merge_geometrically_and_deduplicate_across_batches(spark):
    rng = random.Random(3)
    index = SuffixIndex(spark, min_bytes=20)
    level_sizes = []
    rows = [(n, "".join(rng.choices("ab", k=300))) for n in range(10)]
    assert index.without_repeats().collect() == []
    for start in range(0, 10, 2):
        index.add(documents(spark, rows[start : start + 2]))
        level_sizes.append([round(level.size / 562) for level in index.levels])
        if start in (0, 8):
            assert results(index.without_repeats()) == collect_results(
                rows[: start + 2], 20
            )
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    older_df, newer_df = (level.array.rows for level in index.levels)
    assert "Exchange" not in executed_plan(
        newer_df.join(older_df.hint("merge"), "prefix")
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, []), batches=3).collect() == []
