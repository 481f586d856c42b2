"""Detect test set contamination in documents using approximate string matching.

An item with a budget of ``e`` word edits is split into ``e + 1`` pieces. By the pigeonhole
principle at least one piece matches exactly, so looking up the pieces finds every occurrence, and
edit distance only needs to be computed around those hits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    share,
    slice_by_bytes,
    sanitize_text,
    with_text_columns,
)
from tallyweave.llm.edit_distance import best_occurrence
from tallyweave.llm.scratch import materialize
from tallyweave.llm.words import (
    Words,
    index_in,
    ngram_hashes,
    plain,
    concat_ranges,
    run_bounds,
)

MAX_EDIT_PERCENT = 20
SHARD_BYTES = 16 << 20

_BYTES_PER_ITEM = 200
_LEAKS_TYPE = "ARRAY<STRUCT<item_id: BIGINT, start: INT, end: INT, edits: INT>>"


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``leaks`` array of the test items found in each ``text`` and a ``contaminated`` flag.

    ``items`` has an integer ``item_id`` and a ``text``. Texts are compared word by word, ignoring
    case and punctuation. An item leaks if its edit distance to a passage (word insertions,
    deletions and substitutions) is at most ``max_edit_percent`` of its length, rounded down. Each
    leak reports the item's closest passage, the first on ties: its zero-based ``start`` and ``end``
    word offsets and its number of ``edits``.

    Null and wordless texts never match, items are deduplicated, each row of ``docs`` is checked
    independently, and existing ``leaks`` and ``contaminated`` columns are replaced. Empty ``docs``
    returns no rows, and empty ``items`` produces no leaks. Texts are never split, so a task needs
    a few dozen times the size of its longest text in memory.

    The items are sized and broadcast in shards of about ``shard_bytes``. The corpus is scanned
    once per shard and never shuffled.
    """
    if not 0 <= max_edit_percent < 100:
        raise ValueError("max_edit_percent must be from 0 to 99")
    valid_items = items.select(F.col("item_id").cast("long"), sanitize_text()).dropna(
        subset="text"
    )
    items_table = materialize(
        valid_items.distinct(), size=F.sum(F.octet_length("text") + _BYTES_PER_ITEM)
    )
    num_shards = max(math.ceil((items_table.found["size"] or 0) / shard_bytes), 1)
    item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))

    docs = docs.drop("contaminated").withColumn("leaks", F.array().cast(_LEAKS_TYPE))
    for shard in range(num_shards):
        index = _PieceIndex(
            items_table.rows.filter(item_shard == shard).toArrow(), max_edit_percent
        )
        docs = _search_shard(materialize(docs).rows if shard else docs, index)
    items_table.discard()
    return docs.withColumn("contaminated", F.size("leaks") > 0)


def without_leaks(
    docs: DataFrame, items: DataFrame, max_edit_percent: int = MAX_EDIT_PERCENT
) -> DataFrame:
    """Drop the rows that :func:`with_leaks` flags as contaminated, leaving the rest unchanged."""
    flagged_df = with_leaks(
        docs.select(F.struct("*").alias("row"), "text"), items, max_edit_percent
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def _search_shard(docs: DataFrame, index: _PieceIndex) -> DataFrame:
    broadcast_index = share(docs, index)
    # Hold this shard's leaks in "contaminated", which was dropped earlier and so cannot collide.
    matches_df = with_text_columns(
        docs,
        lambda texts: [broadcast_index.value.search(texts)],
        f"contaminated {_LEAKS_TYPE}",
    )
    merged_leaks = F.sort_array(F.concat("leaks", "contaminated"))
    return matches_df.withColumn("leaks", merged_leaks).drop("contaminated")


class _PieceIndex:
    """Inverted index of test item pieces, keyed by word count and then by hash."""

    def __init__(self, items: pa.Table, max_edit_percent: int) -> None:
        self.ids = items["item_id"].to_pylist()
        self.items: list[np.ndarray] = []
        texts = items["text"].combine_chunks()
        for chunk in slice_by_bytes(texts):
            words = Words(plain(texts[chunk]))
            self.items += np.split(words.hashes(), words.bounds[1:-1])
        self.budgets = [len(item) * max_edit_percent // 100 for item in self.items]

        pieces_by_length = defaultdict(list)
        for item_idx, (item, budget) in enumerate(zip(self.items, self.budgets)):
            piece_bounds = np.arange(budget + 2) * len(item) // (budget + 1)
            for length in set(np.diff(piece_bounds).tolist()) - {0}:
                offsets = piece_bounds[:-1][np.diff(piece_bounds) == length]
                hashes = ngram_hashes(item, length)[offsets]
                pieces_by_length[length].append(
                    (hashes, np.full(len(offsets), item_idx), offsets)
                )
        self.pieces = {}
        for length, entries in pieces_by_length.items():
            hashes, item_indices, offsets = map(np.concatenate, zip(*entries))
            order = np.argsort(hashes)
            bounds = run_bounds(hashes[order])
            self.pieces[length] = (
                hashes[order[bounds[:-1]]],
                bounds,
                item_indices[order],
                offsets[order],
            )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaks as ``(item_id, start, end, edits)`` tuples."""
        words = Words(plain(texts))
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, hits in self._hits(words, hashes).items():
            document = hashes[bounds[text_idx] : bounds[text_idx + 1]]
            for item_idx, starts in self._implied_starts(hits).items():
                edits, start, end = self._closest(item_idx, document, starts)
                if edits <= self.budgets[item_idx]:
                    leaks[text_idx].append((self.ids[item_idx], start, end, edits))
        return leaks

    def _hits(self, words: Words, hashes: np.ndarray) -> dict[int, list[tuple]]:
        """Return exact piece matches and their word offsets, grouped by text and piece length."""
        hits = defaultdict(list)
        for length, (keys, *_) in self.pieces.items():
            key_indices = index_in(ngram_hashes(hashes, length), keys)
            positions = np.flatnonzero(key_indices >= 0)
            text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
            bounds = run_bounds(text_indices)
            for text_idx, text_hits in zip(
                text_indices[bounds[:-1]].tolist(), np.split(positions, bounds[1:-1])
            ):
                hits[text_idx].append(
                    (length, key_indices[text_hits], text_hits - words.bounds[text_idx])
                )
        return hits

    def _implied_starts(self, hits: list[tuple]) -> dict[int, set[int]]:
        """Return candidate start offsets per item, assuming no indels before the matched piece."""
        starts = defaultdict(set)
        for length, key_indices, positions in hits:
            _, bounds, item_indices, offsets = self.pieces[length]
            pieces_per_key = bounds[key_indices + 1] - bounds[key_indices]
            piece_indices = concat_ranges(bounds[key_indices], pieces_per_key)
            candidate_starts = (
                np.repeat(positions, pieces_per_key) - offsets[piece_indices]
            )
            for item_idx, start in zip(
                item_indices[piece_indices].tolist(), candidate_starts.tolist()
            ):
                starts[item_idx].add(start)
        return starts

    def _closest(
        self, item_idx: int, document: np.ndarray, starts: set[int]
    ) -> tuple[int, int, int]:
        item = self.items[item_idx].tolist()
        budget = self.budgets[item_idx]
        best = (len(item), 0, 0)
        for low, high in _merged_windows(sorted(starts), budget, len(item) + budget):
            edits, start, end = best_occurrence(item, document[low:high].tolist())
            best = min(best, (edits, low + start, low + end))
            if edits == 0:
                break
        return best


def _merged_windows(
    starts: list[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield windows around ascending start positions, merging any that overlap."""
    low = high = None
    for start in starts:
        if high is not None and start - before > high:
            yield low, high
            low = None
        low = max(start - before, 0) if low is None else low
        high = start + after
    yield low, high
