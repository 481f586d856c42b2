"""Find *stretches*: candidate regions that may contain a repeated passage or its source.

However its edits are distributed, a repeated passage keeps several short n-grams intact, and each
occurs at least twice in the corpus. Text far from any such cluster needs no comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import Columns
from tallyweave.llm.key_counts import (
    KeyCounts,
    count_keys,
    map_counted_blocks,
    materialize_by_block,
    store_blocks,
)
from tallyweave.llm.scratch import ScratchTable
from tallyweave.llm.words import (
    Words,
    ascii_lower,
    ngram_hashes,
    offsets,
    run_bounds,
    mix_bits,
)

SYMBOL_BYTES = 4

_STRETCHES_PER_BLOCK = 2_048


@dataclass(frozen=True)
class PassageSettings:
    """Match thresholds and seed density for repeated passage detection. Lengths are in words.

    Any span of ``dense_words + window - 1`` words shared by two documents has a common minimizer.

    With ``every_holder``, a text is compared with all earlier texts that share enough short
    n-grams, not just the first occurrence of each. The cost is quadratic in the number of texts
    containing a common line.
    """

    min_words: int = 50
    min_identity: float = 0.8
    window: int = 12
    max_gap: int = 50
    every_holder: bool = False

    def __post_init__(self) -> None:
        if min(self.min_words, self.window) < 1 or not 0 < self.min_identity < 1:
            raise ValueError(
                "lengths must be positive, and min_identity between 0 and 1"
            )

    @property
    def edits(self) -> int:
        """The maximum number of edits in a minimum-length passage."""
        return math.floor(round((1 - self.min_identity) * self.min_words, 9))

    @property
    def dense_words(self) -> int:
        """The exact match length guaranteed in every passage, however its edits are distributed."""
        runs = (1 - self.min_identity) * self.min_words + 1
        return math.ceil(round(self.min_identity * self.min_words / runs, 9))

    @property
    def intact_grams(self) -> int:
        """The minimum number of unedited ``dense_words``-grams in a passage, counting overlaps."""
        return max(self.min_words + 1 - (self.edits + 1) * self.dense_words, 1)

    @property
    def margin(self) -> int:
        """How far to search beyond a passage's outermost shared n-grams."""
        return self.min_words + self.edits


class SymbolSequences(Words):
    """Word sequences encoded as 31-bit hashes, each flagged if it starts a ``shared`` n-gram."""

    def __init__(self, packed: Sequence[bytes]) -> None:
        symbols = np.frombuffer(b"".join(packed), np.uint32)
        self.values = (symbols >> 1).view(np.int32)
        self.shared = symbols & 1 > 0
        self.bounds = offsets([len(sequence) // SYMBOL_BYTES for sequence in packed])
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.values)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return mix_bits(self.values.astype(np.uint64))


def find_stretches(texts: DataFrame, settings: PassageSettings) -> ScratchTable:
    """Return each ``stretch`` id and its ``doc_id``, text ``digest``, ``start`` and ``symbols``."""
    blocks = store_blocks(texts, ascii_lower)
    k = settings.dense_words

    def extract_stretches(
        ids: pa.Array, words: Words, counts: list[KeyCounts]
    ) -> Columns:
        hashes = words.hashes()
        shared = words.begin_ngram(k)
        shared[shared] = counts[0].of(ngram_hashes(hashes, k)[shared]) > 0
        rows, starts, ends = stretch_bounds(words, shared, settings)
        symbols = hashes.astype(np.uint32) << 1 | shared
        digests = {
            row: digest(hashes[slice(*words.bounds[row : row + 2])])
            for row in set(rows)
        }
        packed = [symbols[start:end].tobytes() for start, end in zip(starts, ends)]
        return (
            ids.take(rows),
            [digests[row] for row in rows],
            starts - words.bounds[rows],
            packed,
        )

    ngram_counts = count_keys(
        blocks, lambda block: ngram_hashes(block.hashes(), k)[block.begin_ngram(k)]
    )
    schema = "doc_id BIGINT, digest BIGINT, start INT, symbols BINARY"
    stretches_df = map_counted_blocks(blocks, [ngram_counts], extract_stretches, schema)
    stretches_df = stretches_df.withColumn("stretch", F.monotonically_increasing_id())
    stretches = materialize_by_block(
        stretches_df.selectExpr("*", f"stretch div {_STRETCHES_PER_BLOCK} AS block")
    )
    blocks.discard()
    ngram_counts.discard()
    return stretches


def stretch_bounds(
    words: Words, shared: np.ndarray, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each stretch with enough ``shared`` n-grams."""
    positions = np.flatnonzero(shared)
    margin = settings.margin
    n_nearby = np.searchsorted(positions, positions + margin) - np.searchsorted(
        positions, positions - margin
    )
    positions = positions[n_nearby >= settings.intact_grams]
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    starts = np.maximum(positions - margin, words.bounds[rows])
    ends = np.minimum(positions + settings.dense_words + margin, words.bounds[rows + 1])
    bounds = run_bounds(np.cumsum(starts >= np.roll(ends, 1)))
    rows = rows[bounds[:-1]]
    starts = starts[bounds[:-1]]
    ends = ends[bounds[1:] - 1]
    long_enough = ends - starts >= settings.min_words - settings.edits
    return rows[long_enough], starts[long_enough], ends[long_enough]


def digest(hashes: np.ndarray) -> int:
    """Return a content hash that distinguishes texts with the same id."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) >> 1
