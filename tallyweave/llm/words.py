"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
)
_LONG_WORD_BYTES = 64
# The multipliers of the SplitMix64 generator.
_MIX_1, _MIX_2 = np.uint64([0xBF58476D1CE4E5B9, 0x94D049BB133111EB])


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8; a null is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def ascii_lower(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 with A-Z lower-cased, which moves no byte."""
    return [text.lower() for text in encode_utf8(texts)]


def plain(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 in lower case, with spaces for all but letters, marks and digits."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return [text.translate(_PUNCTUATION_TO_SPACE) for text in encode_utf8(lowered)]


class Words:
    """The words of several texts, which ASCII white space separates.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and has
    the ``counts[t]`` words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        inside = np.frombuffer(self.data.translate(_IS_WORD_BYTE), np.bool_)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """The position of each word in its text, from 0."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def begin_ngram(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on all lie in one text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self)) >= n

    def eight_bytes(self, starts: np.ndarray) -> np.ndarray:
        """The eight bytes from each offset, as little-endian integers."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[starts]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        sizes = self.ends - self.starts
        first = self.eight_bytes(self.starts) & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix_bits(mix_bits(first) + sizes.astype(np.uint64))
        longer = np.flatnonzero(sizes > 8)
        for skip in range(8, _LONG_WORD_BYTES, 8):
            left = sizes[longer] - skip
            part = (
                self.eight_bytes(self.starts[longer] + skip)
                & LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix_bits(hashes[longer] ^ part)
            longer = longer[left > 8]
        hashes[longer] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spell(longer)), np.uint64
        )
        return hashes

    def spell(self, chosen: np.ndarray) -> list[bytes]:
        """The bytes of the chosen words."""
        spans = zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())
        return [self.data[start:end] for start, end in spans]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on, or of as many as the array still has.

    Two overlapping runs make a longer one, so it takes only about log2(n) passes.
    """
    grams, length = hashes.copy(), 1
    while length < n:
        step = min(length, n - length)
        grams[:-step] = mix_bits(grams[:-step]) + grams[step:]
        length += step
    return grams


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive ranges starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.ones(len(values) + 1, np.bool_)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    bounds = run_bounds(values)
    return values[bounds[:-1]], np.diff(bounds)


def index_in(values: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """The position of each value among the ``distinct`` ones, or -1."""
    return pd.Index(distinct).get_indexer(values)
