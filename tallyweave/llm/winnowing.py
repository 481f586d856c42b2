"""Document fingerprinting by winnowing, using only native Spark expressions.

Each k-gram of words gets a cyclic-polynomial rolling hash. The minimum of every ``window``
consecutive hashes is kept with its position as a *mark* (Schleimer, Wilkerson and Aiken, 2003). Two
texts that share ``window + k - 1`` consecutive words are guaranteed to share a mark in that
passage, and texts of at least ``k`` words with no common k-gram share no marks.

In runs of more than ``MAX_WORD_CHARS`` non-whitespace characters, each character counts as a word.
Chinese, minified code and encoded data are therefore winnowed by character k-grams.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K_WORDS = 3
WINDOW = 4
MAX_WORD_CHARS = 20

_WORD = rf"(?<!\S)\S{{1,{MAX_WORD_CHARS}}}+(?!\S)|\S"
_POSITION_MASK = (1 << 31) - 1


def with_fingerprints(
    docs: DataFrame, k: int = K_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add or replace the ``marks`` column with the :func:`winnow` fingerprint of each ``text``.

    Rows are processed independently, so there is no shuffle, duplicate rows get identical marks and
    empty input returns no rows. Texts are never split, so a task needs memory of a few dozen times
    the size of its longest text.
    """
    return docs.withColumn("marks", winnow(F.col("text"), k, window))


def winnow(text: Column, k: int = K_WORDS, window: int = WINDOW) -> Column:
    """Return a text's fingerprint as an array of ``(position, hash)`` marks, ordered by position.

    Words are split on ASCII whitespace and lowercased, and positions are zero-based word indices.
    A text shorter than one window still gets its minimum hash, and a text with fewer than ``k``
    words gets a single hash of those words. Null text or text with no words gets no marks.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")
    return _let(
        rolling_hashes(text, k), lambda hashes: select_window_minima(hashes, window)
    )


def rolling_hashes(text: Column, k: int) -> Column:
    """Return the rolling hash of each k-gram of words.

    The recurrence is ``h[i + 1] = rotate(h[i]) ^ rotate(word[i], k) ^ word[i + k]``. Array functions
    carry no state between elements, so each hash is computed from the closed form instead.
    """
    lowercased = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    words = F.regexp_extract_all(lowercased, F.lit(_WORD), 0)

    def hash_kgrams(word_hashes: Column) -> Column:
        def hash_kgram(first: Column, start: Column) -> Column:
            rest = [
                F.nvl(F.get(word_hashes, start + step), F.lit(0))
                for step in range(1, k)
            ]
            rotated = [
                _rotate_left(word_hash, k - 1 - step)
                for step, word_hash in enumerate([first, *rest])
            ]
            return reduce(Column.bitwiseXOR, rotated)

        return F.transform(_window_start_values(word_hashes, k), hash_kgram)

    return _let(F.transform(words, lambda word: F.xxhash64(word)), hash_kgrams)


def select_window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct marks for each sliding window's minimum hash, rightmost on ties.

    Hashes are compared by their upper 33 bits. The lower bits of the sort key hold the inverted
    position, so a single minimum both breaks ties and identifies the position.
    """

    def to_sort_key(hash_value: Column, position: Column) -> Column:
        return hash_value.bitwiseOR(_POSITION_MASK) - position

    def find_minima(sort_keys: Column) -> Column:
        def find_window_min(first: Column, start: Column) -> Column:
            rest = [F.get(sort_keys, start + step) for step in range(1, window)]
            return F.least(first, *rest) if rest else first

        return F.array_distinct(
            F.transform(_window_start_values(sort_keys, window), find_window_min)
        )

    def to_mark(min_key: Column) -> Column:
        position = F.bitwise_not(min_key).bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            position.alias("position"), F.get(hashes, position).alias("hash")
        )

    return F.transform(_let(F.transform(hashes, to_sort_key), find_minima), to_mark)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def digest(marks: Column) -> Column:
    """Return a deterministic 16-digit hexadecimal digest of a fingerprint."""
    return F.lower(F.lpad(F.hex(F.xxhash64(marks)), 16, "0"))


def serialize_fingerprint(marks: Column) -> Column:
    """Serialize a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = F.transform(
        marks, lambda mark: F.concat_ws(":", mark["position"], F.hex(mark["hash"]))
    )
    return F.concat_ws(" ", pairs)


def parse_fingerprint(fingerprint: Column) -> Column:
    """Parse the output of :func:`serialize_fingerprint` back into an array of marks."""

    def parse_mark(pair: Column) -> Column:
        position = F.substring_index(pair, ":", 1).cast("int")
        hash_value = F.conv(F.substring_index(pair, ":", -1), 16, -10).cast("long")
        return F.struct(position.alias("position"), hash_value.alias("hash"))

    return F.transform(F.array_remove(F.split(fingerprint, " "), ""), parse_mark)


def _window_start_values(values: Column, length: int) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - (length - 1), F.lit(1)))


def _rotate_left(value: Column, bits: int) -> Column:
    if bits % 64 == 0:
        return value
    return F.shiftleft(value, bits % 64).bitwiseOR(
        F.shiftrightunsigned(value, -bits % 64)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside a lambda."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
