"""Deobfuscate words disguised by leetspeak, inserted separators or repeated letters.

Uses a noisy channel model. Each candidate decoding of a suspicious span is a path through a
lattice, with a cost for each edit it assumes. A character language model trained on the corpus
scores the letters on each path, and the Viterbi algorithm finds the exact minimum-cost path.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    Columns,
    map_batches,
    share,
    slice_by_bytes,
    sanitize_text,
    with_text_columns,
)
from tallyweave.llm.words import Words, concat_ranges, run_bounds, encode_utf8

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "il",
    "|": "il",
}
# Separators inserted between letters to obfuscate a word.
SPACERS = ".-_*~"

# Channel model costs, as negative natural log probabilities.
LOOKALIKE_COST = 0.5
SPACER_COST = 0.3
REPEAT_COST = 1.0
DOUBLE_COST = 4.0
LITERAL_SIGN_COST = 5.0

# UTF-8 bytes map to 32 symbols: 0 for word boundaries, a to z, and five for non-ASCII bytes.
_ORDER, _BITS = 4, 5
_BYTE_TO_SYMBOL = bytes(
    27 + b % 5 if b > 127 else b - 96 if 97 <= b <= 122 else 0 for b in range(256)
)
_CONTEXT_MASK = (1 << _BITS * (_ORDER - 1)) - 1
_MAX_REMEMBERED = 1 << 16
_MAX_REMEMBERED_BYTES = 64
_MIN_BACKOFF = 0.05
_MIN_SPACED_LETTERS = 3
# Most spaces are intentional, so merging two words requires this much log-likelihood gain.
_MIN_JOIN_GAIN = 4.0
_BREAKS = SPACERS + string.whitespace
_IS_BREAK = bytes(chr(b) in _BREAKS for b in range(256))

_LETTER, _SIGN, _INNER_SIGN = 1, 2, 4
_INNER_SIGNS = SPACERS + "!"
_SIGN_KINDS = dict.fromkeys(LOOKALIKES, _SIGN) | dict.fromkeys(
    _INNER_SIGNS, _INNER_SIGN
)
_BYTE_TO_KIND = bytes(
    _LETTER if _BYTE_TO_SYMBOL[b] else _SIGN_KINDS.get(chr(b), 0) for b in range(256)
)


class CharacterModel:
    """Character 4-gram language model with Witten-Bell smoothing and a fixed size of 4 MB."""

    def __init__(self, counts: np.ndarray) -> None:
        vocab_size = 1 << _BITS
        probs = np.full(vocab_size, 1 / vocab_size)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[vocab_size] * order).sum(0)
            total = ngram_counts.sum(-1, keepdims=True)
            n_distinct = (ngram_counts > 0).sum(-1, keepdims=True)
            weight = np.minimum(
                total / np.maximum(total + n_distinct, 1), 1 - _MIN_BACKOFF
            )
            probs = weight * ngram_counts / np.maximum(total, 1) + (1 - weight) * probs
        self._costs = array("f", (-np.log(probs)).astype(np.float32).tobytes())
        self._decoded: dict[bytes, bytes] = {}

    def extend(self, context: int, byte: int) -> tuple[int, float]:
        """Return the next context and the cost of appending ``byte``. Words start at context 0."""
        symbol = _BYTE_TO_SYMBOL[byte]
        if not symbol:
            return 0, self._costs[context << _BITS] if context else 0.0
        ngram = context << _BITS | symbol
        return ngram & _CONTEXT_MASK, self._costs[ngram]

    def gains(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the cost saved by deleting each range (a letter or word gap) independently."""
        costs, contexts = np.frombuffer(self._costs, np.float32), np.zeros(
            len(starts), np.int32
        )
        in_word = np.ones(len(starts), np.bool_)
        for lag in range(_ORDER - 1):
            prev_symbols = symbols[starts - lag - 1] * in_word
            contexts |= prev_symbols.astype(np.int32) << _BITS * lag
            in_word = prev_symbols > 0
        observed = contexts << _BITS | symbols[starts]
        gains = costs[observed]
        in_word = np.ones(len(starts), np.bool_)
        observed *= symbols[starts] > 0
        for lead in range(_ORDER - 1):
            next_symbols = symbols[ends + lead]
            observed, contexts = (
                (c & _CONTEXT_MASK) << _BITS | next_symbols
                for c in (observed, contexts)
            )
            gains += (costs[observed] - costs[contexts]) * in_word
            in_word &= next_symbols > 0
        return gains

    def decode(self, span: bytes) -> bytes:
        """Return the most likely original of a lowercase span, using Viterbi without pruning."""
        costs, paths = self._costs, {0: (0.0, ())}
        for candidates in chain(build_lattice(span), [[(b" ", 0.0)]]):
            prev_paths, paths = paths.items(), {}
            for emitted, channel_cost in candidates:
                symbol = _BYTE_TO_SYMBOL[emitted[0]] if emitted else 0
                for state, (cost, backpointer) in prev_paths:
                    cost += channel_cost
                    if emitted and (ngram := state << _BITS | symbol):
                        state = ngram & _CONTEXT_MASK if symbol else 0
                        cost = cost + costs[ngram]
                    if state not in paths or cost < paths[state][0]:
                        paths[state] = cost, (emitted, backpointer)
        backtrace, backpointer = [], paths[0][1][1]
        while backpointer:
            emitted, backpointer = backpointer
            backtrace.append(emitted)
        return b"".join(reversed(backtrace))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase each text and decode its suspicious spans. Nulls become empty strings."""
        encoded_texts = encode_utf8(pc.utf8_lower(texts))
        words, decode = Words(encoded_texts), self._recall
        starts, ends = _find_suspicious_spans(words, self)
        text_indices = np.searchsorted(words.text_starts, starts, side="right") - 1
        bounds = run_bounds(text_indices).tolist()
        for low, high in zip(bounds, bounds[1:]):
            text_idx = text_indices[low]
            segments, pos = [], words.text_starts[text_idx]
            for start, end in zip(starts[low:high].tolist(), ends[low:high].tolist()):
                segments += words.data[pos:start], decode(words.data[start:end])
                pos = end
            encoded_texts[text_idx] = b"".join(
                [*segments, words.data[pos : words.text_starts[text_idx + 1] - 1]]
            )
        return pa.array(encoded_texts, pa.string())

    def _recall(self, span: bytes) -> bytes:
        """Decode a span, caching short spans because they recur frequently on a worker."""
        if len(span) > _MAX_REMEMBERED_BYTES:
            return self.decode(span)
        if span not in self._decoded:
            if len(self._decoded) >= _MAX_REMEMBERED:
                self._decoded.clear()
            self._decoded[span] = self.decode(span)
        return self._decoded[span]


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train on within-word character n-grams of ``text``. Empty input gives a uniform model."""
    n_bins = 1 << _BITS * _ORDER

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = np.zeros(n_bins, np.int64)
        for chunk in slice_by_bytes(batch["text"]):
            counts += np.bincount(_char_ngrams(batch["text"][chunk]), minlength=n_bins)
        observed_ngrams = np.flatnonzero(counts[1:]) + 1
        yield observed_ngrams, counts[observed_ngrams]

    partial_counts = map_batches(
        docs.select(sanitize_text()), count_ngrams, "gram INT, n BIGINT"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return CharacterModel(
        np.bincount(totals["gram"].to_numpy(), totals["n"].to_numpy(), n_bins)
    )


def with_restored_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace the ``restored`` column. See :meth:`CharacterModel.restore`."""
    broadcast = share(docs, model)
    return with_text_columns(
        docs, lambda texts: [broadcast.value.restore(texts)], "restored STRING"
    )


def build_lattice(span: bytes) -> Iterator[list[tuple[bytes, float]]]:
    """Yield the candidate originals and their channel costs for each byte of ``span``."""
    trailing_punct_start = len(span.rstrip(_INNER_SIGNS.encode() + b",;:?"))
    for pos, byte in enumerate(span):
        literal, char = bytes([byte]), chr(byte)
        candidates = [(literal, LITERAL_SIGN_COST if char in LOOKALIKES else 0.0)]
        candidates += [
            (letter.encode(), LOOKALIKE_COST) for letter in LOOKALIKES.get(char, "")
        ]
        if pos >= trailing_punct_start:
            candidates = [(literal, 0.0)]
        elif char in _BREAKS:
            candidates.append((b"", SPACER_COST))
        elif pos and span[pos - 1] == byte < 128 and _BYTE_TO_KIND[byte]:
            in_long_run = literal * 3 in span[max(pos - 2, 0) : pos + 2]
            candidates.append((b"", REPEAT_COST if in_long_run else DOUBLE_COST))
        yield candidates


def _char_ngrams(texts: pa.Array) -> np.ndarray:
    """Pack each symbol with up to three preceding ones in its word. Repeated separators give 0."""
    data = b" ".join([b"", *encode_utf8(pc.utf8_lower(texts)), b""]).translate(
        _BYTE_TO_SYMBOL
    )
    symbols = np.frombuffer(data, np.uint8)
    ngrams = symbols.astype(np.int32)
    prev_symbols = np.roll(symbols, 1)
    for lag in range(1, _ORDER):
        ngrams |= prev_symbols.astype(np.int32) << _BITS * lag
        prev_symbols = np.roll(symbols, lag + 1) * (prev_symbols > 0)
    return ngrams


def _find_suspicious_spans(
    words: Words, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of words with possible leetspeak, repeated letters or splits."""
    symbols = np.frombuffer(words.data.translate(_BYTE_TO_SYMBOL), np.uint8)
    data = np.frombuffer(words.data, np.uint8)
    kinds = np.frombuffer(words.data.translate(_BYTE_TO_KIND), np.uint8)
    before = kinds[:-2]
    kind = kinds[1:-1]
    after = kinds[2:]
    is_leetspeak = (kind == _SIGN) & ((before | after) & _LETTER > 0)
    is_inner_punct = (kind == _INNER_SIGN) & (
        (after == _LETTER) | (before | after == _LETTER | _SIGN)
    )
    is_tripled = (
        (kind == _LETTER) & (data[:-2] == data[1:-1]) & (data[2:] == data[1:-1])
    )
    is_suspicious = np.zeros(len(words), np.bool_)
    suspicious_offsets = np.flatnonzero(is_leetspeak | is_inner_punct | is_tripled) + 1
    is_suspicious[
        np.searchsorted(words.starts, suspicious_offsets, side="right") - 1
    ] = True

    # A word with one doubled letter has only two decodings, so the gain determines the best one.
    repeat_offsets = np.flatnonzero((kind == _LETTER) & (data[:-2] == data[1:-1])) + 1
    word_indices = np.searchsorted(words.starts, repeat_offsets, side="right") - 1
    is_suspicious[
        word_indices[
            model.gains(symbols, repeat_offsets, repeat_offsets + 1) > DOUBLE_COST
        ]
    ] = True
    is_suspicious[word_indices[1:][np.diff(word_indices) == 0]] = True

    continues_span = np.zeros(len(words) + 1, np.bool_)
    left, right = np.searchsorted(
        words.starts, _find_word_splits(words, kinds, symbols, model), side="right"
    )
    continues_span[concat_ranges(left, right - left)] = True
    span_bounds = np.flatnonzero(~continues_span)
    first_words = span_bounds[:-1]
    lengths = np.diff(span_bounds)
    needs_decoding = (lengths > 1) | is_suspicious[first_words]
    return (
        words.starts[first_words[needs_decoding]],
        words.ends[(first_words + lengths - 1)[needs_decoding]],
    )


def _find_word_splits(
    words: Words, kinds: np.ndarray, symbols: np.ndarray, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets around each gap between spaced letters or within a likely word."""
    in_token = kinds & (_LETTER | _SIGN) > 0
    token_bounds = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = token_bounds[::2]
    ends = token_bounds[1::2]
    hard_boundaries = np.flatnonzero(
        ~(in_token | np.frombuffer(words.data.translate(_IS_BREAK), np.bool_))
    )
    can_merge = np.ones(len(starts) + 1, np.bool_)
    can_merge[
        np.searchsorted(starts, np.append(hard_boundaries, words.text_starts))
    ] = False
    # Spaced-out letters may also be repeated.
    data = np.frombuffer(words.data, np.uint8)
    can_merge = can_merge[1:-1]
    is_single_char = (data[starts] == data[ends - 1]) & (
        data[starts] == data[(starts + ends) // 2]
    )
    is_spaced = can_merge & is_single_char[:-1] & is_single_char[1:]
    run_lengths = np.diff(run_bounds(is_spaced))
    is_spaced &= np.repeat(run_lengths + 1 >= _MIN_SPACED_LETTERS, run_lengths)
    gap_starts, gap_ends = ends[:-1], starts[1:]
    can_merge &= (symbols[gap_starts - 1] > 0) & (symbols[gap_ends] > 0)
    is_split = is_spaced | can_merge & (
        model.gains(symbols, gap_starts, gap_ends) > _MIN_JOIN_GAIN
    )
    return gap_starts[is_split] - 1, gap_ends[is_split]
