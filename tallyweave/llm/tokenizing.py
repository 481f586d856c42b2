"""Encode texts as packed token ids using a vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyweave.llm.batches import share, with_text_columns
from tallyweave.llm.words import Words, offsets, concat_ranges, encode_utf8

MAX_CACHED_TOKENS = 10_000_000

_WORDS_PER_CALL = 128
_DIVIDER = b"\x01"
_PROBE = "The  cat's 12 toys,\n\tÉté is Here.\x0b\x0c\r(x) ".encode()
_BRACKETED = re.compile(r"[<\[][^\s.,]*")

# Maps texts to a flat array of token ids and the token count of each text.
_Encode = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]


class Encoder:
    """A tokenizer that appends ``end_id`` to every text and packs each id into ``id_bytes`` bytes.

    The vocabulary is read on the driver and broadcast. Tokenizer calls dominate the cost, so a
    probe string determines which can be avoided. If the tokenizer ignores whitespace, texts are
    encoded word by word and each worker caches the results. If it also ignores case and splits off
    punctuation, ``Word,`` reuses the cached ids of ``word`` and ``,``.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = Tokenizer.from_str(self._definition)
        self.id_bytes = (
            2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._divider = _encode_text(tokenizer, _DIVIDER)

        def matches_probe_ids(words: Sequence[bytes]) -> bool:
            return _encode_text(tokenizer, _PROBE) == [
                i for word in words for i in _encode_text(tokenizer, word)
            ]

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = all(
            map(_BRACKETED.fullmatch, added_tokens)
        ) and matches_probe_ids(_PROBE.split())
        self._by_bare_word = self.by_word and matches_probe_ids(
            list(map(_normalize_word, _PROBE.split()))
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by ``end_id``, as little-endian unsigned integers."""
        ids, token_counts = self._encode(encode_utf8(texts))
        terminator = self.end_id.to_bytes(self.id_bytes, "little")
        return [
            ids[start:end].tobytes() + terminator
            for start, end in pairwise(offsets(token_counts).tolist())
        ]

    @cached_property
    def _encode(self) -> _Encode:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        dtype = f"<u{self.id_bytes}"
        # Capturing ``self`` in a closure would create a reference cycle, keeping the tokenizer and
        # its caches in worker memory after the job until the cyclic garbage collector runs.
        separator_ids = self._divider

        def encode_individually(
            texts: Sequence[bytes],
        ) -> tuple[np.ndarray, np.ndarray]:
            encoded = [_encode_text(tokenizer, text) for text in texts]
            token_counts = np.fromiter(map(len, encoded), np.int64)
            return np.fromiter(chain.from_iterable(encoded), dtype), token_counts

        def encode_batched(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
            batch_starts = range(0, len(words), _WORDS_PER_CALL)
            batches = (words[start : start + _WORDS_PER_CALL] for start in batch_starts)
            ids, _ = encode_individually(
                [(b" %b " % _DIVIDER).join([*batch, b""]) for batch in batches]
            )
            is_separator = np.isin(ids, separator_ids)
            if len(separator_ids) != 1 or is_separator.sum() != len(words):
                return encode_individually(words)
            return (
                ids[~is_separator],
                np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            )

        if not self.by_word:
            return encode_individually
        word_cache = _WordCache(encode_batched, dtype, MAX_CACHED_TOKENS)
        if not self._by_bare_word:
            return word_cache
        # Raw words are cheap to rebuild from normalized ones, so the outer cache is smaller.
        capacity = MAX_CACHED_TOKENS // 5
        return _WordCache(
            lambda words: word_cache(list(map(_normalize_word, words))), dtype, capacity
        )


def with_token_ids(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add or replace the ``ids`` column with the packed token ids of the full ``text``.

    The end id is the only special token added. Null or empty text encodes to just the end id.
    """
    broadcast_encoder = share(docs, encoder)
    return with_text_columns(
        docs, lambda texts: [broadcast_encoder.value.encode(texts)], "ids BINARY"
    )


class _WordCache:
    """Encodes texts using a per-word cache that is cleared when it exceeds ``capacity`` tokens."""

    def __init__(self, encode_misses: _Encode, kind: str, capacity: int) -> None:
        self._encode_new = encode_misses
        self._kind = kind
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        """Clear the cache, which maps sorted word hashes to ranges of token ids in the pool."""
        self._hashes, self._pool = np.empty(0, np.uint64), np.empty(0, self._kind)
        self._starts = self._sizes = np.empty(0, np.int32)

    def __call__(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pool) > self._capacity:
            self._forget()
        words = Words(texts)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        slots = np.searchsorted(self._hashes, hashes)
        is_miss = slots == np.searchsorted(self._hashes, hashes, side="right")
        ids, token_counts = self._encode_new(words.spell(word_indices[is_miss]))
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[is_miss])
        self._starts = np.insert(
            self._starts, slots[is_miss], len(self._pool) + offsets(token_counts)[:-1]
        )
        self._sizes = np.insert(self._sizes, slots[is_miss], token_counts)
        self._pool = np.concatenate([self._pool, ids])

        slots += np.cumsum(is_miss) - is_miss
        token_counts = self._sizes[slots][codes]
        ids = self._pool[concat_ranges(self._starts[slots][codes], token_counts)]
        return ids, np.diff(offsets(token_counts)[words.bounds])


def _normalize_word(word: bytes) -> bytes:
    """Lowercase a leading ASCII capital and split off a trailing comma or period."""
    if word[:2].isalpha():
        word = word[:1].lower() + word[1:]
    return (
        word[:-1] + b" " + word[-1:]
        if word[-1] in b".," and word[-2:-1].isalpha()
        else word
    )


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
