"""Word shingle sets of documents, with the signatures needed for a set similarity join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import Columns, rows_to_columns
from tallyweave.llm.key_counts import (
    KeyCounts,
    count_keys,
    map_counted_blocks,
    store_blocks,
)
from tallyweave.llm.scratch import materialize
from tallyweave.llm.words import Words, ascii_lower, ngram_hashes, offsets
from tallyweave.operators.joins import lookup

BITMAP_BITS = 2_048

_SHINGLE_SCHEMA = """doc_id BIGINT, size BIGINT, digest BINARY,
    shingles BINARY, bitmap BINARY, prefix ARRAY<BIGINT>, shared BIGINT"""
_SET_COLUMNS = ("shingles", "bitmap", "prefix", "shared")


@dataclass(frozen=True)
class ShingleSets:
    """The distinct candidate sets for a similarity join, and the mapping of documents to sets.

    ``members`` has a row per document: ``doc_id``, the ``size`` of its set and the set's ``id``,
    which is the minimum id of the documents with that set.

    ``sets`` has ``id``, ``size``, the sorted hashes of the ``shingles``, a ``bitmap`` in which
    each hash flips one bit, the number of shingles ``shared`` with any other document, and the
    ``prefix`` for prefix filtering: enough of the rarest shared shingles that the prefixes of two
    similar sets must overlap.
    """

    members: DataFrame
    sets: DataFrame


def build_shingle_sets(docs: DataFrame, words: int, min_percent: int) -> ShingleSets:
    """Compute shingle document frequencies and prune sets with too few shared shingles to match."""
    blocks = store_blocks(docs, ascii_lower)
    shingle_counts = count_keys(
        blocks, lambda block: distinct_shingles(block, words)[0]
    )
    signature_fn = partial(_compute_block_signatures, n=words, min_percent=min_percent)
    signatures = materialize(
        map_counted_blocks(blocks, [shingle_counts], signature_fn, _SHINGLE_SCHEMA)
    ).rows
    blocks.discard()
    shingle_counts.discard()

    candidates = signatures.filter(F.isnotnull("digest"))
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name) for name in ("size", *_SET_COLUMNS)
    )
    sets = materialize(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("id"), *agg_exprs)
    ).rows
    members = lookup(
        candidates.select("doc_id", "size", "digest"), sets["digest", "id"], ["digest"]
    )
    singletons = signatures.filter(F.isnull("digest")).selectExpr(
        "doc_id", "size", "doc_id AS id"
    )
    return ShingleSets(
        members.drop("digest").unionByName(singletons), sets.drop("digest")
    )


def distinct_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the per-text offsets."""
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, n)
    is_start = words.begin_ngram(n)
    for short_row in np.flatnonzero((words.counts > 0) & (words.counts < n)).tolist():
        start, end = words.bounds[short_row : short_row + 2]
        shingles[start], is_start[start] = ngram_hashes(hashes[start:end], n)[0], True
    shingles = shingles[is_start]
    bounds = offsets(is_start)[words.bounds]
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, np.bool_)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], offsets(is_new)[bounds]


def _compute_block_signatures(
    ids: pa.Array, words: Words, counts: list[KeyCounts], n: int, min_percent: int
) -> Columns:
    shingles, bounds = distinct_shingles(words, n)
    other_doc_counts = counts[0].of(shingles)
    shared_counts = np.diff(offsets(other_doc_counts > 0)[bounds]).tolist()
    rows, seen_digests = [], set()
    for doc_id, (start, end), n_shared in zip(
        ids.to_pylist(), pairwise(bounds.tolist()), shared_counts
    ):
        doc_shingles = shingles[start:end]
        digest = None
        signature = (None,) * len(_SET_COLUMNS)
        min_overlap = -(-len(doc_shingles) * min_percent // 100)
        if doc_id is not None and n_shared >= min_overlap > 0:
            digest = xxhash.xxh3_128_digest(doc_shingles)
        if digest and digest not in seen_digests:
            seen_digests.add(digest)
            rarest_first = doc_shingles[
                np.argsort(other_doc_counts[start:end], kind="stable")
            ].view(np.int64)
            prefix = rarest_first[
                len(doc_shingles) - n_shared : len(doc_shingles) - min_overlap + 1
            ]
            signature = (
                doc_shingles.tobytes(),
                _build_bitmap(doc_shingles),
                prefix,
                n_shared,
            )
        rows.append((doc_id, len(doc_shingles), digest, *signature))
    return rows_to_columns(rows, 3 + len(_SET_COLUMNS))


def _build_bitmap(shingles: np.ndarray) -> bytes:
    bits = (shingles >> 32).astype(np.int64) % BITMAP_BITS
    return np.packbits(np.bincount(bits, minlength=BITMAP_BITS) & 1).tobytes()
