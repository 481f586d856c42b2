"""Count hashed keys, such as n-gram hashes, across a corpus and join the counts back.

One row per n-gram would shuffle many times the size of the corpus, so the same relational plan
runs on packed binary columns instead:

1. Documents are stored in *blocks* of a few megabytes, which are never shuffled.
2. Each block's keys are exploded, pre-aggregated and hash-partitioned into one *cell* per *bucket*.
3. The cells of each bucket are aggregated into one partition of the count table.
4. The count table is joined to the cells by bucket.
5. The counts are joined back to their blocks. Keys are omitted because a block can recompute them.

The bucket count scales with the corpus, so each bucket has about ``KEYS_PER_BUCKET`` entries.
Splitting a block into millions of cells would defeat the packing, so it is split into at most
``FAN_OUT``. If more buckets are needed, the cells are partially aggregated in salted groups (the
``lot`` column), each group is split again like a block, and the counts propagate back through the
same levels. Three levels handle 10^15 words, and even a hot key that makes up a third of the
corpus takes only one entry per cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    Columns,
    arrow_schema,
    rows_to_columns,
    select_id_and_text,
    map_batches,
    record_batch,
    slice_by_bytes,
)
from tallyweave.llm.scratch import ScratchTable, materialize, materialize_sorted
from tallyweave.llm.words import Words, index_in, offsets, run_bounds, count_values
from tallyweave.workspace import get_shuffle_partitions

BLOCK_BYTES = 3 << 20
KEYS_PER_BUCKET = 1 << 20
FAN_OUT = 2_048

_CELLS = "block BIGINT, bucket BIGINT, keys BINARY, counts BINARY"

# Maps a block's ids and words to its distinct keys in ascending order and a value for each.
_EntryExtractor = Callable[[pa.Array, Words], tuple[np.ndarray, np.ndarray]]
# Parses stored text bytes into words.
_WordReader = Callable[[list[bytes]], Words]


class _KeyAggregation(NamedTuple):
    """How to ``combine`` a key's values, and the ``own`` contribution to exclude on lookup.

    A key's lowest bit is a flag and is ignored when comparing keys. It marks the key for inclusion
    in the count table, and is always set once the key has been seen twice.
    """

    combine: np.ufunc
    own: int = 0

    def by_key(
        self, keys: np.ndarray, numbers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys = keys[order]
        bounds = run_bounds(keys | 1)
        totals = self.combine.reduceat(numbers[order], bounds[:-1])
        return keys[bounds[:-1]] | (np.diff(bounds) > 1), totals


def store_blocks(
    docs: DataFrame, normalize: Callable[[pa.Array], list[bytes]]
) -> ScratchTable:
    """Write ids and normalized texts as numbered blocks, and record the total ``words``."""
    return store_sequences(select_id_and_text(docs), normalize, Words)


def store_sequences(
    rows: DataFrame, to_bytes: Callable[[pa.Array], list[bytes]], reader: _WordReader
) -> ScratchTable:
    """Like :func:`store_blocks`, for an id and any sequence that ``reader`` parses into words."""

    def encode_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in slice_by_bytes(batch[1], BLOCK_BYTES):
            texts = to_bytes(batch[1][row_slice])
            block = pa.record_batch(
                {"doc_id": batch[0][row_slice], "text": pa.array(texts)}
            )
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
                stream.write_batch(block)
            yield [sink.getvalue().to_pybytes()], [len(reader(texts))]

    blocks = map_batches(rows, encode_blocks, "documents BINARY, words BIGINT")
    numbered_df = blocks.withColumn("block", F.monotonically_increasing_id())
    return materialize_by_block(numbered_df, words=F.zeroifnull(F.sum("words")))


def materialize_by_block(df: DataFrame, **aggregates: Column) -> ScratchTable:
    """Materialize rows so that a later join on ``block`` shuffles only the other side."""
    return materialize_sorted(
        df, "block", get_shuffle_partitions(df.sparkSession), **aggregates
    )


def count_keys(
    blocks: ScratchTable,
    key_fn: Callable[[Words], np.ndarray],
    corpus: ScratchTable | None = None,
) -> ScratchTable:
    """Count how often each key of ``blocks`` occurs in the blocks of ``corpus``.

    Without a corpus, count the key's *other* occurrences in ``blocks`` itself. ``key_fn`` returns
    at most one key per word. Read the result with :func:`map_counted_blocks`.
    """

    def make_extractor(weight: int) -> _EntryExtractor:
        def extract_weighted_counts(
            _: pa.Array, words: Words
        ) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = count_values(key_fn(words) | 1)
            return keys, counts * weight

        return extract_weighted_counts

    self_count = int(corpus is None)
    inputs = [(blocks.rows, make_extractor(self_count))]
    if corpus:
        inputs.append(
            (corpus.rows.withColumn("block", -1 - F.col("block")), make_extractor(1))
        )
    num_words = blocks.found["words"] + (corpus.found["words"] if corpus else 0)
    return _shuffle_aggregate(
        inputs, num_words, _KeyAggregation(np.add, self_count), Words
    )


def max_per_key(
    blocks: ScratchTable, extractor: _EntryExtractor, reader: _WordReader
) -> ScratchTable:
    """Compute the maximum value of each repeated key. Keys that occur only once get 0.

    ``extractor`` returns about one key per word, in any order, each with a positive value.
    """
    max_agg = _KeyAggregation(np.maximum)

    def extract_max_entries(
        ids: pa.Array, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, values = extractor(ids, words)
        return max_agg.by_key(keys >> 1 << 1, values)

    return _shuffle_aggregate(
        [(blocks.rows, extract_max_entries)], blocks.found["words"], max_agg, reader
    )


class KeyCounts:
    """The aggregated counts for one key type in one block."""

    def __init__(self, cells: Sequence[bytes]) -> None:
        self._counts = np.concatenate([np.empty(0, np.uint64), *map(_unpack, cells)])

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count. ``keys`` must be the full set the block was counted with."""
        keys = keys | 1
        nonzero_indices = np.flatnonzero(self._counts)
        match_indices = index_in(keys, count_values(keys)[0][nonzero_indices])
        return np.append(self._counts[nonzero_indices].astype(np.int64), 0)[
            match_indices
        ]


def map_counted_blocks(
    blocks: ScratchTable,
    count_tables: Sequence[ScratchTable],
    func: Callable[[pa.Array, Words, list[KeyCounts]], Columns],
    schema: str,
    reader: _WordReader = Words,
) -> DataFrame:
    """Apply ``func`` to each block's ids, words and counts from each of ``count_tables``."""
    joined_df = blocks.rows.select("block", "documents")
    for i, count_table in enumerate(count_tables):
        sorted_counts = F.sort_array(F.collect_list(F.struct("bucket", "counts")))[
            "counts"
        ]
        counts_df = count_table.rows.groupBy("block").agg(
            sorted_counts.alias(f"counts_{i}")
        )
        joined_df = joined_df.join(counts_df.hint("merge"), "block", "left")

    def process_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for documents, *cell_lists in zip(*batch.columns):
            counts = [KeyCounts(cells.as_py() or []) for cells in cell_lists]
            yield func(*_decode_block(documents, reader), counts)

    return map_batches(joined_df.drop("block"), process_blocks, schema)


def _decode_block(
    documents: pa.BinaryScalar, reader: _WordReader
) -> tuple[pa.Array, Words]:
    block = pa.ipc.open_stream(documents.as_py()).read_next_batch()
    return block["doc_id"], reader(block["text"].to_pylist())


def _shuffle_aggregate(
    inputs: list[tuple[DataFrame, _EntryExtractor]],
    num_keys: int,
    total: _KeyAggregation,
    reader: _WordReader,
) -> ScratchTable:
    """Aggregate about ``num_keys`` keys and return results for blocks with non-negative ids."""
    parallelism = inputs[0][0].sparkSession.sparkContext.defaultParallelism
    required_buckets = max(
        math.ceil(num_keys / KEYS_PER_BUCKET), min(4 * parallelism, FAN_OUT)
    )
    buckets = min(required_buckets, FAN_OUT)
    cells = reduce(
        DataFrame.union,
        (_explode_to_buckets(*source, buckets, reader) for source in inputs),
    )
    result_df = _lookup_aggregates(
        cells, buckets, required_buckets, total, by_position=True
    )
    return materialize(result_df.filter("block >= 0").drop("keys"))


def _explode_to_buckets(
    blocks: DataFrame, extractor: _EntryExtractor, buckets: int, reader: _WordReader
) -> DataFrame:
    def explode(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block, documents in zip(batch["block"].to_pylist(), batch["documents"]):
            yield _split_by_bucket(
                block, *extractor(*_decode_block(documents, reader)), buckets
            )

    return map_batches(blocks, explode, _CELLS)


def _split_by_bucket(
    block: int, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> Columns:
    """Range-partition ascending keys and their counts into one cell per non-empty bucket."""
    bucket_ids = (keys >> 32) * np.uint64(buckets) >> 32
    cells = [
        (
            block,
            int(bucket_ids[start]),
            _pack_keys(keys[start:end]),
            _pack(counts[start:end]),
        )
        for start, end in pairwise(run_bounds(bucket_ids).tolist())
    ]
    return rows_to_columns(cells, 4)


def _lookup_aggregates(
    cells: DataFrame,
    buckets: int,
    required_buckets: int,
    total: _KeyAggregation,
    by_position: bool,
) -> DataFrame:
    """Replace each cell's counts with the global aggregates for its keys.

    With ``by_position``, return one value per key, in order, and omit the keys. Otherwise return
    only the keys with a nonzero value, along with those values.
    """
    schema = arrow_schema(_CELLS)
    num_salts = math.ceil(required_buckets / buckets)
    next_buckets = buckets * min(num_salts, FAN_OUT)

    def aggregate_group(group: pa.Table) -> pa.Table:
        counts = np.concatenate([_unpack(cell) for cell in group["counts"].to_pylist()])
        keys, totals = total.by_key(np.concatenate(_unpack_keys(group)), counts)
        if num_salts == 1:
            keep_mask = (keys & 1 > 0) & (totals > total.own)
            keys = keys[keep_mask]
            totals = totals[keep_mask] - total.own
        return pa.table(
            record_batch(
                _split_by_bucket(group["lot"][0].as_py(), keys, totals, next_buckets),
                schema,
            )
        )

    def join_totals(group: pa.Table, count_table: pa.Table) -> pa.Table:
        empty = np.empty(0, np.uint64)
        cell_keys = [keys | 1 for keys in _unpack_keys(group)]
        table_keys = np.concatenate([empty, *_unpack_keys(count_table)])
        totals = np.concatenate(
            [*map(_unpack, count_table["counts"].to_pylist()), np.uint64([0])]
        )
        key_totals = totals[index_in(np.concatenate([empty, *cell_keys]), table_keys)]
        results = [
            (
                (None, _pack(n))
                if by_position
                else (_pack_keys(keys[n > 0]), _pack(n[n > 0]))
            )
            for keys, n in zip(
                cell_keys, np.split(key_totals, offsets(list(map(len, cell_keys)))[1:])
            )
        ]
        columns = (
            group["block"].to_numpy(),
            group["bucket"].to_numpy(),
            *rows_to_columns(results, 2),
        )
        return pa.table(record_batch(columns, schema))

    salt = F.pmod(F.xxhash64("block"), F.lit(num_salts))
    groups = cells.withColumn("lot", F.col("bucket") * num_salts + salt).groupBy("lot")
    if num_salts == 1:
        return groups.applyInArrow(
            lambda group: join_totals(group, aggregate_group(group)), _CELLS
        )
    totals_df = _lookup_aggregates(
        groups.applyInArrow(aggregate_group, _CELLS),
        next_buckets,
        required_buckets,
        total,
        by_position=False,
    )
    return groups.cogroup(totals_df.groupBy("block")).applyInArrow(join_totals, _CELLS)


def _pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers by byte plane, so the mostly zero high bytes compress well."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.frombuffer(planes.T.tobytes(), f"<u{packed[0]}").astype(np.uint64)


def _pack_keys(sorted_keys: np.ndarray) -> bytes:
    return _pack(np.diff(sorted_keys, prepend=np.uint64(0)))


def _unpack_keys(rows: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(_unpack(packed)) for packed in rows["keys"].to_pylist()]
