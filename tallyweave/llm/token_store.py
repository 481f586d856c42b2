"""A compressed store of token ids with random access by document.

Each document is a separate zstandard frame. Short frames compress poorly, so all frames share a
dictionary trained on a sample of the serialized ids. A store is a directory::

    manifest.json     bytes per id, totals and the SHA-256 of the dictionary; written last
    dictionary.zstd   the shared dictionary
    shard-*.bin       concatenated frames, in ascending doc_id order across shards
    index.parquet     per document: doc_id, start, n_tokens, shard, offset, length

Each task attempt writes to a unique file and only committed attempts are indexed, so failed or
retried tasks cannot corrupt a store. Any file system supported by PyArrow can be used.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    Columns,
    arrow_schema,
    select_id_and_text,
    map_batches,
    record_batch,
    iter_with_memory_release,
    share,
    slice_by_bytes,
)
from tallyweave.llm.samples import bottom_k_sample, presample_by_hash
from tallyweave.llm.scratch import materialize
from tallyweave.llm.tokenizing import Encoder, with_token_ids
from tallyweave.llm.words import offsets, run_bounds
from tallyweave.operators.joins import lookup
from tallyweave.sources.files import hadoop_path

DICTIONARY_BYTES = 110 << 10
SAMPLE_DOCUMENTS = 4_000
SHARD_BYTES = 64 << 20
COMPRESSION_LEVEL = 3

_SAMPLE_BYTES_PER_DOCUMENT = 4_096
_TOKENS_PER_READ = 1 << 20
_INDEX_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, shard STRING, offset BIGINT, length BIGINT"


def write_token_store(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    sample_documents: int = SAMPLE_DOCUMENTS,
    shard_bytes: int = SHARD_BYTES,
) -> TokenStore:
    """Tokenize every ``text`` and write the ids to a new store at ``path``, which must not exist.

    Every row is a separate document. Rows with duplicate ids are ordered by text hash, and null
    ids sort last. Null text is treated as empty, other columns are ignored, and empty input
    produces an empty store. The dictionary is trained on at most ``sample_documents`` documents.
    Texts are shuffled once into shards of about ``shard_bytes`` of text, or smaller shards if
    needed to use all cores.
    """
    spark = docs.sparkSession
    file_system, output_path = hadoop_path(spark, path)
    if file_system.exists(output_path):
        raise FileExistsError(f"{path} already exists")
    file_system.mkdirs(output_path)
    path = file_system.makeQualified(output_path).toString()

    texts = select_id_and_text(docs)
    num_docs, total_bytes = texts.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    dictionary = _train_compression_dictionary(
        texts, num_docs, encoder, sample_documents
    )
    _write_file(path, "dictionary.zstd", dictionary)
    num_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_df = _write_shards(sorted_texts, encoder, dictionary, path)
    index_table = materialize(index_df, tokens=F.zeroifnull(F.sum("n_tokens")))
    _with_global_offsets(index_table.rows).write.parquet(f"{path}/index.parquet")
    index_table.discard()

    manifest = {
        "id_bytes": encoder.id_bytes,
        "end_id": encoder.end_id,
        "documents": num_docs,
        "tokens": index_table.found["tokens"],
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    _write_file(path, "manifest.json", json.dumps(manifest, indent=2).encode())
    return TokenStore(path)


class TokenStore:
    """Reader for a completed store. Verifies the dictionary against the manifest's checksum."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.manifest = json.loads(_read_file(path, "manifest.json"))
        self._dictionary = _read_file(path, "dictionary.zstd")
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary of {path} is not the one that wrote its shards"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from the shards.

        ``start`` is the total token count of all preceding documents, and ``ids`` holds
        little-endian unsigned 32-bit integers.
        """
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.path}/index.parquet"
        )
        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        return map_batches(index_df, self._read_batch, schema)

    def fetch(self, doc_id: int) -> list[np.ndarray]:
        """Look up the token ids of each document with ``doc_id``, without Spark or a full scan."""
        file_system, directory = _resolve_filesystem(self.path)
        entries = pyarrow.parquet.read_table(
            f"{directory}/index.parquet",
            filesystem=file_system,
            filters=[("doc_id", "=", doc_id)],
        )
        return list(self._frames(entries.sort_by("start")))

    def _read_batch(self, entries: pa.RecordBatch) -> Iterator[Columns]:
        bounds = run_bounds(
            offsets(entries["n_tokens"].to_numpy())[:-1] // _TOKENS_PER_READ
        ).tolist()
        for chunk in (entries[start:end] for start, end in zip(bounds, bounds[1:])):
            id_arrays = [ids.astype("<u4") for ids in self._frames(chunk)]
            token_counts = [len(ids) for ids in id_arrays]
            packed = [ids.tobytes() for ids in id_arrays]
            yield chunk["doc_id"], chunk["start"], token_counts, packed

    def _frames(self, entries: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        file_system, directory = _resolve_filesystem(self.path)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self._dictionary)
        )
        rows = zip(
            *(entries[name].to_pylist() for name in ("shard", "offset", "length"))
        )
        for shard, spans in groupby(rows, itemgetter(0)):
            spans = [(offset, offset + length) for _, offset, length in spans]
            read_start = min(spans)[0]
            read_end = max(spans)[1]
            with file_system.open_input_file(f"{directory}/{shard}") as file:
                frames = file.read_at(read_end - read_start, read_start)
            for start, end in spans:
                packed = decompressor.decompress(
                    frames[start - read_start : end - read_start]
                )
                yield np.frombuffer(packed, f"<u{self.manifest['id_bytes']}")


def _train_compression_dictionary(
    texts: DataFrame, num_docs: int, encoder: Encoder, sample_size: int
) -> bytes:
    """Train a dictionary on sampled document prefixes, as it helps most at the start of a frame."""
    candidates = with_token_ids(
        presample_by_hash(texts, "text", sample_size, num_docs), encoder
    )
    prefixes = candidates.select(
        "draw", F.substring("ids", 1, _SAMPLE_BYTES_PER_DOCUMENT).alias("ids")
    )
    samples = bottom_k_sample(prefixes, sample_size).toArrow()["ids"].to_pylist()
    dict_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            dict_size, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. The leading zeros make this a raw-content dictionary.
        return bytes(8) + b"".join(samples)[-DICTIONARY_BYTES:]


def _write_shards(
    sorted_texts: DataFrame, encoder: Encoder, dictionary: bytes, path: str
) -> DataFrame:
    """Encode each partition into a shard and return index entries with shard-relative offsets."""
    schema = arrow_schema(_INDEX_SCHEMA)
    broadcast_encoder = share(sorted_texts, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in iter_with_memory_release(batches)
            for rows in slice_by_bytes(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        task = TaskContext.get()
        shard_name = f"shard-{task.partitionId():07d}-{task.taskAttemptId()}.bin"
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
        )
        file_system, directory = _resolve_filesystem(path)
        total_tokens = 0
        with file_system.open_output_stream(f"{directory}/{shard_name}") as file:
            for chunk in chain([first_chunk], chunks):
                packed = broadcast_encoder.value.encode(chunk["text"])
                token_counts = [
                    len(ids) // broadcast_encoder.value.id_bytes for ids in packed
                ]
                frames = list(map(compressor.compress, packed))
                lengths = list(map(len, frames))
                starts, byte_offsets = (
                    total_tokens + offsets(token_counts)[:-1],
                    file.tell() + offsets(lengths)[:-1],
                )
                file.write(b"".join(frames))
                total_tokens += sum(token_counts)
                columns = (
                    chunk["doc_id"],
                    starts,
                    token_counts,
                    [shard_name] * len(chunk),
                    byte_offsets,
                    lengths,
                )
                yield record_batch(columns, schema)

    return sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA)


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset, collecting only one total per shard."""
    totals = (
        index_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = pa.table(
        {"shard": totals["shard"], "before": offsets(totals["n"].to_numpy())[:-1]}
    )
    joined = lookup(
        index_df, index_df.sparkSession.createDataFrame(shard_offsets), ["shard"]
    )
    global_index_df = joined.withColumn("start", F.col("start") + F.col("before")).drop(
        "before"
    )
    return global_index_df.sortWithinPartitions("start")


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and directory."""
    if path.startswith("file:") or "://" not in path:
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(
            re.sub("^file:/*", "/", path)
        )
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _write_file(path: str, name: str, content: bytes) -> None:
    file_system, directory = _resolve_filesystem(path)
    with file_system.open_output_stream(
        f"{directory}/{name}", compression=None
    ) as file:
        file.write(content)


def _read_file(path: str, name: str) -> bytes:
    file_system, directory = _resolve_filesystem(path)
    with file_system.open_input_file(f"{directory}/{name}") as file:
        return file.read()
