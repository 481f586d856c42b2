"""Language model scoring with stupid backoff (Brants et al., 2007), implemented with joins.

A word's score is the relative frequency of the longest corpus n-gram ending in that word,
multiplied by a constant backoff factor for each context word dropped.

1. Texts are materialized once as batches of hashed words, identified by the ``lot`` column.
2. Each batch pre-aggregates its n-grams, so a hot key costs one entry per batch, and shuffles them
   into hash buckets. They are shuffled as arrays and exploded afterwards, because shuffle cost
   depends far more on row count than on bytes.
3. Each bucket aggregates its n-grams into one partition of the count table, which is then joined
   back to them. The aggregation and the join reuse the same shuffle.
4. The counts are mapped back to each batch's words, and word scores are summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    Columns,
    arrow_schema,
    select_id_and_text,
    map_batches,
    record_batch,
    release_memory,
    slice_by_bytes,
)
from tallyweave.llm.scratch import ScratchTable, materialize
from tallyweave.llm.words import (
    Words,
    index_in,
    ngram_hashes,
    plain,
    run_bounds,
    count_values,
)
from tallyweave.workspace import bind_to_session, get_shuffle_partitions, clone_session

ORDER = 3
BACKOFF_FACTOR = 0.4
LOT_BYTES = 5 << 20
WORDS_PER_BUCKET = 1 << 20

_MAX_BUCKETS = 1 << 20
# Cogroup batches with their counts in this many passes to limit shuffle data on disk.
_TURNS = 2
_SETTINGS = {
    # Each stored word takes under three bytes but expands to a row, so use smaller partitions.
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    # Rows are already co-partitioned by bucket, so joining on bucket and n-gram needs no shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Without whole-stage codegen, every exploded row would get a copy of its source arrays.
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    factor: float = BACKOFF_FACTOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, total ``log10_score`` and per-word ``perplexity`` per row.

    Counts come from all n-grams in ``corpus``, without pruning. If ``corpus`` is omitted,
    leave-one-out counts from ``docs`` are used so that an occurrence never matches itself. Words
    are lowercased runs of letters, marks and digits. N-grams never cross documents, and a
    document's first words use the available context without penalty. An out-of-vocabulary word
    backs off once more, to a count of one. Scores are not normalised, so perplexity is only
    suitable for ranking.

    A null or wordless text has 0 words, score 0 and null perplexity. Every row is scored and
    counted, including those with null or duplicate ids, and empty input returns no rows. A long
    text is never split across batches, and its tasks need a few dozen times its size in memory.
    Other columns are ignored.
    """
    if order < 1 or not 0 < factor <= 1:
        raise ValueError("order must be at least 1, and factor above 0 and at most 1")
    spark = docs.sparkSession
    leave_one_out = int(corpus is None)
    session = clone_session(spark, _SETTINGS)
    doc_batches = _store_batches(bind_to_session(session, docs))
    corpus_batches = (
        doc_batches
        if leave_one_out
        else _store_batches(bind_to_session(session, corpus))
    )
    total_words = max(corpus_batches.found["words"] - leave_one_out, 1)
    target_buckets = min(
        max(doc_batches.found["words"], total_words) // WORDS_PER_BUCKET, _MAX_BUCKETS
    )
    buckets = max(target_buckets, get_shuffle_partitions(spark))
    session.conf.set("spark.sql.shuffle.partitions", buckets)

    count_tables, score_tables = [], []
    # Process the longest n-grams first so the largest shuffle runs while disk usage is lowest.
    for n in range(order, 0, -1):
        ngrams_df = explode_ngrams(doc_batches.rows, n, buckets)
        counts_df = count_ngrams(
            ngrams_df
            if leave_one_out
            else explode_ngrams(corpus_batches.rows, n, buckets)
        )
        count_tables.append(
            materialize(
                cross_batch_counts(ngrams_df, counts_df, leave_one_out).withColumn(
                    "n", F.lit(n)
                )
            )
        )
    for pass_idx in range(_TURNS):
        in_pass = F.pmod(F.hash("lot"), F.lit(_TURNS)) == pass_idx
        batches_df = doc_batches.rows.filter(in_pass)
        cross_counts_df = _union_tables(count_tables).filter(in_pass)
        word_counts_df = _counts_by_word(
            batches_df, cross_counts_df, order, buckets, leave_one_out
        )
        score_tables.append(
            materialize(
                _score_documents(word_counts_df, order, total_words, math.log10(factor))
            )
        )
    for table in [*count_tables, doc_batches] + (
        [] if leave_one_out else [corpus_batches]
    ):
        table.discard()
    return bind_to_session(spark, _union_tables(score_tables))


def explode_ngrams(batches_df: DataFrame, n: int, buckets: int) -> DataFrame:
    """Return one row per batch (``lot``) and distinct ``gram``, partitioned by ``bucket``.

    ``here`` is the n-gram's count within its batch; ``at`` is its rank within the batch and bucket.
    """

    def pre_aggregate(batch: pa.RecordBatch) -> Iterator[Columns]:
        for batch_id, serialized in zip(batch["lot"].to_pylist(), batch["documents"]):
            ngrams, counts = count_values(_DocumentBatch(serialized).ngrams(n)[1])
            bucket_ids = _assign_buckets(ngrams, buckets)
            bounds = run_bounds(bucket_ids)
            list_arrays = (
                pa.ListArray.from_arrays(bounds, v)
                for v in (ngrams.view(np.int64), counts)
            )
            yield np.full(len(bounds) - 1, batch_id), bucket_ids[
                bounds[:-1]
            ], *list_arrays

    fields = "lot BIGINT, bucket INT, grams ARRAY<BIGINT>, counts ARRAY<INT>"
    shuffled_df = map_batches(batches_df, pre_aggregate, fields).repartitionById(
        buckets, "bucket"
    )
    exploded_df = shuffled_df.selectExpr(
        "bucket", "lot", "counts", "posexplode(grams) AS (at, gram)"
    )
    return exploded_df.selectExpr("bucket", "lot", "at", "gram", "counts[at] AS here")


def count_ngrams(ngrams_df: DataFrame) -> DataFrame:
    """Return each n-gram's total ``count`` and batch count (``lots``), partitioned by bucket."""
    return ngrams_df.groupBy("bucket", "gram").agg(
        F.sum("here").alias("count"), F.count("lot").alias("lots")
    )


def cross_batch_counts(
    ngrams_df: DataFrame, counts_df: DataFrame, own: int
) -> DataFrame:
    """Collect ``ranks`` and ``counts`` of n-grams found in other batches, per batch and bucket.

    ``own`` is 1 if ``counts_df`` includes the batches in ``ngrams_df``, and 0 otherwise.
    """
    shared_df = counts_df.filter(F.col("lots") > own).hint("shuffle_hash")
    return (
        ngrams_df.join(shared_df, ["bucket", "gram"])
        .groupBy("bucket", "lot")
        .agg(
            F.collect_list("at").alias("ranks"),
            F.collect_list(F.col("count") - own * F.col("here")).alias("counts"),
        )
    )


class _DocumentBatch:
    """A deserialized batch: document ``ids``, hashed ``words`` and document offsets ``bounds``."""

    def __init__(self, serialized: pa.BinaryScalar) -> None:
        self.ids, texts = (
            pa.ipc.open_stream(serialized.as_buffer()).read_next_batch().columns
        )
        self.bounds = texts.offsets.to_numpy()
        self.words = texts.values.dictionary_decode().to_numpy()

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of words that start an n-gram within their document, and n-gram hashes."""
        doc_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        is_ngram_start = doc_ends - np.arange(len(self.words), dtype=np.int32) >= n
        return is_ngram_start, ngram_hashes(self.words, n)[is_ngram_start]


def _store_batches(docs: DataFrame) -> ScratchTable:
    """Materialize ids and hashed words as numbered batches, with a total ``words`` metric."""

    def serialize_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in slice_by_bytes(batch["text"], LOT_BYTES):
            words = Words(plain(batch["text"][chunk]))
            encoded = pa.array(words.hashes()).dictionary_encode()
            texts = pa.ListArray.from_arrays(words.bounds, encoded)
            doc_batch = pa.record_batch(
                {"doc_id": batch["doc_id"][chunk], "words": texts}
            )
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, doc_batch.schema, options=options) as stream:
                stream.write_batch(doc_batch)
            yield [sink.getvalue().to_pybytes()], [len(words)]

    batches_df = map_batches(
        select_id_and_text(docs), serialize_documents, "documents BINARY, words BIGINT"
    )
    numbered_df = batches_df.withColumn("lot", F.monotonically_increasing_id())
    return materialize(numbered_df, words=F.zeroifnull(F.sum("words")))


def _assign_buckets(ngrams: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition n-gram hashes, so sorted hashes produce sorted bucket ids."""
    return ((ngrams >> 32) * np.uint64(buckets) >> 32).astype(np.int32)


def _counts_by_word(
    batches_df: DataFrame,
    cross_counts_df: DataFrame,
    order: int,
    buckets: int,
    own: int,
) -> DataFrame:
    """Return one row per document; ``counts_n`` counts the n-gram starting at each word."""
    orders = range(1, order + 1)
    count_fields = ", ".join(f"counts_{n} ARRAY<BIGINT>" for n in orders)
    fields = f"lot BIGINT, row INT, doc_id BIGINT, {count_fields}"
    schema = arrow_schema(fields)

    def lookup_counts(
        doc_batch: _DocumentBatch, cross_counts: pa.Table, n: int
    ) -> pa.ListArray:
        is_ngram_start, ngrams = doc_batch.ngrams(n)
        distinct, local_counts = count_values(ngrams)
        bucket_starts = np.searchsorted(
            _assign_buckets(distinct, buckets), cross_counts["bucket"].to_numpy()
        )
        ranks, other_counts = (
            cross_counts[name].combine_chunks() for name in ("ranks", "counts")
        )
        shared_indices = (
            bucket_starts.repeat(ranks.value_lengths().to_numpy())
            + ranks.flatten().to_numpy()
        )
        totals = own * (local_counts - 1)
        totals[shared_indices] += other_counts.flatten().to_numpy()
        counts = np.zeros(len(is_ngram_start), np.int64)
        counts[is_ngram_start] = np.append(totals[totals > 0], 0)[
            index_in(ngrams, distinct[totals > 0])
        ]
        return pa.ListArray.from_arrays(doc_batch.bounds, counts)

    def attach_counts(batch_table: pa.Table, cross_counts: pa.Table) -> pa.Table:
        release_memory()
        doc_batch = _DocumentBatch(batch_table["documents"][0])
        counts = [
            lookup_counts(
                doc_batch, cross_counts.filter(pc.equal(cross_counts["n"], n)), n
            )
            for n in orders
        ]
        key_columns = (
            pa.repeat(batch_table["lot"][0], len(doc_batch.ids)),
            np.arange(len(doc_batch.ids)),
            doc_batch.ids,
        )
        return pa.table(record_batch([*key_columns, *counts], schema))

    return (
        batches_df.groupBy("lot")
        .cogroup(cross_counts_df.groupBy("lot"))
        .applyInArrow(attach_counts, fields)
    )


def _score_documents(
    counts_df: DataFrame, order: int, total: int, penalty: float
) -> DataFrame:
    """Score each word by its longest known n-gram and sum the scores per document."""

    def count_expr(n: int, lag: int) -> str:
        return f"get(counts_{n}, at - {lag})" if n else f"{total}D"

    when_clauses = " ".join(
        f"WHEN {count_expr(n, n - 1)} > 0 "
        f"THEN log10({count_expr(n, n - 1)} / {count_expr(n - 1, n - 1)}) - {n * penalty}D"
        for n in range(order, 0, -1)
    )
    score_expr = f"least(at + 1, {order}) * {penalty}D + CASE {when_clauses} ELSE -log10({total}D) END"
    words_df = counts_df.selectExpr("*", "posexplode_outer(counts_1) AS (at, count)")
    scores_df = words_df.groupBy("lot", "row", "doc_id").agg(
        F.count("at").alias("n_words"),
        F.expr(f"sum(if(at IS NULL, 0, {score_expr})) AS log10_score"),
    )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    return scores_df.drop("lot", "row").withColumn("perplexity", perplexity)


def _union_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))
