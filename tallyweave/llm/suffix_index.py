"""Exact substring deduplication using a logarithmic number of suffix arrays.

Documents are indexed in batches. Each batch gets a suffix array, which is merge-joined with each
existing level and then appended as a new level. Levels of similar size are compacted, so there are
O(log n) levels and each suffix is rewritten O(log n) times (Bentley and Saxe, 1980).

The arrays are sampled at anchors (minimizers), about one suffix in 85 (Grabowski and Raniszewski,
2015), and sorted by prefix. Sampling misses no matches, because equal windows have equal prefixes
at their anchors. Each array is a bucketed, sorted table, so scans and compactions are sort-merge
joins without a shuffle.

Suffixes with the same prefix are candidate matches and are verified exactly. Identical pieces are
marked as duplicates in full, which handles any number of copies. For distinct pieces that share a
prefix, the bytes are fetched and all suffixes are sorted to full depth. Groups too large for one
task are first split into bands of windows. Two bands can only match if they have the same *core*,
the much longer substring shared by all windows of a band.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    Columns,
    arrow_schema,
    rows_to_columns,
    map_batches,
    record_batch,
    slice_by_bytes,
)
from tallyweave.llm.scratch import ScratchTable, materialize, materialize_sorted
from tallyweave.llm.suffixes import count_anchor_offsets, repeated_ranges, sample_pieces
from tallyweave.operators.joins import lookup
from tallyweave.workspace import get_shuffle_partitions

MIN_BYTES = 200
BATCHES = 4
PIECES_PER_SORT = 512

# A level is merged into the previous level unless that one is larger by this factor.
_GROWTH = 1.5
_BANDS_PER_CUT = 13
_SAMPLED_BYTES = 1 << 18

_PLACE = ("digest", "row", "start", "windows", "lead", "reach")
_SUFFIXES = (
    "prefix BINARY, digest LONG, row LONG, start INT, windows INT, lead INT, reach INT"
)
_UNDECIDED = "core LONG, kinds LONG, repeated BOOLEAN, start INT, windows INT, lead INT"
_RANGES = "row LONG, start INT, end INT"
_RESULT = """doc_id LONG, n_bytes LONG, n_removed LONG,
    spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"""


class SuffixLevel(NamedTuple):
    """An array of ``size`` suffixes, with one row per ``prefix``. ``place`` is null for ties."""

    array: ScratchTable
    size: int


class SuffixIndex:
    """An incremental index of texts and their suffix arrays, stored in the shared directory.

    Adding a batch reads the suffix arrays of earlier batches, but not their texts.
    """

    def __init__(self, spark: SparkSession, min_bytes: int = MIN_BYTES) -> None:
        if min_bytes < 1:
            raise ValueError("min_bytes must be at least 1")
        self.levels: list[SuffixLevel] = []
        self._spark = spark
        self._min_bytes = min_bytes
        self._next_row = 0
        self._buckets = get_shuffle_partitions(spark)
        self._texts: list[ScratchTable] = []
        self._ties: list[ScratchTable] = []

    def add(self, docs: DataFrame) -> None:
        """Index ``doc_id``, ``text`` rows and record candidate matches in and across batches."""
        self._merge_levels()
        text_bytes = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
        row_id = F.monotonically_increasing_id() + self._next_row
        numbered = docs.select(F.col("doc_id").cast("long"), text_bytes, row_id)
        texts = materialize(
            numbered.toDF("doc_id", "data", "row"), beyond=F.max("row") + 1
        )
        suffixes = materialize(_sample_suffixes(texts.rows, self._min_bytes))

        location = F.struct(*(F.max(name).alias(name) for name in _PLACE))
        prefixes = suffixes.rows.groupBy("prefix").agg(
            F.when(F.count("*") == 1, location).alias("place")
        )
        array = materialize_sorted(prefixes, "prefix", self._buckets)
        tied_prefixes = array.rows.filter(
            "place IS NULL OR place.reach > place.windows"
        ).select("prefix")
        candidates = [lookup(suffixes.rows, tied_prefixes, ["prefix"], "left_semi")]
        for level in self.levels:
            matches = _merge_scan(array, level.array, "inner")
            candidates.append(
                matches.selectExpr("prefix", "inline(array(place, other))").dropna()
            )
        keyed_candidates = _union(candidates).select(
            F.xxhash64("prefix").alias("core"), *_PLACE
        )

        self._ties.append(materialize(keyed_candidates))
        self._texts.append(texts)
        self._next_row = texts.found["beyond"] or self._next_row
        self.levels.append(SuffixLevel(array, suffixes.count))
        suffixes.discard()

    def without_repeats(self) -> DataFrame:
        """Return all indexed rows with repeats removed. See :func:`remove_repeated_strings`."""
        if not self._texts:
            return self._spark.createDataFrame([], _RESULT)
        texts = _union(table.rows for table in self._texts)
        range_dfs = _resolve_ties(
            _union(table.rows for table in self._ties), texts, self._min_bytes
        )
        bounds = (
            F.sort_array(F.collect_list(name)).alias(f"{name}s")
            for name in ("start", "end")
        )
        texts_with_ranges = texts.join(
            _union(range_dfs).groupBy("row").agg(*bounds), "row", "left"
        )
        return map_batches(texts_with_ranges, _remove_spans, _RESULT)

    def _merge_levels(self) -> None:
        while (
            len(self.levels) > 1
            and self.levels[-2].size <= _GROWTH * self.levels[-1].size
        ):
            older, newer = self.levels[-2:]
            location_expr = (
                "if(in_own AND in_other, NULL, coalesce(place, other)) AS place"
            )
            merged = _merge_scan(newer.array, older.array, "full").selectExpr(
                "prefix", location_expr
            )
            array = materialize_sorted(merged, "prefix", self._buckets)
            self.levels[-2:] = [SuffixLevel(array, older.size + newer.size)]
            older.array.discard()
            newer.array.discard()


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = BATCHES
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes from every document.

    Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs at another
    position in any text, including its own, whether or not they overlap. All occurrences are
    removed, including the first. Spans are maximal runs of removed bytes and may end mid-character.
    Whole pieces are compared by 128 bits of hash, and everything else byte by byte. The number of
    ``batches`` does not affect the result.

    Null text is treated as empty, and empty input returns no rows. Every row is a separate document,
    even with a null or duplicate id, so the texts of duplicate rows count as repeats. A task needs
    memory of about 30 times the size of its longest text. Other columns are ignored.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    index = SuffixIndex(docs.sparkSession, min_bytes)
    for batch in range(batches):
        index.add(docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    for level in index.levels:
        level.array.discard()
    return index.without_repeats()


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _sample_suffixes(texts: DataFrame, min_bytes: int) -> DataFrame:
    def sample_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in slice_by_bytes(batch["data"], _SAMPLED_BYTES):
            pieces = sample_pieces(batch["data"][chunk].to_pylist(), min_bytes)
            yield pieces._replace(owner=batch["row"][chunk].take(pieces.owner))

    eligible_texts = texts.filter(F.length("data") >= min_bytes)
    return map_batches(eligible_texts["row", "data"], sample_batch, _SUFFIXES)


def _merge_scan(own: ScratchTable, other: ScratchTable, how: str) -> DataFrame:
    """Sort-merge join two suffix arrays on ``prefix``, aliasing the right ``place`` as ``other``."""
    right_df = other.rows.selectExpr("prefix", "place AS other", "true AS in_other")
    return own.rows.selectExpr("*", "true AS in_own").join(
        right_df.hint("merge"), "prefix", how
    )


def _resolve_ties(
    candidates: DataFrame, texts: DataFrame, min_bytes: int
) -> Iterator[DataFrame]:
    """Yield the byte ranges of repeated windows. Candidate pieces may be listed more than once."""
    candidates, width = candidates.withColumn(
        "repeated", F.expr("reach > windows")
    ), count_anchor_offsets(min_bytes)
    while True:
        excerpt_cols = [name for name in candidates.columns if name == "excerpt"]
        location = F.struct("row", "start", "windows", "lead")
        is_repeated = F.bool_or("repeated") | (F.min(location) != F.max(location))
        grouped = candidates.groupBy("core", "digest", *excerpt_cols)
        distinct_pieces = materialize(
            grouped.agg(F.min(location).alias("first"), is_repeated.alias("repeated"))
        )
        full_matches = lookup(
            candidates,
            distinct_pieces.rows.filter("repeated"),
            ["core", "digest"],
            "left_semi",
        )
        full_matches = full_matches.selectExpr(
            "row", "start", f"start + reach + {min_bytes - 1} AS end"
        )

        core_stats = distinct_pieces.rows.groupBy("core").agg(
            F.count("*"), F.bool_and("repeated")
        )
        unresolved_cores = core_stats.toDF("core", "kinds", "done").filter(
            "kinds > 1 AND NOT done"
        )
        unresolved = lookup(distinct_pieces.rows, unresolved_cores, ["core"], "inner")
        unresolved = unresolved.select(
            "core", "kinds", "repeated", "first.*", *excerpt_cols
        )
        is_oversized = F.col("kinds") > PIECES_PER_SORT
        unresolved = materialize(
            (
                unresolved
                if excerpt_cols
                else _with_excerpts(unresolved, texts, min_bytes)
            ),
            crowded=F.count_if(is_oversized),
        )
        num_buckets = (
            unresolved.count - unresolved.found["crowded"]
        ) // PIECES_PER_SORT + 1
        partial_matches = _find_repeats_by_full_sort(
            unresolved.rows.filter(~is_oversized), num_buckets, min_bytes
        )
        yield materialize(full_matches.union(partial_matches)).rows
        distinct_pieces.discard()
        if not unresolved.found["crowded"]:
            return
        width = math.ceil(width / _BANDS_PER_CUT)
        candidates = _split_into_bands(
            unresolved.rows.filter(is_oversized), width, min_bytes
        )


def _with_excerpts(pieces: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    """Add each piece's bytes as ``excerpt``, fetching each text once for all of its pieces."""

    def extract_excerpts(batch: pa.RecordBatch) -> Iterator[Columns]:
        text_indices = batch["wanted"].value_parent_indices()
        flat_pieces = batch["wanted"].flatten()
        data = batch["data"].to_pylist()
        locations = (
            column.to_pylist()
            for column in (text_indices, *map(flat_pieces.field, ("start", "windows")))
        )
        excerpts = [
            data[text_index][start : start + n + min_bytes - 1]
            for text_index, start, n in zip(*locations)
        ]
        yield *flat_pieces.flatten(), batch["row"].take(text_indices), excerpts

    piece = F.struct("core", "kinds", "repeated", "start", "windows", "lead")
    pieces_by_row = pieces.groupBy("row").agg(F.collect_list(piece).alias("wanted"))
    joined = texts["row", "data"].join(pieces_by_row, "row")
    return map_batches(
        joined, extract_excerpts, f"{_UNDECIDED}, row LONG, excerpt BINARY"
    )


def _find_repeats_by_full_sort(
    pieces: DataFrame, num_buckets: int, min_bytes: int
) -> DataFrame:
    """Bucket pieces by ``core`` and find repeated ranges with a full suffix array per bucket."""
    schema = arrow_schema(_RANGES)

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        piece_indices, starts, ends = repeated_ranges(
            bucket["excerpt"].to_pylist(), min_bytes
        )
        row_ids, piece_starts = (
            bucket[name].to_numpy()[piece_indices] for name in ("row", "start")
        )
        return pa.table(
            record_batch([row_ids, piece_starts + starts, piece_starts + ends], schema)
        )

    bucketed = pieces.select(
        "row", "start", "excerpt", F.pmod("core", F.lit(num_buckets)).alias("lot")
    )
    return bucketed.groupBy("lot").applyInArrow(find_bucket_repeats, _RANGES)


def _split_into_bands(pieces: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Split pieces into bands by each window's anchor offset, with ``width`` offsets per band."""
    band_starts_expr = (
        f"sequence(int((lead - windows + 1) div {width} * {width}), lead, {width})"
    )
    bands = pieces.selectExpr("*", f"explode({band_starts_expr}) AS low").selectExpr(
        "*",
        f"least(lead, low + {width - 1}) AS high",
        "high - greatest(low, lead - windows + 1) + 1 AS reach",
        f"substring(excerpt, lead - high + 1, reach + {min_bytes - 1}) AS part",
    )
    return bands.selectExpr(
        f"xxhash64(low, substring(excerpt, lead - low + 1, {min_bytes - width + 1})) AS core",
        "xxhash64(part) AS digest",
        "row",
        "start + lead - high AS start",
        "reach AS windows",
        "high AS lead",
        "reach",
        "repeated",
        "part AS excerpt",
    )


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    rows = []
    for data, starts, ends in zip(
        batch["data"].to_pylist(), batch["starts"], batch["ends"]
    ):
        bounds = [0, len(data)]
        if starts.is_valid:
            # Starts and ends are sorted separately, so a merged span ends where end < next start.
            starts = starts.values.to_numpy()
            ends = ends.values.to_numpy()
            gaps = np.column_stack([ends[:-1], starts[1:]])[ends[:-1] < starts[1:]]
            bounds[1:1] = [int(starts[0]), *gaps.ravel().tolist(), int(ends[-1])]
        kept_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        rows.append(
            (
                len(data),
                len(data) - len(kept_bytes),
                list(zip(bounds[1::2], bounds[2::2])),
                kept_bytes,
            )
        )
    yield batch["doc_id"], *rows_to_columns(rows, 4)
