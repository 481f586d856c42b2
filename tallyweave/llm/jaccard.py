"""An exact self-join on the Jaccard similarity of word shingles.

Sets are compared in *tiles*: a few hundred sets from adjacent size bands. Within a tile, the
Hamming distance between two hashed bitmaps gives an upper bound on the overlap (Sandes, Teodoro
and Melo, 2020), and only pairs that pass this filter have their sorted hash arrays intersected.

Size bands alone would leave a quadratic number of tiles, so each band is further partitioned into
*blocks* of sets that share a rare shingle, using prefix and positional filtering (Xiao et al.,
2008). None of the filters produce false negatives. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.graph.components import apply_labels, min_reachable_labels
from tallyweave.llm.batches import Columns, map_batches
from tallyweave.llm.scratch import ScratchTable, materialize
from tallyweave.llm.shingle_sets import BITMAP_BITS, build_shingle_sets
from tallyweave.operators.joins import lookup

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TILE_SETS = 192


def similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_sets: int = TILE_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have ``left < right``, ``overlap`` and ``jaccard``. A set takes the id of its first
    document, and the mapping gives every row's ``doc_id``, ``n_shingles`` and ``set_id``.
    See :func:`near_duplicate_classes` for shingling and edge cases. Prefer that function for
    large clusters of near-duplicates, where the number of pairs grows quadratically.
    """
    join = TiledJoin(docs, words, min_percent, tile_sets)
    labeled_blocks = join.blocks.withColumn("label", F.col("id"))
    links = join.all_links(_find_unresolved_blocks(labeled_blocks).rows)
    return links.rows, join.members.toDF("doc_id", "n_shingles", "set_id")


def near_duplicate_classes(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, ``n_shingles``, ``component_id``.

    A text's shingle set holds its distinct n-grams of ``words`` words, split on ASCII whitespace
    with A-Z lowercased; a shorter text is one shingle. Two documents are linked if their Jaccard
    similarity is at least ``min_percent``. ``component_id`` is the connected component's minimum id.

    A text that is null or has no words has no shingles and no links. A row with a null id has no
    links and a null component. Rows with duplicate ids each get the component of their own text,
    and sets first seen under the same id share a component. Empty input returns no rows. Texts are
    never split, so task memory is a few dozen times the longest text. Other columns are ignored.

    Connected components need only a spanning set of links. Each set is first compared with its
    best candidate in each tile, which connects a near-duplicate cluster in linear time. A final
    pass checks all candidate pairs still in different components, so no connection is missed.
    """
    join = TiledJoin(docs, words, min_percent, tile_sets)
    blocks = join.blocks.withColumn("label", F.col("id"))
    link_tables = []
    while True:
        link_tables.append(join.best_links(blocks))
        labels = _classes(link_tables)
        unresolved = _find_unresolved_blocks(
            apply_labels(blocks.withColumn("label", F.col("id")), labels, "label")
        )
        blocks = unresolved.rows
        if (
            not link_tables[-1].count
            or unresolved.found["pairs"] <= 4 * tile_sets * unresolved.count
        ):
            break
    if unresolved.count and (remaining_links := join.all_links(blocks)).count:
        labels = _classes([*link_tables, remaining_links])
    return apply_labels(join.members, labels, "id").toDF(
        "doc_id", "n_shingles", "component_id"
    )


def deduplicate_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the lowest-id row of each near-duplicate cluster unchanged, keeping one row per id.

    Rows with a null id are all kept.
    """
    by_id = near_duplicate_classes(docs, words, min_percent).dropna().groupBy("doc_id")
    id_stats = by_id.agg(
        F.expr("bool_or(component_id < doc_id) AS later"), F.count("*").alias("n")
    )
    duplicates = materialize(
        id_stats.filter("later OR n > 1"), repeated=F.expr("count_if(NOT later)")
    )
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id")
    )
    deduplicated = lookup(rows, duplicates.rows, ["doc_id"], "left_anti")
    if duplicates.found["repeated"]:
        duplicate_id_rows = lookup(
            rows, duplicates.rows.filter("NOT later"), ["doc_id"], "left_semi"
        )
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_id_rows.groupBy("doc_id").agg(canonical_row)
        )
    return deduplicated.select("row.*")


class TiledJoin:
    """Similarity self-join over blocks of shingle sets, with greedy and exhaustive search."""

    def __init__(
        self, docs: DataFrame, words: int, min_percent: int, tile_sets: int
    ) -> None:
        if words < 1 or tile_sets < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "words and tile_sets must be positive, and min_percent from 1 to 100"
            )
        self._percent = min_percent
        self._tile_sets = tile_sets
        shingle_sets = build_shingle_sets(docs, words, min_percent)
        self.members = shingle_sets.members
        self._sets = shingle_sets.sets
        self.blocks = _build_candidate_blocks(self._sets, min_percent)

    def best_links(self, blocks: DataFrame) -> ScratchTable:
        """Link each set to its best preceding candidate in a tile, if they meet the threshold.

        Each set is hashed to one tile of its block. The smallest set is replicated to every tile.
        """
        n_tiles = self._slices("sets")
        tile_ids = F.when(
            F.col("id") == F.col("smallest"), _all_slices(n_tiles)
        ).otherwise(_hashed_slice(n_tiles))
        assignments = blocks.withColumns(
            {"tile": F.explode(tile_ids), "probes": F.lit(True)}
        )
        return self._verified(assignments, ["tile"], best_only=True)

    def all_links(self, blocks: DataFrame) -> ScratchTable:
        """Return all cross-label links. A block's most frequent label is never self-joined."""
        n_rows = self._slices("outsiders")
        n_cols = self._slices("sets")

        def assign_tiles(
            sets: DataFrame, is_probe: bool, row_ids: Column, col_ids: Column
        ) -> DataFrame:
            with_tile_row = sets.withColumns(
                {"probes": F.lit(is_probe), "tile_row": F.explode(row_ids)}
            )
            return with_tile_row.withColumn("tile_column", F.explode(col_ids))

        probes = assign_tiles(
            blocks.filter("label != commonest"),
            True,
            _hashed_slice(n_rows),
            _all_slices(n_cols),
        )
        targets = assign_tiles(
            blocks, False, _all_slices(n_rows), _hashed_slice(n_cols)
        )
        return self._verified(
            probes.union(targets), ["tile_row", "tile_column"], best_only=False
        )

    def _slices(self, count_col: str) -> Column:
        return F.ceil(F.col(count_col) / self._tile_sets)

    def _verified(
        self, assignments: DataFrame, tile_keys: list[str], best_only: bool
    ) -> ScratchTable:
        with_bitmaps = lookup(
            assignments, self._sets["id", "size", "bitmap"], ["id"], "inner"
        )
        entries = F.collect_list(F.struct("size", "id", "label", "probes", "bitmap"))
        tiles = with_bitmaps.groupBy("block", *tile_keys).agg(
            F.sort_array(entries).alias("entries")
        )
        prefilter = partial(_screen_tiles, percent=self._percent, best_only=best_only)
        pairs = map_batches(
            tiles.select("entries"), prefilter, "left BIGINT, right BIGINT"
        ).distinct()
        for side in ("left", "right"):
            shingles = self._sets.select(
                "id", F.col("shingles").alias(f"{side}_shingles")
            )
            pairs = lookup(pairs, shingles, {side: "id"}, "inner")
        schema = "left BIGINT, right BIGINT, overlap BIGINT, jaccard DOUBLE"
        return materialize(
            map_batches(pairs, partial(_verify_overlap, percent=self._percent), schema)
        )


def _all_slices(n_slices: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n_slices - 1)


def _hashed_slice(n_slices: Column) -> Column:
    return F.array(F.pmod(F.xxhash64("block", "id"), n_slices))


def _build_candidate_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``block`` and ``id`` assignments such that any two similar sets share a block.

    Each row also has its block's set count (``sets``) and smallest set's id (``smallest``).
    """
    postings = sets.select(
        "id", "size", "shared", F.posexplode("prefix").alias("skipped", "token")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("size").alias("least"), F.count("*").alias("n")
    )
    # Positional filter: if this is the first shared token, skipped tokens add no overlap.
    can_meet_threshold = F.expr(
        f"(shared - skipped) * {100 + percent} >= {percent} * (size + least)"
    )
    candidates = lookup(
        postings, token_stats.filter("n > 1"), ["token"], "inner"
    ).filter(can_meet_threshold)

    # Similar sets fall in the same or adjacent bands and are compared in the larger set's band.
    band = F.floor(F.log("size") / math.log(101 / percent))
    replicated = candidates.select(
        "id", "size", "token", F.explode(F.lit([0, 1])).alias("step")
    )
    block_key = F.xxhash64("token", band + F.col("step")).alias("block")
    banded = materialize(replicated.select("id", "size", "step", block_key))

    # Near-duplicates share hundreds of tokens, so deduplicate blocks with identical members.
    block_stats = banded.rows.groupBy("block").agg(
        F.count("*").alias("sets"),
        F.struct(F.bit_xor(F.xxhash64("id")), F.sum(F.hash("id"))).alias("members"),
        F.min("step").alias("step"),
    )
    by_members = block_stats.filter("sets > 1 AND step = 0").groupBy("sets", "members")
    distinct_blocks = by_members.agg(F.min("block").alias("block")).drop("members")
    blocks = materialize(
        lookup(banded.rows.drop("step"), distinct_blocks, ["block"], "inner")
    ).rows
    banded.discard()
    smallest_sets = blocks.groupBy("block").agg(
        F.min(F.struct("size", "id"))["id"].alias("smallest")
    )
    return lookup(blocks.drop("size"), smallest_sets, ["block"], "inner")


def _classes(link_tables: list[ScratchTable]) -> DataFrame:
    links = reduce(
        DataFrame.union, (table.rows["left", "right"] for table in link_tables)
    )
    return min_reachable_labels(links.toDF("source", "target"))


def _find_unresolved_blocks(blocks: DataFrame) -> ScratchTable:
    """Return blocks with multiple labels and the number of ``pairs`` a full search would check.

    Adds each block's most frequent label (``commonest``) and the number of sets with any other
    label (``outsiders``).
    """
    blocks = blocks.drop("commonest", "outsiders")
    multi_label_blocks = (
        blocks.groupBy("block", "label")
        .agg(F.count("*").alias("n"))
        .groupBy("block")
        .agg(
            F.expr("max(struct(n, label)).label AS commonest"),
            F.expr("sum(n) - max(n) AS outsiders"),
        )
        .filter("outsiders > 0")
    )
    unresolved = lookup(blocks, multi_label_blocks, ["block"], "inner")
    return materialize(
        unresolved, pairs=F.zeroifnull(F.sum(F.col("outsiders").cast("double")))
    )


def _screen_tiles(
    batch: pa.RecordBatch, percent: int, best_only: bool
) -> Iterator[Columns]:
    """Yield the candidate pairs in each tile that pass the size and bitmap filters."""
    entries = batch["entries"].flatten()
    sizes, ids, labels, is_probe = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("size", "id", "label", "probes")
    )
    bitmap_bytes = b"".join(entries.field("bitmap").to_pylist())
    bitmaps = np.frombuffer(bitmap_bytes, np.uint64).reshape(-1, BITMAP_BITS // 64)
    offsets = batch["entries"].offsets.to_numpy()
    pairs = [np.empty((2, 0), np.int64)]
    for start, end in pairwise((offsets - offsets[0]).tolist()):
        probe_idx = start + np.flatnonzero(is_probe[start:end])
        target_idx = (
            probe_idx if best_only else start + np.flatnonzero(~is_probe[start:end])
        )
        hamming = np.bitwise_count(bitmaps[probe_idx, None] ^ bitmaps[target_idx]).sum(
            2, np.int64
        )
        size_sum = sizes[probe_idx, None] + sizes[target_idx]
        max_overlap = np.minimum(
            (size_sum - hamming) // 2,
            np.minimum(sizes[probe_idx, None], sizes[target_idx]),
        )
        labels_differ = labels[probe_idx, None] != labels[target_idx]
        is_candidate = labels_differ & (
            100 * max_overlap >= percent * (size_sum - max_overlap)
        )
        if best_only:
            scores = np.tril(is_candidate, -1) * max_overlap / size_sum
            row = np.flatnonzero(scores.any(1))
            column = scores[row].argmax(1)
        else:
            row, column = np.nonzero(is_candidate)
        pairs.append(np.stack([ids[probe_idx[row]], ids[target_idx[column]]]))
    yield list(np.sort(np.concatenate(pairs, 1), 0))


def _verify_overlap(batch: pa.RecordBatch, percent: int) -> Iterator[Columns]:
    """Intersect the sorted shingle arrays and yield the pairs that meet the Jaccard threshold."""
    overlaps, unions = np.zeros((2, len(batch)), np.int64)
    for row, pair in enumerate(zip(batch["left_shingles"], batch["right_shingles"])):
        left, right = (np.frombuffer(shingles.as_py(), np.uint64) for shingles in pair)
        overlaps[row] = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        unions[row] = len(left) + len(right) - overlaps[row]
    is_match = 100 * overlaps >= percent * unions
    pair_ids = (batch[side].to_numpy()[is_match] for side in ("left", "right"))
    yield *pair_ids, overlaps[is_match], overlaps[is_match] / unions[is_match]
