"""Exact hard negative mining, pruned by propagating score bounds down a tree of anchors.

By Cauchy-Schwarz, a candidate's scores for two anchors differ by at most the distance between the
anchors times the candidate's norm. Anchors are therefore linked by a minimum spanning tree. Each
inherits per-candidate score bounds from its parent and scores only the candidates whose bounds
overlap one of its target score windows. Closer anchors allow more pruning, and the result is
identical to a brute-force search.

Anchors are broadcast one size-limited block at a time. Candidates are scored without a shuffle,
and tasks emit only their local top-k results per window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import Columns, rows_to_columns, map_batches, share
from tallyweave.llm.scratch import ScratchTable, materialize
from tallyweave.operators.ranking import number_rows, top_k

# Maximum number of anchors and vector components (8 MB) per block.
ANCHORS_PER_TREE = 4_096
COMPONENTS_PER_TREE = 1 << 20
CANDIDATES_PER_SLICE = 8_192

_FOUND = "anchor_id LONG, positive_id LONG, positive_score LONG, id LONG, score LONG"
_ORDERING_SIGNS = 16
_ROUNDING = 1e-9


@dataclass(frozen=True)
class MiningSettings:
    """Top-k sizes, score range for negatives (percent of the positive), and quantization scale."""

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")


class ScoreWindow(NamedTuple):
    """An anchor's inclusive target score range and the associated positive, if any."""

    low: float = -math.inf
    high: float = math.inf
    positive_id: int | None = None
    positive_score: int | None = None


class VectorBatch(NamedTuple):
    """A batch of rows sorted by ascending id, with their vectors as an integer matrix."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int, scale: int) -> VectorBatch:
        """Quantize the vectors by scaling and flooring, and zero-pad them to ``width``."""
        rows = rows.sort_by("id")
        vectors = rows["vector"].combine_chunks()
        matrix = np.zeros((len(rows), width), np.int64)
        has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
        matrix[has_value] = np.floor(
            scale * vectors.flatten().to_numpy().astype(np.float64)
        )
        return cls(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix)


class AnchorTree:
    """A minimum spanning tree of anchors, rooted at the origin, where every score is 0."""

    def __init__(self, anchors: VectorBatch) -> None:
        points = np.pad(anchors.matrix.astype(np.float64), ((0, 1), (0, 0)))
        sq_norms = np.einsum("ij,ij->i", points, points)
        origin = len(points) - 1
        parents = np.full(len(points), origin)
        min_sq_dists = sq_norms.copy()
        unvisited = np.arange(len(points)) < origin
        self.anchors = anchors
        self.children = [[] for _ in points]
        while unvisited.any():
            node = np.where(unvisited, min_sq_dists, np.inf).argmin()
            unvisited[node] = False
            self.children[parents[node]].append(node)
            sq_dists = (
                sq_norms
                + sq_norms[node]
                - 2 * np.einsum("ij,j->i", points, points[node])
            )
            is_closer = unvisited & (sq_dists < min_sq_dists)
            parents[is_closer], min_sq_dists[is_closer] = node, sq_dists[is_closer]
        self.lengths = np.linalg.norm(points - points[parents], axis=1)
        self.lengths += _ROUNDING * np.sqrt(sq_norms + sq_norms[parents])

    def rescored(
        self,
        candidates: VectorBatch,
        windows: Sequence[Sequence[ScoreWindow]],
        same_label: bool,
        k: int,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each anchor index with the indices and scores of its possible per-window top k."""
        norms = np.linalg.norm(candidates.matrix, axis=1)
        stack = [
            (node, np.zeros_like(norms), np.zeros_like(norms))
            for node in self.children[-1]
        ]
        while stack:
            node, low, high = stack.pop()
            low, high = (
                low - self.lengths[node] * norms,
                high + self.lengths[node] * norms,
            )
            eligible = (candidates.labels == self.anchors.labels[node]) == same_label
            eligible &= candidates.ids != self.anchors.ids[node]
            overlapping = np.zeros_like(eligible)
            for window in windows[node]:
                # If k candidates are guaranteed in range, prune below the k-th best lower bound.
                lower_bounds = low[
                    eligible & (low >= window.low) & (high <= window.high)
                ]
                overlapping |= (
                    high >= max(window.low, _kth_largest(lower_bounds, k))
                ) & (low <= window.high)
            indices = np.flatnonzero(overlapping & eligible)
            vectors = candidates.matrix.take(indices, axis=0)
            scores = np.einsum("ij,j->i", vectors, self.anchors.matrix[node])
            low[indices] = high[indices] = scores
            stack += [(child, low, high) for child in self.children[node]]
            yield node, indices, scores


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Each output row is a training triplet. ``rows`` must have an integer ``vec_id``, an integer
    ``label`` and an ``embedding``. A score is the inner product of two embeddings after each
    component is scaled and floored. Candidates are ranked by descending score, then ascending id.
    An anchor's positives are the top-ranked other rows with the same label. For each positive, the
    negatives are the top-ranked rows with a different label that score between ``low_percent`` and
    ``high_percent`` of the positive's score, so a positive scoring below 0 has no negatives.

    Rows with a null id, label or embedding, or with a null or non-finite component, are dropped.
    Shorter embeddings are zero-padded. Rows are deduplicated by id, keeping the last when ordered
    by label and embedding. The result is empty if there are no anchors or rows. Other columns are
    ignored. Raises ``ValueError`` if the scores could overflow 64 bits.
    """
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))")
    norm_bound = settings.scale * norm + F.sqrt(F.size("vector"))
    vectors = materialize(
        _prepare_vectors(rows, is_anchor).withColumn("reach", norm_bound),
        anchors=F.count_if("anchor"),
        width=F.greatest(F.max(F.size("vector")), F.lit(1)),
        largest=F.zeroifnull(
            F.max("reach") * F.max(F.when(F.col("anchor"), F.col("reach")))
        ),
    )
    if vectors.found["largest"] >= 2**63:
        raise ValueError(
            "the scores of these embeddings may not fit 64 bits; lower the scale"
        )

    # Anchors with the same label and leading signs tend to be close, so group them in one tree.
    signs = F.transform(F.slice("vector", 1, _ORDERING_SIGNS), lambda x: x > 0)
    anchors = number_rows(vectors.rows.filter("anchor"), ["label", signs, "id"])
    block_size = max(
        min(ANCHORS_PER_TREE, COMPONENTS_PER_TREE // vectors.found["width"]), 1
    )
    results = [
        rows.sparkSession.createDataFrame([], f"{_FOUND}, position INT").limit(0)
    ]
    for offset in range(0, vectors.found["anchors"], block_size):
        block = anchors.filter(
            F.col("position").between(offset + 1, offset + block_size)
        ).toArrow()
        tree = AnchorTree(VectorBatch.of(block, vectors.found["width"], settings.scale))
        results.append(_find_negatives(vectors, tree, settings).rows)
    vectors.discard()
    return reduce(DataFrame.union, results).selectExpr(
        "anchor_id",
        "positive_id",
        "position AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_vectors(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Return ``id``, ``label``, ``vector`` and ``anchor`` for valid rows, deduplicated by id."""
    long_cols = (F.col(name).cast("long") for name in ("vec_id", "label"))
    renamed = rows.select(*long_cols, "embedding", is_anchor).toDF(
        "id", "label", "vector", "anchor"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    last_row = F.max(F.struct("label", "vector", "anchor")).alias("last")
    valid_rows = renamed.dropna(subset=["id", "label"]).filter(is_finite)
    return valid_rows.groupBy("id").agg(last_row).select("id", "last.*")


def _find_negatives(
    vectors: ScratchTable, tree: AnchorTree, settings: MiningSettings
) -> ScratchTable:
    """Find positives for a block of anchors, then negatives in the resulting score windows."""
    anchor_ids = tree.anchors.ids.tolist()
    positives = _top_k_per_window(
        vectors, tree, [[ScoreWindow()]] * len(anchor_ids), True, settings
    )
    windows = {anchor_id: [] for anchor_id in anchor_ids}
    for anchor_id, positive_id, score in positives.rows[
        "anchor_id", "id", "score"
    ].collect():
        low = -(-settings.low_percent * score // 100)
        high = settings.high_percent * score // 100
        if low <= high:
            windows[anchor_id].append(ScoreWindow(low, high, positive_id, score))
    positives.discard()
    return _top_k_per_window(vectors, tree, list(windows.values()), False, settings)


def _top_k_per_window(
    vectors: ScratchTable,
    tree: AnchorTree,
    windows: list[list[ScoreWindow]],
    same_label: bool,
    settings: MiningSettings,
) -> ScratchTable:
    """Return the top-k same-label or different-label candidates per anchor and score window."""
    k = settings.positives if same_label else settings.negatives
    candidates = vectors.rows["id", "label", "vector"]
    width = vectors.found["width"]
    if same_label:
        labels = tree.anchors.labels.tolist()
        candidates = candidates.filter(F.col("label").between(min(labels), max(labels)))
    broadcast = share(candidates, (tree, windows))

    def search_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for offset in range(0, len(batch), CANDIDATES_PER_SLICE):
            chunk = pa.table(batch.slice(offset, CANDIDATES_PER_SLICE))
            matches = _top_k_candidates(
                VectorBatch.of(chunk, width, settings.scale),
                *broadcast.value,
                same_label,
                k,
            )
            yield rows_to_columns(list(matches), 5)

    local_top_k = map_batches(candidates, search_batch, _FOUND)
    global_top_k = materialize(
        top_k(local_top_k, [F.desc("score"), "id"], k, ["anchor_id", "positive_id"])
    )
    broadcast.destroy()
    return global_top_k


def _top_k_candidates(
    candidates: VectorBatch,
    tree: AnchorTree,
    windows: list[list[ScoreWindow]],
    same_label: bool,
    k: int,
) -> Iterator[tuple]:
    anchor_ids = tree.anchors.ids.tolist()
    for node, indices, scores in tree.rescored(candidates, windows, same_label, k):
        for low, high, *positive in windows[node]:
            in_window = np.flatnonzero((scores >= low) & (scores <= high))
            in_window = in_window[
                scores[in_window] >= _kth_largest(scores[in_window], k)
            ]
            top_indices = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
            for row in zip(
                candidates.ids[indices[top_indices]].tolist(),
                scores[top_indices].tolist(),
            ):
                yield anchor_ids[node], *positive, *row


def _kth_largest(values: np.ndarray, k: int) -> float:
    """Return the ``k``-th largest value, or ``-inf`` if there are fewer than ``k`` values."""
    return np.partition(values, -k)[-k] if len(values) >= k else -math.inf
