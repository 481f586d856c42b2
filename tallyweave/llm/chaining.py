"""Collinear chaining of the matches between two word sequences, and alignment along a chain.

A *fragment* ``(start, source_start, length)`` is a run of words that the two sequences share.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from tallyweave.llm.edit_distance import edit_distance

GAP_COST = 0.1

# X-drop threshold: stop extending once the score falls this many edits below the best so far.
_EXTENSION_DROPOFF = 10
_SKIPS = sorted(
    ((a, b) for a in range(4) for b in range(4) if a or b), key=lambda s: (max(s), s)
)

Fragment = tuple[int, int, int]


class Passage(NamedTuple):
    """A word span ``[start, end)`` aligned to a source span with ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """Sequence identity: one minus the edit count divided by the longer span's length."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


def merge_anchors(
    starts: np.ndarray, source_starts: np.ndarray, k: int
) -> list[Fragment]:
    """Merge overlapping or adjacent k-gram matches on the same diagonal into sorted fragments."""
    order = np.lexsort((starts, starts - source_starts))
    starts, diagonals = starts[order], (starts - source_starts)[order]
    is_boundary = np.ones(len(starts) + 1, np.bool_)
    is_boundary[1:-1] = (np.diff(diagonals) != 0) | (np.diff(starts) > k)
    first = np.flatnonzero(is_boundary[:-1])
    last = np.flatnonzero(is_boundary[1:])
    columns = (
        starts[first],
        starts[first] - diagonals[first],
        starts[last] + k - starts[first],
    )
    return sorted(zip(*(column.tolist() for column in columns)))


def chain_scores(fragments: Sequence[Fragment]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each sorted fragment, and its predecessor or -1.

    A chain's score is its total fragment length minus ``GAP_COST`` per word skipped in either
    sequence. The gap cost separates into one term per endpoint, so the best predecessor is a prefix
    maximum over source end positions, queried in logarithmic time with a Fenwick tree (Abouelhoda
    and Ohlebusch, 2005).
    """
    source_ends = sorted(
        {source_start + length for _, source_start, length in fragments}
    )
    tree = [(-np.inf, -1)] * (len(source_ends) + 1)
    ends = ((a + n, b + n, idx) for idx, (a, b, n) in enumerate(fragments))
    pending_ends = sorted(ends, reverse=True)
    scores, predecessors = [], []
    for start, source_start, length in fragments:
        while pending_ends[-1][0] <= start:
            end, source_end, idx = pending_ends.pop()
            entry = (scores[idx] + GAP_COST * (end + source_end), idx)
            node = bisect_right(source_ends, source_end)
            while node < len(tree):
                tree[node] = max(tree[node], entry)
                node += node & -node
        best = tree[0]
        node = bisect_right(source_ends, source_start)
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gain = best[0] - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(best[1] if gain > 0 else -1)
    return scores, predecessors


def extract_chains(
    fragments: Sequence[Fragment], max_gap: int
) -> Iterator[list[Fragment]]:
    """Yield disjoint chains by descending score, splitting at gaps over ``max_gap`` words."""
    scores, predecessors = chain_scores(fragments)
    unassigned = set(range(len(fragments)))
    for idx in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain: list[Fragment] = []
        while idx in unassigned and not (
            chain and _gap_length(fragments[idx], chain[-1]) > max_gap
        ):
            unassigned.remove(idx)
            chain.append(fragments[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align(
    chain: Sequence[Fragment],
    words: list[int],
    source: list[int],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the passages along a chain that satisfy ``min_words`` and ``min_identity``.

    Gaps between fragments are aligned by edit distance. A gap that exceeds the edit budget of a
    minimum-length passage is treated as original text, and is only bridged between segments too
    short to form passages on their own.
    """
    gap_edits = [
        edit_distance(words[a + n : next_a], source[b + n : next_b])
        for (a, b, n), (next_a, next_b, _) in pairwise(chain)
    ]

    def find_passages(low: int, high: int) -> list[Passage]:
        candidates = _split_by_identity(
            chain[low:high], gap_edits[low : high - 1], words, source, min_identity
        )
        return [
            passage
            for passage in candidates
            if passage.end - passage.start >= min_words
        ]

    split_points = (
        idx + 1
        for idx, edits in enumerate(gap_edits)
        if 1 - edits / min_words < min_identity
    )
    segments = [
        (*bounds, find_passages(*bounds))
        for bounds in pairwise([0, *split_points, len(chain)])
    ]
    for has_passages, group in groupby(segments, lambda segment: bool(segment[2])):
        lows, highs, passages_by_segment = zip(*group)
        if has_passages:
            yield from (
                passage for passages in passages_by_segment for passage in passages
            )
        elif len(passages_by_segment) > 1:
            yield from find_passages(lows[0], highs[-1])


def _split_by_identity(
    chain: Sequence[Fragment],
    gap_edits: list[int],
    words: list[int],
    source: list[int],
    min_identity: float,
) -> Iterator[Passage]:
    """Split a chain at its costliest gaps until segments meet ``min_identity``, then extend them."""
    stack = [(0, len(chain))]
    while stack:
        low, high = stack.pop()
        (a, b, _), (last_a, last_b, n), inner_edits = (
            chain[low],
            chain[high - 1],
            gap_edits[low : high - 1],
        )
        core = Passage(a, last_a + n, b, last_b + n, sum(inner_edits))
        if core.identity < min_identity:
            worst_gap = max(
                range(len(inner_edits)),
                key=lambda i: (inner_edits[i], -abs(2 * i - len(inner_edits))),
            )
            stack += [(low, low + worst_gap + 1), (low + worst_gap + 1, high)]
            continue
        a, b, left_edits = _extend_alignment(
            words, source, a - 1, b - 1, -1, min_identity
        )
        end, source_end, right_edits = _extend_alignment(
            words, source, last_a + n, last_b + n, 1, min_identity
        )
        yield Passage(
            a + 1, end, b + 1, source_end, core.edits + left_edits + right_edits
        )


def _gap_length(earlier: Fragment, later: Fragment) -> int:
    return max(later[0] - earlier[0], later[1] - earlier[1]) - earlier[2]


def _extend_alignment(
    words: list[int], source: list[int], a: int, b: int, step: int, min_identity: float
) -> tuple[int, int, int]:
    """Greedily extend an alignment from ``a`` and ``b``; return its end positions and edit count.

    Each mismatch is bridged by the smallest skip after which the sequences match again. The
    extension is trimmed to the highest-scoring position, where matches most outweigh edits.
    """

    def is_match(pos: int, source_pos: int) -> bool:
        in_bounds = 0 <= pos < len(words) and 0 <= source_pos < len(source)
        return in_bounds and words[pos] == source[source_pos]

    origin = (a, b)
    edits = 0
    best = (a, b, 0)
    best_score = 0.0
    while True:
        while is_match(a, b):
            a, b = a + step, b + step
        score = (1 - min_identity) * min(abs(a - origin[0]), abs(b - origin[1])) - edits
        if score > best_score:
            best, best_score = (a, b, edits), score
        for skip, source_skip in (
            _SKIPS if score > best_score - _EXTENSION_DROPOFF else ()
        ):
            pos, source_pos = a + step * skip, b + step * source_skip
            if is_match(pos, source_pos) and is_match(pos + step, source_pos + step):
                a = pos
                b = source_pos
                edits = edits + max(skip, source_skip)
                break
        else:
            return best
