"""Seed generation and chaining, to match stretches (candidate regions) to their sources.

Occurrences are grouped by seed, and each is compared only with the first in its group. The work is
therefore linear however common a text is. An earlier partial match on common text could mask the
true source, so seeds are generated at several scales:

- every shared short n-gram, which is enough if the passage has any distinctive text;
- every shared passage-length n-gram, which is enough for exact repeats;
- two shared n-grams about a passage length apart, for passages composed of common fragments;
- a shared half-length n-gram plus the word at the opposite end of the full-length span.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

from tallyweave.llm.stretches import PassageSettings, SymbolSequences
from tallyweave.llm.words import Words, ngram_hashes, offsets, concat_ranges, mix_bits


class Seeds(NamedTuple):
    """Each seed's ``key``, its word span, and whether it covers an entire passage."""

    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    exact: np.ndarray


class Matches(NamedTuple):
    """Spans of words, each with the source address that its first word matched."""

    start: np.ndarray
    end: np.ndarray
    address: np.ndarray


class CandidateSpans(NamedTuple):
    """Spans to compare with address ranges. ``bounds`` holds their offsets into ``exact``."""

    start: np.ndarray
    end: np.ndarray
    first_address: np.ndarray
    last_address: np.ndarray
    exact: Matches
    bounds: np.ndarray


def minimizers(words: Words, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams that have the minimum hash in some window."""
    hashes = ngram_hashes(words.hashes(), k)
    padded = np.pad(hashes, (0, window - 1))
    minima = reduce(
        np.minimum, (padded[shift : shift + len(hashes)] for shift in range(window))
    )
    padded = np.pad(minima * words.begin_ngram(k + window - 1), (window - 1, 0))
    max_of_minima = reduce(
        np.maximum, (padded[shift : shift + len(hashes)] for shift in range(window))
    )
    positions = np.flatnonzero(hashes == max_of_minima)
    return positions, hashes[positions]


def generate_seeds(words: SymbolSequences, settings: PassageSettings) -> Seeds:
    """Generate seeds for a batch of stretches, a bounded number per shared n-gram position."""
    k = settings.dense_words
    min_words = settings.min_words
    hashes = words.hashes()
    half = max(min_words // 2, k)
    unshared_cumsum = np.pad(offsets(~words.shared), (0, min_words), "edge")

    def all_shared(n: int) -> np.ndarray:
        n_unshared = (
            unshared_cumsum[n - k + 1 :][: len(words)] - unshared_cumsum[: len(words)]
        )
        return words.begin_ngram(n) & (n_unshared == 0)

    def make_seeds(
        starts: np.ndarray, keys: np.ndarray, n: np.ndarray | int, exact=False
    ) -> Seeds:
        return Seeds(keys, starts, starts + n, np.full(len(starts), exact))

    short_starts = np.flatnonzero(all_shared(k))
    full_mask = all_shared(min_words)
    half_mask = all_shared(half)
    partial_mask = words.begin_ngram(min_words) & ~full_mask
    half_hashes = ngram_hashes(hashes, half)
    leading = np.flatnonzero(partial_mask & half_mask)
    trailing = np.flatnonzero(partial_mask & np.roll(half_mask, half - min_words))

    anchors, anchor_hashes = minimizers(words, k, settings.window)
    anchors, anchor_hashes = (
        anchors[words.shared[anchors]],
        anchor_hashes[words.shared[anchors]],
    )
    text_ends = words.bounds[np.searchsorted(words.bounds, anchors, side="right")]
    pair_ends = np.searchsorted(anchors, np.minimum(anchors + min_words + k, text_ends))
    # Periodic text has a minimizer at every word, so pair each with at most the last k in range.
    n_pairs = np.clip(pair_ends - np.searchsorted(anchors, anchors + half), 0, k)
    left = np.repeat(np.arange(len(anchors)), n_pairs)
    right = concat_ranges(pair_ends - n_pairs, n_pairs)

    seed_groups = (
        make_seeds(short_starts, ngram_hashes(hashes, k)[short_starts], k),
        make_seeds(
            np.flatnonzero(full_mask),
            ngram_hashes(hashes, min_words)[full_mask],
            min_words,
            exact=True,
        ),
        make_seeds(
            anchors[left],
            mix_bits(anchor_hashes[left]) - anchor_hashes[right],
            anchors[right] + k - anchors[left],
        ),
        make_seeds(
            leading,
            mix_bits(half_hashes[leading]) - hashes[leading + min_words - 1],
            min_words,
        ),
        make_seeds(
            trailing,
            mix_bits(hashes[trailing]) - half_hashes[trailing + min_words - half],
            min_words,
        ),
    )
    return Seeds(*map(np.concatenate, zip(*seed_groups)))


def build_candidate_spans(
    words: SymbolSequences,
    seeds: Seeds,
    addresses: np.ndarray,
    settings: PassageSettings,
) -> CandidateSpans:
    """Chain seeds that match an earlier stretch at ``addresses`` into nearly collinear spans.

    Seeds entirely inside exact repeats are redundant and dropped. A chain of only short seeds needs
    half as many hits as a passage has intact n-grams, which rarely happens by chance.
    """
    edges = (
        np.bincount(pos[seeds.exact], minlength=len(words) + 1) for pos in seeds[1:3]
    )
    uncovered_cumsum = offsets(np.cumsum(np.subtract(*edges)) == 0)
    selected = np.flatnonzero(
        seeds.exact | (uncovered_cumsum[seeds.end] > uncovered_cumsum[seeds.start])
    )
    diagonals = addresses[selected] - seeds.start[selected]
    order = np.lexsort((seeds.start[selected], diagonals, seeds.exact[selected]))
    _, start, end, exact = (column[selected[order]] for column in seeds)
    rows = np.searchsorted(words.bounds, start, side="right")
    diagonals = diagonals[order]

    run_starts = _run_starts(np.diff(start) > 1, rows, diagonals, exact)
    votes = np.add.reduceat(
        np.where(end - start > settings.dense_words, len(words), 1), run_starts
    )
    start = start[run_starts]
    end = np.maximum.reduceat(end, run_starts)
    rows = rows[run_starts]
    columns = start, end, start + diagonals[run_starts], exact[run_starts], rows, votes
    order = np.lexsort((start, columns[2], rows))
    start, end, address, exact, rows, votes = (column[order] for column in columns)

    last_address = address + end - start
    gaps = np.maximum(address[1:] - last_address[:-1], np.abs(np.diff(address - start)))
    run_starts = _run_starts(gaps > settings.max_gap, rows)
    is_candidate = np.add.reduceat(votes, run_starts) >= settings.intact_grams // 2
    reductions = zip((np.minimum, np.maximum) * 2, (start, end, address, last_address))
    return CandidateSpans(
        *(
            ufunc.reduceat(column, run_starts)[is_candidate]
            for ufunc, column in reductions
        ),
        Matches(start[exact], end[exact], address[exact]),
        offsets(np.add.reduceat(exact, run_starts, dtype=np.int64)[is_candidate]),
    )


def _run_starts(breaks: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run, splitting at ``breaks`` and wherever a key changes."""
    is_start = np.ones(len(keys[0]), np.bool_)
    is_start[1:] = reduce(np.logical_or, (key[1:] != key[:-1] for key in keys), breaks)
    return np.flatnonzero(is_start)
