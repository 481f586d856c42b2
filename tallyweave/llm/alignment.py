"""Batched alignment of excerpt pairs to find shared passages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

from tallyweave.llm.chaining import (
    Fragment,
    Passage,
    align,
    extract_chains,
    merge_anchors,
)
from tallyweave.llm.stretches import PassageSettings, SymbolSequences
from tallyweave.llm.words import ngram_hashes, offsets, mix_bits

_BITS_PER_WORD = 32
_SEEDS_PER_MATRIX = 512
_ROW_BITS = 32
_INFINITE_DISTANCE = 10_000
_ROUNDING_TOLERANCE = 1e-3


def may_match(
    excerpts: SymbolSequences, sources: SymbolSequences, settings: PassageSettings
) -> np.ndarray:
    """Flag excerpts with a long enough span whose words mostly occur anywhere in the source."""
    bitmap_sizes = _BITS_PER_WORD * sources.counts + 1
    starts = offsets(bitmap_sizes)
    rows = excerpts.owners()
    bitmap = np.zeros(starts[-1], np.bool_)
    bitmap[
        starts[:-1].repeat(sources.counts)
        + sources.values % bitmap_sizes.repeat(sources.counts)
    ] = True
    gains = (
        bitmap[starts[rows] + excerpts.values % bitmap_sizes[rows]]
        - settings.min_identity
    )
    # Start each excerpt's prefix sums below all earlier ones so no span crosses excerpts.
    prefix_sums = np.cumsum(gains) - 2 * excerpts.bounds[rows]
    running_min = np.minimum.accumulate(prefix_sums - gains)
    window_starts = np.flatnonzero(excerpts.begin_ngram(settings.min_words))
    meets_threshold = (
        prefix_sums[window_starts + settings.min_words - 1] - running_min[window_starts]
        > -_ROUNDING_TOLERANCE
    )
    return (
        np.bincount(
            rows[window_starts[meets_threshold]], minlength=len(excerpts.counts)
        )
        > 0
    )


def find_shared_passages(
    excerpts: SymbolSequences,
    sources: SymbolSequences,
    exact_matches: Sequence[Sequence[Fragment]],
    settings: PassageSettings,
) -> Iterator[tuple[int, Passage]]:
    """Yield ``(pair index, passage)`` for each shared passage, given the known ``exact_matches``.

    Chaining tries one source match per seed and extends greedily, so any seeds it leaves uncovered
    fall back to a full search.
    """
    fragments_by_pair = {
        row: list(matches)
        for row, matches in _match_fragments(excerpts, sources, settings.dense_words)
    }
    uncovered_seeds = []
    for row, exact_fragments in enumerate(exact_matches):
        words, source = (
            s.values[slice(*s.bounds[row : row + 2])].tolist()
            for s in (excerpts, sources)
        )
        fragments, covered = fragments_by_pair.get(row, []), bytearray(len(words))
        aligned_passages = [
            passage
            for chain in extract_chains(fragments, settings.max_gap)
            for passage in align(
                chain, words, source, settings.min_words, settings.min_identity
            )
        ]
        for passage in (
            *aligned_passages,
            *(Passage(a, a + n, b, b + n, 0) for a, b, n in exact_fragments),
        ):
            if 0 in covered[passage.start : passage.end]:
                covered[passage.start : passage.end] = b"\x01" * (
                    passage.end - passage.start
                )
                yield row, passage
        uncovered_seeds += [
            (row, a, b, n) for a, b, n in fragments if 0 in covered[a : a + n]
        ]
    for batch_start in range(0, len(uncovered_seeds), _SEEDS_PER_MATRIX):
        seeds = np.array(
            uncovered_seeds[batch_start : batch_start + _SEEDS_PER_MATRIX]
        ).T
        yield from _extend_seed_runs(excerpts, sources, seeds, settings)


def _match_fragments(
    excerpts: SymbolSequences, sources: SymbolSequences, k: int
) -> Iterator[tuple[int, Iterator[Fragment]]]:
    """Match a k-gram's n-th occurrence to its n-th in the source, so repeats scale linearly."""

    def sort_ngrams(words: SymbolSequences) -> tuple[np.ndarray, np.ndarray]:
        rows = words.owners()
        is_ngram_start = words.begin_ngram(k)
        ngrams = (ngram_hashes(words.hashes(), k) + mix_bits(rows.astype(np.uint64)))[
            is_ngram_start
        ]
        order = np.argsort(ngrams, kind="stable")
        return (
            ngrams[order],
            (rows << _ROW_BITS | words.places())[is_ngram_start][order],
        )

    (ngrams, positions), (source_ngrams, source_positions) = sort_ngrams(
        excerpts
    ), sort_ngrams(sources)
    first_match = np.searchsorted(source_ngrams, ngrams)
    occurrences = np.searchsorted(source_ngrams, ngrams, side="right") - first_match
    occurrence_rank = (
        np.arange(len(ngrams)) - np.searchsorted(ngrams, ngrams)
    ) % np.maximum(occurrences, 1)
    has_match = occurrences > 0
    merged = merge_anchors(
        positions[has_match],
        source_positions[(first_match + occurrence_rank)[has_match]],
        k,
    )
    for row, fragments in groupby(merged, lambda fragment: fragment[0] >> _ROW_BITS):
        row_offset = row << _ROW_BITS
        yield row, ((a - row_offset, b - row_offset, n) for a, b, n in fragments)


def _extend_seed_runs(
    excerpts: SymbolSequences,
    sources: SymbolSequences,
    seeds: np.ndarray,
    settings: PassageSettings,
) -> Iterator[tuple[int, Passage]]:
    """Extend each seed to the qualifying passage with the most unused edit budget, if any."""
    rows, starts, source_starts, lengths = seeds
    max_extension = settings.margin
    max_edit_rate = 1 - settings.min_identity
    band = int(max_extension * max_edit_rate / settings.min_identity) + 1

    def gather_context(
        words: SymbolSequences, origins: np.ndarray, step: int, fill_value: int
    ) -> np.ndarray:
        positions = origins + step * np.arange(max_extension + band)[:, None]
        in_bounds = (positions >= 0) & (positions < words.counts[rows])
        return np.where(
            in_bounds,
            words.values.take(words.bounds[rows] + positions, mode="clip"),
            fill_value,
        )

    def compute_distances(offset: np.ndarray | int, step: int) -> np.ndarray:
        words = gather_context(excerpts, starts + offset, step, -1)[:max_extension]
        return _banded_edit_distances(
            words, gather_context(sources, source_starts + offset, step, -2), band
        )

    left_edits = compute_distances(-1, -1)
    right_edits = compute_distances(lengths, 1)
    extensions = np.arange(max_extension + 1, dtype=np.int16)
    diagonals = np.arange(-band, band + 1, dtype=np.int16)
    passage_lengths = (extensions[:, None] + extensions)[:, :, None] + lengths.astype(
        np.int32
    )
    budgets = np.where(
        passage_lengths >= settings.min_words,
        max_edit_rate * passage_lengths.astype(np.float32),
        -_INFINITE_DISTANCE,
    )
    # Identity is relative to the longer sequence, so try the budget for each sequence's length.
    resolved = np.zeros(len(rows), np.bool_)
    for diagonal_weight in (0, max_edit_rate):
        costs = [
            distances - np.float32(diagonal_weight) * diagonals[:, None]
            for distances in (left_edits, right_edits)
        ]
        slack = (budgets - costs[0].min(1)[:, None] - costs[1].min(1)).reshape(
            -1, len(rows)
        )
        for seed_idx in np.flatnonzero(
            (slack.max(0) > -_ROUNDING_TOLERANCE) & ~resolved
        ).tolist():
            a, b = divmod(int(slack[:, seed_idx].argmax()), max_extension + 1)
            i = int(costs[0][a, :, seed_idx].argmin())
            j = int(costs[1][b, :, seed_idx].argmin())
            row, start, source_start, n = seeds[:, seed_idx].tolist()
            source_span = source_start - (a + i - band), source_start + n + b + j - band
            edits = int(left_edits[a, i, seed_idx] + right_edits[b, j, seed_idx])
            passage = Passage(start - a, start + n + b, *source_span, edits)
            if passage.identity >= settings.min_identity:
                resolved[seed_idx] = True
                yield row, passage


def _banded_edit_distances(
    words: np.ndarray, source: np.ndarray, band: int
) -> np.ndarray:
    """Compute a banded edit-distance matrix per column, populated only where two words match.

    Entry ``[a, d]`` compares the first ``a`` words with the first ``a + d - band`` source words.
    """
    diagonals = np.arange(2 * band + 1, dtype=np.int16)[:, None]
    padded = np.pad(source, ((band, 0), (0, 0)), constant_values=-2)
    distances = np.full(
        (len(words) + 1, len(diagonals), words.shape[1]), _INFINITE_DISTANCE, np.int16
    )
    edits = np.where(diagonals >= band, diagonals - band, distances[0])
    distances[0, band] = 0
    for a, word in enumerate(words):
        is_mismatch = padded[a : a + len(diagonals)] != word
        distances[a + 1] = np.where(is_mismatch, _INFINITE_DISTANCE, edits)
        next_edits = edits + is_mismatch
        next_edits[:-1] = np.minimum(next_edits[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(next_edits - diagonals) + diagonals
    return distances
