"""Edit distance by Myers' bit-parallel algorithm (1999), with Python integers as bit vectors."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def edit_distance(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    if left == right:
        return 0
    return _last_dp_row(left, right, anchored=True)[-1] if left else len(right)


def best_occurrence(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return ``(edits, start, end)`` for the best fuzzy match of a non-empty pattern in ``text``.

    Ties are broken by earliest end position, then by shortest match.
    """
    distances_by_end = _last_dp_row(pattern, text, anchored=False)
    edits = min(distances_by_end)
    end = distances_by_end.index(edits)
    distances_by_length = _last_dp_row(
        pattern[::-1], text[:end][::-1][: len(pattern) + edits], anchored=True
    )
    return edits, end - distances_by_length.index(edits), end


def _last_dp_row(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> list[int]:
    """Return the pattern's distance to each text prefix, or to its best suffix if unanchored.

    Bit ``i`` of ``vert_pos`` or ``vert_neg`` is set when the current column of the distance
    matrix increases or decreases, respectively, from row ``i`` to row ``i + 1``.
    """
    symbol_masks: dict[Hashable, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distances = [len(pattern)]
    for symbol in text:
        matches = symbol_masks.get(symbol, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        )
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return distances
