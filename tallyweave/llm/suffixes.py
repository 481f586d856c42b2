"""Sampling and sorting the suffixes of a few texts, for use inside tasks.

A *window* is the ``min_bytes`` bytes from some position of a text on. Its *anchor* is the place
within it whose next bytes hash lowest, so equal windows have their anchors at the same offset.
Consecutive windows with one anchor form a *piece*.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from tallyweave.llm.words import LOW_BYTE_MASKS, offsets, concat_ranges, run_bounds

PREFIX_BYTES = 32

# 2**64 divided by the golden ratio, the multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchoredPieces(NamedTuple):
    """Pieces, each with the ``prefix`` of the suffix at its anchor and a ``digest`` of its bytes.

    A piece has ``windows`` windows from byte ``start`` of text ``owner``, and its anchor is
    ``lead`` bytes in. If equal pieces follow it directly, ``reach`` counts their windows too.
    """

    prefix: list[bytes]
    digest: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    reach: np.ndarray


def count_anchor_offsets(min_bytes: int) -> int:
    """The number of offsets in a window that leave room for a whole prefix."""
    return max(min_bytes - PREFIX_BYTES, 0) + 1


def sample_pieces(texts: Sequence[bytes], min_bytes: int) -> AnchoredPieces:
    """The pieces of one or more texts, none of them shorter than a window."""
    data = b"".join([*texts, bytes(8)])
    bounds = offsets([len(text) for text in texts])
    prefix_bytes = min(PREFIX_BYTES, min_bytes)
    span = count_anchor_offsets(min_bytes)
    keys = (
        np.ndarray(bounds[-1], "<u8", data, strides=1)
        & LOW_BYTE_MASKS[min(prefix_bytes, 8)]
    )
    keys *= _MULTIPLIER
    keys &= ~LOW_BYTE_MASKS[4]
    keys |= np.arange(len(keys), dtype=np.uint32)
    covered = 1
    while step := min(covered, span - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step

    last_windows = bounds[1:] - min_bytes
    cuts = np.ones(len(keys) + 1, np.bool_)
    cuts[1:-1] = keys[1:] != keys[:-1]
    cuts[bounds[:-1]] = cuts[last_windows + 1] = True
    edges = np.flatnonzero(cuts)
    owners = np.searchsorted(bounds, edges[:-1], side="right") - 1
    within = edges[:-1] <= last_windows[owners]
    owners = owners[within]
    starts = edges[:-1][within]
    ends = edges[1:][within]

    spans = zip(starts.tolist(), (ends + min_bytes - 1).tolist())
    digests = np.array(
        [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans], np.uint64
    )
    # A periodic stretch has an anchor in every period, but all its pieces are equal.
    runs = np.union1d(run_bounds(digests), run_bounds(owners))
    first, last = runs[:-1], runs[1:] - 1
    anchors = (keys[starts[first]] & LOW_BYTE_MASKS[4]).astype(np.int64)
    return AnchoredPieces(
        [data[at : at + prefix_bytes] for at in anchors.tolist()],
        digests[first].view(np.int64),
        owners[first],
        (starts - bounds[owners])[first],
        (ends - starts)[first],
        anchors - starts[first],
        ends[last] - starts[first],
    )


def repeated_ranges(texts: Sequence[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """The text, start and end of each run of windows that occur more than once in these texts.

    All their suffixes are sorted to the depth of a window, which makes equal ones neighbours.
    """
    data = b"".join(texts)
    bounds = offsets([len(text) for text in texts])
    counts = np.diff(bounds) - min_bytes + 1
    starts = concat_ranges(bounds[:-1], counts)
    owners = np.repeat(np.arange(len(texts)), counts)
    windows = np.ndarray(len(data) - min_bytes + 1, f"V{min_bytes}", data, strides=1)
    suffix_array = np.argsort(windows[starts], kind="stable")
    ordered = windows[starts[suffix_array]]
    equal = np.flatnonzero(ordered[1:] == ordered[:-1])
    repeated = np.zeros(len(starts), np.bool_)
    repeated[suffix_array[equal]] = repeated[suffix_array[equal + 1]] = True

    runs = run_bounds(np.where(repeated, owners, -1))
    first = runs[:-1][repeated[runs[:-1]]]
    last = runs[1:][repeated[runs[:-1]]] - 1
    starts -= bounds[owners]
    return owners[first], starts[first], starts[last] + min_bytes
