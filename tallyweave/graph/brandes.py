"""Per-partition supersteps of the distributed shortest-path search (Brandes, 2001).

A *shard* is a batch of sources that are searched together, and a *cell* is a (vertex, source)
pair. Partitions exchange messages that contain vertices, a bitmask of sources for each vertex, and
the values of the corresponding cells.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SOURCES_PER_SHARD = 64
# A shard's dependencies are added to replicate ``shard % REPLICATE_SLOTS``.
REPLICATE_SLOTS = 17

# Message kinds: values sent along arcs, visited cells, path counts for one BFS level, a shard's
# source weights, and accumulated dependencies per vertex.
SENT, SEEN, LEVEL, WEIGHTS, TOTALS = range(5)

_NO_INTEGERS = np.empty(0, np.int64)
_NO_VALUES = np.empty(0)
_INTEGERS = pa.list_(pa.int64())
_VALUES = pa.list_(pa.float64())
_TYPES = pa.int32(), pa.int64(), pa.int32(), pa.int32(), _INTEGERS, _INTEGERS, _VALUES


class Message(NamedTuple):
    """A message to partition ``part``. ``origin`` is the sender, or the distance for a ``LEVEL``.

    ``LEVEL`` messages never leave their partition and identify vertices by local index.
    """

    part: int
    shard: int
    kind: int
    origin: int
    vertices: np.ndarray = _NO_INTEGERS
    masks: np.ndarray = _NO_INTEGERS
    values: np.ndarray = _NO_VALUES


class GraphPartition:
    """The outgoing arcs of some of a block's vertices. A hub's arcs are split across replicas."""

    def __init__(self, arcs: pa.Table) -> None:
        def get_sorted_column(name: str) -> np.ndarray:
            return arcs[name].to_numpy()[order]

        # A fixed vertex order keeps floating-point sums deterministic across runs.
        order = np.lexsort([arcs[name].to_numpy() for name in ("tail", "hash")])
        self.number = arcs["part"][0].as_py()
        self._starts = np.flatnonzero(np.diff(get_sorted_column("tail"), prepend=-1))
        self._degrees = np.diff(self._starts, append=len(order))
        self.vertices, self.mass, degrees = (
            get_sorted_column(name)[self._starts] for name in ("tail", "mass", "degree")
        )
        self.share, self._ascending = self._degrees / degrees, np.argsort(self.vertices)

        self._heads, first_idx, self._head_of = np.unique(
            get_sorted_column("head"), True, True
        )
        self._homes = get_sorted_column("home")[first_idx]
        self._copies = get_sorted_column("copies")[first_idx]
        self._parts = arcs["parts"][0].as_py()

    def receive(
        self, notes: list[Message], indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum incoming values per cell and return the local vertex indices with the sums.

        ``indices`` defaults to every vertex in this partition that received a value.
        """
        incoming = [msg for msg in notes if msg.kind == SENT] or [
            Message(0, 0, SENT, 0)
        ]
        vertices, masks, values = (
            np.concatenate(arrays) for arrays in list(zip(*incoming))[4:]
        )
        n = len(self.vertices)
        local_idx = self._ascending[
            np.searchsorted(self.vertices, vertices, sorter=self._ascending) % n
        ]
        # A hub replica that was assigned no arcs is absent from this partition.
        is_local = self.vertices[local_idx] == vertices
        indices = np.unique(local_idx[is_local]) if indices is None else indices
        rows = np.full(n + 1, len(indices))
        rows[indices] = np.arange(len(indices))
        entries, sources = np.divmod(_set_bit_indices(masks), SOURCES_PER_SHARD)
        cells = (rows[np.where(is_local, local_idx, n)] * SOURCES_PER_SHARD)[
            entries
        ] + sources
        size = len(indices) * SOURCES_PER_SHARD
        return indices, np.bincount(cells, values, size)[:size]

    def send(self, level: Message) -> Iterator[Message]:
        """Send a level's values along its outgoing arcs, pre-aggregated by destination vertex."""
        degrees = self._degrees[level.vertices]
        arcs = concat_ranges(self._starts[level.vertices], degrees)
        heads, rows = np.unique(self._head_of[arcs], return_inverse=True)
        tails, sources = np.divmod(_set_bit_indices(level.masks), SOURCES_PER_SHARD)
        fanouts = degrees[tails]
        offsets = (np.cumsum(degrees) - degrees)[tails]
        cells = (rows * SOURCES_PER_SHARD)[concat_ranges(offsets, fanouts)]
        cells += sources.repeat(fanouts)
        sums = np.bincount(
            cells, level.values.repeat(fanouts), len(heads) * SOURCES_PER_SHARD
        )

        partitions = (
            concat_ranges(self._homes[heads], self._copies[heads]) % self._parts
        )
        order = np.argsort(partitions, kind="stable")
        partitions = partitions[order]
        head_idx = np.arange(len(heads)).repeat(self._copies[heads])[order]
        for start, stop in pairwise(
            np.flatnonzero(np.diff(partitions, prepend=-1, append=-1)).tolist()
        ):
            values = sums.reshape(-1, SOURCES_PER_SHARD)[head_idx[start:stop]]
            payload = (
                self._heads[heads[head_idx[start:stop]]],
                _pack_bitmasks(values > 0),
                values[values > 0],
            )
            yield Message(
                int(partitions[start]), level.shard, SENT, self.number, *payload
            )


def advance(
    part: GraphPartition, notes: list[Message], distance: int
) -> Iterator[Message]:
    """Run one forward step: store path counts of newly visited cells as a level and send them."""
    yield from (msg for msg in notes if msg.kind in (LEVEL, WEIGHTS))
    empty_masks = np.zeros(len(part.vertices), np.int64)
    for shard, messages in _group_by_shard(notes, SENT, SEEN):
        indices, path_counts = part.receive(messages)
        visited = next(
            (msg.masks for msg in messages if msg.kind == SEEN), empty_masks
        ).copy()
        frontier = _pack_bitmasks(path_counts > 0) & ~visited[indices]
        visited[indices] |= frontier
        yield Message(part.number, shard, SEEN, 0, masks=visited)
        if frontier.any():
            payload = (
                indices[frontier != 0],
                frontier[frontier != 0],
                path_counts[_set_bit_indices(frontier)],
            )
            level = Message(part.number, shard, LEVEL, distance, *payload)
            yield from (level, *part.send(level))


def retreat(part: GraphPartition, notes: list[Message]) -> Iterator[Message]:
    """Run one backward step: accumulate a level's dependencies and propagate per-path values."""
    weights = {msg.shard: msg for msg in notes if msg.kind == WEIGHTS}
    totals = {msg.shard % REPLICATE_SLOTS: msg for msg in notes if msg.kind == TOTALS}
    for shard, messages in _group_by_shard(notes, SENT, LEVEL):
        if level := next((msg for msg in messages if msg.kind == LEVEL), None):
            cells = _set_bit_indices(level.masks)
            replicate = shard % REPLICATE_SLOTS
            local_idx = level.vertices[cells // SOURCES_PER_SHARD]
            sources = cells % SOURCES_PER_SHARD
            delta = part.receive(messages, level.vertices)[1][cells]
            dependencies = (
                np.bincount(local_idx, delta * level.values, len(part.vertices))
                * part.share
            )
            dependencies += totals[replicate].values if replicate in totals else 0
            totals[replicate] = Message(
                part.number, shard, TOTALS, 0, part.vertices, values=dependencies
            )
            if level.origin > 1:
                pair_weight = weights[shard].values[sources] * part.mass[local_idx]
                yield from part.send(
                    level._replace(values=delta + pair_weight / level.values)
                )
    yield from weights.values()
    yield from totals.values()


def make_table_step(
    step: Callable[..., Iterator[Message]], **step_kwargs: int
) -> Callable:
    """Wrap ``step`` to map Arrow tables of a partition's arcs and messages to output messages."""

    def run_step(arcs: pa.Table, inbox: pa.Table) -> pa.Table:
        if not (len(arcs) and len(inbox)):
            return pa.table({})
        inbox = inbox.sort_by([("shard", "ascending"), ("origin", "ascending")])
        scalars = (inbox[name].to_pylist() for name in Message._fields[:4])
        arrays = (
            [item.values.to_numpy() for item in inbox[name]]
            for name in Message._fields[4:]
        )
        outbox = list(
            step(
                GraphPartition(arcs),
                list(map(Message, *scalars, *arrays)),
                **step_kwargs,
            )
        )
        columns = [
            pa.array([msg[i] for msg in outbox], dtype)
            for i, dtype in enumerate(_TYPES)
        ]
        block = pa.repeat(arcs["block"][0], len(outbox))
        return pa.table([block, *columns], ["block", *Message._fields])

    return run_step


def _group_by_shard(
    notes: list[Message], *kinds: int
) -> list[tuple[int, list[Message]]]:
    messages_by_shard = defaultdict(list)
    for msg in notes:
        if msg.kind in kinds:
            messages_by_shard[msg.shard].append(msg)
    return list(messages_by_shard.items())


def _pack_bitmasks(cells: np.ndarray) -> np.ndarray:
    return np.packbits(cells, bitorder="little").view("<i8")


def _set_bit_indices(masks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(masks.view(np.uint8), bitorder="little").view(np.bool_)
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + (starts + sizes - ends).repeat(sizes)
