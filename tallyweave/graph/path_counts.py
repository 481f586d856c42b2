"""Per-task dependency accumulation for blocks or graphs that fit in memory (Brandes, 2001).

Each task processes a subset of the sources. Its batch (``lot``) may contain many blocks or graphs.
They are vertex-disjoint, so a single search runs in all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweave.graph.approaches import MultiHubBlock, LevelArcs
from tallyweave.graph.brandes import SOURCES_PER_SHARD, concat_ranges
from tallyweave.graph.bypasses import HubBlock, at

# A frontier with less than 1/_SPARSE of the arcs expands only those, instead of scanning all arcs.
_SPARSE = 32
# Cost of one bypass arc, relative to one edge in a full scan of the block.
_BYPASS_COST = 4
_PROBES = 16
_MAX_HUB_DEPTH = 256
# In a multi-hub block, each hub has at least this multiple of the average degree.
_HUB_DEGREE = 8
# A task stores a few values per (hub, vertex) pair, so larger blocks get fewer hubs.
_MAX_HUB_CELLS = 1 << 24


class GraphBatch:
    """A batch of graphs whose vertices are indexed from 0, each with a ``mass`` and a ``group``."""

    def __init__(
        self, endpoints: np.ndarray, mass: np.ndarray, group: np.ndarray
    ) -> None:
        n = len(mass)
        self._near, self._far = np.divmod(
            np.sort(endpoints.max(0) * n + endpoints.min(0)), n
        )
        self._heads = np.sort(endpoints * n + endpoints[::-1], axis=None) % n
        self._degrees = np.bincount(endpoints.ravel())
        self._starts = np.cumsum(self._degrees) - self._degrees
        self._mass = mass.astype(np.float64)
        self._group = group

    def turns(self, sources: np.ndarray) -> list[np.ndarray]:
        """Split the sources into one set per search; set i holds the i-th source of each group."""
        sources = sources[np.argsort(self._group[sources], kind="stable")]
        groups = self._group[sources]
        rank = np.arange(len(sources)) - np.searchsorted(groups, groups)
        return np.split(
            sources[np.argsort(rank, kind="stable")], np.cumsum(np.bincount(rank))[:-1]
        )

    def distances(self, source: int) -> np.ndarray:
        """Return each vertex's distance from ``source``, or 0 if it is unreachable."""
        return next(self._distances([np.array([source])]))

    def distances_from(self, sources: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the ``distances`` from each of at most ``SOURCES_PER_SHARD`` sources."""
        return self._distances(list(sources[:, None]))

    def steps(self, distance: np.ndarray) -> LevelArcs:
        """Return the arcs of the shortest-path DAG, as two (tails, heads) pairs per BFS level."""
        # An edge from distance d to d + 1 has key 3d + 1 or 3d + 2, depending on its direction.
        keys = at(2 * distance, self._near) + at(distance, self._far)
        order = np.argsort(keys, kind="stable")
        key_range = np.arange(3 * int(distance.max()), dtype=keys.dtype)
        level_arcs = []
        for low, middle, high in keys.searchsorted(key_range, "right", order).reshape(
            -1, 3
        ):
            near = at(self._near, order[low:high])
            far = at(self._far, order[low:high])
            boundary = middle - low
            level_arcs += (near[:boundary], far[:boundary]), (
                far[boundary:],
                near[boundary:],
            )
        return level_arcs

    def dependencies(self, sources: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Return each vertex's dependency summed over the sources, weighted by ``weight``."""
        source_sets = self.turns(sources)
        totals = np.zeros(len(self._mass))
        num_groups = self._group.max() + 1
        for offset in range(0, len(source_sets), SOURCES_PER_SHARD):
            shard = source_sets[offset : offset + SOURCES_PER_SHARD]
            for source_set, distance in zip(shard, self._distances(shard)):
                weights = np.bincount(
                    self._group[source_set], weight[source_set], num_groups
                )
                dependency = self._dependencies(source_set, distance)
                dependency *= (
                    weights.take(self._group) if num_groups > 1 else weights[0]
                )
                totals += dependency
        return totals

    def _distances(self, source_sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the distances from each source set (0 if unreachable) using bit-parallel BFS.

        Distances are stored as bit planes, with one bit per source set in each plane.
        """
        visited = np.zeros(len(self._mass), "<u8")
        for bit, sources in enumerate(source_sets):
            visited[sources] = 1 << bit
        frontier, planes, distance = np.flatnonzero(visited), [], 0
        masks = visited[frontier]
        while len(frontier):
            reached, masks = self._neighbours(frontier, masks)
            masks &= ~visited[reached]
            frontier, masks, distance = (
                reached[masks > 0],
                masks[masks > 0],
                distance + 1,
            )
            if distance >> len(planes):
                planes.append(np.zeros_like(visited))
            for bitset in (
                visited,
                *(plane for i, plane in enumerate(planes) if distance >> i & 1),
            ):
                bitset[frontier] |= masks
        plane_bytes = (
            np.stack(planes)
            .view(np.uint8)
            .reshape(len(planes), -1, 8)
            .transpose(2, 0, 1)
        )
        plane_bytes = plane_bytes.copy()
        dtype = np.min_scalar_type(3 * distance)
        place_values = (1 << np.arange(len(planes))).astype(dtype)[:, None]
        for bit in range(len(source_sets)):
            yield ((plane_bytes[bit // 8] & (1 << bit % 8) > 0) * place_values).sum(
                0, dtype=dtype
            )

    def _neighbours(
        self, frontier: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a superset of the frontier's neighbours and the OR of the masks each receives."""
        degrees = self._degrees[frontier]
        if _SPARSE * degrees.sum() < len(self._heads):
            heads = self._heads[concat_ranges(self._starts[frontier], degrees)]
            order = np.argsort(heads)
            run_starts = np.flatnonzero(np.diff(heads[order], prepend=-1))
            merged_masks = np.bitwise_or.reduceat(
                masks.repeat(degrees)[order], run_starts
            )
            return heads[order[run_starts]], merged_masks
        dense_masks = np.zeros(len(self._mass), masks.dtype)
        dense_masks[frontier] = masks
        return np.arange(len(dense_masks)), np.bitwise_or.reduceat(
            at(dense_masks, self._heads), self._starts
        )

    def _dependencies(self, sources: np.ndarray, distance: np.ndarray) -> np.ndarray:
        level_arcs = self.steps(distance)
        path_counts = np.zeros(len(distance))
        path_counts[sources] = 1
        for tails, heads in level_arcs:
            np.add.at(path_counts, heads, at(path_counts, tails))
        mass_per_path = self._mass / np.maximum(path_counts, 1)
        dependency = mass_per_path.copy()
        for tails, heads in reversed(level_arcs[2:]):
            np.add.at(dependency, tails, at(dependency, heads))
        dependency -= mass_per_path
        dependency *= path_counts
        return dependency


def search_blocks(rows: pa.Table) -> pa.Table:
    """Compute ``number, replicate, dependency`` for one split (``lane``) of a packed batch."""

    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(rows[name]).to_numpy()

    # A fixed vertex order makes the floating-point sums deterministic.
    order = np.lexsort([flatten_column("hash"), -flatten_column("degree")])
    numbers, mass, weight, replicates, block_ids, hashes = (
        flatten_column(name)[order]
        for name in ("number", "mass", "weight", "replicate", "first", "hash")
    )
    endpoints = np.array(
        [
            pc.index_in(flatten_column(name), pa.array(numbers))
            for name in ("tail", "head")
        ]
    )
    endpoints = endpoints.astype(np.int64)
    split_index = rows["lane"][0].as_py()
    num_splits = rows["lanes"][0].as_py()
    is_exact = not replicates.any() and np.array_equal(weight, mass)
    hub_block = (
        _try_build_hub_block(endpoints, mass, is_exact) if num_splits > 1 else None
    )
    if isinstance(hub_block, MultiHubBlock):
        search = hub_block.dependencies
    elif hub_block:
        search = partial(hub_block.dependencies, weight=weight, mirrored=is_exact)
    else:
        batch = GraphBatch(
            endpoints, mass, np.unique(block_ids, return_inverse=True)[1]
        )
        search = partial(batch.dependencies, weight=weight)

    # Ordering by hash balances expensive and cheap sources across the splits.
    sources = np.lexsort([hashes, replicates])[np.sum(replicates < 0) :]
    sources = np.array_split(sources, num_splits)[split_index]
    tables = [
        pa.table(
            {"number": numbers[:0], "replicate": numbers[:0], "dependency": weight[:0]}
        )
    ]
    for replicate in np.unique(replicates[sources]).tolist():
        totals = search(sources[replicates[sources] == replicate])
        nonzero = np.flatnonzero(totals)
        columns = [numbers[nonzero], np.full(len(nonzero), replicate), totals[nonzero]]
        tables.append(pa.table(columns, schema=tables[0].schema))
    return pa.concat_tables(tables).combine_chunks()


def search_graphs(edges: pa.Table) -> pa.Table:
    """Compute ``id, dependency`` over all sources for every ``graph`` in a batch."""
    endpoint_ids = pa.chunked_array([*edges["source"].chunks, *edges["target"].chunks])
    ids = endpoint_ids.unique().sort()
    endpoints = (
        pc.index_in(endpoint_ids, ids).to_numpy().astype(np.int64).reshape(2, -1)
    )
    ones = np.ones(len(ids))
    group = np.empty(len(ids), np.int64)
    group[endpoints] = pc.index_in(edges["graph"], edges["graph"].unique()).to_numpy()
    totals = GraphBatch(endpoints, ones, group).dependencies(np.arange(len(ids)), ones)
    return pa.table({"id": ids, "dependency": totals}).filter(totals > 0)


def _try_build_hub_block(
    endpoints: np.ndarray, mass: np.ndarray, is_exact: bool
) -> HubBlock | MultiHubBlock | None:
    """Build a block with its first vertices as hubs, if sampled sources show few paths bypass them.

    Multiple hubs require a search from every vertex, in which case the cheaper block type is used.
    Return None if the block is too deep or a full scan is estimated to cost no more.
    """
    n = len(mass)
    batch = GraphBatch(endpoints, mass, np.zeros(n, np.int64))
    depth = batch.distances(0)
    if depth.max() > _MAX_HUB_DEPTH:
        return None
    candidates = [HubBlock(endpoints, mass, depth)]
    if is_exact and len(depths := _hub_depths(batch, endpoints)) > 1:
        candidates.append(MultiHubBlock(endpoints, mass, np.array(depths), batch.steps))
    sample_sources = [(2 * i + 1) * n // (2 * _PROBES) for i in range(_PROBES)]
    costs = [
        np.mean([block.effort(source) for source in sample_sources])
        for block in candidates
    ]
    return (
        candidates[np.argmin(costs)]
        if _BYPASS_COST * min(costs) < endpoints.shape[1]
        else None
    )


def _hub_depths(batch: GraphBatch, endpoints: np.ndarray) -> list[np.ndarray]:
    """Return the distances from each high-degree hub among the block's first vertices."""
    degrees = np.bincount(endpoints.ravel())
    max_hubs = min(SOURCES_PER_SHARD, _MAX_HUB_CELLS // len(degrees))
    hubs = np.flatnonzero(degrees[:max_hubs] >= _HUB_DEGREE * degrees.mean())
    if not len(hubs):
        return []
    # Skip vertices whose neighbours form a clique, since no shortest path passes through them.
    return [
        depth
        for depth, degree in zip(batch.distances_from(hubs), degrees[hubs])
        if 2 * at(depth == 1, endpoints).all(0).sum() < degree * (degree - 1)
    ]
