"""Exact Brandes dependencies for a block where most shortest paths pass through one hub.

Such a path joins two shortest paths from the hub, so a single BFS from the hub covers all of them,
given the path weight that ends at each vertex. Each source then only needs to search for its
*bypasses*: paths that avoid the hub and are no longer than the path through it. Every prefix of a
bypass is also a bypass, so the search is pruned wherever the path through the hub is shorter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Sources are batched so that the batch size times the vertex count fits in one core's cache.
CELLS_PER_SEARCH = 1 << 19
MAX_SOURCES_PER_SEARCH = 32


class BfsLevel(NamedTuple):
    """The cells at one BFS distance. A *cell* pairs a vertex with a source's batch index (slot).

    Arcs lead from the cells indexed by ``tails`` in the previous level to ``heads`` in this one.
    """

    vertices: np.ndarray
    slots: np.ndarray
    paths: np.ndarray
    tails: np.ndarray
    heads: np.ndarray


class HubBlock:
    """A connected graph whose vertices have a ``mass`` and a ``depth`` (distance to the hub)."""

    def __init__(
        self, endpoints: np.ndarray, mass: np.ndarray, depth: np.ndarray
    ) -> None:
        n, depth = len(mass), depth.astype(np.int64)
        self._mass = mass.astype(np.float64)
        self._depth = depth
        self._hub = depth.argmin()
        self._depths = np.arange(depth.max() + 1)
        # Sort each vertex's arcs into three groups: away from the hub, same depth, and towards the
        # hub. Arcs into the hub itself are dropped.
        arcs = np.concatenate(
            [
                ((3 * tails + 1 + depth[tails] - depth[heads]) * n + heads)[
                    heads != self._hub
                ]
                for tails, heads in (endpoints, endpoints[::-1])
            ]
        )
        arcs.sort()
        self._bounds = arcs.searchsorted(np.arange(3 * n + 1) * n)
        self._heads = np.remainder(arcs, n, out=arcs)
        self._width = min(max(CELLS_PER_SEARCH // n, 1), MAX_SOURCES_PER_SEARCH)

        self._from_hub = self._levels(np.array([self._hub]), n)
        self._hub_paths = np.zeros(n)
        for level in self._from_hub:
            self._hub_paths[level.vertices] = level.paths

    def effort(self, source: int) -> int:
        """Count the arcs on the bypasses from one source."""
        return sum(
            len(level.tails)
            for level in self._levels(np.array([source]), len(self._mass))
        )

    def dependencies(
        self, sources: np.ndarray, weight: np.ndarray, mirrored: bool = False
    ) -> np.ndarray:
        """Return the sum of each vertex's dependencies on the sources, weighted by ``weight``.

        If ``mirrored``, a pair is counted twice from its deeper endpoint and never from the other.
        This gives the same total across calls that use every vertex as a source exactly once,
        weighted by its mass.
        """
        totals, end_weight = np.zeros((2, len(self._mass)))
        for depth in np.unique(self._depth[sources]).tolist():
            group = sources[self._depth[sources] == depth]
            target_weight = (
                self._mass * (1 + np.sign(depth - self._depth))
                if mirrored
                else self._mass
            )
            # Total weight of the pairs ending at each vertex. Bypass shares are subtracted below.
            end_weight += weight[group].sum() * target_weight
            end_weight[group] += weight[group] * (
                target_weight.sum() - 2 * target_weight[group]
            )
            for offset in range(0, len(group), self._width):
                batch = group[offset : offset + self._width]
                levels = self._levels(batch, depth if mirrored else len(self._mass))
                self._credit_bypasses(
                    levels, weight[batch], target_weight, totals, end_weight
                )
        self._credit_hub_paths(totals, np.maximum(end_weight, 0))
        return totals

    def _levels(self, sources: np.ndarray, max_depth: int) -> list[BfsLevel]:
        """Run a BFS from equal-depth sources for bypasses that can end within ``max_depth``."""
        n = len(self._mass)
        source_depth = self._depth[sources[0]]
        slots = np.arange(len(sources))
        visited = np.zeros(n * len(sources), np.int32)
        visited[slots * n + sources] = 1
        levels = [BfsLevel(sources, slots, np.ones(len(sources)), slots[:0], slots[:0])]
        while True:
            frontier, distance = levels[-1], len(levels) - 1
            # The three arc groups consume 0, 1 and 2 of the slack relative to the path through the
            # hub, and 2, 1 and 0 of the remaining budget for returning to ``max_depth``.
            slack = source_depth + self._depths - distance
            depth_budget = slack + 2 * (max_depth - self._depths)
            stop = 1 + np.minimum(slack, 2)
            first = np.minimum(np.maximum(2 - depth_budget, 0), stop)
            tails, neighbours = self._arcs(frontier.vertices, first, stop)

            cells = at(frontier.slots * n, tails)
            cells += neighbours
            unvisited = (at(visited, cells) == 0).nonzero()[0]
            if not len(unvisited):
                return levels
            tails = at(tails, unvisited)
            cells = at(cells, unvisited)
            # Deduplicate cells: the arc whose id remains in ``visited`` represents its cell.
            arc_ids = np.arange(1, len(cells) + 1, dtype=np.int32)
            visited[cells] = arc_ids
            stored_ids = at(visited, cells)
            unique_idx = (stored_ids == arc_ids).nonzero()[0]
            cell_idx = np.empty(len(cells) + 1, np.int64)
            cell_idx[1:][unique_idx] = np.arange(len(unique_idx))
            heads = at(cell_idx, stored_ids)
            cells = at(cells, unique_idx)
            slots = cells // n
            path_counts = np.bincount(heads, at(frontier.paths, tails))
            levels.append(BfsLevel(cells - slots * n, slots, path_counts, tails, heads))

    def _arcs(
        self, vertices: np.ndarray, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected arc's tail, as an index into ``vertices``, and its head.

        ``first`` and ``stop`` give the range of arc groups to select at each depth.
        """
        depth = at(self._depth, vertices)
        group_offsets = 3 * vertices
        arc_stops = at(self._bounds, group_offsets + at(stop, depth))
        fanouts = arc_stops - at(self._bounds, group_offsets + at(first, depth))
        cumulative_fanouts = fanouts.cumsum()
        tails = np.bincount(cumulative_fanouts)[:-1].cumsum()
        arcs = at(arc_stops - cumulative_fanouts, tails)
        arcs += np.arange(len(arcs))
        return tails, at(self._heads, arcs)

    def _credit_bypasses(
        self,
        levels: list[BfsLevel],
        weight: np.ndarray,
        target_weight: np.ndarray,
        totals: np.ndarray,
        end_weight: np.ndarray,
    ) -> None:
        """Add each pair's bypass share to ``totals`` and subtract it from ``end_weight``."""
        sources = levels[0].vertices
        source_depth = self._depth[sources[0]]
        paths_to_hub = self._hub_paths[sources]
        delta = np.zeros(len(levels[-1].vertices))
        for distance in range(len(levels) - 1, 0, -1):
            vertices, slots, path_counts, tails, heads = levels[distance]
            total_paths = at(paths_to_hub, slots) * (
                at(self._depth, vertices) == distance - source_depth
            )
            total_paths *= at(self._hub_paths, vertices)
            total_paths += path_counts
            path_weight = at(weight, slots) * at(target_weight, vertices) / total_paths
            np.add.at(totals, vertices, delta * path_counts)
            np.subtract.at(end_weight, vertices, path_weight * path_counts)
            path_weight += delta
            delta = np.bincount(
                tails, at(path_weight, heads), len(levels[distance - 1].vertices)
            )
        end_weight[sources] -= delta

    def _credit_hub_paths(self, totals: np.ndarray, end_weight: np.ndarray) -> None:
        """Add the paths through the hub to ``totals``, given the weight ending at each vertex."""
        levels = self._from_hub
        delta = np.zeros(len(levels[-1].vertices))
        for level, prev_level in zip(levels[:0:-1], levels[-2::-1]):
            totals[level.vertices] += delta * level.paths
            delta += end_weight[level.vertices] / level.paths
            delta = np.bincount(
                level.tails, delta[level.heads], len(prev_level.vertices)
            )
        # Exclude pairs that end at the hub, then halve: the rest were counted at both endpoints.
        totals[self._hub] += max(delta[0] - end_weight[self._hub], 0) / 2


def at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at in-bounds ``indices``, for which ``wrap`` is the fastest mode."""
    return values.take(indices, mode="wrap")
