"""Exact Brandes dependencies for a block where most shortest paths pass through several hubs.

Such a path consists of a prefix up to its first hub followed by any shortest path from that hub.
One BFS per hub therefore covers all of them, given the path weight that starts and ends at each
vertex. Vertices whose prefixes have the same relative lengths and counts split their paths among
the hubs in the same proportions, so those weights are computed per equivalence class. Each source
then only needs to search for its *bypasses*: the shortest paths that avoid every hub.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from tallyweave.graph.brandes import concat_ranges
from tallyweave.graph.bypasses import BfsLevel, at

# Sources are searched in batches. A batch that exceeds the arc limit is split in half and retried.
SOURCES_PER_SEARCH, ARCS_PER_SEARCH = 128, 1 << 21
# Traversing one arc costs as much as comparing the lengths of this many hub routes.
_WAYS_PER_ARC = 12

LevelArcs = list[tuple[np.ndarray, np.ndarray]]


class MultiHubBlock:
    """A connected graph with a ``mass`` per vertex and one row of BFS ``depths`` per hub.

    Given one such row, ``steps`` returns the tails and heads of the arcs leading away from the hub.
    """

    def __init__(
        self,
        endpoints: np.ndarray,
        mass: np.ndarray,
        depths: np.ndarray,
        steps: Callable[[np.ndarray], LevelArcs],
    ) -> None:
        n = len(mass)
        self._mass = mass.astype(np.float64)
        self._steps = steps
        self._hubs = depths.argmin(1)
        self._depths = np.ascontiguousarray(depths.T, np.int16)
        non_hub_edges = endpoints[:, ~np.isin(endpoints, self._hubs).any(0)]
        self._heads = np.sort(non_hub_edges * n + non_hub_edges[::-1], axis=None) % n
        self._degrees = np.bincount(non_hub_edges.ravel(), minlength=n)
        self._starts = self._degrees.cumsum() - self._degrees

        self._paths = np.empty(self._depths.shape)
        hub_routes = []
        for hub in range(len(self._hubs)):
            _, self._paths[:, hub], direct_counts = self._from_hub(hub)
            direct_counts[self._hubs] = 0
            vertices = np.flatnonzero(direct_counts)
            hub_routes.append(
                (
                    vertices,
                    np.full(len(vertices), hub, np.int16),
                    direct_counts[vertices],
                )
            )
        # Each ``_way_*`` entry is a *hub route*: all shortest paths from one vertex to one hub
        # that avoid the other hubs.
        vertices, hubs, counts = map(np.concatenate, zip(*hub_routes))
        order = np.argsort(vertices, kind="stable")
        self._way_from = vertices[order]
        self._way_to = hubs[order]
        self._way_count = counts[order]
        self._way_length = self._depths[self._way_from, self._way_to]
        self._ways = np.bincount(vertices, minlength=n)
        self._first_way = self._ways.cumsum() - self._ways
        self._class, self._leaders = self._classes()

    def effort(self, source: int) -> float:
        """Estimate the cost, in arcs, of one source's bypass search plus amortized class work."""
        n = len(self._mass)
        comparisons = (
            self._ways[self._leaders] @ np.arange(len(self._leaders), 0, -1) / n
        )
        levels = [
            level for levels in self._searches(np.array([source])) for level in levels
        ]
        arc_count = sum(self._degrees[level.vertices].sum() for level in levels)
        return (
            arc_count + (arc_count * self._ways[source] + comparisons) / _WAYS_PER_ARC
        )

    def dependencies(self, sources: np.ndarray) -> np.ndarray:
        """Return a partial sum of each vertex's mass-weighted dependencies on all vertices.

        Partial sums may be negative. They add up to the full result across calls that use every
        vertex as a source exactly once.
        """
        totals = np.zeros(len(self._mass))
        start_weight, end_weight = self._between_classes(
            np.flatnonzero(np.isin(self._leaders, sources))
        )
        for levels in self._searches(sources):
            self._credit_bypasses(levels, totals, start_weight, end_weight)
        # A pair with exactly one hub is counted twice from the hub and never from its other end.
        target_weight = 2 * self._mass
        target_weight[self._hubs] /= 2
        for hub, vertex in enumerate(self._hubs):
            totals[vertex] += end_weight[:, hub].sum()
            route_mask = self._way_to == hub
            inbound = np.bincount(
                self._way_from[route_mask], start_weight[route_mask], len(totals)
            )
            outbound = (
                end_weight[:, hub]
                + (vertex in sources) * self._mass[vertex] * target_weight
            )
            arcs, path_counts, direct_counts = self._from_hub(hub)
            flow = _accumulate_path_flow(
                arcs, direct_counts, inbound
            ) + _accumulate_path_flow(arcs, path_counts, outbound)
            flow[vertex] = 0
            totals += flow
        return totals

    def _from_hub(self, hub: int) -> tuple[LevelArcs, np.ndarray, np.ndarray]:
        """Return a hub's arcs by level and its path counts, in total and avoiding other hubs."""
        arcs = self._steps(self._depths[:, hub].copy())
        other_hubs = np.delete(self._hubs, hub)
        path_counts, direct_counts = np.zeros((2, len(self._mass)))
        path_counts[self._hubs[hub]] = direct_counts[self._hubs[hub]] = 1
        for tails, heads in arcs:
            np.add.at(path_counts, heads, at(path_counts, tails))
            np.add.at(direct_counts, heads, at(direct_counts, tails))
            direct_counts[other_hubs] = 0
        return arcs, path_counts, direct_counts

    def _classes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-hub vertex's class, and class representatives sorted by route count."""
        class_ids = np.zeros(len(self._mass), np.int64)
        representatives = np.empty(0, np.int64)
        for vertices in self._by_ways(np.arange(len(class_ids))):
            routes = self._ways_of(vertices)
            lengths = self._way_length[routes]
            counts = self._way_count[routes]
            signature = [self._way_to[routes], lengths - lengths[0], counts / counts[0]]
            rows = np.ascontiguousarray(np.concatenate(signature).T)
            _, first_idx, inverse = np.unique(
                rows.view(f"V{rows[0].nbytes}").ravel(), True, True
            )
            class_ids[vertices] = len(representatives) + inverse
            representatives = np.append(representatives, vertices[first_idx])
        return class_ids, representatives

    def _by_ways(self, vertices: np.ndarray) -> list[np.ndarray]:
        """Group vertices by route count. Hubs have no routes and are excluded."""
        route_counts = self._ways[vertices]
        return [
            vertices[route_counts == count]
            for count in np.unique(route_counts)
            if count
        ]

    def _ways_of(self, vertices: np.ndarray) -> np.ndarray:
        """Return one column of route indices per vertex. All must have the same route count."""
        return (
            at(self._first_way, vertices) + np.arange(self._ways[vertices[0]])[:, None]
        )

    def _between_classes(self, class_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight that starts on each route and that ends at each vertex from each hub.

        Pairs within a given class count once, and pairs from it to any later class count twice.
        Bypasses are ignored.
        """
        depths, path_counts = (
            table[self._leaders].T.copy() for table in (self._depths, self._paths)
        )
        class_mass = np.bincount(self._class, self._mass * (self._ways > 0))
        start_weight = np.zeros(len(self._way_to))
        end_weight = np.zeros(path_counts.shape)
        for class_id, vertex in zip(class_ids, self._leaders[class_ids]):
            routes = slice(
                self._first_way[vertex], self._first_way[vertex] + self._ways[vertex]
            )
            hubs = self._way_to[routes]
            counts = self._way_count[routes]
            lengths = depths[hubs, class_id:] + self._way_length[routes, None]
            route_shares = path_counts[hubs, class_id:]
            route_shares *= lengths == lengths.min(0)
            route_shares *= 2 / (counts @ route_shares)
            route_shares[:, 0] /= 2
            start_weight[routes] = counts * (route_shares @ class_mass[class_id:])
            for hub, count, shares in zip(hubs, counts, route_shares):
                shares *= count * class_mass[class_id]
                end_weight[hub, class_id:] += shares
        start_weight = start_weight[
            concat_ranges(self._first_way[self._leaders[self._class]], self._ways)
        ]
        end_weight = end_weight.T.take(self._class, axis=0)
        end_weight *= (self._mass * (self._ways > 0))[:, None]
        return start_weight * self._mass[self._way_from], end_weight

    def _searches(self, sources: np.ndarray) -> Iterator[list[BfsLevel]]:
        """Yield the BFS levels of the bypass search for each batch of sources."""
        for group in self._by_ways(sources):
            batches = np.split(
                group, range(SOURCES_PER_SEARCH, len(group), SOURCES_PER_SEARCH)
            )
            while batches:
                batch = batches.pop()
                if levels := self._levels(batch):
                    yield levels
                else:
                    batches += np.array_split(batch, 2)

    def _levels(self, sources: np.ndarray) -> list[BfsLevel] | None:
        """Run the bypass BFS from sources that have the same route count.

        Return ``None`` if a batch of several sources exceeds ``ARCS_PER_SEARCH``.
        """
        n = len(self._mass)
        slots = np.arange(len(sources))
        arc_count = 0
        levels = [BfsLevel(sources, slots, np.ones(len(sources)), slots[:0], slots[:0])]
        while True:
            frontier = levels[-1]
            degrees = at(self._degrees, frontier.vertices)
            arc_count += degrees.sum()
            if arc_count > ARCS_PER_SEARCH and len(sources) > 1:
                return None
            tails = np.arange(len(degrees)).repeat(degrees)
            neighbours = at(
                self._heads, concat_ranges(at(self._starts, frontier.vertices), degrees)
            )
            cells, heads = np.unique(
                at(frontier.slots * n, tails) + neighbours, return_inverse=True
            )
            slots, vertices = np.divmod(cells, n)
            is_bypass = self._through_hubs(sources, slots, vertices)[1].min(0) >= len(
                levels
            )
            # Drop visited cells. An arc goes back at most one level, and each level is sorted.
            for level in levels[-2:]:
                visited = level.slots * n + level.vertices
                is_bypass &= at(visited, visited.searchsorted(cells)) != cells
            if not is_bypass.any():
                return levels
            arcs = np.flatnonzero(at(is_bypass, heads))
            tails = at(tails, arcs)
            heads = at(is_bypass.cumsum() - 1, at(heads, arcs))
            path_counts = np.bincount(heads, at(frontier.paths, tails))
            levels.append(
                BfsLevel(
                    vertices[is_bypass], slots[is_bypass], path_counts, tails, heads
                )
            )

    def _through_hubs(
        self, sources: np.ndarray, slots: np.ndarray, vertices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat (vertex, hub) index and total path length per source route and cell."""
        routes = self._ways_of(sources)
        flat_idx = self._way_to[routes].take(slots, axis=1) + vertices * len(self._hubs)
        return flat_idx, self._way_length[routes].take(slots, axis=1) + at(
            self._depths, flat_idx
        )

    def _credit_bypasses(
        self,
        levels: list[BfsLevel],
        totals: np.ndarray,
        start_weight: np.ndarray,
        end_weight: np.ndarray,
    ) -> None:
        """Add each pair's bypass share to ``totals`` and subtract it from both endpoint weights."""
        sources = levels[0].vertices
        delta = np.zeros(len(levels[-1].vertices))
        for distance in reversed(range(len(levels))):
            vertices, slots, path_counts, tails, heads = levels[distance]
            flat_idx, lengths = self._through_hubs(sources, slots, vertices)
            min_lengths = lengths.min(0)
            cell_sources = at(sources, slots)
            offsets, cells = np.nonzero(lengths == min_lengths)
            routes = at(self._first_way, at(cell_sources, cells)) + offsets
            flat_idx = flat_idx[offsets, cells]
            route_weight = at(self._way_count, routes) * at(self._paths, flat_idx)
            hub_path_counts = np.bincount(cells, route_weight)
            path_weight = at(self._mass, cell_sources) * at(self._mass, vertices)
            path_weight /= path_counts + hub_path_counts * (min_lengths == distance)
            route_weight *= at(path_weight * path_counts / hub_path_counts, cells)
            np.subtract.at(start_weight, routes, route_weight)
            np.subtract.at(end_weight.reshape(-1), flat_idx, route_weight)
            if distance:
                np.add.at(totals, vertices, delta * path_counts)
                delta = np.bincount(
                    tails,
                    at(path_weight + delta, heads),
                    len(levels[distance - 1].vertices),
                )


def _accumulate_path_flow(
    steps: LevelArcs, path_counts: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the flow through each vertex, splitting each ``weight`` over its paths to the hub."""
    reachable = path_counts > 0
    path_weight = weight / np.maximum(path_counts, 1)
    delta = np.zeros(len(path_counts))
    for tails, heads in reversed(steps):
        np.add.at(
            delta,
            tails,
            (at(path_weight, heads) + at(delta, heads)) * at(reachable, heads),
        )
    return delta * path_counts
