"""Brute-force reference implementations of graph metrics for small in-memory graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallyweave.graph.model import Graph

Neighbours = dict[str, dict[str, int]]


def build_adjacency(edges, vertices=()) -> Neighbours:
    """Build an undirected, weighted adjacency map from ``(a, b)`` or ``(a, b, weight)`` edges."""
    neighbours = {str(vertex): {} for vertex in vertices}
    for a, b, *weight in edges:
        for source, target in ((a, b), (b, a)):
            neighbours.setdefault(str(source), {})[str(target)] = (
                weight[0] if weight else 1
            )
    return neighbours


def random_graph(seed: int, vertices: int, edges: int) -> Neighbours:
    """Generate a sparse graph with a hub, leaves, and an isolated edge, triangle and vertices."""
    rng = random.Random(seed)
    pairs = [rng.sample(range(vertices), 2) for _ in range(edges)]
    pairs += [("hub", spoke) for spoke in rng.sample(range(vertices), vertices // 3)]
    pairs += [("p", "q"), ("x", "y"), ("y", "z"), ("x", "z")]
    return build_adjacency(
        [(a, b, rng.randint(1, 5)) for a, b in pairs], [*range(vertices), "alone"]
    )


def as_graph(spark: SparkSession, neighbours: Neighbours) -> Graph:
    edges = [
        (a, b, weight)
        for a in neighbours
        for b, weight in neighbours[a].items()
        if a < b
    ]
    schema = pa.schema(
        {"source": pa.string(), "target": pa.string(), "weight": pa.int64()}
    )
    return Graph(
        spark.createDataFrame(
            pa.table({"id": pa.array(list(neighbours), pa.string())})
        ),
        spark.createDataFrame(
            pa.table(list(zip(*edges)) or [[], [], []], schema=schema)
        ),
    )


def search(neighbours: Neighbours, source: str) -> dict[str, tuple[int, int]]:
    """Run BFS and return the distance and shortest-path count for each reachable vertex."""
    visited, frontier = {source: (0, 1)}, [source]
    while frontier:
        distance, path_counts = visited[frontier[0]][0] + 1, Counter()
        for vertex in frontier:
            for neighbour in neighbours[vertex]:
                if neighbour not in visited:
                    path_counts[neighbour] += visited[vertex][1]
        visited |= {vertex: (distance, count) for vertex, count in path_counts.items()}
        frontier = list(path_counts)
    return visited


def betweenness(neighbours: Neighbours) -> dict[str, float]:
    paths = {vertex: search(neighbours, vertex) for vertex in neighbours}
    num_pairs = max((len(neighbours) - 1) * (len(neighbours) - 2), 1)
    return {
        vertex: sum(
            paths_in * paths_out / paths[start][end][1]
            for start, (dist_in, paths_in) in reachable.items()
            for end, (dist_out, paths_out) in reachable.items()
            if dist_in and dist_out and dist_in + dist_out == paths[start][end][0]
        )
        / num_pairs
        for vertex, reachable in paths.items()
    }


def component_sizes_without(neighbours: Neighbours, vertex: str) -> list[int]:
    """Return the sizes of the components left by removing ``vertex`` from its own component."""
    pruned = neighbours | {vertex: {}}
    components = {
        frozenset(search(pruned, neighbour)) for neighbour in neighbours[vertex]
    }
    return [len(component - {vertex}) for component in components]


def core_numbers(neighbours: Neighbours) -> dict[str, int]:
    remaining, cores, k = set(neighbours), {}, 0
    while remaining:
        peeled = {
            vertex
            for vertex in remaining
            if len(remaining & neighbours[vertex].keys()) <= k
        }
        cores |= dict.fromkeys(peeled, k)
        remaining -= peeled
        k += not peeled
    return cores


def pagerank(neighbours: Neighbours, damping: float = 0.85) -> dict[str, float]:
    n = len(neighbours)
    weights = np.array(
        [[neighbours[a].get(b, 0) for b in neighbours] for a in neighbours], float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(neighbours, ranks))


def contract_graph(neighbours: Neighbours, labels: dict[str, str]) -> Neighbours:
    contracted = {label: Counter() for label in labels.values()}
    for a in neighbours:
        for b, weight in neighbours[a].items():
            contracted[labels[a]][labels[b]] += weight
    return contracted


def modularity(neighbours: Neighbours, labels: dict[str, str]) -> float:
    communities = contract_graph(neighbours, labels)
    total = sum(edges.total() for edges in communities.values())
    return sum(
        edges[c] / total - (edges.total() / total) ** 2
        for c, edges in communities.items()
    )


def louvain_modularity(neighbours: Neighbours) -> float:
    """Return the modularity achieved by the sequential Louvain method."""
    volume = {vertex: sum(edges.values()) for vertex, edges in neighbours.items()}
    total = sum(volume.values())
    group_volume = dict(volume)
    labels = {v: v for v in neighbours}
    while True:
        previous_labels = dict(labels)
        for vertex, edges in neighbours.items():
            group_volume[labels[vertex]] -= volume[vertex]
            weights = defaultdict(int, {labels[vertex]: 0})
            for neighbour, weight in edges.items():
                weights[labels[neighbour]] += weight * (neighbour != vertex)
            gains = {
                g: w * total - group_volume[g] * volume[vertex]
                for g, w in weights.items()
            }
            labels[vertex] = max(gains, key=gains.get)
            group_volume[labels[vertex]] += volume[vertex]
        if labels == previous_labels:
            break
    if len(set(labels.values())) == len(neighbours):
        return modularity(neighbours, labels)
    return louvain_modularity(contract_graph(neighbours, labels))


def area_under_curve(predictions: list[tuple[float, bool]]) -> float:
    positives = [score for score, label in predictions if label]
    negatives = [score for score, label in predictions if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
