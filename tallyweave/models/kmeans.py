"""k-means initialized from a given segmentation, which MLlib's DataFrame API does not support."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import quoted
from tallyweave.workspace import checkpoint

Point = tuple[float, ...]


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    start: Column,
    tolerance: float = 0.015,
) -> DataFrame:
    """Fit ``k`` clusters and return ``cluster_no, center_<feature>..., members``.

    ``start`` is an expression over the features with at most ``k`` distinct values. Lloyd's
    algorithm is initialized with the means of those segments, so the result is deterministic and
    no worse than the initial segmentation. It converges when each centroid is within ``tolerance``
    of the mean of its assigned rows.

    Clusters are numbered in centroid sort order. Fewer than ``k`` are returned only if there are
    fewer than ``k`` distinct points.
    """
    points = checkpoint(df.groupBy(*features).agg(F.count("*").alias("members")))
    centroids = _compute_centroids(points, features, start)
    while centroids:
        while len(centroids) < k and (
            farthest := _find_farthest_point(points, features, centroids)
        ):
            centroids = sorted([*centroids, farthest])
        centroids.sort()
        means = _compute_centroids(
            points, features, _nearest_centre_index(features, centroids)
        )
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= tolerance
        ):
            break
        centroids = means

    centroids = centroids or [(0.0,) * len(features)]
    clusters = points.groupBy(
        _nearest_centre_index(features, centroids).alias("cluster_no")
    )
    coordinates = [
        F.lit(list(values))[F.col("cluster_no")].alias(f"center_{name}")
        for name, values in zip(features, zip(*centroids))
    ]
    cluster_sizes = clusters.agg(F.sum("members").alias("members"))
    return cluster_sizes.select("cluster_no", *coordinates, "members")


def _distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    squared_distances = (
        " + ".join(
            f"pow({quoted(name)} - {value}D, 2)"
            for name, value in zip(features, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(squared_distances)})")


def _nearest_centre_index(
    features: Sequence[str], centroids: Sequence[Point]
) -> Column:
    distances = _distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_centroids(
    points: DataFrame, features: Sequence[str], segment: Column
) -> list[Point]:
    """Return the mean of each non-empty segment in segment order, using exact decimal sums."""
    means = [
        F.expr(
            f"if(min({name}) = max({name}), double(min({name})),"
            f" double(sum(CAST({name} * members AS DECIMAL(38, 18)))) / sum(members))"
        )
        for name in map(quoted, features)
    ]
    return [
        tuple(row[1:]) for row in sorted(points.groupBy(segment).agg(*means).collect())
    ]


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Return the point farthest from its nearest centroid, or None if all points are centroids."""
    distance = F.array_min(_distances(features, centroids))
    farthest = (
        points.filter(distance > 0)
        .orderBy(distance.desc(), *features)
        .select(*features)
        .first()
    )
    return farthest and tuple(map(float, farthest))
