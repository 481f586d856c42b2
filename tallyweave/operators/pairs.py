"""Weighted co-occurrence edges between array elements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import ColumnOrName
from tallyweave.functions.arrays import sorted_unique

TILE_SIZE = 64


def cooccurrence_edges(
    df: DataFrame,
    members: ColumnOrName,
    by: Sequence[str] = (),
    weight: Column | int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return a ``source < target`` edge per co-occurring pair, summing ``weight`` over its rows.

    ``members`` is an array without nulls; duplicate elements count once. Every edge is part of the
    output, so none can be pruned. To keep a single task from exploding a long array, arrays are
    split into tiles and identical tile pairs are aggregated. That shuffle also distributes them
    across the cluster. Each resulting row yields at most ``tile_size`` squared edges.
    """
    arrays = df.select(
        *by, sorted_unique(members).alias("members"), F.lit(weight).alias("weight")
    )
    tile_pairs = (
        arrays.selectExpr("*", f"explode({_tile_starts('1', tile_size)}) AS first")
        .selectExpr("*", f"explode({_tile_starts('first', tile_size)}) AS second")
        .groupBy(
            *by,
            F.expr(f"slice(members, first, {tile_size})").alias("sources"),
            F.expr(
                f"if(first < second, slice(members, second, {tile_size}), NULL)"
            ).alias("later"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    targets = f"coalesce(later, slice(sources, place + 2, {tile_size}))"
    return (
        tile_pairs.selectExpr("*", "posexplode(sources) AS (place, source)")
        .selectExpr("*", f"explode({targets}) AS target")
        .groupBy(*by, "source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _tile_starts(start: str, tile_size: int) -> str:
    return f"if(size(members) > 1, sequence({start}, size(members), {tile_size}), NULL)"
