"""Message passing along edges, shared by the iterative graph algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.graph.model import Graph
from tallyweave.workspace import (
    checkpoint,
    bind_to_session,
    run_with_metrics,
    get_shuffle_partitions,
    clone_session,
)

MIN_ARCS_PER_PARTITION = 8_000
MAX_ARCS_PER_PARTITION = 500_000
MIN_TASKS_PER_WAVE = 8
STEPS_PER_CHECKPOINT = 4

# Adaptive query execution is unnecessary: every step has the same plan and skew is handled by
# explicit salting. Disabling it also lets a checkpoint preserve its partitioning for the next step.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


class Adjacency:
    """A graph's arcs, partitioned once and cached so that each step shuffles only its messages.

    Hubs (vertices with more arcs than an average partition) are salted to avoid skew: their arcs
    are distributed across all partitions and their values replicated to each. Every vertex also
    has a self-loop, which carries its value into the next step without a second join.

    With ``frontier_only``, values must have a boolean ``fresh`` column. It is part of the join key,
    so rows where it is false match only their self-loop. For large values, set ``bulk`` to reduce
    the maximum number of arcs per partition by that factor.

    Use as a context manager to unpersist the cached arcs on exit.
    """

    def __init__(
        self, graph: Graph, frontier_only: bool = False, bulk: int = 1
    ) -> None:
        if graph.by:
            raise ValueError("this measure takes a single graph")
        self._spark = graph.edges.sparkSession
        self.degrees, metrics = run_with_metrics(
            checkpoint,
            graph.with_degrees().vertices.select("id", "degree", "weighted_degree"),
            vertices=F.count("*"),
            arcs=F.expr("greatest(sum(degree + 1), 1)"),
            busiest=F.expr("coalesce(max(degree), 0)"),
        )
        self.vertex_count = metrics["vertices"]
        num_partitions = self._partitions(
            metrics["arcs"], math.ceil(MAX_ARCS_PER_PARTITION / bulk)
        )
        spark_conf = {
            **_LOOP_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }

        neighbour_arcs = graph.arcs().selectExpr(
            "id", "neighbour", "weight", "false AS own"
        )
        arcs = neighbour_arcs.union(self.degrees.selectExpr("id", "id", "0", "true"))
        self._keys, self._hub_salts = ["id"], None
        avg_partition_size = metrics["arcs"] / num_partitions
        if metrics["busiest"] > avg_partition_size:
            # Safe to collect: each hub exceeds an average partition, so hubs < partitions.
            hubs = self.degrees.filter(F.col("degree") > avg_partition_size).select(
                F.xxhash64("id")
            )
            is_hub = F.xxhash64("id").isin([hub_hash for (hub_hash,) in hubs.collect()])
            num_salts = F.when(is_hub, num_partitions).otherwise(1)
            arcs = arcs.withColumn("salt", F.pmod(F.hash("neighbour"), num_salts))
            self._keys = ["id", "salt"]
            self._hub_salts = F.sequence(F.lit(0), num_salts - 1)
        if frontier_only:
            fresh_flags = F.expr("if(own, array(true, false), array(true))")
            arcs = arcs.withColumn("fresh", F.explode(fresh_flags))
        partitioned_arcs = bind_to_session(
            clone_session(self._spark, spark_conf), arcs
        ).repartition(*self._keys)
        self._keys += ["fresh"] if frontier_only else []
        self._arcs = partitioned_arcs.sortWithinPartitions(*self._keys).persist()

    def _partitions(self, arcs: int, max_partition_size: int) -> int:
        """Choose a partition count, using more than one wave of tasks only if the arcs do not fit.

        Extra tasks add overhead to every step: one status update to the driver per task, and one
        shuffle block per pair of tasks.
        """
        tasks_per_wave = max(
            self._spark.sparkContext.defaultParallelism, MIN_TASKS_PER_WAVE
        )
        target_partitions = tasks_per_wave * math.ceil(
            arcs / (tasks_per_wave * max_partition_size)
        )
        max_partitions = math.ceil(arcs / MIN_ARCS_PER_PARTITION)
        return min(
            target_partitions, max_partitions, get_shuffle_partitions(self._spark)
        )

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._arcs.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Send each row of ``values`` as a message to vertex ``id`` and all of its neighbours.

        In the result, ``id`` is the destination vertex, ``weight`` is the edge weight, and ``own``
        flags self-loop messages, which have weight 0.
        """
        if self._hub_salts is not None:
            values = values.withColumn("salt", F.explode(self._hub_salts))
        payload_expr = f"* EXCEPT (neighbour, {', '.join(self._keys)})"
        return self._arcs.join(values, self._keys).selectExpr(
            "neighbour AS id", payload_expr
        )

    def iterate(
        self,
        values: DataFrame,
        update: Callable[[DataFrame], DataFrame],
        unsettled: Column,
        max_steps: float = math.inf,
    ) -> tuple[DataFrame, bool]:
        """Alternate ``send`` and ``update`` until no row matches the ``unsettled`` predicate.

        Return the values and whether they converged within ``max_steps``. Each job runs several
        steps and ends with a checkpoint, which truncates the lineage, allows recovery from executor
        loss and counts the unconverged rows in the same pass.
        """
        steps, converged = 0, False
        while not converged and steps < max_steps:
            for _ in range(STEPS_PER_CHECKPOINT):
                values = update(self.send(values))
            values, metrics = run_with_metrics(
                checkpoint, values, unsettled=F.count_if(unsettled)
            )
            steps = steps + STEPS_PER_CHECKPOINT
            converged = not metrics["unsettled"]
        return bind_to_session(self._spark, values), converged

    def spread(
        self,
        values: DataFrame,
        agg_expr: Column,
        update: Callable[[DataFrame], DataFrame],
        unsettled: Column,
    ) -> DataFrame:
        """Run like ``iterate``, but cache large values instead of sending them over self-loops.

        Only ``fresh`` rows send messages. ``update`` receives every vertex's row joined with its
        incoming messages aggregated by ``agg_expr``, or null if it received none.
        """
        converged = False
        num_partitions = get_shuffle_partitions(self._arcs.sparkSession)
        while not converged:
            with ExitStack() as cache_cleanup:
                for step in range(STEPS_PER_CHECKPOINT):
                    if step:
                        cache_cleanup.callback(values.persist().unpersist)
                    messages = self.send(values.filter("fresh")).filter("NOT own")
                    values = update(
                        messages.groupBy("id").agg(agg_expr).join(values, "id", "right")
                    )
                # Self-joins miss caches built on a checkpoint that retains its output partitioning.
                values = values.coalesce(num_partitions)
                values, metrics = run_with_metrics(
                    checkpoint, values, unsettled=F.count_if(unsettled)
                )
            converged = not metrics["unsettled"]
        return bind_to_session(self._spark, values)
