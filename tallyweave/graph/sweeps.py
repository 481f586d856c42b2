"""Multi-source traversal of a graph's blocks without reshuffling their arcs.

Arcs and messages are keyed by ``block`` and ``part``; see :mod:`tallyweave.graph.brandes`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.graph import brandes
from tallyweave.graph.brandes import LEVEL, REPLICATE_SLOTS, SEEN, SENT, TOTALS, WEIGHTS
from tallyweave.workspace import (
    checkpoint,
    bind_to_session,
    run_with_metrics,
    clone_session,
    stage,
)

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(brandes)

FORWARD_STEPS_PER_CHECKPOINT = 4
BACKWARD_STEPS_PER_CHECKPOINT = 12

_PARTITION_KEYS = ["task", "block", "part"]


class PartitionedArcs:
    """Arcs that are partitioned once and cached, so each superstep shuffles only messages.

    When there are fewer parts than cores, the arcs are replicated across ``lanes`` groups of tasks
    and shards are distributed among the groups. Use as a context manager to unpersist on exit.
    """

    def __init__(self, arcs: DataFrame, tasks_per_lane: int, lanes: int) -> None:
        # High-degree vertices are already split across parts, so AQE has no skew to handle.
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(tasks_per_lane * lanes),
        }
        self._tasks, self._lanes = tasks_per_lane, lanes
        # Stage first: chained steps hit a cache built on a table, but not on joined checkpoints.
        arcs = bind_to_session(clone_session(arcs.sparkSession, settings), stage(arcs))
        replicated_arcs = arcs.selectExpr(
            "*", f"explode(sequence(0, {lanes - 1})) AS lane"
        )
        self._arcs = self._dealt(replicated_arcs, "lane").sortWithinPartitions(
            *_PARTITION_KEYS
        )

    def __enter__(self) -> PartitionedArcs:
        self._arcs.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._arcs.unpersist()

    def step(self, messages: DataFrame, action: Callable, **kwargs: int) -> DataFrame:
        """Apply ``action`` to each part's arcs and incoming messages; return outgoing messages."""
        lane_expr = (
            f"(shard div {REPLICATE_SLOTS} + shard % {REPLICATE_SLOTS}) % {self._lanes}"
        )
        cogrouped = self._arcs.groupBy(*_PARTITION_KEYS).cogroup(
            self._dealt(messages, lane_expr).groupBy(*_PARTITION_KEYS)
        )
        return cogrouped.applyInArrow(
            brandes.make_table_step(action, **kwargs), messages.schema.toNullable()
        )

    def sweep(self, messages: DataFrame) -> DataFrame:
        """Run the forward and backward passes from the sources in ``messages`` and return totals.

        Only the frontier and the visited bitmasks are shuffled. Each BFS level is stored in the
        next checkpoint and read from there during the backward pass.
        """
        levels, has_frontier = [], True
        while has_frontier:
            distances = range(len(levels), len(levels) + FORWARD_STEPS_PER_CHECKPOINT)
            for distance in distances:
                messages = self.step(messages, brandes.advance, distance=distance)
            checkpointed_df, metrics = run_with_metrics(
                checkpoint,
                messages,
                sent=F.expr(f"count_if(kind = {SENT})"),
                reached=F.expr(
                    f"coalesce(max(if(kind = {LEVEL}, origin + 1, NULL)), 0)"
                ),
            )
            reached_depths = range(distances.start, metrics["reached"])
            levels += [
                checkpointed_df.filter(f"kind = {LEVEL} AND origin = {depth}")
                for depth in reached_depths
            ]
            messages = checkpointed_df.filter(f"kind IN {SENT, SEEN, WEIGHTS}")
            has_frontier = metrics["sent"]
        messages = messages.filter(f"kind = {WEIGHTS}")
        for step_number, level in enumerate(reversed(levels[1:]), 1):
            messages = self.step(messages.union(level), brandes.retreat)
            messages = (
                messages
                if step_number % BACKWARD_STEPS_PER_CHECKPOINT
                else checkpoint(messages)
            )
        return messages.filter(f"kind = {TOTALS}")

    def _dealt(self, df: DataFrame, lane_expr: str) -> DataFrame:
        task_expr = f"int({lane_expr} * {self._tasks} + pmod(bigint(hash(block)) + part, {self._tasks}))"
        keyed_df = df.selectExpr("*", f"{task_expr} AS task")
        return keyed_df.repartitionById(self._tasks * self._lanes, "task")
