"""Session tuning and checkpointing for iterative graph algorithms that run many short joins."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

from tallyweave.workspace import (
    checkpoint,
    bind_to_session,
    get_shuffle_partitions,
    clone_session,
)

MIN_ROWS_PER_PARTITION = 2_500
MAX_ROWS_PER_PARTITION = 250_000
# Below this size Spark never splits a partition, so AQE and codegen are not worth their overhead.
MIN_ROWS_TO_ADAPT = 500_000

_MAX_ESTIMATE_DIGITS = 300


def tune_for_iterations(df: DataFrame, rows: int) -> DataFrame:
    """Bind ``df`` to a cloned session tuned for low per-iteration overhead at this row count.

    Shuffle overhead grows with the number of map/reduce task pairs, so shuffles use a single wave
    of tasks unless the row count requires more.
    """
    spark = df.sparkSession
    is_large = str(rows >= MIN_ROWS_TO_ADAPT).lower()
    parallelism = spark.sparkContext.defaultParallelism
    target_partitions = parallelism * math.ceil(
        rows / (parallelism * MAX_ROWS_PER_PARTITION)
    )
    partitions = min(
        target_partitions,
        math.ceil(rows / MIN_ROWS_PER_PARTITION),
        get_shuffle_partitions(spark),
    )
    settings = {
        "spark.sql.shuffle.partitions": str(max(partitions, 1)),
        "spark.sql.adaptive.enabled": is_large,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.wholeStage": is_large,
        # Iterations repeat the same plans, so let them reuse cached generated code.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        # Size estimates are unreliable after a few iterations; broadcast on runtime stats only.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    }
    return bind_to_session(clone_session(spark, settings), df)


def end_round(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and reset its plan statistics if the size estimate has grown too large.

    Each join multiplies the estimates, so their digit count would otherwise grow exponentially.
    """
    spark = df.sparkSession
    checkpointed_df = checkpoint(df)
    exponent = re.search(
        r"E\+(\d+)", checkpointed_df._jdf.queryExecution().analyzed().stats().toString()
    )
    if not exponent or int(exponent[1]) < _MAX_ESTIMATE_DIGITS:
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.createDataFrame(
        checkpointed_df._jdf.rdd(), checkpointed_df._jdf.schema()
    )
    return DataFrame(jdf_without_stats, spark)
