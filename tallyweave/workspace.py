"""Persist intermediate results to shared cluster storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyweave.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_MEASURED_BROADCAST_BYTES = 256 << 10

Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current = context.getCheckpointDir()
    if current and (
        not configured or urlparse(configured).path.rstrip("/") + "/" in current
    ):
        return current
    if not configured and not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tallyweave-"))
    return context.getCheckpointDir()


def new_staging_path(spark: SparkSession, name: str) -> str:
    """Return a unique staging path in the shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size
    statistics, so it suits results that feed several joins.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, "staged")
    df.write.parquet(path)
    file_system, staged_path = hadoop_path(spark, path)
    file_system.deleteOnExit(staged_path)
    return spark.read.schema(df.schema).parquet(path)


def run_with_metrics(
    action: Callable[[DataFrame], Result], df: DataFrame, **aggregates: Column
) -> tuple[Result, dict[str, Any]]:
    """Run an action that consumes all of ``df`` and observe ``aggregates`` in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    result = action(df.observe(observation, *metrics))
    return result, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with SQL config overrides, leaving the original unchanged."""
    session = spark.newSession()
    # A builder that reuses an active session can leave core configs in it, which are copied too.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def without_estimated_broadcasts(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session that auto-broadcasts only tables that AQE measures as very small.

    Spark otherwise estimates table size from file size. Repeated ids and arrays compress well on
    disk and may be hundreds of times larger once the driver has built a hash table from them.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(
            MAX_MEASURED_BROADCAST_BYTES
        ),
    }
    return bind_to_session(clone_session(df.sparkSession, overrides), df)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark`` through a union, which inherits the session of its left input."""
    return spark.range(0).drop("id").limit(0).unionByName(df, allowMissingColumns=True)
