"""Corpus-sized intermediate tables that let each step free the previous step's disk space."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.sources.files import hadoop_path
from tallyweave.workspace import (
    bind_to_session,
    run_with_metrics,
    new_staging_path,
    clone_session,
)

BATCH_BYTES = 4 << 20

_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
_STEP_SETTINGS = {
    **_SMALL_BATCHES,
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let joins reuse the sort order of tables written by ``materialize_sorted``.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
# A row may hold megabytes, so the writer must check the row group size from the first row on.
_WRITER_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class ScratchTable:
    """A table in the staging directory, with its row count and the metrics collected on write."""

    rows: DataFrame
    count: int
    found: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the table now rather than when the application ends."""
        file_system, fs_path = hadoop_path(self.rows.sparkSession, self._path)
        file_system.delete(fs_path, True)


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session that limits Arrow batches to about ``BATCH_BYTES``.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    return bind_to_session(clone_session(df.sparkSession, _SMALL_BATCHES), df)


def materialize(df: DataFrame, **aggregates: Column) -> ScratchTable:
    """Write ``df`` to a new table that survives executor loss, and drop its shuffle files."""
    spark = df.sparkSession
    path = new_staging_path(spark, "scratch")
    _, metrics = run_with_metrics(
        lambda output_df: output_df.write.options(**_WRITER_OPTIONS).parquet(path),
        bind_to_session(clone_session(spark, _STEP_SETTINGS), df),
        _rows=F.count("*"),
        **aggregates,
    )
    file_system, fs_path = hadoop_path(spark, path)
    file_system.deleteOnExit(fs_path)
    metrics = dict(metrics)
    return ScratchTable(
        spark.read.schema(df.schema).parquet(path), metrics.pop("_rows"), metrics, path
    )


def materialize_sorted(
    df: DataFrame, key: str, buckets: int, **aggregates: Column
) -> ScratchTable:
    """Like ``materialize``, but write ``buckets`` files bucketed and sorted by ``key``.

    Two such tables join on the key without a shuffle or a sort. ``df`` should end in an aggregate
    or a join on the key, whose tasks then write one bucket each, or else have few keys per task.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    path = new_staging_path(spark, "scratch")
    bucket_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(buckets),
    }

    def write(output_df: DataFrame) -> None:
        writer = output_df.write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(table_name, "parquet", path=path, **_WRITER_OPTIONS)

    session = clone_session(spark, _STEP_SETTINGS | bucket_conf)
    _, metrics = run_with_metrics(
        write, bind_to_session(session, df), _rows=F.count("*"), **aggregates
    )
    file_system, fs_path = hadoop_path(spark, path)
    file_system.deleteOnExit(fs_path)
    # The DataFrame retains the bucketing metadata, so the catalog entry can be dropped.
    bucketed_df = bind_to_session(spark, session.table(table_name))
    session.sql(f"DROP TABLE {table_name}")
    metrics = dict(metrics)
    return ScratchTable(bucketed_df, metrics.pop("_rows"), metrics, path)
