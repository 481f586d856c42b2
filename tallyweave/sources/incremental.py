"""Incrementally loaded Parquet tables with idempotent, fault-tolerant writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweave.operators.dedup import dedup_last
from tallyweave.sources.files import list_completed_folders, safe_overwrite_writer

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalTable:
    """A Parquet table partitioned by ``load`` ID. Concurrent writers are not supported.

    A load is committed once Spark writes its success marker. Writing the same load ID again
    overwrites that partition, so retrying a failed load never creates duplicates.

    On read, ``merge`` combines rows from multiple loads into one row per key. Without it, the
    table is append-only. With ``snapshots``, each load is a full snapshot and only the latest
    is read.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Merge | None = None
    snapshots: bool = False

    def next_load(self) -> int:
        """Return the latest committed load ID plus one, or 0 if there are no committed loads."""
        return max(self._loads(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the load ID ``before``."""
        load_ids = [
            load_id for load_id in self._loads() if before is None or load_id < before
        ]
        return self._rows(load_ids[-1:] if self.snapshots else load_ids)

    def add(self, load_id: int, df: DataFrame) -> DataFrame:
        """Write a load and return the written rows. ``df`` must have at most one row per key."""
        partition_path = self._folder(load_id)
        writer = safe_overwrite_writer(
            df.select(*StructType.fromDDL(self.schema).names), partition_path
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            partition_path
        )
        return self._rows([load_id])

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/load={load_id}"

    def _loads(self) -> list[int]:
        return sorted(
            int(n.removeprefix("load="))
            for n in list_completed_folders(self.spark, self.path)
        )

    def _rows(self, load_ids: list[int]) -> DataFrame:
        if not load_ids:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, load BIGINT").option(
            "basePath", self.path
        )
        df = reader.parquet(*map(self._folder, load_ids))
        merged = self.merge(df) if self.merge and len(load_ids) > 1 else df
        return merged.select(*df.columns[:-1])


def upsert_by_keys(*keys: str) -> Merge:
    """Return a merge function that keeps each key's most recently loaded row."""
    return lambda df: dedup_last(df, keys, ["load"])
