"""Parquet writers for result tables and rejected records."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.sources.files import safe_overwrite_writer
from tallyweave.workspace import run_with_metrics

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table."""
    safe_overwrite_writer(df, path).parquet(path)
    log.info("saved %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_rejects(rejects: DataFrame, path: str, message: str) -> DataFrame:
    """Write rejected rows with ``write_table`` and log a warning with their count if nonzero."""
    written, metrics = run_with_metrics(
        partial(write_table, path=path), rejects, rows=F.count("*")
    )
    if metrics["rows"]:
        log.warning("%d %s; see %s", metrics["rows"], message, path)
    return written
