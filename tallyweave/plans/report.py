"""The result type returned by report jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Report:
    """A job's result tables keyed by name, and the output paths of those it wrote."""

    tables: dict[str, DataFrame]
    paths: dict[str, str]

    def merged(self, other: Report) -> Report:
        """Return a new report combining the tables and paths of both reports."""
        return Report(self.tables | other.tables, self.paths | other.paths)
