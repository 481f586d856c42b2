"""Helpers for collecting Spark results and comparing them against DuckDB."""

from __future__ import annotations

import contextlib
import csv
import importlib
import importlib.util
import io
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyweave.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
    return conn


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if absent."""
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


def rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.collect()))


def read_csv_rows(table_dir: Path) -> list[dict[str, str]]:
    """Read a CSV table's part files in order with Python's ``csv`` module."""
    records = []
    for part in sorted(table_dir.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding errors."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} is not {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the schema and rows DuckDB returns for ``sql`` on ``data_dir``."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        schema = list(zip(expected.columns, types))
        assert df.dtypes == schema, f"{df.dtypes} is not {schema}"
        assert_same_rows(rows(df), expected.fetchall())


def _sort_rows(records) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        values = [
            round(value, 6) if isinstance(value, float) else value for value in row
        ]
        return [(value is not None, value) for value in values]

    return sorted(records, key=sort_key)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
