"""Read landed JSON Lines responses from ``<name>.json`` in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from tallyweave.sources.outputs import write_rejects
from tallyweave.sources.tables import SCHEMAS
from tallyweave.workspace import stage

UNREADABLE = "unreadable response"
UNATTRIBUTED = "unattributed_line"

# Keys that identify a response's unit of work, plus other fields to recover from corrupt records.
_UNIT_KEYS = ("crawl_id", "playlist_id", "term_pos")
_RECOVERABLE_FIELDS = (*_UNIT_KEYS, "response_id", "page_no", "search_term")
# Matches a complete JSON string, or an integer followed by a delimiter to rule out truncation.
_COMPLETE_VALUE_PATTERN = r'("(?:[^"\\]++|\\.)*+"|-?\d++(?=\s*[,}]))'


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a JSON Lines table with its declared schema and stage it so it is parsed only once.

    Unknown fields are ignored and missing fields are null. A corrupt record is marked as a failed
    request, with any keys recoverable from its raw text, so jobs report it and skip its entire
    download. If a key cannot be recovered, the raw line is also kept in the ``UNATTRIBUTED``
    column. For tables without an ``error_text`` column, a corrupt record fails the read instead.
    """
    path = f"{data_dir}/{name}.json"
    schema = SCHEMAS[name]
    if "error_text" not in schema:
        return stage(spark.read.json(path, schema, mode="FAILFAST"))
    parsed = spark.read.json(
        path, f"{schema}, damaged STRING", columnNameOfCorruptRecord="damaged"
    )
    keys = {
        f.name: F.coalesce(f.name, _recover_field(f))
        for f in parsed.schema
        if f.name in _RECOVERABLE_FIELDS
    }
    error_text = F.coalesce("error_text", F.when(F.isnotnull("damaged"), UNREADABLE))
    has_null_key = F.expr(
        " OR ".join(f"{key} IS NULL" for key in _UNIT_KEYS if key in keys)
    )
    recovered = parsed.withColumns({**keys, "error_text": error_text})
    return stage(
        recovered.withColumn(UNATTRIBUTED, F.when(has_null_key, F.col("damaged"))).drop(
            "damaged"
        )
    )


def report_unattributed(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write corrupt records with missing keys to ``unattributed_lines`` and warn if any exist."""
    unattributed_dfs = [
        table.select(
            F.lit(name).alias("table_name"), F.col(UNATTRIBUTED).alias("line")
        ).dropna()
        for name, table in tables.items()
        if UNATTRIBUTED in table.columns
    ]
    if unattributed_dfs:
        message = "damaged lines belong to no known request"
        write_rejects(
            reduce(DataFrame.union, unattributed_dfs),
            f"{output_dir}/unattributed_lines",
            message,
        )


def _recover_field(field: StructField) -> Column:
    value = F.regexp_extract(
        "damaged", rf'[{{,]\s*"{field.name}"\s*:\s*{_COMPLETE_VALUE_PATTERN}', 1
    )
    return F.get(
        F.from_json(F.format_string("[%s]", value), ArrayType(field.dataType)), 0
    )
