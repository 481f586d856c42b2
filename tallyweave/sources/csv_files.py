"""Read and write CSV with a header row and RFC 4180 quoting, preserving free-text values."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyweave.functions import quoted
from tallyweave.functions.cell_types import NESTED_TYPES, cast_cell, inferred_type
from tallyweave.functions.text import MISSING_MARKERS, null_if_missing
from tallyweave.sources.csv_blocks import (
    MalformedCsvError,
    is_well_formed,
    read_records,
)
from tallyweave.sources.files import safe_overwrite_writer
from tallyweave.workspace import (
    bind_to_session,
    run_with_metrics,
    run_concurrently,
    stage,
)

log = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size, because a read with ``checked=False`` processes each file in a single task.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Overwrite ``path`` with ``df`` as a directory of CSV files, each with a header row.

    Nested columns are serialised as JSON. Sorted input keeps its order across the file names.
    """
    json_columns = {
        field.name: F.to_json(quoted(field.name))
        for field in df.schema
        if isinstance(field.dataType, NESTED_TYPES)
    }
    writer = safe_overwrite_writer(df.withColumns(json_columns), path).partitionBy(
        *partition_by
    )
    writer.options(lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE, **_DIALECT).csv(path)
    log.info("saved %s", path)
    return path


def write_csv_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, str]:
    """Write the tables concurrently to ``output_dir/<name>`` and return their paths by name."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    write_jobs = [
        partial(write_csv, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_jobs)))


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back, so that later actions do not recompute it."""
    return read_csv(
        df.sparkSession, write_csv(df, path), df.schema, markers=(), checked=False
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
    checked: bool = True,
) -> DataFrame:
    """Read CSV files that share a header, failing on a header mismatch.

    Files of any size are read in parallel and parsed once into a staged table. Malformed quoting
    would consume later records and an extra field would shift values, so either raises
    ``MalformedCsvError`` with the file name. Short records are padded with nulls, and a quote
    inside an unquoted field is a literal. Output of ``write_csv`` can skip validation with
    ``checked=False``, which reads lazily with one task per file.

    Cells matching one of the missing-value ``markers`` become null. With no markers, only unquoted
    empty fields are null, so ``write_csv`` output round-trips unchanged. Without a ``schema`` all
    columns are strings; use ``with_inferred_types`` to cast the ones that are needed.
    """
    # Spark reads ``nullValue`` as null even when quoted. A random sentinel preserves empty strings.
    options = {"multiLine": True, "nullValue": uuid.uuid4().hex, **_DIALECT}
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if schema is None:
        columns = spark.read.options(**options).csv(path).columns
    else:
        columns = schema.names
    if checked and columns:
        raw_df = bind_to_session(
            spark,
            _parse_and_validate_records(read_records(spark, path), columns, options),
        )
    else:
        string_schema = StructType(
            [StructField(name, StringType()) for name in columns]
        )
        raw_df = spark.read.csv(
            path, string_schema, enforceSchema=_has_generated_name(columns), **options
        )
    if markers:
        raw_df = raw_df.withColumns(
            {c: null_if_missing(_quoted_col(c), markers) for c in raw_df.columns}
        )
    return raw_df if schema is None else _cast_to_schema(raw_df, schema)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits its values, inferred in one pass."""
    dtypes = df.agg(*(inferred_type(_quoted_col(name)) for name in df.columns)).first()
    fields = (f"{quoted(name)} {dtype}" for name, dtype in zip(df.columns, dtypes))
    return _cast_to_schema(df, StructType.fromDDL(", ".join(fields)))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.parquet`` path as Parquet, otherwise as CSV with a header and string columns."""
    return spark.read.parquet(path) if is_parquet(path) else read_csv(spark, path)


def is_parquet(path: str) -> bool:
    """Return whether ``read_dataset`` treats the path as a Parquet table."""
    return path.rstrip("/").endswith(".parquet")


def _parse_and_validate_records(
    records: DataFrame, columns: Sequence[str], options: Mapping
) -> DataFrame:
    """Parse records with Spark's CSV parser, validating headers and records in the same pass."""
    fields = [f"field{index}" for index in range(len(columns))]
    string_schema = ", ".join(f"{field} STRING" for field in fields)
    parser_options = {key: str(value) for key, value in options.items()}
    parsed = records.select(
        F.from_csv("record", string_schema, parser_options).alias("cells"),
        F.when(~is_well_formed("record", len(columns)), F.col("file")).alias("damaged"),
        F.expr("if(is_header, file, NULL) AS headed"),
    )
    header_matches = (
        F.lower(F.coalesce(f"cells.{field}", F.lit(""))).isin(
            *_candidate_headers(name, index)
        )
        for index, (field, name) in enumerate(zip(fields, columns))
    )
    mismatched_file = F.when(
        F.isnotnull("headed") & ~F.array_min(F.array(*header_matches)), F.col("headed")
    )
    parsed, metrics = run_with_metrics(
        stage, parsed, damaged=F.min("damaged"), misheaded=F.min(mismatched_file)
    )
    if metrics["misheaded"]:
        raise MalformedCsvError(
            f"{metrics['misheaded']}: the header does not conform to {columns}"
        )
    if file := metrics["damaged"]:
        raise MalformedCsvError(
            f"{file} has a record with surplus fields or broken quoting"
        )
    return parsed.filter("headed IS NULL").select("cells.*").toDF(*columns)


def _candidate_headers(name: str, index: int) -> list[Column]:
    """Return the headers that could produce this column name; see ``_has_generated_name``."""
    base_name = "" if name == f"_c{index}" else name.removesuffix(str(index))
    return [F.lower(F.lit(header)) for header in {name, base_name}]


def _has_generated_name(columns: Sequence[str]) -> bool:
    """Return whether any column name appears to have been generated by Spark.

    Spark renames blank or duplicate headers using the column index, which breaks its header check.
    """
    base_names = [
        c.removesuffix(str(i)).lower()
        for i, c in enumerate(columns)
        if c.endswith(str(i))
    ]
    return "_c" in base_names or len(set(base_names)) < len(base_names)


def _quoted_col(name: str) -> Column:
    return F.col(quoted(name))


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *(cast_cell(_quoted_col(f.name), f.dataType).alias(f.name) for f in schema)
    )
