"""Bulk ingestion and analysis of uploaded CSV files, each with its own schema.

The input has one row per record: ``file_id, line_no, line``. Files are never collected onto a
single node: each header is joined to its data lines, and file-level values are aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyweave.functions.cell_types import inferred_type
from tallyweave.functions.csv_records import split_raw_fields, unquote, strip_bom
from tallyweave.functions.numbers import clip, is_number, parse_number, to_number
from tallyweave.functions.recode import ordinal_encode, yes_no_flag
from tallyweave.functions.text import null_if_missing
from tallyweave.operators import fourfold
from tallyweave.operators.columns import with_column_evaluated_once
from tallyweave.operators.dedup import dedup_first
from tallyweave.operators.joins import lookup
from tallyweave.operators.scales import tabulate_low
from tallyweave.plans.workplace import leavers, respondents
from tallyweave.sources.csv_files import export_csv
from tallyweave.sources.outputs import write_rejects, write_table
from tallyweave.sources.tables import read_table
from tallyweave.workspace import new_staging_path, run_concurrently, stage

FILE_KEYS = ["file_id"]

ATTRITION_COLUMNS = {
    "reason": leavers.COLUMN_ALIASES[leavers.REASON],
    "stress": leavers.COLUMN_ALIASES[leavers.STRESS],
    "satisfaction": leavers.COLUMN_ALIASES[leavers.SATISFACTION],
}
ANSWER_COLUMNS = {
    "stress": respondents.HEADINGS[respondents.STRESS],
    "access": respondents.HEADINGS[respondents.ACCESS],
}


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` and ``headings`` (empty if blank or malformed)."""
    header_text = F.nullif(strip_bom("line"), F.lit(""))
    header_names = F.coalesce(
        F.transform(split_raw_fields(header_text), unquote), F.array()
    )
    first_lines = dedup_first(lines, FILE_KEYS, ["line_no"], keep=["line_no", "line"])
    return first_lines.select(*FILE_KEYS, "line_no", header_names).toDF(
        *FILE_KEYS, "header_line", "headings"
    )


def parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split the data lines of the files in ``headers`` into raw ``fields`` and add a ``status``.

    The status is "empty", "broken quoting", "surplus fields" or "good". Lines with fewer fields
    than the header count as "good".
    """
    status = (
        F.when(F.col("line") == "", "empty")
        .when(F.isnull("fields"), "broken quoting")
        .when(F.size("fields") > F.size("headings"), "surplus fields")
        .otherwise("good")
    )
    data_lines = lookup(lines, headers, FILE_KEYS, "inner").filter(
        "line_no > header_line"
    )
    return with_column_evaluated_once(
        data_lines, "fields", split_raw_fields("line")
    ).withColumn("status", status)


def extract_cells(
    lines: DataFrame, headers: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Extract the requested columns from ``parse_data_lines``, keeping raw text only if malformed.

    ``column_mapping`` maps output columns to header names. Duplicate headers resolve to the first
    occurrence. Absent fields, absent columns and missing-value markers become null.
    """
    positions = {
        f"_{name}": F.array_position("headings", header)
        for name, header in column_mapping.items()
    }
    fields = {
        name: F.get("fields", F.col(f"_{name}").cast("int") - 1)
        for name in column_mapping
    }
    return parse_data_lines(lines, headers.withColumns(positions)).select(
        *FILE_KEYS,
        "line_no",
        "status",
        F.expr("if(status IN ('good', 'empty'), NULL, line) AS line"),
        *(_clean_cell(field).alias(name) for name, field in fields.items()),
    )


def recode_by_file(cells: DataFrame) -> DataFrame:
    """Recode ``stress`` and ``access`` per file: as numbers if all are numeric, else as labels."""
    numeric_flags = cells.groupBy(*FILE_KEYS).agg(
        *(
            F.bool_and(is_number(name)).alias(f"numeric_{name}")
            for name in ANSWER_COLUMNS
        )
    )
    stress = F.when(F.col("numeric_stress"), clip(parse_number("stress"), low=0))
    access = F.when(
        F.col("numeric_access"), yes_no_flag(parse_number("access"), DoubleType())
    )
    recoded = {
        "stress": stress.otherwise(ordinal_encode("stress", respondents.STRESS_CODES)),
        "access": access.otherwise(yes_no_flag("access")),
    }
    return (
        lookup(cells, numeric_flags, FILE_KEYS)
        .withColumns(recoded)
        .select(*cells.columns)
    )


def load_valid_cells(
    lines: DataFrame,
    column_mapping: Mapping[str, str],
    required_headers: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Stage ``extract_cells`` for files with all ``required_headers`` and return the valid rows.

    Other files are recorded in ``skipped_files``, and malformed lines in ``quarantined_lines``.
    """
    headers = stage(
        file_headers(lines).withColumn(
            "missing_headings", _missing_headers(required_headers)
        )
    )
    valid_headers = headers.filter("size(missing_headings) = 0")
    skipped_files = headers.filter("size(missing_headings) > 0").drop("header_line")
    parsed, _ = run_concurrently(
        lines.sparkSession,
        lambda: stage(extract_cells(lines, valid_headers, column_mapping)),
        lambda: write_rejects(
            skipped_files, f"{output_dir}/skipped_files", "files were passed over"
        ),
    )
    malformed_lines = parsed.filter("line IS NOT NULL").drop(*column_mapping)
    write_rejects(
        malformed_lines, f"{output_dir}/quarantined_lines", "lines were quarantined"
    )
    return parsed.filter("status = 'good'").drop("status", "line")


def attrition_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded attrition files into one typed table, quarantining invalid input."""
    output_dir = output_dir or new_staging_path(spark, "attrition-uploads")
    lines = read_table(spark, data_dir, "export_lines")
    cells = load_valid_cells(
        lines, ATTRITION_COLUMNS, list(ATTRITION_COLUMNS.values()), output_dir
    )
    typed = cells.withColumns({name: to_number(name) for name in leavers.SCORES})
    clipped = typed.withColumns(
        {name: clip(name, *leavers.SCORE_RANGE) for name in leavers.SCORES}
    )
    return write_table(clipped, f"{output_dir}/attrition_rows")


def survey_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded survey files into one table, recoded using each file's inferred types."""
    output_dir = output_dir or new_staging_path(spark, "answer-uploads")
    answers = recode_by_file(_load_answer_cells(spark, data_dir, output_dir))
    return write_table(answers, f"{output_dir}/answer_rows")


def association_by_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test access vs. low stress per uploaded file, using its own stress scale; export to CSV."""
    output_dir = output_dir or new_staging_path(spark, "association-by-file")
    cells = _load_answer_cells(spark, data_dir, output_dir)
    answer_counts = recode_by_file(cells.groupBy(*FILE_KEYS, *ANSWER_COLUMNS).count())
    contingency_tables = tabulate_low(
        answer_counts, "stress", F.col("access") == 1, FILE_KEYS, weight="count"
    )
    results = (
        fourfold.with_chi_square_test(contingency_tables)
        .filter("n > 0")
        .selectExpr(
            *FILE_KEYS,
            "scale",
            "n",
            "all_positive AS low_stress",
            "all_exposed AS with_access",
            "dof",
            *fourfold.TEST_COLUMNS,
        )
    )
    return export_csv(results, f"{output_dir}/association_by_file")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's compatible jobs and valid, malformed and empty line counts."""
    lines = read_table(spark, data_dir, "export_lines")
    headers = stage(file_headers(lines))
    line_counts = (
        parse_data_lines(lines, headers)
        .groupBy(*FILE_KEYS)
        .agg(
            F.expr("count_if(status = 'good') AS good_lines"),
            F.expr("count_if(status NOT IN ('good', 'empty')) AS bad_lines"),
            F.expr("count_if(status = 'empty') AS empty_lines"),
        )
    )
    schema_checks = headers.select(
        *FILE_KEYS,
        F.size("headings").alias("column_count"),
        (F.size(_missing_headers(list(ATTRITION_COLUMNS.values()))) == 0).alias(
            "fits_attrition"
        ),
        F.array_contains("headings", ANSWER_COLUMNS["stress"]).alias("fits_survey"),
        F.array_contains("headings", ANSWER_COLUMNS["access"]).alias("has_access"),
    )
    return schema_checks.join(line_counts, FILE_KEYS, "left").fillna(0)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types and count non-null and null cells per column."""
    lines = read_table(spark, data_dir, "export_lines")
    headers = stage(file_headers(lines))
    valid_lines = parse_data_lines(lines, headers).filter("status = 'good'")
    padded_cells = F.transform(
        "headings", lambda _, index: _clean_cell(F.get("fields", index))
    )
    cells = valid_lines.select(
        *FILE_KEYS, F.posexplode(padded_cells).alias("column_pos", "cell")
    )
    profiles = cells.groupBy(*FILE_KEYS, "column_pos").agg(
        inferred_type(F.col("cell")).alias("inferred_type"),
        F.count("cell").alias("filled_cells"),
        F.count_if(F.isnull("cell")).alias("null_cells"),
    )
    columns = headers.selectExpr(
        *FILE_KEYS, "posexplode(headings) AS (column_pos, column_name)"
    )
    empty_defaults = {"inferred_type": "double", "filled_cells": 0, "null_cells": 0}
    return columns.join(profiles, [*FILE_KEYS, "column_pos"], "left").fillna(
        empty_defaults
    )


def _clean_cell(field: Column) -> Column:
    return null_if_missing(unquote(field))


def _missing_headers(required_headers: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(required_headers)), "headings")


def _load_answer_cells(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "export_lines")
    return load_valid_cells(
        lines, ANSWER_COLUMNS, [ANSWER_COLUMNS["stress"]], output_dir
    )
