"""Schemas and readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_TOTAL = "STRUCT<total: BIGINT>"
_HIT = (
    f"STRUCT<id: STRING, name: STRING, description: STRING, followers: {_TOTAL},"
    f" owner: STRUCT<display_name: STRING>, tracks: {_TOTAL}>"
)
CREDITS = "ARRAY<STRUCT<id: STRING, name: STRING>>"
PAGE_ITEMS = (
    f"ARRAY<STRUCT<track: STRUCT<id: STRING, name: STRING, artists: {CREDITS}>>>"
)

SCHEMAS = {
    "attrition_records": """
        employee_id BIGINT, employer_id BIGINT, exported_at TIMESTAMP_NTZ, division STRING,
        reason_for_leaving STRING, stress_level_score STRING, job_satisfaction_score STRING,
        exit_comment STRING""",
    "survey_responses": """
        response_id BIGINT, employer_id BIGINT, submitted_at TIMESTAMP_NTZ, industry STRING,
        work_location STRING, stress_level STRING, access_to_mental_health_resources STRING,
        company_support_for_remote_work STRING, work_life_balance_rating STRING""",
    "pulse_responses": """
        response_id BIGINT, employer_id BIGINT, submitted_at TIMESTAMP_NTZ, stress_level DOUBLE,
        access_to_mental_health_resources BOOLEAN""",
    "export_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "curated_playlists": """
        crawl_id BIGINT, list_pos INT, playlist_id STRING, playlist_name STRING,
        playlist_type STRING""",
    "playlist_lookups": f"""
        response_id BIGINT, crawl_id BIGINT, playlist_id STRING, fetched_at TIMESTAMP_NTZ,
        error_text STRING, followers {_TOTAL}, tracks {_TOTAL}""",
    "search_responses": f"""
        crawl_id BIGINT, term_pos INT, search_term STRING, fetched_at TIMESTAMP_NTZ,
        error_text STRING, playlists STRUCT<items: ARRAY<{_HIT}>>""",
    "playlist_pages": f"""
        response_id BIGINT, crawl_id BIGINT, playlist_id STRING, page_no INT,
        fetched_at TIMESTAMP_NTZ, error_text STRING, next_url STRING, items {PAGE_ITEMS}""",
    "raw_pages": """
        response_id BIGINT, playlist_id STRING, page_no INT, fetched_at TIMESTAMP_NTZ,
        body STRING""",
    "artist_batches": """
        batch_no BIGINT, fetched_at TIMESTAMP_NTZ,
        artists ARRAY<STRUCT<id: STRING, name: STRING, genres: ARRAY<STRING>>>""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema to avoid inferring it from file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet table as a stream, processing each file once, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source accepts a single file only if its path is a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
