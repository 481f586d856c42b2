"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from tallyweave.catalog import all_queries
from tallyweave.workspace import clone_session
from tests.comparison import executed_plan


@pytest.fixture(scope="module")
def plan_of(spark, stored_dir):
    """Return a function that gets a query's executed plan with auto broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    session = clone_session(spark, settings)
    return lambda name: executed_plan(all_queries()[name](session, stored_dir))


def get_scan_schemas(plan: str, table: str) -> list[str]:
    """Return the read schema of each scan of a table, ignoring initial AQE plans of subqueries."""
    final_plan = re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan + "\n", flags=re.M
    )
    return re.findall(rf"Location: .*/{table}\.parquet.*ReadSchema: (.*)", final_plan)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("division_quadrant_crosstab", "attrition_records"),
        ("employer_association_tests", "survey_responses"),
        ("employer_stress_scales", "pulse_responses"),
        ("genre_cooccurrence_edges", "artist_batches"),
        ("approx_crawl_coverage", "playlist_pages"),
        ("artist_vertices", "playlist_pages"),
        ("credited_artists", "playlist_pages"),
        ("frequent_artists", "playlist_pages"),
        ("genre_network_summaries", "playlist_pages"),
        ("network_summary", "playlist_pages"),
    ],
)
def test_table_is_scanned_once_without_python_udfs_or_cross_joins(plan_of, name, table):
    plan = plan_of(name)
    assert len(get_scan_schemas(plan, table)) == 1
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_unused_nested_fields_are_pruned(plan_of):
    (audit_schema,) = get_scan_schemas(plan_of("page_chain_audit"), "playlist_pages")
    assert "items:array<struct<track:struct<id:string>>>" in audit_schema
    (edges_schema,) = get_scan_schemas(plan_of("collaboration_edges"), "playlist_pages")
    assert "track:struct<id:string,artists:" in edges_schema


def test_free_text_columns_are_pruned_for_statistics(plan_of):
    (schema,) = get_scan_schemas(plan_of("employer_trend_fits"), "attrition_records")
    assert "exit_comment" not in schema and "division" not in schema


@pytest.mark.parametrize("name", ["survey_recoded_rows"])
def test_cleaning_needs_no_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)
