"""Streams give the batch answer whatever the order of arrival, the batches and the restarts."""

from __future__ import annotations

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tallyweave.sources.incremental import IncrementalTable
from tallyweave.sources.tables import stream_table
from tallyweave.streaming import edge_weights, music, workplace
from tests.comparison import assert_matches_sql, executed_plan, rows, get_reference_sql
from tests.tables import item, edge_case_tables, page, write_rows

STREAMS = {
    workplace.stream_attrition_summary: "attrition_records",
    workplace.stream_weekly_low_stress: "survey_responses",
    workplace.stream_association_test: "survey_responses",
    music.stream_page_ingest: "raw_pages",
    music.stream_track_registry: "playlist_pages",
    music.stream_hip_hop_share: "playlist_pages",
    music.stream_best_search_hits: "search_responses",
    edge_weights.stream_edge_weights: "playlist_pages",
}


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_stream_resumes_after_a_stop_and_after_a_crash(
    spark, tmp_path, monkeypatch, query
):
    tables = edge_case_tables(seed=2)
    name = STREAMS[query]
    write_rows(
        tmp_path / "artist_batches.parquet", "artist_batches", tables["artist_batches"]
    )

    def deliver(part: int) -> None:
        write_rows(
            tmp_path / f"{name}.parquet" / f"{part}.parquet",
            name,
            tables[name][part::2],
        )

    def run_and_check() -> None:
        result = query(spark, str(tmp_path), str(tmp_path / "out"))
        assert_matches_sql(result, get_reference_sql(query), str(tmp_path))

    def crash_after(write):
        def crashing(*arguments):
            write(*arguments)
            raise ConnectionError("stopped after writing")

        return crashing

    deliver(0)
    run_and_check()
    deliver(1)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(IncrementalTable, "add", crash_after(IncrementalTable.add))
        run_and_check()
    run_and_check()


def test_edge_weights_follow_late_copies_and_late_errors(spark, tmp_path):
    story = [
        (
            [page(5, "p", item("t", "a", "b")), page(7, "q", item("t", "a", "c"))],
            [("a", "b", 1)],
        ),
        ([page(2, "r", item("t", "a", "d"), item("u", "d", "a"))], [("a", "d", 2)]),
        (
            [page(8, "r", error_text="gone"), page(9, "p", error_text="gone")],
            [("a", "c", 1)],
        ),
        ([page(1, "r", item("t", "a", "e")), page(10, "q", error_text="gone")], []),
    ]
    landing = tmp_path / "playlist_pages.parquet"
    for number, (pages, expected) in enumerate(story):
        write_rows(landing / f"{number}.parquet", "playlist_pages", pages)
        edges = edge_weights.stream_edge_weights(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert rows(edges) == expected


def test_a_batch_looks_up_only_what_it_disputes(spark, tmp_path, monkeypatch):
    landing = tmp_path / "playlist_pages.parquet"
    pushed = []

    def deliver(number: int, pages: list[dict]) -> list[tuple]:
        pushed.clear()
        write_rows(landing / f"{number}.parquet", "playlist_pages", pages)
        return rows(
            edge_weights.stream_edge_weights(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        )

    def watched(*arguments, matching=edge_weights.matching):
        found = matching(*arguments)
        if found.inputFiles():
            pushed.append(re.search(r"EqualTo\((\w+,\w+)\)", executed_plan(found))[1])
        return found

    monkeypatch.setattr(edge_weights, "matching", watched)
    deliver(
        0, [page(n, f"p{n}", item(f"t{n // 2}", "a", f"b{n % 2}")) for n in range(600)]
    )
    repeats = [page(700 + n, "q", item(f"t{n}", "a", "c")) for n in range(301)]
    assert deliver(1, repeats) == [("a", "b0", 300), ("a", "c", 1)] and not pushed
    late = [page(1100, "p4", error_text="gone"), page(1101, "q", item("t9", "a", "c"))]
    assert deliver(2, late) == [("a", "b0", 299), ("a", "b1", 1), ("a", "c", 1)]
    assert pushed == ["crawl_id,1", "track_id,t2"]


def test_the_registry_lives_in_the_state_store_and_a_batch_stores_its_own_tracks(
    spark, tmp_path
):
    landing = tmp_path / "playlist_pages.parquet"
    out = tmp_path / "out"
    for number, listed in enumerate(
        [page(5, "p", item("t"), item("u")), page(2, "q", item("u"))]
    ):
        write_rows(landing / f"{number}.parquet", "playlist_pages", [listed])
        music.stream_track_registry(spark, str(tmp_path), str(out))
    state = spark.read.format("statestore").load(str(out / "progress"))
    assert rows(state.select("key.track_id")) == [("t",), ("u",)]
    assert rows(spark.read.parquet(str(out / "registry/load=1"))) == [
        ("u", "song u", "q", 2, 0, 2)
    ]


def test_a_running_stream_can_be_read_from_outside(spark, tmp_path):
    landing = tmp_path / "playlist_pages.parquet"
    out = str(tmp_path / "out")
    write_rows(
        landing / "0.parquet", "playlist_pages", [page(1, "p", item("t"), item("t"))]
    )
    pages = stream_table(spark, str(tmp_path), "playlist_pages")
    registry = music.track_registry_table(spark, out)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            music.maintain_track_registry, pages, out, poll_interval="1 second"
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert (
                rows(registry.read()) == [("t", "song t", "p", 1, 0, 2)]
                and not job.done()
            )
        finally:
            query.stop()


def test_one_run_publishes_after_each_batch(spark, tmp_path):
    answer = {"stress_level": "Low", "access_to_mental_health_resources": "yes"}
    landing = tmp_path / "survey_responses.parquet"
    landing.mkdir()

    def run() -> list[tuple]:
        responses = stream_table(
            spark, str(tmp_path), "survey_responses", files_per_batch=1
        )
        return rows(
            workplace.maintain_association_test(responses, str(tmp_path / "out"))
        )

    assert run() == [(0, 0, 0, 0, None, None, None)]
    for number in range(3):
        write_rows(landing / f"{number}.parquet", "survey_responses", [answer])
    assert run() == [(0, 0, 0, 3, None, None, None)]
    published = spark.read.parquet(*map(str, (tmp_path / "out" / "test").iterdir()))
    assert rows(published.select("access_low")) == [(1,), (2,), (3,)]
