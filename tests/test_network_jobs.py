"""End-to-end tests of the playlist and network jobs, on a crawl small enough to verify by hand."""

from __future__ import annotations

import json
from xml.etree import ElementTree

import pytest

from tallyweave.cli import main
from tallyweave.operators.joins import prefilter_by_keys
from tallyweave.plans.music import artists, curation, deliveries, network, playlists
from tallyweave.plans.music.network_job import (
    Crawls,
    network_run_digest,
    pages_of,
    read_crawl,
    read_selected_tracks,
    run_crawl_networks,
    run_network_job,
)
from tallyweave.plans.music.refetch import plan_refetch
from tallyweave.sources import crawl_blocks
from tallyweave.sources.incremental import IncrementalTable
from tallyweave.sources.landed import UNREADABLE, read_landed
from tallyweave.sources.responses import build_seed_table
from tallyweave.sources.tables import SCHEMAS, read_table
from tallyweave.workspace import clone_session
from tests.comparison import assert_same_rows, read_csv_rows, executed_plan, rows
from tests.tables import make_artist_batch, item, page, write_tables


def with_credit(playlist_item: dict, **credit: str) -> dict:
    playlist_item["track"]["artists"].append(credit)
    return playlist_item


HITS = [("q1", 5), ("p1", 100), ("q2", 9), ("q1", 9)]
CRAWL = {
    "curated_playlists": [
        {"crawl_id": 1, "list_pos": position, "playlist_id": playlist}
        for position, playlist in enumerate(["p1", "p2", "gone", "p3", "p1"])
    ],
    "playlist_lookups": [
        {
            "response_id": response_id,
            "crawl_id": 1,
            "playlist_id": playlist,
            "error_text": error,
        }
        for response_id, (playlist, error) in enumerate(
            [
                ("p1", "busy"),
                ("p1", None),
                ("p2", None),
                ("p3", None),
                ("gone", "not found"),
            ]
        )
    ],
    "search_responses": [
        {"crawl_id": 1, "term_pos": 0, "search_term": "rap", "error_text": "timeout"},
        {
            "crawl_id": 1,
            "term_pos": 1,
            "search_term": "trap",
            "playlists": {
                "items": [{"id": id_, "followers": {"total": n}} for id_, n in HITS]
            },
        },
    ],
    "playlist_pages": [
        page(1, "unselected", item("t0", "a", "f")),
        page(2, "p2", item("t1", "a", "e"), item("t10", "a", "f")),
        page(
            3,
            "p1",
            item("t1", "a", "b", "c"),
            item("t2", "b", "a"),
            item("t3", "c", "d"),
            None,
        ),
        page(
            4,
            "p1",
            item("t4", "d", "e"),
            item("t5", "f"),
            item("t6", "e", "x"),
            item("t7", "g", "g"),
            with_credit(item("t8", "a"), name="No Id"),
            with_credit(item("t9", "b"), id="y"),
            item("t10"),
            page_no=1,
        ),
        page(5, "p3", item("t11", "a", "d")),
        page(6, "p3", page_no=1, error_text="timeout"),
    ],
    "artist_batches": [
        make_artist_batch(
            1,
            a=["pop"],
            b=["Rap", "pop"],
            c=["trap"],
            d=["hip", "hop"],
            e=["music therapy"],
        ),
        make_artist_batch(
            2, a=["hip hop"], f=["rap"], g=["hip-hop"], x=["pop"], y=["rap"]
        ),
    ],
}
CENTRALITY = [
    ("c", "C", 0.4, 3, 3, "trap"),
    ("d", "D", 0.3, 2, 2, "hip, hop"),
    ("a", "A", 0.0, 2, 3, "hip hop"),
    ("b", "B", 0.0, 2, 3, "Rap, pop"),
    ("e", "E", 0.0, 1, 1, "music therapy"),
    ("f", "F", 0.0, 0, 0, "rap"),
]


@pytest.fixture(scope="module")
def crawl_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("crawl"), **CRAWL)


@pytest.mark.parametrize(("minimum", "chosen"), [(5, "p1 p2 p1 q1"), (3, "p1 p2 p1")])
def test_duplicate_seeds_and_known_results_count_toward_limits(
    spark, crawl_dir, minimum, chosen
):
    seeds = build_seed_table(
        spark, 1, [(id_, id_, "Editorial") for id_ in ("p1", "p2", "gone", "p1")]
    )
    entries = playlists.curated_entries(
        seeds, read_table(spark, crawl_dir, "playlist_lookups")
    )
    searches = read_table(spark, crawl_dir, "search_responses")
    selection = playlists.select_playlists(entries, searches, minimum, search_results=2)
    assert rows(selection.select("position", "playlist_id")) == list(
        enumerate(chosen.split(), 1)
    )


def test_network_job_writes_all_outputs_and_overwrites_on_rerun(
    spark, crawl_dir, tmp_path, caplog
):
    crawls = Crawls.read(spark, crawl_dir)
    all_genres_report = run_network_job(crawls, str(tmp_path), network.ALL_GENRES)
    assert all_genres_report.tables["network_summary"].first()[:2] == (9, 7)
    assert (
        all_genres_report.tables["centrality"]
        .filter("artist_id = 'y'")
        .first()
        .artist_name
        == "y"
    )

    report = run_network_job(crawls, str(tmp_path), charts=True)
    assert_same_rows(rows(report.tables["centrality"]), CENTRALITY)

    def read_column(table: str, column: str) -> str:
        return " ".join(row[column] for row in read_csv_rows(tmp_path / table))

    assert read_column("centrality", "artist_id") == "c d a b e f"
    assert read_column("top_by_betweenness", "artist_id") == "c d a b e f"
    assert read_column("top_by_degree", "artist_id") == "c a b d e f"
    assert read_column("network_summary", "edge_count") == "5"
    assert (
        read_column("degree_histogram", "artists").replace(" ", "")
        == "10000010000003000001"
    )
    assert (
        sorted(read_column("plot_nodes", "node_size").split())
        == "200 230 260 290 290 290".split()
    )
    edges = sorted("".join(row.values()) for row in read_csv_rows(tmp_path / "edges"))
    assert edges == ["ab2", "ac1", "bc1", "cd1", "de1"]
    tracks = {
        row["track_id"]: row for row in read_csv_rows(tmp_path / "collaboration_tracks")
    }
    assert sorted(tracks) == ["t1", "t2", "t3", "t4", "t6", "t7", "t8", "t9"]
    assert json.loads(tracks["t8"]["artist_ids"]) == ["a"]
    assert json.loads(tracks["t8"]["artist_names"]) == ["A", "No Id"]

    part_files = sorted((tmp_path / "network.graphml").glob("part-*"))
    node = ElementTree.fromstring(b"".join(p.read_bytes() for p in part_files)).find(
        ".//*[@id='f']"
    )
    attributes = {data.get("key"): data.text for data in node}
    assert attributes == {
        "name": "F",
        "genres": "rap",
        "label": "F",
        "artist_name": "F",
    }
    assert "1 curated playlists are unreachable" in caplog.text
    assert "1 searches failed" in caplog.text and "1 failed downloads" in caplog.text


def test_per_crawl_tables_can_be_read_by_crawl(spark, crawl_dir, tmp_path):
    report = run_crawl_networks(Crawls.read(spark, crawl_dir), str(tmp_path))
    assert_same_rows(
        rows(report.tables["centrality"]), [(1, *row) for row in CENTRALITY]
    )
    written_rows = read_crawl(spark, report.paths["centrality"], 1).collect()
    assert [row.artist_id for row in written_rows] == list("cdabef")
    assert read_crawl(spark, report.paths["edges"], 2).isEmpty()
    for path in report.paths.values():
        missing_df = read_crawl(spark, path, 1 << 30)
        assert (
            missing_df.isEmpty()
            and missing_df.dtypes == read_crawl(spark, path, 1).dtypes
        )


def test_digest_includes_totals_and_chart(spark, crawl_dir, tmp_path):
    totals = dict(
        playlists=6, named_artists=8, collaboration_tracks=8, vertices=6, edges=5
    )
    assert_same_rows(
        rows(network_run_digest(spark, crawl_dir, str(tmp_path))),
        [("totals", n, name, None, totals[name]) for n, name in enumerate(totals, 1)]
        + [
            ("connectors", n, row[1], row[0], row[2])
            for n, row in enumerate(CENTRALITY, 1)
        ],
    )
    assert [
        row["artist_id"] for row in read_csv_rows(tmp_path / "betweenness_chart")
    ] == list("cdabef")


def test_refetch_plan_lists_unfinished_downloads_and_unknown_artists(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **CRAWL | {"artist_batches": [make_artist_batch(1, a=None, c=[], x=[])]},
    )
    plan = plan_refetch(
        Crawls.read(spark, data_dir), str(tmp_path / "out"), per_lookup=2
    )
    causes = {"p1": "incomplete", "p3": "failed", "q1": "absent", "q2": "absent"}
    assert rows(plan) == [
        *(
            ("artist", n, id_, None, "absent")
            for n, id_ in zip((1, 1, 2, 2, 3), "bdefg")
        ),
        *(("playlist", n, id_, 1, causes[id_]) for n, id_ in enumerate(causes, 1)),
    ]


def test_unselected_pages_are_filtered_before_shuffle(spark, crawl_dir):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = read_table(session, crawl_dir, "playlist_pages")
    keys_df = session.createDataFrame([(1, "p2")], "crawl_id LONG, playlist_id STRING")
    assert rows(
        prefilter_by_keys(pages, keys_df, keys_df.columns).select("response_id")
    ) == [(2,)]
    plan_above_scan = executed_plan(pages_of(pages, keys_df)).split("FileScan")[0]
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


def test_pages_are_shuffled_only_for_a_selection_too_large_to_broadcast(
    spark, crawl_dir, monkeypatch, tmp_path
):
    plans = []

    def pages_of_spy(pages, downloads):
        selected = pages_of(pages, downloads)
        plans.append(executed_plan(selected).split("FileScan")[0])
        return selected

    monkeypatch.setattr("tallyweave.plans.music.network_job.pages_of", pages_of_spy)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    crawls = Crawls.read(session, crawl_dir)
    _, broadcast_result = read_selected_tracks(crawls, str(tmp_path / "small"))
    monkeypatch.setattr("tallyweave.operators.joins.MAX_BROADCAST_BYTES", 0)
    _, shuffle_result = read_selected_tracks(crawls, str(tmp_path / "large"))
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [False, True]
    assert rows(broadcast_result) == rows(shuffle_result) != []


@pytest.mark.parametrize("layout", ["crawl_block", "crawl_id"])
def test_page_partitions_of_unselected_crawls_are_pruned(spark, tmp_path, layout):
    failed_id = 1 << 20
    selected_id = 2 << 20
    excluded_id = 3 << 20
    tables = {name: list(records) for name, records in CRAWL.items()}
    for crawl_id in (failed_id, selected_id, excluded_id):
        keys = {
            "crawl_id": crawl_id,
            "playlist_id": "p",
            "list_pos": 0,
            "response_id": crawl_id,
        }
        tables["curated_playlists"].append(keys)
        tables["playlist_lookups"].append(
            keys | {"error_text": {failed_id: "gone"}.get(crawl_id)}
        )
        tables["playlist_pages"].append(
            page(crawl_id, "p", item(f"t{crawl_id}")) | keys
        )
    data_dir = write_tables(tmp_path / "raw", **tables)
    archive = tmp_path / "archive"
    main(["archive", "--data", data_dir, "--output", str(archive)])
    pages_dir = archive / "playlist_pages.parquet"
    if layout == "crawl_id":
        read_table(spark, data_dir, "playlist_pages").write.parquet(
            str(pages_dir), "overwrite", layout
        )

    # Corrupt these files so that the job fails if their partitions are not pruned.
    shift = crawl_blocks.CRAWL_BLOCK_BITS * (layout == "crawl_block")
    for crawl_id in (failed_id, excluded_id):
        (file,) = pages_dir.glob(f"{layout}={crawl_id >> shift}/part-*")
        file.write_bytes(b"not Parquet")
    crawls = Crawls.read(spark, str(archive)).only([(0, selected_id)])
    _, tracks = read_selected_tracks(crawls, str(tmp_path / "out"))
    assert rows(tracks.select("track_id")) == sorted(
        (f"t{n}",) for n in (*range(1, 11), selected_id)
    )


def test_ranges_cover_all_crawls_and_exclude_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr(crawl_blocks, "MAX_RANGES", 3)
    ids = spark.createDataFrame(
        [(n,) for n in (-9, 1, 2, 2, 4, 50, 53)], "crawl_id LONG"
    )
    assert crawl_blocks.compute_covering_ranges(ids, -9, 53) == [
        (-9, -9),
        (1, 4),
        (50, 53),
    ]


def test_counts_exclusive_contribution_per_playlist(spark, crawl_dir):
    assert rows(curation.playlist_network_contribution(spark, crawl_dir)) == [
        ("p1", 10, 9, 6, 5, 3, 3),
        ("p2", 2, 2, 3, 2, 0, 0),
        ("unselected", 1, 1, 2, 1, 0, 0),
    ]


def test_only_complete_downloads_close_or_extend_track_history_intervals(
    spark, tmp_path
):
    tracks = {1: "abb", 2: "ba", 3: "", 4: "c", 5: "a", 6: "", 8: "ca"}
    overrides = {3: {"error_text": "timeout"}, 4: {"next_url": "more"}}
    pages = [
        page(n, "p", *map(item, tracks[n]), crawl_id=n, **overrides.get(n, {}))
        for n in tracks
    ]
    data_dir = write_tables(
        tmp_path, playlist_pages=[*pages, pages[0], page(9, "q", item("a"))]
    )
    assert rows(curation.playlist_track_history(spark, data_dir)) == [
        ("p", "a", 1, 5, 6, 3, 1),
        ("p", "a", 8, 8, None, 1, 2),
        ("p", "b", 1, 2, 5, 2, 1),
        ("p", "c", 8, 8, None, 1, 1),
        ("q", "a", 1, 1, None, 1, 1),
    ]


def test_truncated_landed_page_fails_its_download(spark, tmp_path, caplog):
    for name, responses in CRAWL.items():
        lines = [json.dumps({**response, "fetched_at": None}) for response in responses]
        if name == "playlist_pages":
            lines[3:4] = lines[3][:200], lines[3][:9]
        (tmp_path / f"{name}.json").write_text("\n".join(lines))
    out = tmp_path / "out"
    report = run_network_job(Crawls.read(spark, str(tmp_path), read_landed), str(out))
    assert rows(report.tables["edges"]) == [("a", "e", 1), ("a", "f", 1)]
    failed = rows(spark.read.parquet(str(out / "failed_downloads")))
    assert failed == [(1, "p1", UNREADABLE, 4), (1, "p3", "timeout", 1)]
    unattributed = rows(spark.read.parquet(str(out / "unattributed_lines")))
    assert (
        unattributed == [("playlist_pages", '{"respons')]
        and "1 damaged lines" in caplog.text
    )


def test_cli_reads_landed_json_with_custom_options(spark, tmp_path, capsys):
    for name, responses in CRAWL.items():
        lines = [json.dumps({**response, "fetched_at": None}) for response in responses]
        (tmp_path / f"{name}.json").write_text("\n".join(lines))
    options = ["--json", "--min-weight", "2", "--keyword", "hop", "--keyword", "pop"]
    main(
        [
            "network",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert read_csv_rows(tmp_path / "out" / "edges") == [
        {"source": "a", "target": "b", "weight": "2"}
    ]
    assert read_csv_rows(tmp_path / "out" / "network_summary")[0]["vertex_count"] == "5"
    assert "average_degree" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, crawl_dir, tmp_path, capsys):
    main(["list"])
    assert "network_summary" in capsys.readouterr().out
    main(["query", "edge_list_export", "--data", crawl_dir, "--output", str(tmp_path)])
    result = spark.read.parquet(str(tmp_path / "edge_list_export.parquet"))
    assert result.count() == len(read_csv_rows(tmp_path / "edges")) == 5


def test_upsert_of_late_or_replayed_batch_keeps_newer_record(spark, tmp_path):
    old = make_artist_batch(1, a=["pop"], b=["folk"])
    new = make_artist_batch(2, a=None)
    for batch in (new, old, old):
        batches = spark.createDataFrame([batch], SCHEMAS["artist_batches"])
        directory = artists.upsert_directory(batches, str(tmp_path))
    assert rows(directory) == [("a", "A", [], 2), ("b", "B", ["folk"], 1)]


def test_merge_is_idempotent_when_rerun_or_interrupted(spark, tmp_path, monkeypatch):
    incoming_items = [
        item("old", "a", "z"),
        item("bare", "a", "z"),
        item("new", "a", "b", "c"),
    ]
    data_dir = write_tables(
        tmp_path,
        playlist_pages=[page(1, "p", item("old", "a", "b"), item("bare"))],
        raw_pages=[page(2, "q", body=json.dumps({"items": incoming_items}))],
    )
    original_add = IncrementalTable.add

    def fail_before_edge_write(table, load, changes):
        if load and table.path.endswith("edge_weights"):
            raise InterruptedError
        return original_add(table, load, changes)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(IncrementalTable, "add", fail_before_edge_write)
        deliveries.edge_weights_merge(spark, data_dir, str(tmp_path / "store"))
    for _ in range(2):
        merged = deliveries.edge_weights_merge(spark, data_dir, str(tmp_path / "store"))
        assert rows(merged) == [("a", "b", 2, 1), ("a", "c", 1, 1), ("b", "c", 1, 1)]


def test_malformed_body_is_quarantined_and_its_playlist_dropped(spark, tmp_path):
    body = json.dumps({"items": [None, item("t", "a")]})
    pages = [page(1, "whole", body=body), page(2, "torn", body=body)]
    pages.append(page(3, "torn", body=body[:9]))
    out = tmp_path / "out"
    items = deliveries.page_json_ingest(
        spark, write_tables(tmp_path, raw_pages=pages), str(out)
    )
    assert rows(items) == [(1, 1, "whole", 0, "t", "song t", ["a"])]
    quarantine = spark.read.parquet(str(out / "quarantined_pages"))
    assert rows(quarantine.select("response_id", "body")) == [(3, body[:9])]
    assert rows(spark.read.parquet(str(out / "lost_playlists"))) == [("torn", 1)]
