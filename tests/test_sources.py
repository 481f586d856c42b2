"""Tests for readers and writers. The malformed text and response bodies are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyweave.sources.csv_blocks import MalformedCsvError, read_records
from tallyweave.sources.csv_files import export_csv, read_csv, with_inferred_types
from tallyweave.sources.graphml import read_graphml, write_graphml
from tallyweave.sources.incremental import IncrementalTable, upsert_by_keys
from tallyweave.sources.json_pages import parse_pages
from tallyweave.sources.landed import UNATTRIBUTED, UNREADABLE, read_landed
from tallyweave.workspace import clone_session
from tests.comparison import read_csv_rows, rows
from tests.tables import NAMES

GRAPHML_NAMESPACES = {"g": "http://graphml.graphdrawing.org/xmlns"}


def test_csv_export_round_trips(spark, tmp_path):
    texts = [*NAMES, '"', '""', "\\", '\\"', "#", "\r", "a,b", "\ufeff", "x" * 100_000]
    records = [(text, [text, "z"], i / 7) for i, text in enumerate(texts)]
    df = spark.createDataFrame(records, "text string, list array<string>, share double")
    assert rows(export_csv(df, str(tmp_path / "out"))) == rows(df)
    assert [row["text"] for row in read_csv_rows(tmp_path / "out")] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_types_are_inferred_after_null_markers_are_replaced(spark, tmp_path):
    content = '\ufeffn,x.y,ok,word\n1,1.5,True,"a\r\nb"\nNA,2,false,None\n\n3,,,none\n'
    (tmp_path / "in.csv").write_bytes(content.encode())
    typed = with_inferred_types(read_csv(spark, str(tmp_path / "in.csv")))
    assert dict(typed.dtypes) == {
        "n": "bigint",
        "x.y": "double",
        "ok": "boolean",
        "word": "string",
    }
    assert rows(typed) == [
        (None, 2, False, None),
        (1, 1.5, True, "a\r\nb"),
        (3, None, None, "none"),
    ]


@pytest.mark.parametrize(
    ("ending", "name"), [("\r\n", "in.csv"), ("\r", "in 1.csv.gz")]
)
def test_reads_crlf_and_cr_endings_and_preserves_quoted_newlines(
    spark, tmp_path, ending, name
):
    content = ending.join(["a,b", '"x\r\ny\rz",z', "", ""]).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    assert rows(read_csv(spark, str(tmp_path))) == [("x\r\ny\rz", "z")]


@pytest.fixture
def small_blocks(spark):
    return clone_session(spark, {"spark.sql.files.maxPartitionBytes": "300"})


@pytest.mark.parametrize("marks", [1, 2])
def test_file_is_split_across_tasks_and_mid_field_quotes_are_literal(
    small_blocks, tmp_path, marks
):
    expected = [(str(n), '5" disk' if n < marks else "plain") for n in range(300)]
    (tmp_path / "in.csv").write_text("\n".join(["a,b", *map(",".join, expected)]))
    partition_sizes = (
        read_records(small_blocks, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_sizes.collect()) < 40
    assert rows(read_csv(small_blocks, str(tmp_path))) == sorted(expected)


def test_records_spanning_blocks_match_sequential_reader(small_blocks, tmp_path):
    rng, expected = random.Random(1), []
    unquoted_values = ["x", '5" disk', 'a""b"', " é ", "#"]
    fragments = ["\n", "\n\n", "\r\n", '""', ",", ',""', "y", "1,2,3\n"]

    def make_field(quoted: bool) -> str:
        return (
            f'"{"".join(rng.choices(fragments, k=4))}"'
            if quoted
            else rng.choice(unquoted_values)
        )

    for name in ("one.csv", "two.csv"):
        quote_probs = [0.5] * 70 + [0] * 60 + [0.5] * 20
        records = [
            ",".join(make_field(rng.random() < prob) for _ in "abc")
            for prob in quote_probs
        ]
        records[30:30] = ['x,"' + "a,b,c\n" * 150 + '",y', f'x,"{"z" * 700}\n",y']
        content = "\n".join(['a,"b\nb",c', *records])
        (tmp_path / name).write_bytes(f"\n{content}".encode())
        expected += list(map(tuple, csv.reader(io.StringIO(content, newline=""))))[1:]
    result = read_csv(small_blocks, str(tmp_path), markers=())
    assert result.columns == ["a", "b\nb", "c"] and rows(result) == sorted(expected)


def test_unclosed_quote_spanning_many_blocks_raises(small_blocks, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,5" disk\n2,"open\n' + "3,plain\n" * 200)
    with pytest.raises(
        MalformedCsvError, match="in.csv has a quote that is never closed"
    ):
        read_csv(small_blocks, str(tmp_path))


@pytest.mark.parametrize("header", [",a,b", "b,a,B"])
def test_blank_and_duplicate_column_names_are_accepted(spark, tmp_path, header):
    (tmp_path / "in.csv").write_text(f"{header}\n0,1,2\n")
    assert rows(read_csv(spark, str(tmp_path / "in.csv"))) == [("0", "1", "2")]


def test_malformed_landed_line_is_read_as_failed_request(spark, tmp_path):
    lines = [
        '{"playlist_id":"good","x":1}',
        '{"playlist_id":"odd","items":"none"}',
        '{"playl',
    ]
    (tmp_path / "playlist_pages.json").write_text("\n".join(lines))
    pages = read_landed(spark, str(tmp_path), "playlist_pages").select(
        "playlist_id", "error_text"
    )
    assert rows(pages) == [(None, UNREADABLE), ("good", None), ("odd", UNREADABLE)]


def test_complete_keys_are_recovered_from_truncated_line(spark, tmp_path):
    lines = [
        '{"crawl_id": 7, "playlist_id":"a\\"\\u00e9", "items":[{',
        '{"playlist_id":"p","crawl_id":1',
    ]
    (tmp_path / "playlist_pages.json").write_text("\n".join(lines))
    pages = read_landed(spark, str(tmp_path), "playlist_pages")
    result = rows(pages.select("crawl_id", "playlist_id", UNATTRIBUTED))
    assert result == [(None, "p", lines[1]), (7, 'a"\xe9', None)]


def test_empty_file_has_no_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("")
    assert read_csv(spark, str(tmp_path / "in.csv")).columns == []


def test_short_records_are_padded_with_nulls(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b,c\n"1,\n2"\n3,4\n')
    assert rows(read_csv(spark, str(tmp_path))) == [
        ("1,\n2", None, None),
        ("3", "4", None),
    ]


def test_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_graphml_part_files_concatenate_into_one_document(spark, tmp_path):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    names = [*NAMES, "\x85\u2028", '<data key="x">', "&\n" * 100_000]
    labels = {f'<"{i}">': name or "" for i, name in enumerate(names)}
    nodes = session.createDataFrame(list(labels.items()), "id string, label string")
    edges = session.createDataFrame(
        [('<"0">', '<"1">', 3)], ["source", "target", "weight"]
    )
    path = write_graphml(nodes, edges, str(tmp_path / "graph"))

    part_files = sorted((tmp_path / "graph").glob("part-*"))
    document = ElementTree.fromstring(
        b"".join(part.read_bytes() for part in part_files)
    )
    expected = {key: label.replace("\x07", "") for key, label in labels.items()}
    parsed = {
        n.get("id"): n[0].text or ""
        for n in document.iterfind("g:graph/g:node", GRAPHML_NAMESPACES)
    }
    assert len(part_files) > 2 and parsed == expected
    assert (
        document.find("g:graph", GRAPHML_NAMESPACES).get("edgedefault") == "undirected"
    )
    declared_attrs = [
        key.get("attr.name") for key in document.iterfind("g:key", GRAPHML_NAMESPACES)
    ]
    assert declared_attrs == ["label", "weight"]

    elements = read_graphml(spark, path).collect()
    assert {e.id: e.data["label"] for e in elements if e.kind == "node"} == expected
    assert [e[1:] for e in elements if e.kind == "edge"] == [
        ('<"0">', '<"1">', {"weight": "3"})
    ]


def test_page_body_must_be_single_json_object_matching_schema(spark):
    valid_bodies = [
        "{}",
        ' {"items" :\n[null, {}, {"track": null}], "error": null, "next": 7, "other": {"id": 1}} ',
        '{"items":[{"track":{"artists":[null,{"id":null}],"id":"\\u00e9","name":"7"}}]}',
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        '{}],"seal":1}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"error":false}',
        '{"items":""}',
        '{"items":{}}',
        '{"items":[1]}',
        '{"items":[{"track":[]}]}',
        '{"items":[{"track":{"id":7}}]}',
        '{"items":[null,{"track":{"artists":[null,{"name":true}]}}]}',
    ]
    df = spark.createDataFrame(
        [(body,) for body in valid_bodies + invalid_bodies], "body string"
    )
    parsed = parse_pages(df).collect()
    assert [row.body for row in parsed if row.error_text is None] == valid_bodies
    assert parsed[2]["items"][0].track[:2] == ("\xe9", "7")


@pytest.fixture
def tally(spark, tmp_path):
    def merge(counts):
        return counts.groupBy("key").agg(F.sum("n").alias("n"))

    return IncrementalTable(spark, str(tmp_path), "key bigint, n bigint", merge)


def make_unit_counts(spark, num_keys: int):
    return spark.range(num_keys, numPartitions=1).selectExpr("id AS key", "1L AS n")


def test_incremental_loads_are_idempotent(spark, tally):
    assert (tally.next_load(), rows(tally.read())) == (0, [])
    for load in (0, 1, 1, 2, 2, 3):
        tally.add(load, make_unit_counts(spark, load + 1))
    assert rows(tally.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert rows(tally.read(before=2)) == [(0, 2), (1, 1)]


def test_failed_load_is_not_committed(spark, tally):
    tally.add(0, make_unit_counts(spark, 1))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        tally.add(
            1, make_unit_counts(spark, 3).selectExpr("key", "1 div (2 - key) AS n")
        )
    assert (tally.next_load(), rows(tally.read())) == (1, [(0, 1)])


def test_later_loads_upsert_by_key_or_replace_snapshot(spark, tmp_path):
    table_args = spark, str(tmp_path), "key bigint, n bigint"
    for load, num_keys in ((9, 2), (10, 1)):
        IncrementalTable(*table_args).add(
            load, make_unit_counts(spark, num_keys).withColumn("n", F.col("n") * -load)
        )
    assert rows(IncrementalTable(*table_args, upsert_by_keys("key")).read()) == [
        (0, -10),
        (1, -9),
    ]
    assert rows(IncrementalTable(*table_args, snapshots=True).read()) == [(0, -10)]
