"""Builders for small test tables. All values, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.sources.tables import SCHEMAS

NEW_YEAR = datetime(2025, 1, 1)

NUMBER_CELLS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "7",
    "03",
    "+3",
    "-0",
    "-0.5",
    ".5",
    "5.",
    "1e1",
    "12",
    "4.99",
    "2.5",
    " 4 ",
    "\t2",
    "\u30005\xa0",
    "6\n",
    "high",
    "3,5",
    "5f",
    "1_0",
    "0x4",
    "\uff14",
    "NaN",
    "inf",
    "Infinity",
    ".",
    "",
    None,
]
REASONS = [
    "Resignation",
    "Resignation",
    "Resignation",
    " resignation ",
    "RESIGNATION\u2003",
    "Layoff",
    "layoff",
    "R\xe9signation",
    "Res\u0131gnation",
    'Said "bye", left',
    "two\r\nlines",
    " ",
    " NA",
    "none",
    "\U0001f600",
    "\ufffd",
    "None",
    "N/A",
    "",
    None,
]
ACCESS_WORDS = [
    "Yes",
    " YES ",
    "y",
    "true",
    "1",
    "Provided",
    "available\xa0",
    "No",
    "n",
    "FALSE",
    "0",
    "none",
    " None",
    "Not Available",
    "None",
    "maybe",
    "1.0",
    "",
    None,
]
STRESS_LABELS = ["Low", "Low", "Medium", "High", "High", "low", " Low", "2", "NA", None]
NAMES = [
    "Ann",
    "ann",
    "Bo & <Co>",
    'The "One"',
    " padded ",
    "line\nbreak",
    "cr\r\nlf",
    "tab\t",
    " ",
    "bell\x07",
    "back\\slash",
    "%s",
    "\U0001f3a4",
    "NA",
    "",
    None,
]
GENRE_LISTS = [
    ["rap"],
    ["rap"],
    ["Trap", "pop"],
    ["hip", None, "hop"],
    ["sound therapy"],
    [" RAP ", "rap"],
    ["hip hop", "r&b", "pop"],
    ["hip-hop"],
    ["pop", "folk"],
    [""],
    [None],
    [],
    None,
]
ARTIST_IDS = [f"a{n}" for n in range(14)] + [
    f"{c}x" for c in "ABCDEFGHIJKL\xe9\uffe0\U0001f3b5"
]


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the table's schema. Missing fields become null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def item(track_id: str | None, *artist_ids: str) -> dict:
    """Build a playlist item, using each artist's uppercased ID as the artist name."""
    artists = [{"id": artist_id, "name": artist_id.upper()} for artist_id in artist_ids]
    return {"track": {"id": track_id, "name": f"song {track_id}", "artists": artists}}


def page(response_id: int, playlist_id: str, *items: dict | None, **overrides) -> dict:
    """Build a playlist page response, defaulting to the playlist's first page in crawl 1."""
    defaults = {
        "crawl_id": 1,
        "page_no": 0,
        "fetched_at": NEW_YEAR,
        "items": list(items),
    }
    return {
        "response_id": response_id,
        "playlist_id": playlist_id,
        **defaults,
        **overrides,
    }


def make_artist_batch(batch_no: int, **genres: list[str] | None) -> dict:
    """Build an artist lookup batch from keyword arguments mapping artist IDs to genres."""
    artists = [
        {"id": id_, "name": id_.title(), "genres": tags} for id_, tags in genres.items()
    ]
    return {"batch_no": batch_no, "fetched_at": NEW_YEAR, "artists": artists}


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables as small, shuffled datasets with nulls, duplicates, ties and bad text."""
    rng = random.Random(seed)
    tables = {
        **_workplace_tables(rng),
        "export_lines": _export_lines(rng),
        **_crawl_tables(rng),
    }
    for name, rows in tables.items():
        if name not in ("pulse_responses", "export_lines", "curated_playlists"):
            rows += rng.sample(rows, len(rows) // 6)
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    return NEW_YEAR + timedelta(days=rng.randrange(70), seconds=rng.choice([0, 86_399]))


def _workplace_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_employer_id() -> int:
        return rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 40)])

    scales = [
        [1, 2, 3],
        [0, 1, 2, 3, 4],
        [0, 1, 2, 3, 4, 5],
        [1, 2.5, 4],
        [-1, -0.0, 1, 99],
    ]
    records = [
        {
            "employee_id": rng.randrange(300),
            "employer_id": random_employer_id(),
            "exported_at": _random_timestamp(rng),
            "division": rng.choice(
                ["Sales", "sales", " Sales", "Unknown", "n/a", "", None]
            ),
            "reason_for_leaving": rng.choice(REASONS),
            "stress_level_score": rng.choice(NUMBER_CELLS),
            "job_satisfaction_score": rng.choice(NUMBER_CELLS),
            "exit_comment": rng.choice(
                [*NAMES, '\\"', "#x", "\r", '"', "long " * 3000]
            ),
        }
        for _ in range(500)
    ]
    responses = [
        {
            "response_id": response_id,
            "employer_id": random_employer_id(),
            "submitted_at": rng.choice([_random_timestamp(rng)] * 9 + [None]),
            "industry": rng.choice(
                ["IT", " it", "NA", None, f"Trade {rng.randrange(15)}"]
            ),
            "work_location": rng.choice(["Remote", "remote", "Onsite", "NULL", None]),
            "stress_level": rng.choice(STRESS_LABELS),
            "access_to_mental_health_resources": rng.choice(ACCESS_WORDS),
            "company_support_for_remote_work": rng.choice(NUMBER_CELLS),
            "work_life_balance_rating": rng.choice(NUMBER_CELLS),
        }
        for response_id in range(500)
    ]
    pulses = [
        {
            "response_id": response_id,
            "employer_id": (employer_id := random_employer_id()),
            "stress_level": rng.choice([*scales[employer_id % 5], float("nan"), None]),
            "access_to_mental_health_resources": rng.choice([True, False, None]),
        }
        for response_id in range(300)
    ]
    return {
        "attrition_records": records,
        "survey_responses": responses,
        "pulse_responses": pulses,
    }


def _export_lines(rng: random.Random) -> list[dict]:
    scores = [
        ("StressLevelScore", NUMBER_CELLS),
        ("JobSatisfactionScore", NUMBER_CELLS),
    ]
    access_col = "Access_to_Mental_Health_Resources"
    layouts = [
        [("ReasonForLeaving", REASONS), *scores, ("Comment, optional", NAMES)],
        [*scores, ("ReasonForLeaving", REASONS), ("ReasonForLeaving", NAMES)],
        [("reasonforleaving", REASONS), *scores],
        [("Stress_Level", STRESS_LABELS), (access_col, ACCESS_WORDS)],
        [
            (access_col, ["0.0", "1.0", "2", ""]),
            ("Stress_Level", ["1", "2", " 3", "-1", "NA"]),
        ],
        [
            ("Stress_Level", ["0.5", "3", "8", "1"]),
            (access_col, ["True", "FALSE", ""]),
            ("", [""]),
        ],
        [
            ("Stress_Level", ["1", "2"]),
            ("Id", ["9223372036854775807", "9223372036854775808"]),
        ],
    ]

    def to_csv_line(cells: list[str | None]) -> str:
        texts = [cell or "" for cell in cells]
        needs_quotes = [
            rng.random() < 0.2 or any(c in text for c in ',"\r\n') for text in texts
        ]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ",".join(
            q if quote else t for t, q, quote in zip(texts, quoted, needs_quotes)
        )

    files = [
        ["", "1,2"],
        ['"Stress_Level', "Low"],
        ["Stress_Level"],
        ["\ufeff", "", "x"],
    ]
    for layout in layouts * 2:
        lines = [rng.choice(["", "\ufeff"]) + to_csv_line([name for name, _ in layout])]
        for _ in range(rng.choice([2, 30])):
            cells = [rng.choice(values) for _, values in layout]
            valid = to_csv_line(cells)
            truncated = to_csv_line(cells[:1])
            malformed = [
                "",
                truncated,
                valid + ",extra",
                truncated + ',"cut of',
                'a"b',
                '"a"b',
            ]
            lines.append(valid if rng.random() < 0.75 else rng.choice(malformed))
        files.append(lines)
    return [
        {"file_id": file_id, "line_no": file_id - 3 + 2 * index, "line": line}
        for file_id, lines in enumerate(files)
        for index, line in enumerate(lines)
    ]


def _crawl_tables(rng: random.Random) -> dict[str, list[dict]]:
    unique_ids = iter(rng.sample(range(10_000), 10_000))

    def maybe_replace(value, *replacements, probability: float = 0.1):
        return (
            rng.choice(replacements or [None]) if rng.random() < probability else value
        )

    def random_playlist_id(num_playlists: int = 8) -> str:
        return f"p{rng.randrange(num_playlists)}"

    def make_total() -> dict | None:
        return maybe_replace({"total": rng.choice([0, 5, 5, 9, 9, 100, None])})

    def make_response(**columns) -> dict:
        error = {"error_text": maybe_replace(None, "timeout", "gone", "")}
        return (
            {"response_id": next(unique_ids), "fetched_at": _random_timestamp(rng)}
            | error
            | columns
        )

    def make_credit() -> dict | None:
        artist_id = rng.choice(ARTIST_IDS)
        name = None if artist_id in ("a1", "Bx") else rng.choice(NAMES)
        return maybe_replace(
            {"id": maybe_replace(artist_id, None, ""), "name": name}, probability=0.05
        )

    def make_items(num_tracks: int = 120) -> list | None:
        def make_track() -> dict:
            credits = [
                make_credit() for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 2, 3, 4]))
            ]
            track_id = maybe_replace(f"t{rng.randrange(num_tracks)}", None, "")
            return {
                "id": track_id,
                "name": rng.choice(NAMES),
                "artists": maybe_replace(credits),
            }

        items = [
            maybe_replace({"track": maybe_replace(make_track())})
            for _ in range(rng.randrange(9))
        ]
        return maybe_replace(items)

    def make_search_hit() -> dict | None:
        details = {"name": rng.choice(NAMES), "description": rng.choice(NAMES)}
        details["owner"] = maybe_replace({"display_name": rng.choice(NAMES)})
        totals = {"followers": make_total(), "tracks": make_total()}
        return maybe_replace(
            {"id": maybe_replace(random_playlist_id(25), None, "")} | details | totals
        )

    def make_search_hits() -> list | None:
        return maybe_replace([make_search_hit() for _ in range(rng.randrange(24))])

    def make_body() -> str | None:
        payload = {"extra": [1], "items": make_items(200), "error": None}
        valid = json.dumps(payload, indent=maybe_replace(None, 1))
        invalid = [
            valid[:-1],
            valid + "}",
            valid + " x",
            f"[{valid}]",
            f"{valid},{valid}",
            "null",
            "",
            None,
            "<html>",
            '{"error":{"status":429}}',
            '{"items":"none"}',
            '{"items":[7]}',
            '{"items":[{"track":{"id":7}}]}',
            '{"items":[{"track":{"artists":[{"name":{}}]}}]}',
        ]
        return maybe_replace(valid, "{}", *invalid, probability=0.45)

    def make_artist() -> dict | None:
        details = {"name": rng.choice(NAMES), "genres": rng.choice(GENRE_LISTS)}
        return maybe_replace(
            {"id": maybe_replace(rng.choice(ARTIST_IDS), None, "")} | details
        )

    crawl_ids = [-3, 1, 2, 3, 20_000, 20_001]
    return {
        "curated_playlists": [
            {
                "crawl_id": crawl_id,
                "list_pos": position * 30_000 - 70_000,
                "playlist_id": maybe_replace(random_playlist_id(), None, ""),
                "playlist_name": rng.choice(NAMES),
                "playlist_type": maybe_replace("Editorial"),
            }
            for crawl_id in crawl_ids[1:]
            for position in range(rng.choice([2, 8, 12]))
        ],
        "playlist_lookups": [
            make_response(
                crawl_id=crawl_id,
                playlist_id=random_playlist_id(),
                followers=make_total(),
                tracks=make_total(),
            )
            for crawl_id in crawl_ids * 9
        ],
        "search_responses": [
            make_response(
                crawl_id=crawl_id,
                term_pos=position,
                search_term=f"term {position}",
                playlists=maybe_replace({"items": make_search_hits()}),
            )
            for crawl_id in crawl_ids
            for position in range(4)
        ],
        "playlist_pages": [
            make_response(
                crawl_id=crawl_id,
                playlist_id=random_playlist_id(11),
                page_no=rng.choice([0, 0, 0, 1, 1, 2, 70_000]),
                next_url=rng.choice([None, None, "", "next"]),
                items=make_items(),
            )
            for crawl_id in crawl_ids * 22
        ],
        "raw_pages": [
            make_response(
                playlist_id=random_playlist_id(70), page_no=0, body=make_body()
            )
            for _ in range(80)
        ],
        "artist_batches": [
            make_response(
                batch_no=next(unique_ids),
                artists=maybe_replace([make_artist() for _ in range(9)]),
            )
            for _ in range(12)
        ],
    }
