"""Check queries against hand-computed results on synthetic tables."""

from __future__ import annotations

import math

import pytest

from tallyweave.catalog import all_queries
from tests.comparison import assert_same_rows, rows
from tests.tables import make_artist_batch, item, page, write_tables

RENAMED_ARTIST_ITEM = {
    "track": {"id": "t5", "name": None, "artists": [{"id": "a", "name": "Ay"}, None]}
}
FIRST_PAGE = page(
    1, "whole", item("t1", "a", "b"), None, item("t2", "b", "a", "c"), next_url="on"
)
PAGES = [
    FIRST_PAGE,
    FIRST_PAGE,
    page(2, "whole", item("t1", "a", "z"), page_no=1),
    page(3, "whole", item("t3", "d"), item("t4", "c", "e"), page_no=1),
    page(4, "holed", RENAMED_ARTIST_ITEM, page_no=2),
    page(5, "broken", item("t6", "a", "d"), item("t7"), next_url="more"),
    page(7, "broken", page_no=1, error_text="later"),
    page(6, "broken", page_no=1, error_text="sooner"),
    page(8, "broken", crawl_id=2, items=None),
]
LOOKUPS = [
    {
        "response_id": n,
        "crawl_id": 1,
        "playlist_id": id_,
        "error_text": error,
        "tracks": total,
    }
    for n, (id_, error, total) in enumerate(
        [
            ("whole", None, {"total": 9}),
            ("whole", None, {"total": 3}),
            ("whole", "gone", None),
            ("holed", "busy", None),
            ("holed", None, {"total": 201}),
        ]
    )
]
SEARCH = {"crawl_id": 2, "term_pos": 4, "search_term": "rap", "error_text": "timeout"}
# (playlist ID, followers) per search term. p and q tie at 5 followers, but q is seen first.
HITS = {
    "drill": [("q", None), ("", 9), ("p", 5)],
    "trap": [("p", 5), ("q", 5), ("r", 7)],
}

# (employer ID, reason for leaving, stress score, satisfaction score)
RECORDS = [
    (1, " RESIGNATION ", "12", "2"),
    (1, "Layoff", " 3", "4"),
    (1, "Layoff", "5", "-1"),
    (1, "Resignation", "high", "2"),
    (1, "N/A", "1", "1"),
    (2, "Resignation", "1e1", ".5"),
    (3, None, "99", "1"),
]

# The low-stress rate is 1/4 without access and 3/4 with it; the last two responses are invalid.
ANSWERS = (
    [("High", "no")] * 3 + [("Low", "N"), ("High", " Yes")] + [("Low", "provided")] * 3
)
ANSWERS += [("low", "yes"), ("Low", "None")]
HEADER = "Stress_Level,Access_to_Mental_Health_Resources"
FILES = {
    1: [HEADER, *map(",".join, ANSWERS)],
    2: [HEADER, "3,yes", "4,yes", "0.5,", '"cut'],
    3: ["Other", "1"],
}
# With p = 0.5 and n = 8, the Wilson interval is symmetric.
HALF_WIDTH = 1.96 / (2 * math.sqrt(8 + 1.96**2))

EXPECTED = {
    "page_chain_audit": [
        (1, "whole", "complete", 2, 4, 3, -1),
        (1, "holed", "incomplete", 1, 1, 201, 200),
        (1, "broken", "failed", 1, 2, None, None),
        (2, "broken", "complete", 1, 0, None, None),
    ],
    "fetch_failures": [
        ("lookup", 1, "whole", "gone", 0),
        ("search", 2, "4", "timeout", 0),
        ("download", 1, "broken", "sooner", 2),
    ],
    "playlist_item_rows": [
        (1, "whole", 1, 0, "t1", "song t1", 2),
        (1, "whole", 2, 0, None, None, 0),
        (1, "whole", 3, 0, "t2", "song t2", 3),
        (1, "whole", 4, 1, "t1", "song t1", 2),
        (1, "holed", 1, 2, "t5", None, 2),
    ],
    "crawl_stage_counts": [(1, 3, 1, 7, 5, 4, 6), (2, 1, 0, 0, 0, 0, 0)],
    "network_settings_sweep": [
        (False, 1, 5, 4, 1, 1.6, 0.4),
        (False, 2, 5, 1, 3, 0.4, 0.1),
        *((False, weight, 5, 0, 5, 0.0, 0.0) for weight in (3, 4, 5)),
        (True, 1, 4, 3, 1, 1.5, 0.5),
        (True, 2, 4, 1, 2, 0.5, 1 / 6),
        *((True, weight, 4, 0, 4, 0.0, 0.0) for weight in (3, 4, 5)),
    ],
    "genre_network_summaries": [
        ("rap", 3, 1, 2 / 3, 1 / 3),
        ("trap", 1, 0, 0.0, 0.0),
        ("pop", 3, 2, 4 / 3, 2 / 3),
    ],
    "survey_association_matrix": [
        ("access", "location", 9, 0.0, 0, 1.0, None),
        ("access", "stress", 8, 2.0, 1, math.erfc(1), 0.5),
        ("location", "stress", 9, 0.0, 0, 1.0, None),
    ],
    "association_by_file": [
        (1, "ordinal", 8, 4, 4, 1, 0.5, math.erfc(0.5), 0.25),
        (2, "continuous", 2, 1, 2, 0, 0.0, 1.0, None),
    ],
    "employer_adjusted_association": [
        (1, 8, 9.0, 7 / 16, math.erfc((7 / 32) ** 0.5), 9.0)
    ],
    "attrition_stage_counts": [
        (1, 5, 1, 1, 3, 2, 1),
        (2, 1, 0, 0, 1, 0, 1),
        (3, 1, 1, 0, 0, 0, 0),
    ],
    "employer_access_and_resignation": [
        (1, 3, 1 / 3, 8, 0.5, 0.5),
        (2, 1, 1.0, 0, None, None),
    ],
    "employer_low_stress_ranking": [
        (1, 8, 4, 0.5, 0.5 - HALF_WIDTH, 0.5 + HALF_WIDTH, 1)
    ],
    "csv_file_audit": [
        (1, 2, False, True, True, 10, 0, 0),
        (2, 2, False, True, True, 3, 1, 0),
        (3, 1, False, False, False, 1, 0, 0),
    ],
    "csv_type_inference": [
        (1, 0, "Stress_Level", "string", 10, 0),
        (1, 1, "Access_to_Mental_Health_Resources", "string", 9, 1),
        (2, 0, "Stress_Level", "double", 3, 0),
        (2, 1, "Access_to_Mental_Health_Resources", "string", 2, 1),
        (3, 0, "Other", "long", 1, 0),
    ],
    "genre_collaboration_association": [(True, 5, 4, 0.8, 0.0, 1.0, None)],
    "crawl_network_summaries": [(1, 4, 3, 1.5, 0.5, "a"), (2, 0, 0, None, 0.0, None)],
    "search_playlist_ranking": [
        ("r", "trap r", 7, "Unknown", "trap", 1, 1),
        ("q", "trap q", 5, "Unknown", "trap", 2, 2),
        ("p", "drill p", 5, "Unknown", "drill", 2, 3),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    responses = [
        {
            "employer_id": 1,
            "work_location": "Remote",
            "stress_level": stress,
            "access_to_mental_health_resources": access,
            "work_life_balance_rating": "2.5",
        }
        for stress, access in ANSWERS
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, records in FILES.items()
        for line_no, line in enumerate(records)
    ]
    searches = [SEARCH]
    for term_pos, (term, hits) in enumerate(HITS.items()):
        items = [
            {"id": id_, "name": f"{term} {id_}", "followers": {"total": n}}
            for id_, n in hits
        ]
        search_response = {
            "term_pos": term_pos,
            "search_term": term,
            "playlists": {"items": items},
        }
        searches.append({"crawl_id": 1, **search_response})
    columns = (
        "employer_id",
        "reason_for_leaving",
        "stress_level_score",
        "job_satisfaction_score",
    )
    genres = dict(
        a=["rap", " Pop", "pop"], b=["RAP"], c=["trap", "pop"], d=["rap"], e=["pop", ""]
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        playlist_pages=PAGES,
        playlist_lookups=LOOKUPS,
        search_responses=searches * 2,
        attrition_records=[dict(zip(columns, record)) for record in RECORDS],
        artist_batches=[
            make_artist_batch(2, **genres),
            make_artist_batch(1, e=["rap"], z=["rap"]),
        ],
        survey_responses=responses,
        export_lines=lines,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, data_dir, name):
    assert_same_rows(rows(all_queries()[name](spark, data_dir)), EXPECTED[name])
