"""DuckDB reference SQL for the raw JSON page ingestion queries."""

from tallyweave.plans.music.tracks_sql import TRACKS

_EXPECTED_JSON_TYPES = {
    "$.items[*]": "OBJECT",
    "$.items[*].track": "OBJECT",
    "$.items[*].track.id": "VARCHAR",
    "$.items[*].track.name": "VARCHAR",
    "$.items[*].track.artists": "ARRAY",
    "$.items[*].track.artists[*]": "OBJECT",
    "$.items[*].track.artists[*].id": "VARCHAR",
    "$.items[*].track.artists[*].name": "VARCHAR",
}
_MATCHES_SCHEMA = " AND ".join(
    f"list_has_all(['NULL', '{dtype}'], json_type(doc, '{path}'))"
    for path, dtype in _EXPECTED_JSON_TYPES.items()
)

BODIES = f"""
    bodies AS (
        SELECT response_id, playlist_id, page_no, if(json_valid(body), body, 'null') AS doc,
            json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.error'), 'NULL') = 'NULL'
                AND coalesce(json_type(doc, '$.items'), 'NULL') IN ('NULL', 'ARRAY')
                AND {_MATCHES_SCHEMA} AS good,
            json_extract(doc, '$.items[*]') AS elements
        FROM (SELECT DISTINCT * FROM raw_pages))"""

_INGESTED_ITEMS = f"""
    {BODIES},
    delivered AS (
        SELECT response_id, (place - 1)::INTEGER AS item_pos, playlist_id, page_no,
            item ->> '$.track.id' AS track_id, item ->> '$.track.name' AS track_name,
            [id FOR id IN json_extract_string(item, '$.track.artists[*].id') IF id <> '']
                AS artist_ids
        FROM (
            SELECT *, unnest(elements) AS item, generate_subscripts(elements, 1) AS place
            FROM bodies WHERE playlist_id NOT IN (SELECT playlist_id FROM bodies WHERE NOT good))
        WHERE track_id <> '')"""

PAGE_JSON_INGEST = f"WITH {_INGESTED_ITEMS} SELECT * FROM delivered"

EDGE_WEIGHTS_MERGE = f"""
    WITH {TRACKS}, {_INGESTED_ITEMS},
    new_credits AS (
        SELECT DISTINCT track_id, unnest(artist_ids) AS id
        FROM (
            SELECT * FROM delivered ANTI JOIN firsts USING (track_id)
            QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY response_id, item_pos) = 1))
    SELECT source, target, sum(weight)::BIGINT AS weight, sum(added)::BIGINT AS added
    FROM (
        SELECT source, target, weight, 0 AS added FROM pairs
        UNION ALL
        SELECT a.id, b.id, 1, 1
        FROM new_credits a JOIN new_credits b USING (track_id) WHERE a.id < b.id)
    GROUP BY source, target"""
