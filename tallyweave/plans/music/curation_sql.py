"""DuckDB reference SQL for the playlist curation queries."""

from tallyweave.plans.music.downloads_sql import PAGE_CHAIN_AUDIT, PLAYLIST_ITEM_ROWS
from tallyweave.plans.music.network_sql import GRAPH

PLAYLIST_NETWORK_CONTRIBUTION = f"""
    WITH {GRAPH},
    listed AS (SELECT DISTINCT playlist_id, track_id FROM copies),
    members AS (
        SELECT DISTINCT playlist_id, track_id, id
        FROM listed JOIN credited USING (track_id) SEMI JOIN vertices USING (id)),
    supplied AS (
        SELECT playlist_id, 'track' AS kind, [track_id] AS item FROM listed
        UNION SELECT playlist_id, 'hip hop', [track_id] FROM members
        UNION SELECT playlist_id, 'artist', [id] FROM members
        UNION SELECT playlist_id, 'edge', [a.id, b.id]
        FROM members a JOIN members b USING (playlist_id, track_id) WHERE a.id < b.id)
    SELECT playlist_id,
        count(*) FILTER (kind = 'track') AS tracks,
        count(*) FILTER (kind = 'hip hop') AS hip_hop_tracks,
        count(*) FILTER (kind = 'artist') AS artists,
        count(*) FILTER (kind = 'edge') AS edges,
        count(*) FILTER (kind = 'artist' AND sole) AS sole_artists,
        count(*) FILTER (kind = 'edge' AND sole) AS sole_edges
    FROM (SELECT DISTINCT playlist_id FROM fetched WHERE NOT failed)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY kind, item) = 1 AS sole FROM supplied)
        USING (playlist_id)
    GROUP BY playlist_id"""

PLAYLIST_TRACK_HISTORY = f"""
    WITH taken AS (
        SELECT crawl_id, playlist_id, row_number() OVER in_turn AS snapshot,
            lead(crawl_id) OVER in_turn AS next_crawl_id
        FROM ({PAGE_CHAIN_AUDIT}) WHERE status = 'complete'
        WINDOW in_turn AS (PARTITION BY playlist_id ORDER BY crawl_id)),
    listed AS (
        SELECT *, snapshot - dense_rank() OVER (
            PARTITION BY playlist_id, track_id ORDER BY snapshot) AS stay
        FROM ({PLAYLIST_ITEM_ROWS}) JOIN taken USING (crawl_id, playlist_id)
        WHERE track_id <> '')
    SELECT playlist_id, track_id, min(crawl_id) AS first_crawl_id, max(crawl_id) AS last_crawl_id,
        last(next_crawl_id ORDER BY snapshot) AS left_crawl_id,
        count(DISTINCT snapshot) AS snapshots, min(position) AS best_position
    FROM listed GROUP BY playlist_id, track_id, stay"""
