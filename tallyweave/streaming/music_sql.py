"""DuckDB reference SQL for the final output of the music streaming jobs."""

from tallyweave.plans.music.artists_sql import DIRECTORY
from tallyweave.plans.music.deliveries_sql import BODIES
from tallyweave.plans.music.downloads_sql import ITEMS
from tallyweave.plans.music.playlists_sql import HITS

STREAM_PAGE_INGEST = f"""
    WITH {BODIES}
    SELECT response_id, playlist_id, page_no, if(good, 'loaded', 'quarantined') AS status,
        if(good, len(elements), NULL)::INTEGER AS item_count,
        if(good, len([e FOR e IN elements IF (e ->> '$.track.id') <> '']), NULL)::INTEGER
            AS track_count
    FROM bodies"""

STREAM_TRACK_REGISTRY = f"""
    WITH {ITEMS}
    SELECT track_id, track_name, playlist_id, response_id, item_pos,
        count(*) OVER (PARTITION BY track_id) AS copies
    FROM page_items WHERE error_text IS NULL AND track_id <> ''
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY response_id, item_pos) = 1"""

STREAM_HIP_HOP_SHARE = f"""
    WITH {ITEMS}, {DIRECTORY},
    matching AS (
        SELECT DISTINCT response_id, item_pos, hip_hop
        FROM (SELECT response_id, item_pos, unnest(artists) AS credit FROM page_items)
        JOIN directory ON id = credit.id WHERE hip_hop)
    SELECT date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS item_count,
        count(*) FILTER (credits >= 2) AS collaborations, count(hip_hop) AS hip_hop_items,
        hip_hop_items / item_count AS hip_hop_share
    FROM page_items LEFT JOIN matching USING (response_id, item_pos)
    WHERE error_text IS NULL AND track_id <> '' GROUP BY week_start"""

STREAM_BEST_SEARCH_HITS = f"""
    WITH {HITS}
    SELECT playlist_id, name, followers, tracks, crawl_id, search_term FROM hits
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id ORDER BY followers DESC, crawl_id, term_pos, hit_pos) = 1"""
