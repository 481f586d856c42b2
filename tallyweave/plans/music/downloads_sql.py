"""DuckDB reference SQL for the playlist download queries."""

from tallyweave.plans.music.playlists_sql import LOOKUPS

ITEMS = """
    fetched AS (
        SELECT *, count(error_text) OVER (PARTITION BY crawl_id, playlist_id) > 0 AS failed
        FROM (SELECT DISTINCT ON (response_id) * FROM playlist_pages)),
    page_items AS (
        SELECT * EXCLUDE item, item.track.id AS track_id, item.track.name AS track_name,
            item.track.artists AS artists, coalesce(len(artists), 0)::INTEGER AS credits
        FROM (
            SELECT * EXCLUDE items, unnest(items) AS item,
                (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos
            FROM fetched))"""

PLAYLIST_ITEM_ROWS = f"""
    WITH {ITEMS}
    SELECT crawl_id, playlist_id,
        row_number() OVER (PARTITION BY crawl_id, playlist_id ORDER BY page_no, item_pos)
            AS position,
        page_no, track_id, track_name, credits
    FROM page_items
    WHERE NOT failed AND response_id IN (
        SELECT min(response_id) FROM fetched GROUP BY crawl_id, playlist_id, page_no)"""

PAGE_CHAIN_AUDIT = f"""
    WITH {ITEMS},
    chains AS (
        SELECT crawl_id, playlist_id, count(*) AS page_total, sum(len(items))::BIGINT AS item_total,
            list(page_no ORDER BY page_no) = range(count(*))
                AND list(page_no) FILTER (coalesce(next_url, '') = '') = [count(*) - 1] AS whole
        FROM (
            SELECT * FROM fetched WHERE error_text IS NULL QUALIFY row_number() OVER (
                PARTITION BY crawl_id, playlist_id, page_no ORDER BY response_id) = 1)
        GROUP BY crawl_id, playlist_id),
    announcements AS (
        SELECT crawl_id, playlist_id, last(tracks.total ORDER BY response_id) AS announced
        FROM playlist_lookups WHERE error_text IS NULL GROUP BY ALL)
    SELECT crawl_id, playlist_id,
        CASE WHEN failed THEN 'failed' WHEN whole THEN 'complete' ELSE 'incomplete' END AS status,
        coalesce(page_total, 0) AS page_count, coalesce(item_total, 0) AS item_count, announced,
        announced - item_count AS shortfall
    FROM (SELECT DISTINCT crawl_id, playlist_id, failed FROM fetched)
    LEFT JOIN chains USING (crawl_id, playlist_id)
    LEFT JOIN announcements USING (crawl_id, playlist_id)"""

FETCH_FAILURES = f"""
    WITH {ITEMS}, {LOOKUPS}
    SELECT 'lookup' AS stage, crawl_id, playlist_id AS unit, error_text, 0::BIGINT AS lost_items
    FROM lookups WHERE error_text IS NOT NULL
    UNION
    SELECT 'search', crawl_id, term_pos::VARCHAR, error_text, 0
    FROM search_responses WHERE error_text IS NOT NULL
    UNION
    SELECT 'download', crawl_id, playlist_id, any_value(error_text ORDER BY response_id),
        coalesce(sum(len(items)), 0)::BIGINT
    FROM fetched WHERE failed GROUP BY crawl_id, playlist_id"""
