"""DuckDB reference SQL for the refetch plan."""

from tallyweave.plans.music.downloads_sql import PAGE_CHAIN_AUDIT
from tallyweave.plans.music.network_job_sql import SELECTED_TRACKS

CRAWL_REFETCH_PLAN = f"""
    WITH {SELECTED_TRACKS},
    audit AS ({PAGE_CHAIN_AUDIT}),
    unknown AS (
        SELECT id FROM credited WHERE name != ''
        EXCEPT SELECT unnest(artists).id FROM artist_batches)
    SELECT 'playlist' AS kind, row_number() OVER (ORDER BY crawl_id, playlist_id) AS request_no,
        playlist_id AS id, crawl_id, coalesce(status, 'absent') AS cause
    FROM (SELECT DISTINCT crawl_id, playlist_id FROM selection)
    LEFT JOIN audit USING (crawl_id, playlist_id) WHERE cause != 'complete'
    UNION ALL
    SELECT 'artist', (row_number() OVER (ORDER BY id) + 49) // 50, id, NULL, 'absent'
    FROM unknown"""
