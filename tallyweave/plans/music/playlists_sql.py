"""DuckDB reference SQL for the curated playlist and search queries."""

LOOKUPS = """
    lookups AS (
        SELECT * FROM playlist_lookups
        QUALIFY row_number() OVER (PARTITION BY crawl_id, playlist_id ORDER BY response_id DESC) = 1
    )"""

HITS = """
    hits AS (
        SELECT crawl_id, term_pos, (place - 1)::INTEGER AS hit_pos, search_term,
            hit.id AS playlist_id, hit.name AS name, coalesce(hit.followers.total, 0) AS followers,
            coalesce(hit.owner.display_name, 'Unknown') AS owner,
            coalesce(hit.description, '') AS description, coalesce(hit.tracks.total, 0) AS tracks
        FROM (
            SELECT DISTINCT crawl_id, term_pos, search_term, unnest(playlists.items) AS hit,
                generate_subscripts(playlists.items, 1) AS place
            FROM search_responses WHERE error_text IS NULL)
        WHERE place <= 20 AND hit.id <> '')"""

SELECTION = f"""
    {LOOKUPS}, {HITS},
    reachable AS (
        SELECT crawl_id, 0 AS part, list_pos AS place, playlist_id, playlist_name, playlist_type,
            coalesce(followers.total, 0) AS followers, coalesce(tracks.total, 0) AS tracks
        FROM curated_playlists JOIN lookups USING (crawl_id, playlist_id) WHERE error_text IS NULL),
    found AS (
        SELECT *, min([term_pos, hit_pos]) OVER (PARTITION BY crawl_id, playlist_id) AS first_seen
        FROM hits QUALIFY row_number() OVER (
            PARTITION BY crawl_id, playlist_id ORDER BY followers DESC, term_pos, hit_pos) = 1),
    best_found AS (
        SELECT *,
            row_number() OVER (PARTITION BY crawl_id ORDER BY followers DESC, first_seen) AS place
        FROM found QUALIFY place <= 10),
    chosen AS (
        SELECT * FROM reachable
        UNION ALL
        SELECT crawl_id, 1, place, playlist_id, name, 'Search Result', followers, tracks
        FROM best_found b ANTI JOIN reachable USING (crawl_id, playlist_id)
        WHERE crawl_id IN (SELECT crawl_id FROM curated_playlists)
            AND (SELECT count(*) FROM reachable r WHERE r.crawl_id = b.crawl_id) < 5),
    selection AS (
        SELECT crawl_id,
            row_number() OVER (PARTITION BY crawl_id ORDER BY part, place)::INTEGER AS position,
            playlist_id, playlist_name, playlist_type, followers, tracks
        FROM chosen)"""

PLAYLIST_SELECTION = f"WITH {SELECTION} SELECT * FROM selection"

CURATED_PLAYLIST_STATUS = f"""
    WITH {LOOKUPS}
    SELECT crawl_id, list_pos, playlist_id,
        CASE WHEN response_id IS NULL THEN 'no lookup' WHEN error_text IS NULL THEN 'reachable'
            ELSE 'failed' END AS status,
        error_text,
        if(status = 'reachable', coalesce(l.followers.total, 0), NULL) AS followers,
        if(status = 'reachable', coalesce(l.tracks.total, 0), NULL) AS tracks,
        EXISTS (FROM curated_playlists e WHERE e.crawl_id = c.crawl_id
            AND e.playlist_id = c.playlist_id AND e.list_pos < c.list_pos) AS repeated
    FROM curated_playlists c LEFT JOIN lookups l USING (crawl_id, playlist_id)"""

SEARCH_HIT_ROWS = f"WITH {HITS} SELECT * FROM hits"

SEARCH_PLAYLIST_RANKING = f"""
    WITH {HITS},
    best AS (
        SELECT *, count(*) OVER (PARTITION BY playlist_id) AS hit_count,
            min([crawl_id, term_pos, hit_pos]) OVER (PARTITION BY playlist_id) AS first_seen
        FROM hits QUALIFY row_number() OVER (
            PARTITION BY playlist_id ORDER BY followers DESC, crawl_id, term_pos, hit_pos) = 1)
    SELECT playlist_id, name, followers, owner, search_term, hit_count AS hits,
        row_number() OVER (ORDER BY followers DESC, first_seen) AS position
    FROM best"""
