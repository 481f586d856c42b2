"""DuckDB reference SQL for the track and artist credit queries."""

from tallyweave.plans.music.downloads_sql import ITEMS


def track_tables(
    graph: str = "'all'", items: str = "page_items", order: str = ""
) -> str:
    """Build the ``firsts``, ``credited`` and ``pairs`` CTEs, partitioned by ``graph``."""
    return f"""
    {ITEMS},
    copies AS (SELECT *, {graph} AS graph FROM {items} WHERE NOT failed AND track_id <> ''),
    firsts AS (
        SELECT * FROM copies QUALIFY row_number() OVER (
            PARTITION BY graph, track_id ORDER BY {order} response_id, item_pos) = 1),
    credited AS (
        SELECT DISTINCT graph, track_id, credits, credit.id AS id, credit.name AS name
        FROM (SELECT *, unnest(artists) AS credit FROM firsts) WHERE credit.id <> ''),
    pairs AS (
        SELECT graph, a.id AS source, b.id AS target, count(DISTINCT track_id) AS weight
        FROM credited a JOIN credited b USING (graph, track_id) WHERE a.id < b.id GROUP BY ALL)"""


TRACKS = track_tables()

COLLABORATION_TRACKS_EXPORT = f"""
    WITH {TRACKS}
    SELECT track_id, track_name, [a.id FOR a IN artists IF a.id <> ''] AS artist_ids,
        [a.name FOR a IN artists IF a.name <> ''] AS artist_names
    FROM firsts WHERE credits >= 2"""

COLLABORATION_EDGES = f"WITH {TRACKS} SELECT source, target, weight FROM pairs"

FIRST_TRACK_COPIES = f"""
    WITH {TRACKS}
    SELECT track_id, track_name, playlist_id, response_id, item_pos, credits, spread.copies,
        playlists
    FROM firsts JOIN (
        SELECT track_id, count(*) AS copies, count(DISTINCT playlist_id) AS playlists
        FROM copies GROUP BY track_id) AS spread USING (track_id)"""

CREDITED_ARTISTS = f"""
    WITH {TRACKS}
    SELECT id AS artist_id, name AS credited_name, count(*) AS tracks,
        count(*) FILTER (credits = 1) AS solo_tracks, count(*) OVER (PARTITION BY id) AS spellings
    FROM credited WHERE name <> '' GROUP BY id, name"""

CRAWL_STAGE_COUNTS = f"""
    WITH {track_tables("crawl_id")}
    SELECT crawl_id, count(DISTINCT playlist_id) AS playlists,
        count(DISTINCT playlist_id) FILTER (failed) AS failed_playlists,
        coalesce(sum(len(items)) FILTER (NOT failed), 0)::BIGINT AS item_count,
        (SELECT count(*) FROM firsts WHERE graph = f.crawl_id) AS distinct_tracks,
        (SELECT count(*) FROM firsts WHERE graph = f.crawl_id AND credits >= 2)
            AS collaboration_tracks,
        (SELECT count(DISTINCT (id, name)) FROM credited WHERE graph = f.crawl_id AND name <> '')
            AS named_artists
    FROM fetched f GROUP BY crawl_id"""

FREQUENT_ARTISTS = f"""
    WITH {ITEMS},
    listed AS (SELECT * FROM page_items WHERE error_text IS NULL AND track_id <> '')
    SELECT artist_id, count(*) AS listings, (SELECT count(*) FROM listed) AS total_items
    FROM (SELECT unnest(list_distinct([a.id FOR a IN artists])) AS artist_id FROM listed)
    WHERE artist_id <> '' GROUP BY artist_id
    HAVING count(*) * 200 >= (SELECT count(*) FROM listed)"""

PLAYLIST_RELATED_ARTISTS = f"""
    WITH {TRACKS},
    members AS (
        SELECT DISTINCT playlist_id, unnest([a.id FOR a IN artists IF a.id <> '']) AS id
        FROM copies)
    SELECT a.id AS artist_id,
        row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id)::INTEGER AS position,
        b.id AS related_id, count(*) AS shared_playlists
    FROM members a JOIN members b USING (playlist_id) WHERE a.id <> b.id
    GROUP BY a.id, b.id QUALIFY position <= 10"""
