"""DuckDB reference SQL for the end-to-end network job."""

from tallyweave.plans.music.network_sql import HIP_HOP
from tallyweave.plans.music.playlists_sql import SELECTION
from tallyweave.plans.music.structure_sql import CENTRALITY
from tallyweave.plans.music.tracks_sql import track_tables

_SELECTED = "page_items JOIN selection USING (crawl_id, playlist_id)"
_ORDER = "crawl_id, position, page_no,"
SELECTED_TRACKS = f"{SELECTION}, {track_tables(items=_SELECTED, order=_ORDER)}"

COLLABORATION_NETWORK_REPORT = f"""
    WITH RECURSIVE {SELECTED_TRACKS}, {HIP_HOP}, {CENTRALITY}
    SELECT * EXCLUDE graph FROM centrality"""

CRAWL_NETWORK_REPORTS = f"""
    WITH RECURSIVE {SELECTION}, {track_tables("crawl_id", _SELECTED, _ORDER)}, {HIP_HOP},
    {CENTRALITY}
    SELECT graph AS crawl_id, * EXCLUDE graph FROM centrality"""

NETWORK_RUN_DIGEST = f"""
    WITH RECURSIVE {SELECTED_TRACKS}, {HIP_HOP}, {CENTRALITY},
    spellings AS (SELECT DISTINCT id, name FROM credited WHERE name != '')
    SELECT 'totals' AS section, position, label, NULL::VARCHAR AS artist_id, total::DOUBLE AS value
    FROM (VALUES
        (1, 'playlists', (SELECT count(*) FROM selection)),
        (2, 'named_artists', (SELECT count(*) FROM spellings)),
        (3, 'collaboration_tracks', (SELECT count(*) FROM firsts WHERE len(artists) >= 2)),
        (4, 'vertices', (SELECT count(*) FROM vertices)),
        (5, 'edges', (SELECT count(*) FROM edges))) AS totals(position, label, total)
    UNION ALL
    SELECT 'connectors',
        row_number() OVER (ORDER BY round(betweenness, 9) DESC, artist_id)::INTEGER AS position,
        artist_name, artist_id, betweenness
    FROM centrality QUALIFY position <= 20"""
