"""DuckDB reference SQL for the genre comparison queries."""

from tallyweave.functions.duckdb_sql import yates_tests_sql
from tallyweave.plans.music.network_sql import DENSITY, NAMED_ARTISTS
from tallyweave.plans.music.tracks_sql import TRACKS

GENRE_NETWORK_SUMMARIES = f"""
    WITH {TRACKS}, {NAMED_ARTISTS},
    members AS (SELECT id, unnest(tags) AS genre FROM named JOIN directory USING (id)),
    links AS (
        SELECT a.genre, count(*) AS link_count FROM pairs
        JOIN members a ON a.id = source JOIN members b ON b.id = target AND b.genre = a.genre
        GROUP BY a.genre)
    SELECT genre, count(*) AS vertex_count, coalesce(max(link_count), 0) AS edge_count, {DENSITY}
    FROM members LEFT JOIN links USING (genre) GROUP BY genre"""

GENRE_COLLABORATION_ASSOCIATION = f"""
    WITH {TRACKS}, {NAMED_ARTISTS},
    led AS (
        SELECT 0 AS segment, coalesce(hip_hop, false) AS exposed, credits >= 2 AS positive
        FROM firsts LEFT JOIN directory ON id = artists[1].id WHERE artists[1].id <> ''),
    {yates_tests_sql("led")}
    SELECT exposed AS hip_hop, count(*) AS tracks, count(*) FILTER (positive) AS collaborations,
        avg(positive::INTEGER) AS collaboration_rate, chi_square, p_value, cramers_v
    FROM led JOIN tests USING (segment) GROUP BY ALL"""
