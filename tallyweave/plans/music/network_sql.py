"""DuckDB reference SQL for the graph topology queries."""

from tallyweave.plans.music.artists_sql import DIRECTORY
from tallyweave.plans.music.tracks_sql import TRACKS, track_tables

NAMED_ARTISTS = (
    f"{DIRECTORY}, named AS (SELECT DISTINCT graph, id FROM credited WHERE name <> '')"
)

DEGREES = """
    arcs AS MATERIALIZED (
        SELECT graph, source AS id, target AS neighbour, weight FROM edges
        UNION ALL SELECT graph, target, source, weight FROM edges),
    degrees AS MATERIALIZED (
        SELECT graph, id, artist_name, genres, count(neighbour) AS degree,
            coalesce(sum(weight), 0)::BIGINT AS weighted_degree,
            count(*) OVER (PARTITION BY graph) AS n,
            coalesce(degree / nullif(n - 1, 0), 1) AS degree_centrality
        FROM vertices LEFT JOIN arcs USING (graph, id) GROUP BY graph, id, artist_name, genres)"""

HIP_HOP = f"""
    {NAMED_ARTISTS},
    vertices AS (SELECT * FROM named JOIN directory USING (id) WHERE hip_hop),
    edges AS (
        SELECT p.* FROM pairs p
        JOIN vertices s ON s.graph = p.graph AND s.id = p.source
        JOIN vertices t ON t.graph = p.graph AND t.id = p.target),
    {DEGREES}"""

GRAPH = f"{TRACKS}, {HIP_HOP}"

DENSITY = """
    2 * edge_count / nullif(vertex_count, 0) AS average_degree,
    if(vertex_count < 2, 0, 2 * edge_count / (vertex_count * (vertex_count - 1))) AS density"""

ARTIST_VERTICES = f"""
    WITH {TRACKS}, {DIRECTORY},
    flags AS (
        SELECT id, count(*) FILTER (name <> '') > 0 AS named,
            id IN (SELECT source FROM pairs UNION SELECT target FROM pairs) AS collaborates
        FROM credited GROUP BY id)
    SELECT f.id AS artist_id, coalesce(artist_name, f.id) AS artist_name,
        coalesce(genres, '') AS genres, coalesce(hip_hop, false) AS hip_hop, named, collaborates
    FROM flags f LEFT JOIN directory d ON f.id = d.id AND named WHERE named OR collaborates"""

ARTIST_DEGREES = f"""
    WITH {GRAPH}
    SELECT id AS artist_id, artist_name, degree, weighted_degree, degree_centrality FROM degrees"""

NETWORK_SUMMARY = f"""
    WITH {GRAPH}
    SELECT *, {DENSITY}
    FROM (SELECT count(*) AS vertex_count, (SELECT count(*) FROM edges) AS edge_count
          FROM vertices)"""

DEGREE_HISTOGRAM = f"""
    WITH {GRAPH},
    extent AS (
        SELECT if(min(degree) = max(degree), 0.5e0, 0) AS pad, min(degree) - pad AS lo,
            max(degree) + pad AS hi
        FROM degrees HAVING count(*) > 0)
    SELECT bin_no, lo + bin_no * (hi - lo) / 20 AS bin_start,
        lo + (bin_no + 1) * (hi - lo) / 20 AS bin_end,
        (SELECT count(*) FROM degrees
         WHERE least(19, floor((degree - lo) * 20 / (hi - lo))) = bin_no) AS artists
    FROM (SELECT *, unnest(range(20))::INTEGER AS bin_no FROM extent)"""

ARTIST_LEADERBOARDS = f"""
    WITH {GRAPH}
    SELECT 'weighted_degree' AS board,
        row_number() OVER (ORDER BY weighted_degree DESC, id)::INTEGER AS position,
        id AS artist_id, artist_name, weighted_degree::DOUBLE AS score
    FROM degrees QUALIFY position <= 20
    UNION ALL
    SELECT 'degree_centrality', row_number() OVER (ORDER BY degree DESC, id)::INTEGER AS position,
        id, artist_name, degree_centrality
    FROM degrees QUALIFY position <= 10"""

NETWORK_PLOT_NODES = f"""
    WITH {GRAPH}
    SELECT id AS artist_id, weighted_degree, 200 + 30 * weighted_degree AS node_size,
        if(row_number() OVER (ORDER BY weighted_degree DESC, id) <= 30, artist_name, NULL) AS label
    FROM degrees"""

NETWORK_SETTINGS_SWEEP = f"""
    WITH {GRAPH},
    settings AS (
        SELECT unnest([false, true]) AS genre_filter, range::INTEGER AS min_weight
        FROM range(1, 6)),
    ends AS (
        SELECT genre_filter, min_weight, unnest([source, target]) AS id, 1 AS edge_ends
        FROM (SELECT *, false AS genre_filter FROM pairs UNION ALL SELECT *, true FROM edges)
        JOIN settings USING (genre_filter) WHERE weight >= min_weight
        UNION ALL
        SELECT genre_filter, min_weight, id, 0
        FROM (SELECT id, false AS genre_filter FROM named UNION ALL SELECT id, true FROM vertices)
        JOIN settings USING (genre_filter))
    SELECT genre_filter, min_weight, count(DISTINCT id) AS vertex_count,
        count(*) FILTER (edge_ends = 1) // 2 AS edge_count,
        vertex_count - count(DISTINCT id) FILTER (edge_ends = 1) AS isolated, {DENSITY}
    FROM settings LEFT JOIN ends USING (genre_filter, min_weight)
    GROUP BY genre_filter, min_weight"""

CRAWL_NETWORK_SUMMARIES = f"""
    WITH {track_tables("crawl_id")}, {HIP_HOP}
    SELECT crawl_id, count(id) AS vertex_count, coalesce(sum(degree) // 2, 0)::BIGINT AS edge_count,
        {DENSITY}, first(id ORDER BY degree DESC, id) AS top_artist_id
    FROM (SELECT DISTINCT crawl_id FROM playlist_pages) LEFT JOIN degrees ON graph = crawl_id
    GROUP BY crawl_id"""

EDGE_LIST_EXPORT = f"WITH {GRAPH} SELECT source, target, weight FROM edges"

_NOT_XML = r"'[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]'"

GRAPHML_EXPORT = f"""
    WITH {GRAPH}
    SELECT 'node' AS kind, id, '' AS target,
        regexp_replace(artist_name, {_NOT_XML}, '', 'g') AS label,
        regexp_replace(genres, {_NOT_XML}, '', 'g') AS genres, NULL::BIGINT AS weight
    FROM vertices
    UNION ALL
    SELECT 'edge', source, target, NULL, NULL, weight FROM edges"""
