"""DuckDB reference SQL for the exact network structure metrics.

Each metric is computed directly from its definition, so these queries only scale to graphs of a
few hundred vertices.
"""

from tallyweave.plans.music.network_sql import DEGREES, GRAPH, NAMED_ARTISTS
from tallyweave.plans.music.tracks_sql import TRACKS

_PATHS = """
    paths(graph, origin, id, distance, ways) USING KEY (graph, origin, id) AS (
        SELECT graph, id, id, 0, 1::DOUBLE FROM degrees
        UNION ALL
        SELECT p.graph, p.origin, a.neighbour, min(p.distance) + 1, sum(p.ways)
        FROM paths p JOIN arcs a ON a.graph = p.graph AND a.id = p.id
        ANTI JOIN recurring.paths seen
            ON seen.graph = p.graph AND seen.origin = p.origin AND seen.id = a.neighbour
        GROUP BY p.graph, p.origin, a.neighbour)"""

CENTRALITY = f"""
    {_PATHS},
    shares AS (
        SELECT s.graph, s.origin AS id, sum(s.ways * t.ways / whole.ways) AS total
        FROM paths s JOIN paths t ON t.graph = s.graph AND t.origin = s.origin
        JOIN paths whole ON whole.graph = s.graph AND whole.origin = s.id AND whole.id = t.id
            AND whole.distance = s.distance + t.distance
        WHERE s.distance > 0 AND t.distance > 0 GROUP BY ALL),
    centrality AS (
        SELECT graph, id AS artist_id, artist_name,
            coalesce(total / greatest((n - 1) * (n - 2), 1), 0) AS betweenness,
            degree, weighted_degree, genres
        FROM degrees LEFT JOIN shares USING (graph, id))"""

ARTIST_BETWEENNESS = f"""
    WITH RECURSIVE {GRAPH}, {CENTRALITY} SELECT artist_id, betweenness FROM centrality"""

TOP_CONNECTORS = f"""
    WITH RECURSIVE {GRAPH}, {CENTRALITY}
    SELECT row_number() OVER (ORDER BY round(betweenness, 9) DESC, artist_id)::INTEGER AS position,
        artist_id, artist_name, betweenness, degree
    FROM centrality QUALIFY position <= 20"""

REPEAT_COLLABORATOR_CENTRALITY = f"""
    WITH RECURSIVE {TRACKS}, {NAMED_ARTISTS},
    edges AS (SELECT * FROM pairs WHERE weight >= 2),
    vertices AS (
        SELECT graph, id, coalesce(artist_name, id) AS artist_name, genres
        FROM (FROM named UNION SELECT graph, unnest([source, target]) FROM edges)
        LEFT JOIN (FROM directory SEMI JOIN named USING (id)) USING (id)),
    {DEGREES}, {CENTRALITY}
    SELECT * EXCLUDE (graph, genres) FROM centrality"""

NETWORK_COMPONENTS = f"""
    WITH RECURSIVE {GRAPH}, {_PATHS}
    SELECT origin AS artist_id, min(id) AS component_id, count(*) AS component_size,
        (sum(degree) // 2)::BIGINT AS component_edges
    FROM paths JOIN degrees USING (id) GROUP BY origin"""

PATHS_FROM_TOP_ARTIST = f"""
    WITH RECURSIVE {GRAPH}, {_PATHS},
    top_artist AS (SELECT id FROM degrees ORDER BY degree DESC, id LIMIT 1)
    SELECT id AS artist_id, (FROM top_artist) AS origin_id, distance,
        coalesce(ways, 0) AS shortest_paths
    FROM degrees LEFT JOIN (FROM paths WHERE origin = (FROM top_artist)) USING (id)"""

ARTIST_CLUSTERING = f"""
    WITH {GRAPH},
    closed AS (
        SELECT a.id, count(*) AS found FROM edges
        JOIN arcs a ON a.neighbour = source JOIN arcs b ON b.neighbour = target AND b.id = a.id
        GROUP BY a.id)
    SELECT id AS artist_id, degree, coalesce(found, 0) AS triangles,
        2 * triangles / greatest(degree * (degree - 1), 1) AS clustering
    FROM degrees LEFT JOIN closed USING (id)"""

NETWORK_CUT_ARTISTS = f"""
    WITH RECURSIVE {GRAPH},
    reached(removed, origin, id) AS (
        SELECT id, neighbour, neighbour FROM arcs
        UNION
        SELECT removed, origin, neighbour FROM reached JOIN arcs USING (id)
        WHERE neighbour <> removed),
    remains AS (
        SELECT DISTINCT removed, min(id) AS piece, count(*) AS size
        FROM reached GROUP BY removed, origin)
    SELECT id AS artist_id, count(size) AS pieces,
        coalesce(sum(size) - max(size), 0)::BIGINT AS cut_off,
        coalesce((sum(size) * sum(size) - sum(size * size)) // 2, 0)::BIGINT AS broken_pairs
    FROM vertices LEFT JOIN remains ON id = removed GROUP BY id"""
