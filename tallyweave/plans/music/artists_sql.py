"""DuckDB reference SQL for the artist directory queries."""

from tallyweave.functions.duckdb_sql import strip_whitespace_sql

DIRECTORY = f"""
    entries AS (
        SELECT entry.id AS id, coalesce(entry.name, entry.id) AS artist_name, batch_no,
            coalesce([g FOR g IN entry.genres IF g IS NOT NULL], []) AS genre_list
        FROM (
            SELECT batch_no, unnest(artists) AS entry, generate_subscripts(artists, 1) AS place
            FROM artist_batches)
        WHERE entry.id <> ''
        QUALIFY row_number() OVER (PARTITION BY entry.id ORDER BY batch_no DESC, place DESC) = 1),
    directory AS (
        SELECT *, coalesce(array_to_string(genre_list, ', '), '') AS genres,
            regexp_matches(lower(coalesce(array_to_string(genre_list, ' '), '')), 'hip hop|rap')
                AS hip_hop,
            list_distinct([nullif(lower({strip_whitespace_sql("g")}), '') FOR g IN genre_list]) AS tags
        FROM entries)"""

ARTIST_DIRECTORY_UPSERT = f"""
    WITH {DIRECTORY}
    SELECT id AS artist_id, artist_name, genre_list AS genres, batch_no FROM directory"""

GENRE_COOCCURRENCE_EDGES = f"""
    WITH {DIRECTORY},
    tagged AS (
        SELECT *, count(*) OVER (PARTITION BY genre) AS artists
        FROM (SELECT id, unnest(tags) AS genre FROM directory))
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS weight,
        a.artists AS artists_a, b.artists AS artists_b
    FROM tagged a JOIN tagged b USING (id) WHERE a.genre < b.genre GROUP BY ALL"""
