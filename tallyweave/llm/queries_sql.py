"""DuckDB reference SQL giving exact results or lower bounds for the queries on small corpora."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_CASE_FOLDED_CTE = f"""
    folded AS (
        SELECT doc_id, [
            translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR word IN {_WORDS_EXPR}] AS words
        FROM documents)"""
_SHINGLE_SETS_CTE = f"""
    {_CASE_FOLDED_CTE},
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1:i + 5], ' ')
            FOR i IN range(greatest(len(words) - 4, sign(len(words))))]) AS shingles
        FROM folded)"""

SHINGLE_COUNTS = f"WITH {_SHINGLE_SETS_CTE} SELECT doc_id, len(shingles) FROM sets"

NEAR_DUPLICATE_LINKS = f"""
    WITH {_SHINGLE_SETS_CTE},
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets)
    SELECT a.doc_id, b.doc_id FROM postings a JOIN postings b USING (shingle)
    WHERE a.doc_id < b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))"""

EXACTLY_REPEATED_WORDS = f"""
    WITH {_CASE_FOLDED_CTE},
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM folded),
    windows AS (
        SELECT doc_id, i, list(hash(word)) OVER (
            PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
        FROM placed),
    repeats AS (
        SELECT doc_id, i FROM windows WHERE len(passage) = 50
        QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
    SELECT doc_id, count(DISTINCT place)
    FROM (SELECT doc_id, unnest(range(i, i + 50)) AS place FROM repeats) GROUP BY doc_id"""

LANGUAGE_MODEL_SCORES = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS i FROM split),
    grams AS (
        SELECT *, lag(c, 2) OVER so_far AS a, lag(c) OVER so_far AS b
        FROM placed WINDOW so_far AS (PARTITION BY doc_id ORDER BY i)),
    counted AS (
        SELECT *, greatest(count(*) OVER () - 1, 1) AS total,
            count(*) OVER (PARTITION BY c) - 1 AS ones,
            count(b) OVER (PARTITION BY b, c) - 1 AS twos,
            count(a) OVER (PARTITION BY a, b, c) - 1 AS threes
        FROM grams),
    scored AS (
        SELECT doc_id, CASE
            WHEN threes > 0 THEN threes / lag(twos) OVER so_far
            WHEN twos > 0 THEN pow(0.4, least(i, 3) - 2) * twos / lag(ones) OVER so_far
            WHEN ones > 0 THEN pow(0.4, least(i, 3) - 1) * ones / total
            ELSE pow(0.4, least(i, 3)) / total END AS score
        FROM counted WINDOW so_far AS (PARTITION BY doc_id ORDER BY i))
    SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
        pow(10, -avg(log10(score))) AS perplexity
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""

SOURCE_SIZES = f"""
    SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
    FROM (SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents)"""

VERBATIM_LEAKS = """
    SELECT doc_id, item_id
    FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"""
