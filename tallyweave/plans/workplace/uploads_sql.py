"""DuckDB SQL equivalents of the queries over uploaded CSV files."""

from tallyweave.functions.duckdb_sql import (
    MISSING_MARKERS,
    clamped,
    yates_tests_sql,
    number,
    strip_whitespace_sql,
)
from tallyweave.plans.workplace.association_sql import flagged_levels

_FIELD = '("(?:[^"]|"")*"|[^",]*),'

_FILES = f"""
    records AS (
        SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
            if(is_header AND starts_with(line, chr(65279)), line[2:], line) AS text
        FROM export_lines),
    split AS (
        SELECT *, CASE WHEN text <> '' AND regexp_full_match(text || ',', '({_FIELD})+') THEN
            [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(text || ',', '{_FIELD}', 1)] END AS fields
        FROM records),
    headers AS (SELECT file_id, coalesce(fields, []) AS names FROM split WHERE is_header),
    lines AS (
        SELECT file_id, line_no, names, text = '' AS is_empty,
            coalesce(len(fields) <= len(names), false) AS is_good,
            [if(f IN {MISSING_MARKERS}, NULL, f) FOR f IN fields] AS cells
        FROM split JOIN headers USING (file_id) WHERE NOT is_header)"""

_HAS_ATTRITION_COLUMNS = """
    list_has_all(names, ['ReasonForLeaving', 'StressLevelScore', 'JobSatisfactionScore'])"""

_ANSWERS = f"""
    answer_cells AS (
        SELECT file_id, line_no, cells[list_position(names, 'Stress_Level')] AS s,
            cells[list_position(names, 'Access_to_Mental_Health_Resources')] AS a,
            {number("s")} AS s_number, {number("a")} AS a_number, lower({strip_whitespace_sql("a")}) AS word
        FROM lines WHERE is_good AND list_contains(names, 'Stress_Level')),
    answers AS (
        SELECT file_id, line_no,
            CASE WHEN count(s) OVER file = count(s_number) OVER file
                THEN if(s_number < 0, 0, s_number)
                WHEN s = 'Low' THEN 1 WHEN s = 'Medium' THEN 2 WHEN s = 'High' THEN 3 END AS stress,
            CASE WHEN count(a) OVER file = count(a_number) OVER file
                THEN CASE a_number WHEN 0 THEN 0 WHEN 1 THEN 1 END
                WHEN word IN ('yes', 'y', 'true', '1', 'available', 'provided') THEN 1
                WHEN word IN ('no', 'n', 'false', '0', 'not available', 'none') THEN 0 END AS access
        FROM answer_cells WINDOW file AS (PARTITION BY file_id))"""

ATTRITION_CSV_INGEST = f"""
    WITH {_FILES},
    picked AS (
        SELECT file_id, line_no, cells[list_position(names, 'ReasonForLeaving')] AS reason,
            {number("cells[list_position(names, 'StressLevelScore')]")} AS x,
            {number("cells[list_position(names, 'JobSatisfactionScore')]")} AS y
        FROM lines WHERE is_good AND {_HAS_ATTRITION_COLUMNS})
    SELECT file_id, line_no, reason, {clamped("x")} AS stress, {clamped("y")} AS satisfaction
    FROM picked"""

SURVEY_CSV_INGEST = f"WITH {_FILES}, {_ANSWERS} SELECT * FROM answers"

ASSOCIATION_BY_FILE = f"""
    WITH {_FILES}, {_ANSWERS},
    levels AS (SELECT file_id, stress, access AS exposed FROM answers WHERE stress IS NOT NULL),
    {flagged_levels("file_id")},
    respondents AS (SELECT * FROM flagged WHERE exposed IS NOT NULL),
    {yates_tests_sql("respondents")}
    SELECT file_id, scale, n, count(*) FILTER (positive) AS low_stress,
        count(*) FILTER (exposed = 1) AS with_access, dof, chi_square, p_value, cramers_v
    FROM respondents JOIN tests USING (segment) GROUP BY ALL"""

CSV_FILE_AUDIT = f"""
    WITH {_FILES}
    SELECT file_id, len(names)::INTEGER AS column_count, {_HAS_ATTRITION_COLUMNS} AS fits_attrition,
        list_contains(names, 'Stress_Level') AS fits_survey,
        list_contains(names, 'Access_to_Mental_Health_Resources') AS has_access,
        count(*) FILTER (is_good) AS good_lines,
        count(*) FILTER (NOT is_good AND NOT is_empty) AS bad_lines,
        count(*) FILTER (is_empty) AS empty_lines
    FROM headers LEFT JOIN lines USING (file_id, names) GROUP BY file_id, names"""

CSV_TYPE_INFERENCE = f"""
    WITH {_FILES},
    header_fields AS (
        SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
        FROM headers),
    column_cells AS (
        SELECT file_id, column_name, place, line_no, cells[place] AS cell,
            {strip_whitespace_sql("cell")} AS bare
        FROM header_fields LEFT JOIN (FROM lines WHERE is_good) USING (file_id))
    SELECT file_id, (place - 1)::INTEGER AS column_pos, column_name,
        CASE count(cell) WHEN 0 THEN 'double'
            WHEN count(TRY_CAST(bare AS BIGINT)) FILTER (regexp_full_match(bare, '[+-]?[0-9]+'))
                THEN 'long'
            WHEN count({number("cell")}) THEN 'double'
            WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
        count(cell) AS filled_cells, count(line_no) - count(cell) AS null_cells
    FROM column_cells GROUP BY file_id, place, column_name"""
