"""DuckDB reference SQL for the association queries."""

from tallyweave.functions.duckdb_sql import (
    MISSING_MARKERS,
    yates_tests_sql,
    number,
    pearson_tests_sql,
    strip_whitespace_sql,
    chi_square_p_value_sql,
    wilson_bound_sql,
)

RESPONDENTS = f"""
    answers AS (
        SELECT *, lower({strip_whitespace_sql("nullif(access_to_mental_health_resources, 'None')")}) AS word,
            CASE WHEN word IN ('yes', 'y', 'true', '1', 'available', 'provided') THEN 'Access'
                WHEN word IN ('no', 'n', 'false', '0', 'not available', 'none') THEN 'No Access'
            END AS access_group,
            CASE stress_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3
            END AS stress_code,
            {number("company_support_for_remote_work")} AS support,
            {number("work_life_balance_rating")} AS balance
        FROM survey_responses),
    respondents AS (
        SELECT *, 0 AS segment, access_group AS exposed, stress_code = 1 AS positive
        FROM answers WHERE access_group IS NOT NULL AND stress_code IS NOT NULL)"""

PULSE_LEVELS = """
    levels AS (
        SELECT response_id, employer_id, greatest(stress_level, 0) AS stress,
            CASE access_to_mental_health_resources WHEN true THEN 'Access'
                WHEN false THEN 'No Access' END AS exposed
        FROM pulse_responses WHERE NOT isnan(stress_level))"""


def flagged_levels(segment: str) -> str:
    """Build the ``flagged`` CTE: ``levels`` plus segment scale and low-stress flag ``positive``."""
    return f"""
    flagged AS (
        SELECT *, {segment} AS segment,
            if(count(DISTINCT stress) OVER same <= 5
                AND bool_and(stress IN (0, 1, 2, 3, 4, 5)) OVER same,
                'ordinal', 'continuous') AS scale,
            if(scale = 'ordinal', stress = 1, stress <= 3) AS positive
        FROM levels WINDOW same AS (PARTITION BY {segment}))"""


_GROUPS = """
    groups AS (
        SELECT access_group, count(positive) AS respondents,
            count(*) FILTER (positive) AS low_stress
        FROM (SELECT unnest(['No Access', 'Access']) AS access_group)
        LEFT JOIN respondents USING (access_group) GROUP BY access_group)"""

ASSOCIATION_REPORT = f"""
    WITH {RESPONDENTS}, {yates_tests_sql("respondents")}
    SELECT access_group, count(*) FILTER (NOT positive) AS not_low_stress,
        count(*) FILTER (positive) AS low_stress, count(*) AS total,
        avg(positive::INTEGER) AS low_stress_rate, dof, chi_square, p_value, cramers_v
    FROM respondents JOIN tests USING (segment) GROUP BY ALL"""

PULSE_ASSOCIATION_REPORT = f"""
    WITH {PULSE_LEVELS}, {flagged_levels("'all'")},
    respondents AS (SELECT * FROM flagged WHERE exposed IS NOT NULL),
    {yates_tests_sql("respondents")}
    SELECT exposed AS access_group, scale, count(*) FILTER (NOT positive) AS not_low_stress,
        count(*) FILTER (positive) AS low_stress, avg(positive::INTEGER) AS low_stress_rate,
        chi_square, p_value, cramers_v
    FROM respondents JOIN tests USING (segment) GROUP BY ALL"""

PULSE_FLAGGED_ROWS = f"""
    WITH {PULSE_LEVELS}, {flagged_levels("employer_id")}
    SELECT response_id, employer_id, stress, scale, positive AS low_stress, exposed AS access_group
    FROM flagged"""

SURVEY_RECODED_ROWS = f"""
    WITH {RESPONDENTS}
    SELECT response_id, stress_code, (stress_code = 1)::INTEGER AS low_stress, access_group,
        support, balance
    FROM answers"""

LOW_STRESS_CHI_SQUARE = f"""
    WITH {RESPONDENTS}, {yates_tests_sql("respondents")},
    plain AS (
        SELECT n, (count(DISTINCT exposed) - 1)::INTEGER AS dof,
            CASE WHEN min(expected) > 0 THEN sum(pow(observed - expected, 2) / nullif(expected, 0))
            END AS chi_square
        FROM fourfold_cells GROUP BY n)
    SELECT 'yates' AS method, n, chi_square, dof, p_value, cramers_v FROM tests
    UNION ALL
    SELECT 'pearson', n, chi_square, dof, {chi_square_p_value_sql("chi_square", "dof")},
        CASE WHEN dof = 1 THEN sqrt(chi_square / n) END
    FROM plain"""

LOW_STRESS_CELL_DIAGNOSTICS = f"""
    WITH {RESPONDENTS}, {yates_tests_sql("respondents")}
    SELECT exposed AS access_group, if(outcome, 'Low Stress', 'Not Low Stress') AS outcome,
        observed, group_total, outcome_total, expected,
        (observed - expected) / sqrt(nullif(expected, 0)) AS residual,
        residual * residual AS contribution
    FROM fourfold_cells"""

LOW_STRESS_WILSON_INTERVALS = f"""
    WITH {RESPONDENTS}, {_GROUPS}
    SELECT access_group, respondents, low_stress, coalesce(100 * rate, 0) AS low_percent,
        100 * {wilson_bound_sql("rate", "n", "-")} AS lower_percent,
        100 * {wilson_bound_sql("rate", "n", "+")} AS upper_percent,
        low_percent - lower_percent AS error_below, upper_percent - low_percent AS error_above
    FROM (SELECT *, nullif(respondents, 0) AS n, low_stress / n AS rate FROM groups)"""

STRESS_COMPOSITION_STACK = f"""
    WITH {RESPONDENTS}, {_GROUPS},
    shares AS (SELECT *, respondents - low_stress AS rest, nullif(respondents, 0) AS n FROM groups)
    SELECT access_group, 'Not Low Stress' AS outcome, rest AS respondents,
        100 * rest / n AS percentage, 0 / n AS base
    FROM shares
    UNION ALL
    SELECT access_group, 'Low Stress', low_stress, 100 * low_stress / n, 100 * rest / n
    FROM shares"""

SURVEY_ASSOCIATION_MATRIX = f"""
    WITH {RESPONDENTS},
    given AS MATERIALIZED (
        UNPIVOT (
            SELECT row_number() OVER () AS row_no, access_group AS access,
                stress_code::VARCHAR AS stress,
                if(support IN (1, 2, 3, 4, 5), support::VARCHAR, NULL) AS support,
                if(balance IN (1, 2, 3, 4, 5), balance::VARCHAR, NULL) AS balance,
                if(work_location IN {MISSING_MARKERS}, NULL, work_location) AS location
            FROM answers)
        ON COLUMNS(* EXCLUDE row_no) INTO NAME question VALUE answer),
    pairs AS (
        SELECT [x.question, y.question] AS segment, x.answer AS a, y.answer AS b
        FROM given x JOIN given y ON x.row_no = y.row_no AND x.question < y.question),
    {pearson_tests_sql("pairs")}
    SELECT segment[1] AS question_a, segment[2] AS question_b, * EXCLUDE segment FROM tests"""

INDUSTRY_STRESS_TESTS = f"""
    WITH {RESPONDENTS},
    labelled AS (
        SELECT access_group AS a, stress_code AS b,
            if(industry NOT IN {MISSING_MARKERS}, lower({strip_whitespace_sql("industry")}), 'unknown')
                AS segment
        FROM respondents),
    {pearson_tests_sql("labelled", correction=True)}
    SELECT segment AS industry, * EXCLUDE segment FROM tests"""

EMPLOYER_ADJUSTED_ASSOCIATION = f"""
    WITH {RESPONDENTS},
    strata AS (
        SELECT count(*) FILTER (exposed = 'Access' AND positive)::DOUBLE AS a,
            count(*) FILTER (exposed = 'Access' AND NOT positive)::DOUBLE AS b,
            count(*) FILTER (exposed != 'Access' AND positive)::DOUBLE AS c,
            count(*) FILTER (exposed != 'Access' AND NOT positive)::DOUBLE AS d, count(*) AS t
        FROM respondents GROUP BY employer_id),
    adjusted AS (
        SELECT count(*) AS employers, coalesce(sum(t), 0)::BIGINT AS n, 1 AS dof,
            sum(a * d / t) / nullif(sum(b * c / t), 0) AS odds_ratio,
            pow(greatest(abs(sum(a - (a + b) * (a + c) / t)) - 0.5, 0), 2)
                / sum((a + b) * (c + d) * (a + c) * (b + d) / t / t / (t - 1)) AS chi_square
        FROM strata WHERE least(a + b, c + d, a + c, b + d) > 0)
    SELECT employers, n, odds_ratio, chi_square, {chi_square_p_value_sql("chi_square", "dof")} AS p_value,
        (SELECT sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) FROM strata) AS crude_odds_ratio
    FROM adjusted"""
