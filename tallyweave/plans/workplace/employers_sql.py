"""DuckDB reference SQL for the per-employer queries."""

from tallyweave.functions.duckdb_sql import (
    MISSING_MARKERS,
    yates_tests_sql,
    pearson_tests_sql,
    wilson_bound_sql,
)
from tallyweave.plans.workplace.association_sql import (
    PULSE_LEVELS,
    RESPONDENTS,
    flagged_levels,
)
from tallyweave.plans.workplace.attrition_sql import LEAVERS

ATTRITION_STAGE_COUNTS = f"""
    WITH {LEAVERS}
    SELECT employer_id, count(*) AS input_rows, count(*) FILTER (NOT has_reason) AS no_reason,
        count(*) FILTER (has_reason AND NOT is_leaver) AS bad_score,
        count(*) FILTER (is_leaver) AS leavers,
        count(*) FILTER (is_leaver AND (least(raw_stress, raw_satisfaction) < 0
            OR greatest(raw_stress, raw_satisfaction) > 10)) AS clamped,
        count(*) FILTER (is_leaver AND resigned) AS resigners
    FROM scored GROUP BY employer_id"""

EMPLOYER_TREND_FITS = f"""
    WITH {LEAVERS}
    SELECT employer_id, count(*) AS resigners, avg(stress) AS avg_stress,
        avg(satisfaction) AS avg_satisfaction,
        if(count(DISTINCT stress) > 1, regr_slope(satisfaction, stress), NULL) AS slope,
        if(count(DISTINCT stress) > 1, regr_intercept(satisfaction, stress), NULL) AS intercept
    FROM resigners GROUP BY employer_id"""

DIVISION_QUADRANT_CROSSTAB = f"""
    WITH {LEAVERS}
    SELECT employer_id, if(division NOT IN {MISSING_MARKERS}, division, 'Unknown') AS division,
        count(*) FILTER (stress < 5 AND satisfaction < 3) AS low_low,
        count(*) FILTER (stress < 5 AND satisfaction >= 3) AS low_high,
        count(*) FILTER (stress >= 5 AND satisfaction < 3) AS high_low,
        count(*) FILTER (stress >= 5 AND satisfaction >= 3) AS high_high,
        count(*) AS division_total,
        sum(count(*)) OVER (PARTITION BY employer_id)::BIGINT AS employer_total,
        high_low / division_total AS high_low_rate
    FROM resigners GROUP BY 1, 2"""

REASON_QUADRANT_ASSOCIATION = f"""
    WITH {LEAVERS},
    labelled AS (
        SELECT employer_id AS segment, lower(stripped_reason) AS a, quadrant AS b FROM leavers),
    {pearson_tests_sql("labelled")}
    SELECT segment AS employer_id, * EXCLUDE segment FROM tests"""

EMPLOYER_ASSOCIATION_TESTS = f"""
    WITH {RESPONDENTS},
    {yates_tests_sql("(SELECT employer_id AS segment, exposed, positive FROM respondents)")}
    SELECT segment AS employer_id, * EXCLUDE segment FROM tests"""

EMPLOYER_LOW_STRESS_RANKING = f"""
    WITH {RESPONDENTS},
    rates AS (
        SELECT employer_id, count(*) AS n, count(*) FILTER (positive) AS low_stress,
            low_stress / n AS rate
        FROM respondents GROUP BY employer_id)
    SELECT employer_id, n AS respondents, low_stress, rate,
        {wilson_bound_sql("rate", "n", "-")} AS lower_bound,
        {wilson_bound_sql("rate", "n", "+")} AS upper_bound,
        row_number() OVER (ORDER BY round(lower_bound, 9) DESC, employer_id) AS position
    FROM rates"""

EMPLOYER_STRESS_RESIDUALS = """
    WITH counted AS (
        SELECT employer_id, stress_level FROM survey_responses
        WHERE stress_level IN ('Low', 'Medium', 'High')),
    asked AS (
        SELECT *, unnest((SELECT list(DISTINCT stress_level) FROM counted)) AS level FROM counted)
    SELECT employer_id, level AS stress_level,
        count(*) FILTER (asked.stress_level = level) AS observed, count(*) AS employer_total,
        sum(observed) OVER (PARTITION BY level)::BIGINT AS level_total,
        employer_total * level_total / sum(observed) OVER () AS expected,
        (observed - expected) / sqrt(expected) AS residual, abs(residual) > 2 AS noteworthy
    FROM asked GROUP BY employer_id, level"""

EMPLOYER_STRESS_SCALES = f"""
    WITH {PULSE_LEVELS}, {flagged_levels("employer_id")}
    SELECT employer_id, scale, count(DISTINCT stress) AS levels, count(exposed) AS respondents,
        count(exposed) FILTER (positive) AS low_stress,
        low_stress / nullif(respondents, 0) AS low_stress_rate
    FROM flagged GROUP BY employer_id, scale"""

EMPLOYER_ACCESS_AND_RESIGNATION = f"""
    WITH {LEAVERS}, {RESPONDENTS}
    SELECT employer_id, count(resigned) AS leavers, avg(resigned::INTEGER) AS resignation_rate,
        count(positive) AS respondents, avg((exposed = 'Access')::INTEGER) AS access_rate,
        avg(positive::INTEGER) AS low_stress_rate
    FROM (SELECT employer_id, resigned FROM leavers
          UNION ALL BY NAME SELECT employer_id, exposed, positive FROM respondents)
    GROUP BY employer_id"""
