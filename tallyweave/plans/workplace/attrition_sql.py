"""DuckDB reference SQL for the attrition queries."""

from tallyweave.functions.duckdb_sql import (
    MISSING_MARKERS,
    clamped,
    number,
    strip_whitespace_sql,
)

LEAVERS = f"""
    scored AS (
        SELECT *, coalesce(reason_for_leaving NOT IN {MISSING_MARKERS}, false) AS has_reason,
            {number("stress_level_score")} AS raw_stress,
            {number("job_satisfaction_score")} AS raw_satisfaction,
            has_reason AND raw_stress IS NOT NULL AND raw_satisfaction IS NOT NULL AS is_leaver,
            {strip_whitespace_sql("reason_for_leaving")} AS stripped_reason,
            lower(stripped_reason) = 'resignation' AS resigned
        FROM attrition_records),
    leavers AS (
        SELECT *, reason_for_leaving AS reason,
            {clamped("raw_stress")} AS stress, {clamped("raw_satisfaction")} AS satisfaction,
            if(stress >= 5, 'High', 'Low') || ' Stress, '
                || if(satisfaction >= 3, 'High', 'Low') || ' Satisfaction' AS quadrant
        FROM scored WHERE is_leaver),
    resigners AS (SELECT * FROM leavers WHERE resigned)"""

ATTRITION_REPORT = f"""
    WITH {LEAVERS}
    SELECT reason, avg(stress) AS avg_stress, avg(satisfaction) AS avg_satisfaction,
        count(*) AS leavers, row_number() OVER (ORDER BY count(*) DESC, reason) AS position
    FROM leavers GROUP BY reason"""

ATTRITION_CLEAN_ROWS = f"""
    WITH {LEAVERS}
    SELECT employee_id, employer_id, stripped_reason AS reason, stress, satisfaction, quadrant,
        resigned
    FROM leavers"""

RESIGNATION_QUADRANT_SHARES = f"""
    WITH {LEAVERS}
    SELECT quadrant, count(*) AS resigners,
        round_even(count(*) / (SELECT count(*) FROM resigners) * 100 * 10, 0) / 10 AS percentage
    FROM resigners GROUP BY quadrant"""

RESIGNATION_SCATTER_POINTS = f"""
    WITH {LEAVERS}
    SELECT stress, satisfaction, quadrant, count(*) AS resigners,
        sum(count(*)) OVER (PARTITION BY quadrant)::BIGINT AS quadrant_resigners,
        sum(count(*)) OVER ()::BIGINT AS total_resigners
    FROM resigners GROUP BY stress, satisfaction, quadrant"""

RESIGNATION_TREND_LINE = f"""
    WITH {LEAVERS},
    fit AS (
        SELECT regr_slope(satisfaction, stress) AS slope,
            regr_intercept(satisfaction, stress) AS intercept, min(stress) AS lo, max(stress) AS hi
        FROM resigners HAVING lo < hi)
    SELECT point_no, lo + point_no * (hi - lo) / 99 AS stress,
        intercept + slope * stress AS fitted_satisfaction, slope, intercept
    FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM fit)"""

ATTRITION_CSV_ROUND_TRIP = f"""
    SELECT employee_id, employer_id,
        CASE WHEN COLUMNS('division|reason|score|comment') NOT IN {MISSING_MARKERS}
            THEN COLUMNS('division|reason|score|comment') END
    FROM attrition_records"""
