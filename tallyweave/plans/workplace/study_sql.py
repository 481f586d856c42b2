"""DuckDB SQL equivalents of the workplace study's output manifest and findings queries."""

from tallyweave.plans.workplace.association_sql import (
    LOW_STRESS_CHI_SQUARE,
    RESPONDENTS,
)
from tallyweave.plans.workplace.attrition_sql import LEAVERS

WORKPLACE_STUDY_RUN = f"""
    WITH {LEAVERS}, {RESPONDENTS}
    SELECT 'summary_by_reason' AS table_name, count(DISTINCT reason) AS row_count, 4 AS column_count
    FROM leavers
    UNION ALL
    SELECT 'resignation_quadrants', count(DISTINCT quadrant), 3 FROM resigners HAVING count(*) > 0
    UNION ALL
    SELECT name, (SELECT count(DISTINCT access_group) FROM respondents), width
    FROM (VALUES ('low_stress_rates', 5), ('observed_counts', 3), ('expected_counts', 3),
        ('residuals', 3), ('cell_contributions', 3)) AS written(name, width)"""

WORKPLACE_STUDY_FINDINGS = f"""
    WITH {LEAVERS}, both_tests AS ({LOW_STRESS_CHI_SQUARE}),
    runs(run, cohort, x, y, method) AS (
        VALUES ('default', 'resignation', 5, 3, 'yates'), ('custom', 'layoff', 7, 4, 'pearson')),
    profiles AS (
        SELECT run, method, count(stress) AS members,
            count(*) FILTER (stress < x AND satisfaction < y) AS low_low,
            count(*) FILTER (stress < x AND satisfaction >= y) AS low_high,
            count(*) FILTER (stress >= x AND satisfaction < y) AS high_low,
            count(*) FILTER (stress >= x AND satisfaction >= y) AS high_high,
            if(min(stress) < max(stress), regr_slope(satisfaction, stress), NULL) AS slope,
            if(min(stress) < max(stress), regr_intercept(satisfaction, stress), NULL) AS intercept
        FROM runs LEFT JOIN leavers ON lower(stripped_reason) = cohort GROUP BY run, method)
    SELECT profiles.* EXCLUDE method, coalesce(n, 0) AS n, chi_square, dof, p_value, cramers_v
    FROM profiles LEFT JOIN both_tests USING (method)"""
