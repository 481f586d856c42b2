"""DuckDB reference SQL for the final output of the workplace streaming jobs."""

from tallyweave.functions.duckdb_sql import yates_tests_sql, wilson_bound_sql
from tallyweave.plans.workplace.association_sql import RESPONDENTS
from tallyweave.plans.workplace.attrition_sql import LEAVERS

STREAM_ATTRITION_SUMMARY = f"""
    WITH {LEAVERS}
    SELECT employer_id, reason, count(*) AS leavers, avg(stress) AS avg_stress,
        avg(satisfaction) AS avg_satisfaction
    FROM leavers GROUP BY employer_id, reason"""

STREAM_WEEKLY_LOW_STRESS = f"""
    WITH {RESPONDENTS},
    weeks AS (
        SELECT date_trunc('week', submitted_at)::DATE AS week_start, access_group,
            count(DISTINCT response_id) AS n,
            count(DISTINCT response_id) FILTER (positive) AS low_stress
        FROM respondents WHERE submitted_at IS NOT NULL GROUP BY ALL)
    SELECT week_start, access_group, n AS respondents, low_stress, low_stress / n AS rate,
        {wilson_bound_sql("rate", "n", "-")} AS lower_bound,
        {wilson_bound_sql("rate", "n", "+")} AS upper_bound
    FROM weeks"""

STREAM_ASSOCIATION_TEST = f"""
    WITH {RESPONDENTS}, {yates_tests_sql("respondents")}
    SELECT count(*) FILTER (exposed = 'No Access' AND NOT positive) AS no_access_not_low,
        count(*) FILTER (exposed = 'No Access' AND positive) AS no_access_low,
        count(*) FILTER (exposed = 'Access' AND NOT positive) AS access_not_low,
        count(*) FILTER (exposed = 'Access' AND positive) AS access_low,
        max(chi_square) AS chi_square, max(p_value) AS p_value, max(cramers_v) AS cramers_v
    FROM respondents JOIN tests USING (segment)"""
