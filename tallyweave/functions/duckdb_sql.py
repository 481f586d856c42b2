"""DuckDB SQL equivalents of the Spark column expressions.

The ``*_sql`` modules provide a reference implementation of each query in plain DuckDB SQL, over
views named after the tables. Tests validate the Spark jobs against them, so they deliberately
share no logic with the jobs.
"""

MISSING_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
    '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def strip_whitespace_sql(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def number(text: str) -> str:
    """Build SQL that parses an ASCII decimal string as a double, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""CASE WHEN regexp_full_match({strip_whitespace_sql(text)}, '{pattern}')
        THEN TRY_CAST({strip_whitespace_sql(text)} AS DOUBLE) END"""


def clamped(value: str) -> str:
    """Build SQL that clamps a score to [0, 10]."""
    return f"CASE WHEN {value} <= 0 THEN 0 WHEN {value} > 10 THEN 10 ELSE {value} END"


def wilson_bound_sql(rate: str, n: str, sign: str) -> str:
    """Build SQL for the lower ("-") or upper ("+") bound of the 95% Wilson score interval."""
    limit = {"-": 0, "+": 1}[sign]
    return f"""CASE WHEN {rate} = {limit} THEN {limit} ELSE
        ({rate} + 3.8416e0 / (2 * {n})
         {sign} 1.96e0 * sqrt({rate} * (1 - {rate}) / {n} + 3.8416e0 / (4 * {n} * {n})))
        / (1 + 3.8416e0 / {n}) END"""


def chi_square_p_value_sql(statistic: str, dof: str) -> str:
    """Build SQL for the chi-square p-value as a finite sum, plus an erfc term for odd ``dof``."""
    x = f"({statistic} / 2)"
    erfc = f"""CASE WHEN {x} < 2
        THEN 1 - list_sum([exp((i + 0.5) * ln({x}) - {x} - lgamma(i + 1.5)) FOR i IN range(60)])
        ELSE exp(-{x}) / sqrt(pi()) / list_reduce(
            range(300, 0, -1)::DOUBLE[], lambda rest, i: sqrt({x}) + i / 2 / rest) END"""
    terms = f"""[exp(({dof} / 2 - i - 1) * ln({x}) - {x} - lgamma({dof} / 2 - i))
        FOR i IN range({dof} // 2)]"""
    upper_tail = f"coalesce(list_sum({terms}), 0) + {dof} % 2 * {erfc}"
    return f"""CASE WHEN {statistic} IS NULL THEN NULL WHEN {dof} = 0 OR {statistic} = 0 THEN 1
        WHEN {upper_tail} < 1e-300 THEN 0 ELSE {upper_tail} END"""


def yates_tests_sql(table: str) -> str:
    """Build CTEs for a Yates-corrected chi-square test per ``segment``.

    ``table`` must have columns ``(segment, exposed, positive)``. Results are in the ``tests`` CTE.
    """
    return f"""
    fourfold_cells AS (
        SELECT segment, exposed, outcome, count(*) FILTER (positive = outcome) AS observed,
            sum(observed) OVER (PARTITION BY segment, exposed)::BIGINT AS group_total,
            sum(observed) OVER (PARTITION BY segment, outcome)::BIGINT AS outcome_total,
            sum(observed) OVER (PARTITION BY segment)::BIGINT AS n,
            group_total * outcome_total / n AS expected
        FROM (SELECT *, unnest([false, true]) AS outcome FROM {table})
        GROUP BY segment, exposed, outcome),
    fourfold_sums AS (
        SELECT segment, n, (count(DISTINCT exposed) - 1)::INTEGER AS dof,
            CASE WHEN min(expected) > 0 THEN
                sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / nullif(expected, 0))
            END AS chi_square
        FROM fourfold_cells GROUP BY segment, n),
    tests AS (
        SELECT *, {chi_square_p_value_sql("chi_square", "dof")} AS p_value,
            CASE WHEN dof = 1 THEN sqrt(chi_square / n) END AS cramers_v
        FROM fourfold_sums)"""


def pearson_tests_sql(table: str, correction: bool = False) -> str:
    """Build CTEs for Pearson's chi-square test per ``segment``.

    ``table`` must have columns ``(segment, a, b)``. Results are in the ``tests`` CTE.
    """
    return f"""
    row_totals AS (SELECT segment, a, count(*) AS total FROM {table} GROUP BY ALL),
    column_totals AS (SELECT segment, b, count(*) AS total FROM {table} GROUP BY ALL),
    dense_cells AS (
        SELECT segment, a, b, n, coalesce(observed, 0) AS observed,
            r.total * c.total / n AS expected
        FROM row_totals r JOIN column_totals c USING (segment)
        JOIN (SELECT segment, count(*) AS n FROM {table} GROUP BY ALL) USING (segment)
        LEFT JOIN (SELECT segment, a, b, count(*) AS observed FROM {table} GROUP BY ALL)
            USING (segment, a, b)),
    pearson_sums AS (
        SELECT segment, n, (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS dof,
            if({correction} AND dof = 1,
                sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected),
                sum(pow(observed - expected, 2) / expected)) AS chi_square,
            least(count(DISTINCT a), count(DISTINCT b)) - 1 AS narrow
        FROM dense_cells GROUP BY segment, n),
    tests AS (
        SELECT segment, n, chi_square, dof, {chi_square_p_value_sql("chi_square", "dof")} AS p_value,
            sqrt(chi_square / nullif(n * narrow, 0)) AS cramers_v
        FROM pearson_sums)"""
