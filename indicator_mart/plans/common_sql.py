"""Common table expressions shared by the DuckDB queries."""

from indicator_mart.model import NATIONAL_GROUP_NAMES

IS_MATCH = "indicator ILIKE '%Resolvidas em 5 dias úteis%'"
IS_RATE = "indicator = 'Taxa de Resolvidas em 5 dias úteis'"
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def parse_period_sql(label: str) -> str:
    """Return SQL that parses the expression ``label`` as a date, or null if it is invalid."""
    return rf"""CASE
        WHEN {label} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({label}, '\d{{4}}-\d\d') THEN try_cast({label} || '-01' AS DATE)
        WHEN regexp_full_match({label}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast({label}[:10] AS DATE)
    END"""


def parse_value_sql(expr: str) -> str:
    """Return SQL that casts the string ``expr`` to the mart's ``DECIMAL(20, 3)``, or null if the cast fails."""
    return f"try_cast(try_cast(trim({expr}) AS DECIMAL(38, 3)) AS DECIMAL(20, 3))"


def round_for_report_sql(expr: str) -> str:
    """Return SQL that rounds a double to report precision after removing floating-point noise."""
    return f"round(({expr})::DECIMAL(38, 10), 2)::DECIMAL(20, 2)"


# parsed: all long-format rows; dated and valid: subsets of parsed; accepted: rows from batches with no invalid row.
LONG_ROWS = rf"""
parsed AS (
    SELECT *,
        {parse_period_sql("period_label")} AS period,
        regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_number,
        CASE WHEN is_number THEN {parse_value_sql("raw_value")} END AS value,
        raw_value IS NOT NULL AND period IS NOT NULL AS is_dated,
        coalesce(is_dated AND value IS NOT NULL AND length(service) BETWEEN 1 AND 50
            AND length(group_name) BETWEEN 1 AND 100 AND length(indicator) BETWEEN 1 AND 200, false) AS is_valid
    FROM long_rows
),
dated AS (FROM parsed WHERE is_dated),
valid AS (FROM parsed WHERE is_valid),
accepted AS (FROM dated QUALIFY bool_and(is_valid) OVER (PARTITION BY service, source_year))"""

NAMED_FACTS = """
named AS (
    SELECT fact_id, service, source_year, group_name, indicator, period, value, year, month
    FROM fact_indicator
    JOIN dim_service USING (service_id) JOIN dim_group USING (group_id) JOIN dim_period USING (period_id)
)"""

# The fact table after appending the staged batches that pass validation.
APPENDED = """
judged AS (
    SELECT *, coalesce(
        service_id IN (SELECT service_id FROM dim_service) AND group_id IN (SELECT group_id FROM dim_group)
        AND period_id IN (SELECT period_id FROM dim_period) AND length(indicator) BETWEEN 1 AND 200
        AND value IS NOT NULL AND source_year IS NOT NULL, false) AS is_sound
    FROM staged_facts
    QUALIFY bool_and(is_sound) OVER (PARTITION BY service_id, source_year)
),
appended AS (
    SELECT *, false AS is_new FROM fact_indicator
    UNION ALL BY NAME
    SELECT * EXCLUDE (fact_id, is_sound), true AS is_new,
        (SELECT coalesce(max(fact_id), 0) FROM fact_indicator) + row_number() OVER () AS fact_id
    FROM judged
)"""

# panel: one value per series and month; rates: the panel filtered to the resolution rate.
PANEL = f"""
panel AS (
    SELECT service_id, group_id, indicator, date_trunc('month', period)::DATE AS month_start,
        arg_max(value, fact_id) AS value
    FROM fact_indicator JOIN dim_period USING (period_id)
    GROUP BY ALL
),
rates AS (SELECT * EXCLUDE (indicator) FROM panel WHERE {IS_RATE})"""


def changes(
    fact_table: str = "fact_indicator",
    series: str = "group_id",
    name: str = "changes",
    members: str = "JOIN dim_group USING (group_id) JOIN dim_period USING (period_id)",
) -> str:
    """Build a CTE of resolution facts with the ``members`` joins, adding the previous value and change per ``series``."""
    return f"""
{name} AS (
    SELECT *,
        lag(value) OVER (PARTITION BY {series} ORDER BY period, service_id, indicator, value, fact_id)
            AS previous_value,
        coalesce(100 * (value - previous_value)::DOUBLE / nullif(previous_value, 0)::DOUBLE, 0) AS change,
        row_number() OVER (
            PARTITION BY group_id, period ORDER BY service_id DESC, indicator DESC, value DESC, fact_id DESC
        ) = 1 AS is_last
    FROM {fact_table} {members}
    WHERE {IS_MATCH}
)"""


_DEVIATIONS = ",\n    ".join(
    round_for_report_sql(
        f"max(change) FILTER (is_last AND group_name = '{group}') - avg(change)"
    )
    + f" AS {group.lower()}"
    for group in NATIONAL_GROUP_NAMES
)

REPORT_OF_CHANGES = f"""
SELECT period, {round_for_report_sql("avg(change)")} AS mean_change,
    {_DEVIATIONS}
FROM changes GROUP BY period ORDER BY period"""
