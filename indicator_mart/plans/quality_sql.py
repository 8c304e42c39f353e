"""DuckDB SQL equivalents of the queries in ``quality``."""

from indicator_mart.functions.periods import MONTH_NAMES
from indicator_mart.plans.common_sql import LONG_ROWS, NAMED_FACTS, parse_value_sql

CHECK_ROWS = f"""
WITH {LONG_ROWS},
checked AS (
    SELECT service, source_year, group_name, indicator, period, raw_value, unnest([
        CASE WHEN coalesce(service, '') = '' THEN 'service_required'
            WHEN length(service) > 50 THEN 'service_too_long' END,
        CASE WHEN coalesce(group_name, '') = '' THEN 'group_required'
            WHEN length(group_name) > 100 THEN 'group_too_long' END,
        CASE WHEN coalesce(indicator, '') = '' THEN 'indicator_required'
            WHEN length(indicator) > 200 THEN 'indicator_too_long' END,
        CASE WHEN NOT is_number THEN 'not_numeric' WHEN value IS NULL THEN 'overflow' END
    ]) AS rule
    FROM dated
)
SELECT * FROM checked WHERE rule IS NOT NULL"""

ACCEPT_BATCHES = f"""
WITH {LONG_ROWS}
SELECT service, source_year, count(raw_value) AS value_count, count(*) FILTER (is_dated) AS dated_count,
    count(*) FILTER (is_dated AND NOT is_valid) AS invalid_count,
    CASE WHEN dated_count = 0 THEN 'empty' WHEN invalid_count > 0 THEN 'rejected' ELSE 'accepted' END AS status
FROM parsed GROUP BY service, source_year"""

REPAIR_DECIMAL_COMMAS = rf"""
WITH {LONG_ROWS}
SELECT service, source_year, group_name, indicator, period, raw_value,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+|[0-9]{{1,3}}(\.[0-9]{{3}})+),[0-9]+ *')
        THEN {parse_value_sql("replace(replace(raw_value, '.', ''), ',', '.')")} END AS repaired_value,
    bool_and(repaired_value IS NOT NULL) OVER (PARTITION BY service, source_year) AS batch_repaired
FROM dated WHERE NOT is_number"""

REPAIR_MONTH_LABELS = f"""
WITH {LONG_ROWS},
named_months AS (
    SELECT service, source_year, period_label, count(*) AS value_count,
        regexp_extract(lower(period_label), '^(.+)[/ -]([0-9][0-9]|[1-9][0-9]{{3}})$', ['name', 'year']) AS written,
        list_position([written['name'] IN (name, name[:3]) FOR name IN {MONTH_NAMES}], true) AS month,
        try_cast(written['year'] AS INT) AS year,
        make_date(if(year < 100, year + 2000, year), month, 1) AS repaired_period
    FROM long_rows WHERE raw_value IS NOT NULL GROUP BY service, source_year, period_label
)
SELECT service, source_year, period_label, repaired_period, value_count,
    EXISTS (
        FROM dated d
        WHERE (d.service, d.source_year, date_trunc('month', d.period)) = (n.service, n.source_year, repaired_period)
    ) AS is_covered
FROM named_months n WHERE repaired_period IS NOT NULL"""

CHECK_UNIQUE = """
WITH all_groups AS (FROM dim_group UNION ALL FROM staged_groups),
key_values(table_name, column_name, key_value) AS (
    SELECT 'dim_service', 'service_id', service_id::VARCHAR FROM dim_service
    UNION ALL SELECT 'dim_service', 'service', service FROM dim_service
    UNION ALL SELECT 'dim_period', 'period_id', period_id::VARCHAR FROM dim_period
    UNION ALL SELECT 'dim_period', 'period', period::VARCHAR FROM dim_period
    UNION ALL SELECT 'dim_group', 'group_id', group_id::VARCHAR FROM all_groups
    UNION ALL SELECT 'dim_group', 'group_name', group_name FROM all_groups
    UNION ALL SELECT 'fact_indicator', 'fact_id', fact_id::VARCHAR FROM fact_indicator
    UNION ALL SELECT 'fact_indicator', 'fact_id', fact_id::VARCHAR FROM staged_facts
)
SELECT table_name, column_name, key_value, count(*) AS row_count
FROM key_values GROUP BY ALL HAVING row_count > 1 OR key_value IS NULL"""

CHECK_REFERENCES = """
WITH facts AS (
    SELECT 'fact_indicator' AS table_name, * FROM fact_indicator
    UNION ALL SELECT 'staged_facts', * FROM staged_facts
),
broken(table_name, column_name, missing_id, fact_id) AS (
    SELECT table_name, 'service_id', service_id, fact_id FROM facts ANTI JOIN dim_service USING (service_id)
    UNION ALL SELECT table_name, 'group_id', group_id, fact_id FROM facts ANTI JOIN dim_group USING (group_id)
    UNION ALL SELECT table_name, 'period_id', period_id, fact_id FROM facts ANTI JOIN dim_period USING (period_id)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(fact_id) AS first_fact_id
FROM broken GROUP BY ALL"""

DUPLICATE_FACTS = """
SELECT service_id, group_id, period_id, indicator, count(*) AS fact_count, count(DISTINCT value) AS value_count,
    arg_min(value, fact_id) AS first_value, arg_max(value, fact_id) AS last_value
FROM fact_indicator GROUP BY ALL HAVING fact_count > 1"""

VALUE_REVISIONS = f"""
WITH {LONG_ROWS},
deliveries AS (SELECT service, group_name, indicator, period, received_at, max(value) AS value FROM valid GROUP BY ALL)
SELECT *, lag(value) OVER (PARTITION BY service, group_name, indicator, period ORDER BY received_at) AS previous_value,
    100 * (value - previous_value)::DOUBLE / nullif(previous_value, 0)::DOUBLE AS change
FROM deliveries QUALIFY value <> previous_value"""

RECONCILE_SOURCE_TO_MART = f"""
WITH {LONG_ROWS}, {NAMED_FACTS},
delivered AS (
    SELECT service, source_year, group_name, indicator, period, last(value ORDER BY received_at, value) AS sent
    FROM valid GROUP BY ALL
),
stored AS (
    SELECT service, source_year, group_name, indicator, period, arg_max(value, fact_id) AS held FROM named GROUP BY ALL
)
SELECT service, source_year,
    count(*) FILTER (sent = held) AS equal_count, count(*) FILTER (sent <> held) AS different_count,
    count(*) FILTER (held IS NULL) AS source_only_count, count(*) FILTER (sent IS NULL) AS mart_only_count
FROM delivered FULL JOIN stored USING (service, source_year, group_name, indicator, period)
GROUP BY ALL"""
