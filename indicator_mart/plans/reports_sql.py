"""DuckDB SQL equivalents of the queries in ``reports``."""

from indicator_mart.plans.common_sql import (
    APPENDED,
    IS_MATCH,
    LONG_ROWS,
    REPORT_OF_CHANGES,
    changes,
    round_for_report_sql,
)
from indicator_mart.plans.groups_sql import FOLDED

VARIATION_REPORT = f"WITH {changes()} {REPORT_OF_CHANGES}"

VARIATION_BY_SERVICE = (
    f"WITH {changes(series='group_id, service_id')} {REPORT_OF_CHANGES}"
)

VARIATION_MERGED_GROUPS = f"""
WITH {FOLDED},
merged AS (
    SELECT fact_id, service_id, folded_name AS group_id, folded_name AS group_name, period, indicator, value
    FROM fact_indicator JOIN folded USING (group_id) JOIN dim_period USING (period_id)
),
{changes("merged", members="")} {REPORT_OF_CHANGES}"""

VARIATION_REPORT_AS_OF = f"""
WITH {LONG_ROWS},
delivered AS (
    SELECT row_number() OVER () AS fact_id, service AS service_id, group_name AS group_id, group_name,
        period, indicator, value
    FROM dated WHERE received_at < TIMESTAMP '2020-01-16'
    QUALIFY bool_and(is_valid) OVER (PARTITION BY service, source_year, received_at)
),
{changes("delivered", members="")} {REPORT_OF_CHANGES}"""

PUBLISH_VIEW = f"WITH {APPENDED}, {changes('appended')} {REPORT_OF_CHANGES}"

VARIATION_CELLS = f"""
WITH {changes()}
SELECT period, group_name,
    {round_for_report_sql("avg(change) OVER (PARTITION BY period)")} AS mean_change,
    {round_for_report_sql("change - avg(change) OVER (PARTITION BY period)")} AS deviation,
    count(*) OVER (PARTITION BY period, group_id) AS fact_count
FROM changes QUALIFY is_last"""

PUBLISH_ALL_GROUPS = VARIATION_CELLS

INDICATOR_FILTER = f"""
SELECT indicator, {IS_MATCH} AS is_match, count(*) AS fact_count,
    count(DISTINCT group_id) AS group_count, count(DISTINCT service_id) AS service_count
FROM fact_indicator GROUP BY indicator"""

PERCENT_CHANGE = f"""
WITH {changes()}
SELECT fact_id, group_name, period, value, previous_value, change FROM changes"""

PERIOD_MEAN = f"""
WITH {changes()}
SELECT period, {round_for_report_sql("avg(change)")} AS mean_change, count(*) AS fact_count,
    count(DISTINCT group_id) AS group_count, count(*) FILTER (coalesce(previous_value, 0) = 0) AS default_count
FROM changes GROUP BY period"""

DEVIATION_FROM_MEAN = f"""
WITH {changes()}
SELECT fact_id, period, group_name, change, avg(change) OVER (PARTITION BY period) AS mean_change,
    change - mean_change AS deviation
FROM changes ORDER BY period, group_name"""

PIVOT_CATEGORIES = f"""
SELECT group_name, row_number() OVER (ORDER BY group_name) AS position, count(*) AS fact_count
FROM fact_indicator JOIN dim_group USING (group_id)
WHERE {IS_MATCH} GROUP BY group_name"""

REFRESH_STORED_REPORT = f"""
WITH {APPENDED}, {changes(name="earlier")}, {changes("appended", name="later")}
SELECT later.period, {round_for_report_sql("avg(earlier.change)")} AS old_mean, {round_for_report_sql("avg(later.change)")} AS new_mean,
    count(*) FILTER (is_new) AS added_count,
    count(*) FILTER (NOT is_new AND later.previous_value IS DISTINCT FROM earlier.previous_value) AS restated_count
FROM later LEFT JOIN earlier USING (fact_id) GROUP BY later.period"""
