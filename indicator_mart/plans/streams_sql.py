"""DuckDB SQL for the final output of the queries in ``streams``, after all rows have been processed."""

from indicator_mart.plans.common_sql import (
    IS_MATCH,
    LONG_ROWS,
    REPORT_OF_CHANGES,
    changes,
)

STREAM_ROW_LOAD = f"""
WITH {LONG_ROWS}
SELECT DISTINCT service, source_year, group_name, indicator, period, value FROM valid"""

STREAM_LATEST_VALUES = f"""
WITH {LONG_ROWS}
SELECT service, group_name, indicator, period, last(value ORDER BY received_at, value) AS value,
    max(received_at) AS last_received_at, count(DISTINCT received_at) AS delivery_count
FROM valid GROUP BY ALL"""

STREAM_DROP_ALERTS = f"""
SELECT service, group_name, indicator, period, lag(period) OVER series AS previous_period,
    lag(value) OVER series AS previous_value, value,
    100 * (value - previous_value)::DOUBLE / nullif(previous_value, 0)::DOUBLE AS change
FROM ({STREAM_LATEST_VALUES})
WHERE {IS_MATCH}
WINDOW series AS (PARTITION BY service, group_name, indicator ORDER BY period)
QUALIFY previous_value > 0 AND value * 5 <= previous_value * 4"""

STREAM_ARRIVAL_COUNTS = f"""
WITH {LONG_ROWS}
SELECT received_at::DATE AS received_day, count(*) AS row_count,
    count(*) FILTER (raw_value IS NULL) AS blank_count,
    count(*) FILTER (raw_value IS NOT NULL AND period IS NULL) AS undated_count,
    count(*) FILTER (is_dated AND NOT is_valid) AS invalid_count,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (received_at::DATE > make_date(source_year + 1, 3, 31)) AS late_count
FROM parsed GROUP BY ALL"""

STREAM_VARIATION_REPORT = f"WITH {changes()} {REPORT_OF_CHANGES}"
