"""DuckDB SQL equivalents of the exact, non-iterative queries in ``summaries``."""

from indicator_mart.plans.common_sql import IS_MATCH

INDICATOR_ROLLUP = """
WITH spans AS (
    SELECT indicator, group_id, value,
        unnest([strftime(period, '%Y-%m'), strftime(period, '%Y-Q') || quarter(period), strftime(period, '%Y'), 'all'])
            AS span,
        unnest(['month', 'quarter', 'year', 'all']) AS level
    FROM fact_indicator JOIN dim_period USING (period_id)
)
SELECT indicator, span, level, count(*) AS fact_count, count(DISTINCT group_id) AS group_count,
    min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value, avg(value) AS mean_value
FROM spans GROUP BY ALL"""

CHANGE_OF_MEAN = f"""
WITH months AS (
    SELECT date_trunc('month', period)::DATE AS month_start, count(*) AS fact_count, avg(value) AS mean_value
    FROM fact_indicator JOIN dim_period USING (period_id) WHERE {IS_MATCH} GROUP BY ALL
)
SELECT *, lag(mean_value) OVER (ORDER BY month_start) AS previous_mean,
    coalesce(100 * (mean_value - previous_mean) / nullif(previous_mean, 0), 0) AS change
FROM months"""

APPROX_HEAVY_GROUPS = """
SELECT group_name, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM long_rows WHERE group_name IS NOT NULL GROUP BY group_name QUALIFY estimated_count * 100 >= total_count"""
