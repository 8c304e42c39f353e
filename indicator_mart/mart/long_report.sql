-- Continues variation_view.sql: one row per period and group, however many groups there are.
cells AS (
    SELECT
        period, group_name,
        sum(fact_count) AS fact_count,
        sum(inner_changes) + sum(opening_change) AS change_sum,
        max_by(closing_change, block) AS last_change
    FROM changes
    GROUP BY group_id, group_name, period
),
means AS (
    SELECT period, sum(change_sum) / sum(fact_count) AS mean FROM cells GROUP BY period
)
SELECT /*+ BROADCAST(means) */
    period, group_name,
    CAST(mean AS {figure}) AS mean_change,
    CAST(last_change - mean AS {figure}) AS deviation,
    fact_count
FROM cells
JOIN means USING (period)
