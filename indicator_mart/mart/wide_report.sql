-- Continues variation_view.sql: one row per period, with a column for each named group.
periods AS (
    SELECT
        period,
        (sum(inner_changes) + sum(opening_change)) / sum(fact_count) AS mean,
        array({last_changes}) AS last_changes
    FROM changes
    GROUP BY period
)
SELECT {columns}
FROM periods
ORDER BY period
