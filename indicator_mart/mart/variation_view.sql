-- The changes behind both forms of the report view, which give the same rows as operators/variation.py.
--
-- A view must stay right as facts are added, so it cannot hold fences drawn from today's data.
-- Spark cuts the sort order into ranges at query time instead. Each run of a group's facts within
-- a range and period is reduced to one row, and only those rows are then linked up per group.
-- For a large mart these shuffles name their number of tasks, which Spark would choose by compressed bytes.
-- A range's lane then sends it to a sorting task of its own.
WITH ranged AS (
    SELECT /*+ BROADCAST(calendar),
        REPARTITION_BY_RANGE({tasks}group_id, period, {service_order}, indicator, value, fact_id) */
        group_id, period, {service_order}, indicator, value, fact_id
    FROM {facts}
    JOIN {periods} AS calendar USING (period_id)
    WHERE octet_length(indicator) >= {phrase_length} AND indicator RLIKE {pattern}
),
blocks AS (
    SELECT /*+ REPARTITION({tasks}lane) */ *, {lane} AS lane
    FROM (SELECT *, spark_partition_id() AS block FROM ranged)
),
steps AS (
    SELECT
        group_id, period, block, lane, value,
        lag(value) OVER run AS previous_value,
        row_number() OVER run AS step
    FROM blocks
    WINDOW run AS (PARTITION BY group_id, period, block, lane ORDER BY {service_order}, indicator, value, fact_id)
),
runs AS (
    SELECT
        group_id, period, block,
        count(*) AS fact_count,
        sum(try_divide((value - previous_value) * 100, previous_value)) AS inner_changes,
        min_by(value, step) AS opening,
        max_by(value, step) AS closing,
        max_by(previous_value, step) AS before_closing
    FROM steps
    GROUP BY group_id, period, block, lane
),
linked AS (
    SELECT *, lag(closing) OVER (PARTITION BY group_id ORDER BY period, block) AS carried
    FROM (SELECT /*+ REPARTITION({tasks}group_id) */ * FROM runs)
),
changes AS (
    SELECT
        group_id, group_name, period, block, fact_count,
        coalesce(inner_changes, 0) AS inner_changes,
        coalesce(try_divide((opening - carried) * 100, carried), 0) AS opening_change,
        coalesce(
            try_divide((closing - coalesce(before_closing, carried)) * 100, coalesce(before_closing, carried)), 0
        ) AS closing_change
    FROM linked
    JOIN {groups} USING (group_id)
),
{report}
