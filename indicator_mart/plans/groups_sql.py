"""DuckDB SQL equivalents of the queries in ``groups`` that can be expressed in SQL."""

from indicator_mart.plans.common_sql import IS_MATCH, IS_RATE, PANEL, WHITE_SPACE

FOLDED = f"""
folded AS (
    SELECT *, trim(regexp_replace(upper(strip_accents(group_name)), '{WHITE_SPACE}+', ' ', 'g')) AS folded_name
    FROM dim_group
)"""

_FITTING_PASSES = ",".join(f"""
levels_{n} AS MATERIALIZED (
    SELECT group_id, avg(value - effect) AS level FROM facts JOIN effects_{n - 1} USING (month_start) GROUP BY ALL
),
effects_{n} AS MATERIALIZED (
    SELECT month_start, avg(value - level) AS effect FROM facts JOIN levels_{n} USING (group_id) GROUP BY ALL
)""" for n in range(1, 11))

VARIATION_ALL_INDICATORS = f"""
WITH {PANEL},
steps AS (
    SELECT *, lag(value) OVER (PARTITION BY service_id, group_id, indicator ORDER BY month_start) AS previous,
        coalesce(100 * (value - previous)::DOUBLE / nullif(previous, 0)::DOUBLE, 0) AS change
    FROM panel
),
means AS (SELECT indicator, month_start, avg(change) AS mean_change FROM steps GROUP BY ALL)
SELECT indicator, month_start, group_id, count(*) AS series_count, avg(change) AS group_change, mean_change,
    group_change - mean_change AS deviation
FROM steps JOIN means USING (indicator, month_start) GROUP BY indicator, month_start, group_id, mean_change"""

GROUP_RANKING = f"""
WITH {PANEL},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY service_id, month_start ORDER BY value DESC)::INT AS position,
        count(*) OVER (PARTITION BY service_id, month_start)::INT AS group_count,
        rank() OVER (PARTITION BY month_start ORDER BY value DESC) AS overall_position
    FROM rates
),
shifted AS (
    SELECT service_id, group_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, position AS earlier FROM ranked
)
SELECT ranked.*, earlier - position AS positions_gained
FROM ranked LEFT JOIN shifted USING (service_id, group_id, month_start)"""

LAGGING_STREAKS = f"""
WITH {PANEL},
lagging AS (
    SELECT *, (sum(value) OVER peers - value * (count(*) OVER peers)::INT)::DOUBLE / count(*) OVER peers AS shortfall
    FROM rates WINDOW peers AS (PARTITION BY service_id, month_start) QUALIFY shortfall > 0
),
runs AS (
    SELECT *, month_start - to_months(row_number() OVER (PARTITION BY service_id, group_id ORDER BY month_start)) AS run
    FROM lagging
)
SELECT service_id, group_id, min(month_start) AS first_month, max(month_start) AS last_month,
    count(*)::INT AS months, avg(shortfall) AS mean_shortfall
FROM runs GROUP BY service_id, group_id, run HAVING count(*) >= 3"""

WEIGHTED_RATE = f"""
WITH {PANEL},
weights AS (
    SELECT service_id, group_id, month_start, value AS weight
    FROM panel WHERE indicator = 'Total de Queixas' AND value > 0
)
SELECT group_id, month_start, count(*) AS service_count, avg(value) AS plain_rate,
    coalesce(sum(weight), 0) AS complaints, sum(value::DOUBLE * weight) / sum(weight)::DOUBLE AS weighted_rate
FROM rates LEFT JOIN weights USING (service_id, group_id, month_start) GROUP BY ALL"""

GROUP_ROSTER_CHANGES = """
WITH rosters AS (SELECT DISTINCT service_id, source_year, group_id FROM fact_indicator),
years AS (
    SELECT service_id, source_year,
        lag(source_year) OVER (PARTITION BY service_id ORDER BY source_year) AS previous_year
    FROM rosters GROUP BY service_id, source_year QUALIFY previous_year IS NOT NULL
)
SELECT y.service_id, y.source_year, group_id, previous_year,
    if(max(r.source_year) = y.source_year, 'entered', 'left') AS movement
FROM years y JOIN rosters r ON r.service_id = y.service_id AND r.source_year IN (y.source_year, previous_year)
GROUP BY y.service_id, y.source_year, group_id, previous_year HAVING count(*) = 1"""

GROUP_PERIOD_EFFECTS = f"""
WITH facts AS MATERIALIZED (
    SELECT group_id, date_trunc('month', period) AS month_start, value::DOUBLE AS value
    FROM fact_indicator JOIN dim_period USING (period_id) WHERE {IS_MATCH}
),
effects_0 AS (SELECT DISTINCT month_start, 0 AS effect FROM facts), {_FITTING_PASSES}
SELECT group_id, count(*) AS fact_count, avg(value) AS raw_mean, level AS adjusted_mean
FROM facts JOIN levels_10 USING (group_id) GROUP BY ALL"""

GROUP_NAME_VARIANTS = f"""
WITH {FOLDED},
counted AS (
    SELECT group_id, group_name, folded_name, count(fact_id) AS fact_count
    FROM folded LEFT JOIN fact_indicator USING (group_id) GROUP BY ALL
)
SELECT *, first(group_id) OVER (PARTITION BY folded_name ORDER BY fact_count DESC, group_id) AS keep_id
FROM counted QUALIFY count(*) OVER (PARTITION BY folded_name) > 1"""

# Returns only the profiles, since more than one cluster assignment can be acceptable.
CLUSTER_GROUP_PROFILES = f"""
SELECT group_id, avg(value) AS mean_rate, stddev_pop(value) AS sd_rate
FROM fact_indicator WHERE {IS_RATE} AND value > 0 AND value <= 100 GROUP BY ALL HAVING count(*) >= 6"""
