"""DuckDB SQL equivalents of the queries in ``series``."""

from indicator_mart.plans.common_sql import PANEL

_SERIES = "service_id, group_id, indicator"

_MONTH_SPINE = f"""
months AS (
    SELECT {_SERIES}, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM panel GROUP BY {_SERIES}
),
filled AS (
    SELECT {_SERIES}, m.month_start, p.value,
        last_value(p.value IGNORE NULLS) OVER so_far AS value_before,
        max(p.month_start) OVER so_far AS month_before,
        first_value(p.value IGNORE NULLS) OVER to_come AS value_after,
        min(p.month_start) OVER to_come AS month_after
    FROM months m LEFT JOIN panel p USING ({_SERIES}, month_start)
    WINDOW so_far AS (PARTITION BY {_SERIES} ORDER BY m.month_start),
        to_come AS (PARTITION BY {_SERIES} ORDER BY m.month_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""

SERIES_GAPS = f"""
WITH {PANEL}, {_MONTH_SPINE}
SELECT {_SERIES}, min(month_start) AS gap_start, max(month_start) AS gap_end, count(*)::INT AS months,
    value_before, value_after
FROM filled WHERE value IS NULL GROUP BY {_SERIES}, month_before, value_before, value_after"""

FILL_SERIES_GAPS = f"""
WITH {PANEL}, {_MONTH_SPINE}
SELECT {_SERIES}, month_start, value, value_before AS carried_value,
    coalesce(value::DOUBLE, value_before + (value_after - value_before)::DOUBLE
        * date_diff('month', month_before, month_start) / nullif(date_diff('month', month_before, month_after), 0)
    ) AS interpolated_value
FROM filled"""

YEAR_OVER_YEAR = f"""
WITH {PANEL},
shifted AS (SELECT {_SERIES}, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, value AS prior_value FROM panel)
SELECT *, 100 * (value - prior_value)::DOUBLE / nullif(prior_value, 0)::DOUBLE AS change
FROM panel LEFT JOIN shifted USING ({_SERIES}, month_start)"""

ROLLING_MEAN = f"""
WITH {PANEL}
SELECT *, avg(value) OVER three AS mean_3, avg(value) OVER twelve AS mean_12,
    (count(*) OVER three)::INT AS count_3, (count(*) OVER twelve)::INT AS count_12
FROM panel
WINDOW three AS (PARTITION BY {_SERIES} ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING),
    twelve AS (PARTITION BY {_SERIES} ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)"""

VALUE_OUTLIERS = f"""
WITH {PANEL},
centred AS (
    SELECT *, median(value::DECIMAL(30, 5)) OVER (PARTITION BY {_SERIES}) AS middle
    FROM panel QUALIFY count(*) OVER (PARTITION BY {_SERIES}) >= 12
),
measured AS (SELECT *, median(abs(value - middle)) OVER (PARTITION BY {_SERIES}) AS usual FROM centred)
SELECT {_SERIES}, month_start, value, middle::DOUBLE AS median_value, usual::DOUBLE AS spread,
    (value - middle)::DOUBLE / usual::DOUBLE AS score
FROM measured WHERE usual > 0 AND abs(value - middle) > 6 * usual"""

FROZEN_RATES = f"""
WITH {PANEL},
marked AS (
    SELECT *, lag((month_start + INTERVAL 1 MONTH, value)) OVER series IS DISTINCT FROM (month_start, value) AS starts
    FROM rates WINDOW series AS (PARTITION BY service_id, group_id ORDER BY month_start)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY service_id, group_id ORDER BY month_start) AS run FROM marked
)
SELECT service_id, group_id, value, min(month_start) AS first_month, max(month_start) AS last_month,
    count(*)::INT AS months
FROM numbered GROUP BY service_id, group_id, value, run HAVING count(*) >= 3"""

SEASONAL_PROFILE = f"""
WITH {PANEL},
ratios AS (
    SELECT indicator, month(month_start)::INT AS month, value / nullif(avg(value) OVER series_year, 0) AS ratio
    FROM panel
    WINDOW series_year AS (PARTITION BY {_SERIES}, year(month_start))
    QUALIFY count(*) OVER series_year = 12 AND min(value) OVER series_year >= 0 AND max(value) OVER series_year > 0
)
SELECT indicator, month, avg(ratio) AS seasonal_index, count(*) AS series_years FROM ratios GROUP BY ALL"""

SERIES_TREND = f"""
WITH {PANEL},
points AS (
    SELECT *, date_diff('month', min(month_start) OVER series, month_start) AS x,
        (value - min(value) OVER series)::DOUBLE AS y
    FROM panel WINDOW series AS (PARTITION BY {_SERIES})
)
SELECT {_SERIES}, min(month_start) AS first_month, count(*)::INT AS month_count,
    covar_pop(y, x) / var_pop(x) AS slope, avg(value) - slope * avg(x) AS intercept,
    CASE WHEN max(y) > 0 THEN corr(y, x) ** 2 END AS r_squared
FROM points GROUP BY {_SERIES} HAVING count(*) >= 6"""

DETECT_LEVEL_SHIFTS = f"""
WITH {PANEL},
offsets AS (SELECT *, (value - min(value) OVER (PARTITION BY service_id, group_id))::DOUBLE AS y FROM rates),
sides AS (
    SELECT v.*, cut.month_start AS shift_month, v.month_start < cut.month_start AS is_before
    FROM rates cut JOIN offsets v USING (service_id, group_id)
),
cuts AS (
    SELECT service_id, group_id, shift_month,
        avg(value) FILTER (is_before) AS mean_before, avg(value) FILTER (NOT is_before) AS mean_after,
        1 - (regr_sxx(y, y) FILTER (is_before) + regr_sxx(y, y) FILTER (NOT is_before)) / regr_sxx(y, y) AS explained
    FROM sides GROUP BY ALL
    HAVING count(*) >= 12 AND max(y) > 0 AND count(*) FILTER (is_before) BETWEEN 4 AND count(*) - 4
)
SELECT * FROM cuts
QUALIFY row_number() OVER (PARTITION BY service_id, group_id ORDER BY round(explained, 12) DESC, shift_month) = 1"""
