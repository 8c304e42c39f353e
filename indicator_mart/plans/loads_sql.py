"""DuckDB SQL equivalents of the queries in ``loads``, omitting surrogate keys that a load may assign arbitrarily."""

from indicator_mart.model import NATIONAL_GROUP_NAMES
from indicator_mart.plans.common_sql import APPENDED, LONG_ROWS, NAMED_FACTS
from indicator_mart.plans.groups_sql import FOLDED

_FACT = "service, source_year, group_name, indicator, period, value"
_MONTHS = ",\n    ".join(
    f"arg_max(value, fact_id) FILTER (month(period) = {n}) AS m{n:02}"
    for n in range(1, 13)
)

LOAD_STAR = f"""
WITH {LONG_ROWS}, {NAMED_FACTS}
SELECT {_FACT}, false AS is_new FROM named
UNION ALL SELECT {_FACT}, true FROM accepted"""

REPLACE_BATCHES = f"""
WITH {LONG_ROWS}, {NAMED_FACTS}
SELECT {_FACT}, false AS is_new FROM named ANTI JOIN accepted USING (service, source_year)
UNION ALL SELECT {_FACT}, true FROM accepted"""

LOAD_WITH_QUARANTINE = f"""
WITH {LONG_ROWS}
SELECT if(is_valid, 'mart', 'quarantine') AS target, service, source_year, group_name, indicator, period,
    if(is_valid, value, NULL) AS value, if(is_valid, NULL, raw_value) AS raw_value
FROM dated"""

DIMENSION_UPSERT = f"""
WITH {LONG_ROWS}
SELECT 'period' AS dimension, period::VARCHAR AS member, coalesce(year, year(period))::INT AS year,
    coalesce(month, month(period))::INT AS month, period_id AS stored_id
FROM dim_period FULL JOIN (SELECT DISTINCT period FROM accepted) USING (period)
UNION ALL
SELECT 'service', service, NULL, NULL, service_id
FROM dim_service FULL JOIN (SELECT DISTINCT service FROM accepted) USING (service)
UNION ALL
SELECT 'group', group_name, NULL, NULL, group_id
FROM dim_group FULL JOIN (SELECT DISTINCT group_name FROM accepted) USING (group_name)"""

RESOLVE_KEYS = f"""
WITH {LONG_ROWS}
SELECT service, source_year, group_name, indicator, period, raw_value, service_id, group_id, period_id
FROM dated
LEFT JOIN dim_service USING (service) LEFT JOIN dim_group USING (group_name) LEFT JOIN dim_period USING (period)"""

FACT_APPEND = f"""
WITH {APPENDED}
SELECT * EXCLUDE (fact_id) FROM appended"""

COMPACT_FACTS = """
SELECT *, count(*) OVER observation - 1 AS removed_count
FROM fact_indicator
WINDOW observation AS (PARTITION BY service_id, group_id, period_id, indicator)
QUALIFY fact_id = max(fact_id) OVER observation"""

MERGE_REVISIONS = f"""
WITH {LONG_ROWS}, {NAMED_FACTS},
stored AS (SELECT service, group_name, indicator, period, arg_max(value, fact_id) AS old_value FROM named GROUP BY ALL),
delivered AS (
    SELECT service, group_name, indicator, period, last(value ORDER BY received_at, value) AS winner
    FROM valid GROUP BY ALL
)
SELECT service, group_name, indicator, period, old_value, coalesce(winner, old_value) AS value,
    CASE WHEN old_value IS NULL THEN 'inserted' WHEN winner IS NULL THEN 'kept'
        WHEN winner = old_value THEN 'unchanged' ELSE 'updated' END AS action
FROM stored FULL JOIN delivered USING (service, group_name, indicator, period)"""

STAR_JOIN = f"""
WITH {NAMED_FACTS}
SELECT * FROM named"""

LONG_TO_WIDE = f"""
WITH {NAMED_FACTS}
SELECT service, year(period)::INT AS year, group_name, indicator,
    {_MONTHS}
FROM named GROUP BY ALL"""

WIDE_EXPORT_ROUNDTRIP = f"""
WITH {NAMED_FACTS}
SELECT service, group_name, indicator, date_trunc('month', period)::DATE AS month_start,
    arg_max(value, fact_id) AS value
FROM named GROUP BY ALL"""

DATABASE_ROUNDTRIP = f"""
WITH {NAMED_FACTS}
SELECT fact_id, {_FACT} FROM named"""

MERGE_GROUP_MEMBERS = f"""
WITH {FOLDED},
counted AS (
    SELECT group_id, group_name, folded_name, count(fact_id) AS fact_count
    FROM folded LEFT JOIN fact_indicator USING (group_id) GROUP BY ALL
),
survivors AS (
    SELECT group_id, first(group_id) OVER rivals AS survivor_id, first(group_name) OVER rivals AS group_name
    FROM counted
    WINDOW rivals AS (PARTITION BY folded_name ORDER BY group_name IN {NATIONAL_GROUP_NAMES} DESC, fact_count DESC, group_id)
)
SELECT fact_id, service_id, group_id AS old_group_id, coalesce(survivor_id, group_id) AS group_id, group_name,
    period_id, indicator, value, source_year
FROM fact_indicator LEFT JOIN survivors USING (group_id)"""
