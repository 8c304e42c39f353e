"""DuckDB SQL equivalents of the queries in ``sheets`` that do not require parsing workbooks."""

from indicator_mart.plans.common_sql import LONG_ROWS, WHITE_SPACE, parse_period_sql

_COLUMNS = f"""
positions AS (
    SELECT *, unnest(range(greatest(len(headers), len(cells))))::INT AS col_idx FROM sheet_rows
),
columns AS (
    SELECT service, source_year, row_idx, col_idx, col_idx < len(headers) AS has_header,
        headers[col_idx + 1] AS raw_header,
        CASE WHEN cells[col_idx + 1] NOT IN ('', 'NA', 'N/A', '#N/A', 'NaN', 'null') THEN cells[col_idx + 1] END
            AS cell,
        coalesce(nullif(raw_header, ''), 'Unnamed: ' || col_idx) AS named,
        row_number() OVER (PARTITION BY service, source_year, row_idx, named ORDER BY col_idx) - 1 AS repeats,
        regexp_replace(concat_ws('.', named, nullif(repeats, 0)), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS header
    FROM positions
)"""

NORMALIZE_HEADERS = f"""
WITH {_COLUMNS}
SELECT DISTINCT service, source_year, col_idx, raw_header, header,
    CASE WHEN header = 'GRUPO ECONÔMICO' THEN 'group' WHEN header = 'VARIÁVEL' THEN 'indicator'
        WHEN {parse_period_sql("header")} IS NOT NULL THEN 'period' ELSE 'other' END AS role
FROM columns WHERE has_header"""

UNPIVOT_SHEETS = f"""
WITH {_COLUMNS},
firsts AS (
    FROM columns QUALIFY row_number() OVER (PARTITION BY service, source_year, row_idx, header ORDER BY col_idx) = 1
)
SELECT service, source_year, row_idx, c.col_idx, g.cell AS group_name, i.cell AS indicator,
    c.header AS period_label, c.cell AS raw_value
FROM columns c
JOIN (FROM firsts WHERE header = 'GRUPO ECONÔMICO') g USING (service, source_year, row_idx)
JOIN (FROM firsts WHERE header = 'VARIÁVEL') i USING (service, source_year, row_idx)
WHERE c.cell IS NOT NULL AND c.col_idx NOT IN (g.col_idx, i.col_idx)"""

PARSE_PERIODS = f"""
WITH {LONG_ROWS}
SELECT source_year, period_label, period, year(period)::INT AS year, month(period)::INT AS month,
    year(period) = source_year AS in_source_year, count(raw_value) AS value_count
FROM parsed GROUP BY ALL"""

PREPARE_ROWS = f"""
WITH {LONG_ROWS}
SELECT service, source_year, group_name, indicator, raw_value, value, period,
    year(period)::INT AS year, month(period)::INT AS month
FROM dated"""

CSV_CLEAN_SNAPSHOT = f"""
WITH {LONG_ROWS}
SELECT service, source_year, nullif(group_name, '') AS group_name, nullif(indicator, '') AS indicator,
    period_label, nullif(raw_value, '') AS raw_value, period
FROM dated"""

PREVIEW_ROWS = f"""
WITH {LONG_ROWS}
SELECT service, source_year,
    row_number() OVER (
        PARTITION BY service, source_year ORDER BY period, group_name NULLS LAST, indicator NULLS LAST, raw_value
    )::INT AS position,
    period, group_name, indicator, raw_value
FROM dated QUALIFY position <= 5"""
