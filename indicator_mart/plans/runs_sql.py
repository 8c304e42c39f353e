"""DuckDB SQL equivalents of the queries in ``runs`` that do not require parsing workbooks."""

SOURCE_MANIFEST = """
SELECT service, source_year, service || source_year || '.ods' AS file_name,
    'https://portal.example/indicadores/' || file_name AS url
FROM (SELECT DISTINCT service, unnest([2015, 2016, 2017, 2018, 2019]) AS source_year FROM wanted_services)"""

FETCH_SOURCES = f"""
WITH outcomes AS (
    SELECT m.*,
        CASE WHEN l.file_name IS NOT NULL THEN 'cached' WHEN p.http_status < 400 THEN 'fetched' ELSE 'failed' END
            AS status,
        CASE WHEN status <> 'cached' THEN p.http_status END AS http_status,
        CASE status WHEN 'cached' THEN l.content WHEN 'fetched' THEN coalesce(p.content, ''::BLOB) END AS saved
    FROM ({SOURCE_MANIFEST}) m
    LEFT JOIN landed_files l ON l.file_name = m.file_name
    LEFT JOIN portal_files p ON p.url = m.url
)
SELECT * EXCLUDE (saved), octet_length(saved) AS size_bytes, sha256(saved) AS sha256 FROM outcomes"""
