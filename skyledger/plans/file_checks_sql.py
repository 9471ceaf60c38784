"""DuckDB queries that reproduce the results of ``file_checks`` from the archive tables."""

from skyledger.sources.archive_sql import CSV_FIELDS_EXPR, ROUTE_COLUMNS

_PARSED_LINES = f"""(
SELECT *, header IS NOT NULL AND line_no = 1 AS is_header, trim(line_text, ' ') = '' AS is_blank, {CSV_FIELDS_EXPR} AS f
FROM (SELECT 'airline' AS dataset, 8 AS expected, NULL AS header, * FROM airline_csv
      UNION ALL SELECT 'airport', 14, NULL, * FROM airport_csv
      UNION ALL SELECT 'plane', 3, 'Name,IATA Code,ICAO Code', * FROM plane_csv
      UNION ALL SELECT 'route', 9, '{ROUTE_COLUMNS.replace(" ", "")}', * FROM route_csv))"""

FILE_CHECKS = f"""
SELECT dataset, file_name,
       count(*) FILTER (NOT is_header AND NOT is_blank) AS records,
       count(*) FILTER (NOT is_header AND is_blank) AS blank_lines,
       count(*) FILTER (NOT is_header AND NOT is_blank AND len(f) < expected) AS short_records,
       count(*) FILTER (NOT is_header AND len(f) > expected) AS long_records,
       CASE WHEN header IS NOT NULL THEN count(*) FILTER (is_header AND line_text = header) > 0 END AS header_ok
FROM {_PARSED_LINES}
GROUP BY dataset, file_name, header
"""

INFERRED_TYPES = rf"""
WITH cells AS (
    SELECT dataset, batch_date, generate_subscripts(f, 1)::INTEGER AS field_no, unnest(f) AS value
    FROM {_PARSED_LINES} WHERE NOT is_header AND len(f) = expected
), types AS (
    SELECT dataset, batch_date, field_no, count(value) AS filled,
           bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AS whole,
           CASE WHEN whole AND count(try_cast(value AS INTEGER)) = filled THEN 'int'
                WHEN whole AND count(try_cast(value AS BIGINT)) = filled THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                    THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM cells GROUP BY dataset, batch_date, field_no
)
SELECT dataset, batch_date, field_no, filled, inferred_type,
       inferred_type <> lag(inferred_type, 1, inferred_type)
           OVER (PARTITION BY dataset, field_no ORDER BY batch_date) AS drifted
FROM types
"""
