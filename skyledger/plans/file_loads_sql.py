"""DuckDB queries that reproduce the results of ``file_loads`` from the archive tables."""

from skyledger.sources.archive_sql import (
    AIRLINE_RULES,
    AIRPORT_RULES,
    CLEAN_AIRLINE_COLUMNS,
    CLEAN_AIRPORT_COLUMNS,
    CSV_FIELDS_EXPR,
    PLANE_RULES,
    ROUTE_COLUMNS,
    ROUTE_KEY,
    ROUTE_RULES,
)


def _records_sql(table: str, has_header: bool) -> str:
    not_header = "line_no <> 1" if has_header else "true"
    return f"""(SELECT batch_date, line_text, {CSV_FIELDS_EXPR} AS f FROM {table}
        WHERE trim(line_text, ' ') <> '' AND {not_header})"""


def _parse_integer_sql(field: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {sql_type}) END"


def _parse_double_sql(field: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS DOUBLE) END"


def _gold_sql(silver_sql: str, key: str) -> str:
    return f"""SELECT * FROM {silver_sql} AS silver
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_date DESC, {_TIEBREAK_ORDER_BY_KEY[key]}) = 1"""


_TIEBREAK_ORDER_BY_KEY = {
    key: ", ".join(f"{name} DESC NULLS LAST" for name in columns.split())
    for key, columns in {
        "airline_id": "name alias iata icao callsign country active",
        "airport_id": "name city country iata icao latitude longitude altitude timezone dst tz_database type source",
        "name": "iata_code icao_code",
        ROUTE_KEY: "airline_id src_airport_id dest_airport_id codeshare stops equipment",
    }.items()
}

_AIRLINES = f"""(
SELECT {_parse_integer_sql("f[1]", "BIGINT")} AS airline_id, f[2] AS name, f[4] AS iata, f[5] AS icao, f[6] AS callsign,
       f[7] AS country, f[8] AS active, batch_date,
       len(f) = 8 AND (f[1] IS NULL) = (airline_id IS NULL) AS readable
FROM {_records_sql("airline_csv", has_header=False)})"""

_AIRPORTS = f"""(
SELECT {_parse_integer_sql("f[1]", "BIGINT")} AS airport_id, f[2] AS name, f[3] AS city, f[4] AS country, f[5] AS iata,
       f[6] AS icao, {_parse_double_sql("f[7]")} AS latitude, {_parse_double_sql("f[8]")} AS longitude,
       {_parse_integer_sql("f[9]", "INTEGER")} AS altitude, f[10] AS timezone, f[11] AS dst, f[12] AS tz_database,
       f[13] AS type, f[14] AS source, batch_date, line_text,
       len(f) = 14 AND (f[1] IS NULL) = (airport_id IS NULL) AND (f[7] IS NULL) = (latitude IS NULL)
           AND (f[8] IS NULL) = (longitude IS NULL) AND (f[9] IS NULL) = (altitude IS NULL) AS readable
FROM {_records_sql("airport_csv", has_header=False)})"""

_PLANES = f"""(
SELECT f[1] AS name, f[2] AS iata_code, f[3] AS icao_code, batch_date, len(f) = 3 AS readable
FROM {_records_sql("plane_csv", has_header=True)})"""

_ROUTES = f"""(
SELECT f[1] AS airline, f[2] AS airline_id, f[3] AS src_airport, f[4] AS src_airport_id, f[5] AS dest_airport,
       f[6] AS dest_airport_id, f[7] AS codeshare, f[8] AS stops, f[9] AS equipment, batch_date, line_text,
       len(f) = 9 AS readable
FROM {_records_sql("route_csv", has_header=True)})"""


def _silver_sql(columns: str, records_sql: str, rules: str) -> str:
    return f"(SELECT {columns}, batch_date AS load_date FROM {records_sql} WHERE readable AND {rules})"


_AIRLINE_SILVER = _silver_sql(CLEAN_AIRLINE_COLUMNS, _AIRLINES, AIRLINE_RULES)
_AIRPORT_SILVER = _silver_sql(CLEAN_AIRPORT_COLUMNS, _AIRPORTS, AIRPORT_RULES)
_PLANE_SILVER = _silver_sql("name, iata_code, icao_code", _PLANES, PLANE_RULES)
_ROUTE_SILVER = _silver_sql(ROUTE_COLUMNS, _ROUTES, ROUTE_RULES)

AIRLINE_GOLD_SQL = _gold_sql(_AIRLINE_SILVER, "airline_id")
AIRPORT_GOLD_SQL = _gold_sql(_AIRPORT_SILVER, "airport_id")
PLANE_GOLD_SQL = _gold_sql(_PLANE_SILVER, "name")
ROUTE_GOLD_SQL = _gold_sql(_ROUTE_SILVER, ROUTE_KEY)


def _build_load_report_sql(
    choice: int, dataset: str, records_sql: str, silver_sql: str, key: str
) -> str:
    return f"""SELECT {choice} AS choice, '{dataset}' AS dataset, count(*) AS good_rows,
        (SELECT count(*) FROM {records_sql}) - count(*) AS rejected_rows, count(DISTINCT ({key})) AS gold_rows,
        NULL::VARCHAR AS message FROM {silver_sql}"""


LOAD_REPORTS_SQL = f"""
{_build_load_report_sql(1, "airport", _AIRPORTS, _AIRPORT_SILVER, "airport_id")}
UNION ALL {_build_load_report_sql(2, "airline", _AIRLINES, _AIRLINE_SILVER, "airline_id")}
UNION ALL {_build_load_report_sql(3, "plane", _PLANES, _PLANE_SILVER, "name")}
UNION ALL {_build_load_report_sql(4, "route", _ROUTES, _ROUTE_SILVER, ROUTE_KEY)}
UNION ALL SELECT 5, NULL, NULL, NULL, NULL, 'enter number between 1 - 4'
"""


def _build_scheduled_loads_sql(
    dataset: str, records_sql: str, silver_sql: str, key: str
) -> str:
    return f"""(
    WITH days AS (SELECT batch_date, rank() OVER (ORDER BY batch_date DESC) AS age FROM {dataset}_csv GROUP BY 1),
         calls AS (
             SELECT call_no, batch_date, CASE WHEN call_no = 1 OR age = 1 THEN 'loaded'
                    WHEN call_no = 3 AND age = 2 THEN 'withdrawn' ELSE 'skipped' END AS action
             FROM (SELECT *, unnest(if(age = 1, [3], [1, 2, 3])) AS call_no FROM days)),
         good AS MATERIALIZED (SELECT {key}, load_date AS batch_date FROM {silver_sql}),
         gold AS (
             SELECT call_no, {key}, max(batch_date) AS day FROM good JOIN calls USING (batch_date)
             WHERE action <> 'withdrawn' GROUP BY ALL)
    SELECT call_no, '{dataset}' AS dataset, batch_date, action,
           if(action = 'loaded', coalesce(passed, 0), 0) AS good_rows,
           if(action = 'loaded', coalesce(total, 0), 0) - good_rows AS rejected_rows, coalesce(held, 0) AS gold_rows
    FROM calls
    LEFT JOIN (SELECT batch_date, count(*) AS passed FROM good GROUP BY 1) USING (batch_date)
    LEFT JOIN (SELECT batch_date, count(*) AS total FROM {records_sql} GROUP BY 1) USING (batch_date)
    LEFT JOIN (SELECT call_no, day AS batch_date, count(*) AS held FROM gold GROUP BY ALL)
        USING (call_no, batch_date))"""


SCHEDULED_LOADS_SQL = f"""
{_build_scheduled_loads_sql("airport", _AIRPORTS, _AIRPORT_SILVER, "airport_id")}
UNION ALL {_build_scheduled_loads_sql("airline", _AIRLINES, _AIRLINE_SILVER, "airline_id")}
UNION ALL {_build_scheduled_loads_sql("plane", _PLANES, _PLANE_SILVER, "name")}
UNION ALL {_build_scheduled_loads_sql("route", _ROUTES, _ROUTE_SILVER, ROUTE_KEY)}
"""

UNMERGED_ROUTE_GOLD_SQL = (
    f"SELECT {ROUTE_COLUMNS}, DATE '2024-07-08' AS load_date FROM {_ROUTE_SILVER}"
)

UNVALIDATED_ROUTE_LINES_SQL = f"""
SELECT {ROUTE_COLUMNS} FROM {_ROUTES} WHERE readable
UNION ALL BY NAME SELECT line_text AS raw_line FROM {_ROUTES} WHERE NOT readable
"""

PARSED_AIRPORT_LINES_SQL = (
    f"SELECT * EXCLUDE (line_text, readable) FROM {_AIRPORTS} WHERE readable"
)

REJECTED_AIRPORT_LINES_SQL = f"""
SELECT batch_date,
       CASE WHEN NOT readable THEN 'malformed' WHEN airport_id IS NULL THEN 'null_key'
            WHEN airport_id < 0 THEN 'negative_key' ELSE 'null_required' END AS reject_reason,
       CASE WHEN readable THEN airport_id END AS airport_id,
       CASE WHEN readable THEN name END AS name,
       CASE WHEN readable THEN city END AS city,
       CASE WHEN readable THEN country END AS country,
       CASE WHEN NOT readable THEN line_text END AS raw_line
FROM {_AIRPORTS}
WHERE (readable AND {AIRPORT_RULES}) IS NOT TRUE
"""
