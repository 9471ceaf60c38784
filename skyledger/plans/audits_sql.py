"""DuckDB reference queries for ``audits``, run against the archive tables."""

from skyledger.sources.archive_sql import (
    AIRLINE_RULES,
    AIRPORT_RULES,
    VALID_AIRLINES,
    VALID_ROUTES,
    PLANE_RULES,
    ROUTE_KEY,
    ROUTE_RULES,
    ROUTE_VALUE_COLUMNS,
    build_latest_records_sql,
)


def _reconciliation_sql(dataset: str, id_expr: str, rules: str, key: str) -> str:
    return f"""SELECT '{dataset}' AS dataset, batch_date, count(*) AS rows_read,
        count(*) FILTER ({id_expr} IS NULL) AS null_key, count(*) FILTER ({id_expr} < 0) AS negative_key,
        count(*) FILTER ({id_expr} >= 0 AND NOT ({rules})) AS null_required, count(*) FILTER ({rules}) AS good_rows,
        count(DISTINCT ({key})) FILTER ({rules}) AS good_keys
        FROM {dataset}_feed GROUP BY batch_date"""


RECONCILIATION = f"""
{_reconciliation_sql("airline", "airline_id", AIRLINE_RULES, "airline_id")}
UNION ALL {_reconciliation_sql("airport", "airport_id", AIRPORT_RULES, "airport_id")}
UNION ALL {_reconciliation_sql("plane", "0", PLANE_RULES, "name")}
UNION ALL {_reconciliation_sql("route", "0", ROUTE_RULES, ROUTE_KEY)}
"""


def _delivery_totals_sql(dataset: str, rules: str) -> str:
    return f"""SELECT '{dataset}' AS dataset, batch_date, count(*) AS rows_read,
        count(*) - count(*) FILTER ({rules}) AS rejected_rows FROM {dataset}_feed GROUP BY batch_date"""


DELIVERY_ALERTS = f"""
SELECT *, CASE WHEN count(*) OVER baseline = 4 THEN median(rows_read) OVER baseline END AS usual_rows,
       CASE WHEN count(*) OVER baseline = 4 THEN sum(rejected_rows) OVER baseline / sum(rows_read) OVER baseline END
           AS usual_reject_rate,
       CASE WHEN 2 * rows_read < usual_rows THEN 'too_small' WHEN rows_read > 2 * usual_rows THEN 'too_large'
            WHEN rejected_rows / rows_read > 2 * usual_reject_rate THEN 'many_rejects' END AS alert
FROM ({_delivery_totals_sql("airline", AIRLINE_RULES)} UNION ALL {_delivery_totals_sql("airport", AIRPORT_RULES)}
      UNION ALL {_delivery_totals_sql("plane", PLANE_RULES)} UNION ALL {_delivery_totals_sql("route", ROUTE_RULES)})
WINDOW baseline AS (PARTITION BY dataset ORDER BY batch_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""


def _column_profiles_sql(dataset: str, columns: str) -> str:
    return " UNION ALL ".join(
        rf"""SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS total_rows,
            count(*) - count(value) AS null_rows, count(*) FILTER (value = '\N') AS marked_rows,
            count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
            max(length(value))::INTEGER AS max_length FROM (SELECT {column} AS value FROM {dataset}_feed)"""
        for column in columns.split()
    )


COLUMN_PROFILES = f"""
{_column_profiles_sql("airline", "name alias iata icao callsign country active")}
UNION ALL {_column_profiles_sql("airport", "name city country iata icao timezone dst tz_database type source")}
UNION ALL {_column_profiles_sql("plane", "name iata_code icao_code")}
UNION ALL {_column_profiles_sql("route", "airline src_airport dest_airport codeshare equipment")}
"""

ROUTE_KEY_CONFLICTS = f"""
SELECT batch_date, {ROUTE_KEY}, count(DISTINCT row({ROUTE_VALUE_COLUMNS})) AS variants,
       count(DISTINCT record_id) AS records, max(record_id) AS last_record_id
FROM {VALID_ROUTES}
GROUP BY batch_date, {ROUTE_KEY}
HAVING variants >= 2
"""

QUARANTINE_OUTCOMES = f"""
SELECT airline_id, count(DISTINCT record_id) FILTER (NOT good) AS rejected_records,
       max(batch_date) FILTER (NOT good) AS last_rejected, max(batch_date) FILTER (good) AS gold_load_date,
       CASE WHEN NOT bool_or(good) THEN 'never_loaded'
            WHEN last(good ORDER BY batch_date, record_id) THEN 'repaired' ELSE 'outdated' END AS outcome
FROM (SELECT *, {AIRLINE_RULES} AS good FROM airline_feed WHERE airline_id >= 0)
GROUP BY airline_id
HAVING NOT bool_and(good)
"""

INCOMPLETE_GOLD_AIRLINES = rf"""
WITH marked AS (
    SELECT *, array_to_string([
        label FOR label, i IN ['name', 'iata', 'country'] IF regexp_full_match([name, iata, country][i], '\\N| *')
    ], ',') AS hollow_columns
    FROM {VALID_AIRLINES}
), complete AS (SELECT * FROM marked WHERE coalesce(hollow_columns, '') = '')
SELECT airline_id, gold.record_id, gold.batch_date AS load_date, gold.hollow_columns,
       fallback.record_id AS fallback_record_id
FROM {build_latest_records_sql("marked", "airline_id")} AS gold
LEFT JOIN {build_latest_records_sql("complete", "airline_id")} AS fallback USING (airline_id)
WHERE gold.hollow_columns <> ''
"""
