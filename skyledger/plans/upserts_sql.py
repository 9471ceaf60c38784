"""DuckDB equivalents of the ``upserts`` jobs, run against the archive tables."""

from skyledger.sources.archive_sql import (
    ALIAS_EXPR,
    CLEAN_AIRLINE_COLUMNS,
    CLEAN_AIRPORT_COLUMNS,
    CURRENT_AIRPORTS,
    CURRENT_ROUTES,
    VALID_AIRLINES,
    VALID_AIRPORTS,
    VALID_ROUTES,
    ROUTE_COLUMNS,
    ROUTE_KEY,
    ROUTE_VALUE_COLUMNS,
    build_latest_records_sql,
)

ROUTE_GOLD = f"SELECT {ROUTE_COLUMNS}, batch_date AS load_date FROM {CURRENT_ROUTES}"

ROUTE_GOLD_WITH_OUTCOME_SQL = f"""
WITH delivery AS (SELECT max(batch_date) FROM route_feed),
     earlier AS (SELECT * FROM {VALID_ROUTES} WHERE batch_date < (FROM delivery)),
     previous AS (SELECT {ROUTE_KEY}, row({ROUTE_VALUE_COLUMNS}) AS was FROM {build_latest_records_sql("earlier", ROUTE_KEY)})
SELECT {ROUTE_COLUMNS}, batch_date AS load_date,
       CASE WHEN batch_date < (FROM delivery) THEN 'carried' WHEN previous.airline IS NULL THEN 'inserted'
            WHEN was IS DISTINCT FROM row({ROUTE_VALUE_COLUMNS}) THEN 'changed' ELSE 'refreshed' END AS outcome
FROM {CURRENT_ROUTES} LEFT JOIN previous USING ({ROUTE_KEY})
"""

AIRPORT_GOLD_WITH_LATE_EFFECT_SQL = f"""
SELECT airport_id, record_id, name, city, country, batch_date AS load_date,
       CASE WHEN NOT any_late THEN 'none' WHEN all_late THEN 'inserted'
            WHEN received_at::DATE > batch_date THEN 'replaced' ELSE 'ignored' END AS late_effect
FROM {CURRENT_AIRPORTS}
JOIN (SELECT airport_id, bool_or(received_at::DATE > batch_date) AS any_late,
             bool_and(received_at::DATE > batch_date) AS all_late
      FROM {VALID_AIRPORTS} GROUP BY airport_id) USING (airport_id)
"""

RESTORED_AIRPORT_GOLD_SQL = f"""
WITH known AS (SELECT * FROM {VALID_AIRPORTS} WHERE received_at < TIMESTAMP '2024-04-01')
SELECT {CLEAN_AIRPORT_COLUMNS}, batch_date AS load_date FROM {build_latest_records_sql("known", "airport_id")}
"""

AIRLINE_GOLD_AFTER_REPLAY_SQL = f"""
WITH passing AS (SELECT * FROM airline_feed WHERE airline_id >= 0 AND name IS NOT NULL AND country IS NOT NULL)
SELECT airline_id, record_id, name, {ALIAS_EXPR} AS alias, iata, country, batch_date AS load_date, iata IS NULL AS replayed
FROM {build_latest_records_sql("passing", "airline_id")}
"""

AIRLINE_GOLD_AFTER_CORRECTIONS_SQL = f"""
SELECT DISTINCT ON (airline_id) {CLEAN_AIRLINE_COLUMNS}, record_id, DATE '2024-06-17' AS load_date
FROM {VALID_AIRLINES}
ORDER BY received_at::DATE > batch_date DESC, batch_date DESC, record_id DESC
"""

AIRPORT_ROLLBACK_CORRECTIONS_SQL = f"""
WITH delivery AS (SELECT max(batch_date) FROM airport_feed),
     earlier AS (SELECT * FROM {VALID_AIRPORTS} WHERE batch_date < (FROM delivery)),
     withdrawn AS (SELECT * FROM {CURRENT_AIRPORTS} WHERE batch_date = (FROM delivery))
SELECT {CLEAN_AIRPORT_COLUMNS}, batch_date AS load_date, change
FROM (SELECT *, 'update' AS change FROM {build_latest_records_sql("earlier", "airport_id")} SEMI JOIN withdrawn USING (airport_id)
      UNION ALL
      SELECT *, 'delete' FROM withdrawn ANTI JOIN earlier USING (airport_id))
"""
