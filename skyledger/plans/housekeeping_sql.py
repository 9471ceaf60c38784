"""DuckDB queries that reproduce the results of ``housekeeping`` from the archive tables."""

from skyledger.sources.archive_sql import (
    CLEAN_AIRLINE_COLUMNS,
    CURRENT_AIRLINES,
    VALID_AIRLINES,
    VALID_ROUTES,
    ROUTE_KEY,
    build_latest_records_sql,
)

AIRLINE_GOLD_BY_STAGE_SQL = f"""
WITH early AS (SELECT * FROM {VALID_AIRLINES} WHERE batch_date < DATE '2024-04-01')
SELECT stage, {CLEAN_AIRLINE_COLUMNS}, record_id, batch_date AS load_date
FROM (SELECT unnest(['first', 'undone']) AS stage, * FROM {build_latest_records_sql("early", "airline_id")}
      UNION ALL SELECT 'second', * FROM {CURRENT_AIRLINES})
"""

ROUTE_GOLD_LAST_TWO_MONTHS_SQL = f"""
WITH routes AS MATERIALIZED (SELECT *, date_trunc('month', received_at)::DATE AS arrived FROM {VALID_ROUTES}),
     kept AS (SELECT DISTINCT arrived AS load_month FROM routes ORDER BY load_month DESC LIMIT 2),
     loaded AS (SELECT * FROM kept JOIN routes ON arrived <= load_month)
SELECT load_month, {ROUTE_KEY}, record_id, stops, equipment, batch_date AS load_date
FROM {build_latest_records_sql("loaded", "load_month, " + ROUTE_KEY)}
"""
