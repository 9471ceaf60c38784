"""Expected final results of the ``playback`` streams, as DuckDB queries over the archive tables."""

from skyledger.plans import file_loads_sql
from skyledger.sources.archive_sql import (
    AIRPORT_RULES,
    CURRENT_AIRPORTS,
    CURRENT_ROUTES,
    DST_REGION_EXPR,
    VALID_ROUTES,
    ROUTE_COLUMNS,
    ROUTE_RULES,
    TIME_ZONE_EXPR,
)

# Streaming the files produces the same table as batch loading each delivery in turn.
AIRLINE_GOLD = file_loads_sql.AIRLINE_GOLD_SQL

ROUTE_GOLD = (
    f"SELECT {ROUTE_COLUMNS}, record_id, batch_date AS load_date FROM {CURRENT_ROUTES}"
)

DEDUPLICATED_AIRPORT_RECORDS_SQL = f"""
SELECT DISTINCT record_id, airport_id, name,
       CASE WHEN {AIRPORT_RULES} THEN {DST_REGION_EXPR} END AS dst,
       CASE WHEN {AIRPORT_RULES} THEN {TIME_ZONE_EXPR} END AS tz_database,
       batch_date AS load_date,
       CASE WHEN airport_id IS NULL THEN 'null_key' WHEN airport_id < 0 THEN 'negative_key'
            WHEN NOT ({AIRPORT_RULES}) THEN 'null_required' END AS reject_reason
FROM airport_feed
"""

HOURLY_REJECT_RATES_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS rows_read,
       count(*) FILTER (NOT ({ROUTE_RULES})) AS rejected_rows,
       count(*) FILTER (received_at::DATE > batch_date) AS late_rows, rejected_rows / rows_read AS reject_rate
FROM route_feed
GROUP BY hour_start
"""

UNKNOWN_AIRPORT_CODES_SQL = rf"""
SELECT airport, count(*) FILTER (is_src) AS as_src, count(*) FILTER (NOT is_src) AS as_dest,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT src_airport AS airport, true AS is_src, received_at FROM {VALID_ROUTES}
      UNION ALL SELECT dest_airport, false, received_at FROM {VALID_ROUTES})
WHERE airport = '\N' OR NOT EXISTS (SELECT 1 FROM {CURRENT_AIRPORTS} WHERE iata = airport)
GROUP BY airport
"""
