"""DuckDB queries that reproduce the ``layers`` results from the archive tables."""

from skyledger.sources.archive_sql import (
    AIRLINE_RULES,
    CLEAN_AIRLINE_COLUMNS,
    CLEAN_AIRPORT_COLUMNS,
    VALID_AIRLINES,
    VALID_AIRPORTS,
    ROUTE_KEY,
    ROUTE_RULES,
)

AIRLINE_SILVER_SQL = f"SELECT record_id, {CLEAN_AIRLINE_COLUMNS}, batch_date AS load_date FROM {VALID_AIRLINES}"

AIRPORT_SILVER_SQL = f"SELECT record_id, {CLEAN_AIRPORT_COLUMNS}, batch_date AS load_date FROM {VALID_AIRPORTS}"

AIRLINE_QUARANTINE_SQL = f"""
SELECT record_id, airline_id, name, iata, icao, callsign, country, active, batch_date,
       CASE WHEN airline_id IS NULL THEN 'null_key' WHEN airline_id < 0 THEN 'negative_key'
            ELSE 'null_required' END AS reject_reason
FROM airline_feed
WHERE ({AIRLINE_RULES}) IS NOT TRUE
"""

ROUTE_VALIDATION_SPLIT_SQL = f"""
SELECT record_id, {ROUTE_KEY}, CASE WHEN {ROUTE_RULES} THEN 'good' ELSE 'bad' END AS side,
       nullif(concat_ws(',', CASE WHEN airline IS NULL THEN 'airline' END,
                             CASE WHEN src_airport IS NULL THEN 'src_airport' END,
                             CASE WHEN dest_airport IS NULL THEN 'dest_airport' END), '') AS missing
FROM route_feed
"""
