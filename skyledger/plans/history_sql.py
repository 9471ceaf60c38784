"""DuckDB queries that reproduce the results of ``history`` from the archive tables."""

from skyledger.sources.archive_sql import (
    CURRENT_AIRLINES,
    CURRENT_ROUTES,
    VALID_AIRLINES,
    VALID_AIRPORTS,
    VALID_ROUTES,
    ROUTE_KEY,
    ROUTE_VALUE_COLUMNS,
    build_latest_records_sql,
)

ROUTE_CHANGES_PER_LOAD_SQL = f"""
WITH versions AS (
    SELECT batch_date, row_number() OVER timeline = 1 AS is_first,
           lag(row({ROUTE_VALUE_COLUMNS})) OVER timeline IS DISTINCT FROM row({ROUTE_VALUE_COLUMNS}) AS differs
    FROM {build_latest_records_sql(VALID_ROUTES, f"{ROUTE_KEY}, batch_date")}
    WINDOW timeline AS (PARTITION BY {ROUTE_KEY} ORDER BY batch_date)
), counts AS (
    SELECT day AS batch_date,
           count(*) FILTER (versions.batch_date = day AND is_first) AS inserted,
           count(*) FILTER (versions.batch_date = day AND NOT is_first AND differs) AS changed,
           count(*) FILTER (versions.batch_date = day AND NOT is_first AND NOT differs) AS refreshed,
           count(*) FILTER (is_first) AS gold_rows
    FROM (SELECT DISTINCT batch_date AS day FROM route_feed) LEFT JOIN versions ON versions.batch_date <= day
    GROUP BY day
)
SELECT batch_date, inserted, changed, refreshed, gold_rows - inserted - changed - refreshed AS carried, gold_rows
FROM counts
"""

AIRPORT_COLUMN_CHANGES_SQL = f"""
SELECT airport_id, batch_date AS load_date, column_name, lag(new_value) OVER timeline AS old_value, new_value,
       lag(batch_date) OVER timeline AS previous_load_date
FROM (SELECT airport_id, batch_date, unnest(['name', 'city', 'country', 'iata', 'icao']) AS column_name,
             unnest([name, city, country, iata, icao]) AS new_value
      FROM {build_latest_records_sql(VALID_AIRPORTS, "airport_id, batch_date")})
WINDOW timeline AS (PARTITION BY airport_id, column_name ORDER BY batch_date)
QUALIFY previous_load_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

AIRLINE_VALIDITY_PERIODS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY airline_id ORDER BY batch_date)
            - row_number() OVER (PARTITION BY airline_id, name, iata, country, active ORDER BY batch_date) AS run
    FROM {build_latest_records_sql(VALID_AIRLINES, "airline_id, batch_date")}
)
SELECT airline_id, min(batch_date) AS valid_from,
       lead(min(batch_date)) OVER (PARTITION BY airline_id ORDER BY min(batch_date)) AS valid_to,
       name, iata, country, active, count(*) AS deliveries
FROM numbered
GROUP BY airline_id, name, iata, country, active, run
"""

CARRIERS_AS_OF_LOAD_SQL = f"""
SELECT {ROUTE_KEY}, route.batch_date AS load_date, carrier.name AS airline_name, carrier.active AS airline_active,
       carrier.name <> today.name AS renamed_since
FROM {CURRENT_ROUTES} AS route
ASOF LEFT JOIN {build_latest_records_sql(VALID_AIRLINES, "airline_id, batch_date")} AS carrier
     ON carrier.airline_id = route.airline_id AND carrier.batch_date <= route.batch_date
LEFT JOIN {CURRENT_AIRLINES} AS today ON today.airline_id = route.airline_id
"""

STALE_ROUTES_SQL = f"""
SELECT {ROUTE_KEY}, min(batch_date) AS first_load_date, max(batch_date) AS load_date,
       (any_value(newest) - max(batch_date))::INTEGER AS days_stale, count(DISTINCT batch_date) AS deliveries
FROM (SELECT *, (SELECT max(batch_date) FROM route_feed) AS newest FROM {VALID_ROUTES})
GROUP BY {ROUTE_KEY}
HAVING days_stale > 84
"""
