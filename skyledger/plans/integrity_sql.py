"""DuckDB queries that reproduce the ``integrity`` results from the archive tables."""

from skyledger.sources.archive_sql import (
    CURRENT_AIRLINES,
    CURRENT_AIRPORTS,
    CURRENT_ROUTES,
    VALID_AIRLINES,
    VALID_AIRPORTS,
    VALID_ROUTES,
    ROUTE_KEY,
)

_CODE_LOOKUP_CTES = rf"""
WITH carriers AS (SELECT iata, country, airline_id AS id FROM {CURRENT_AIRLINES} WHERE iata <> '\N'),
     airports AS (SELECT iata, country, airport_id AS id FROM {CURRENT_AIRPORTS} WHERE iata <> '\N')"""

DUPLICATE_CODES_SQL = f"""{_CODE_LOOKUP_CTES}
SELECT dataset, iata, count(*) AS holders, count(DISTINCT country) AS countries,
       min(id) AS least_id, max(id) AS greatest_id
FROM (SELECT 'airline' AS dataset, * FROM carriers UNION ALL SELECT 'airport', * FROM airports)
GROUP BY dataset, iata
HAVING holders >= 2
"""

ORPHANED_ROUTES_SQL = f"""{_CODE_LOOKUP_CTES}
SELECT * FROM (
    SELECT {ROUTE_KEY}, airline NOT IN (SELECT iata FROM carriers) AS unknown_airline,
           src_airport NOT IN (SELECT iata FROM airports) AS unknown_src,
           dest_airport NOT IN (SELECT iata FROM airports) AS unknown_dest, batch_date AS load_date
    FROM {CURRENT_ROUTES})
WHERE unknown_airline OR unknown_src OR unknown_dest
"""


def _filled(code: str, lookup_table: str) -> str:
    return f"""CASE WHEN {code}_id >= 0 THEN {code}_id
        ELSE (SELECT CASE WHEN count(*) = 1 THEN min(id) END FROM {lookup_table} WHERE iata = {code}) END AS {code}_id"""


BACKFILLED_ROUTE_IDS_SQL = f"""{_CODE_LOOKUP_CTES}
SELECT * EXCLUDE (given), (list_count([airline_id, src_airport_id, dest_airport_id]) - given)::INTEGER AS filled_ids
FROM (SELECT {ROUTE_KEY}, len([id FOR id IN [airline_id, src_airport_id, dest_airport_id] IF id >= 0]) AS given,
             {_filled("airline", "carriers")},
             {_filled("src_airport", "airports")},
             {_filled("dest_airport", "airports")}
      FROM {CURRENT_ROUTES})
WHERE given < 3
"""


def _build_code_mismatches_sql(code: str, lookup_table: str) -> str:
    return f"""SELECT {ROUTE_KEY}, '{code}' AS column_name, id AS stated_id, {code} AS stated_code,
        iata AS current_code, lower(replace({code}, ' ', '')) = lower(replace(iata, ' ', '')) AS spelling_only
        FROM {CURRENT_ROUTES} JOIN {lookup_table} ON id = {code}_id WHERE iata <> {code}"""


CODE_MISMATCHES_SQL = f"""{_CODE_LOOKUP_CTES}
{_build_code_mismatches_sql("airline", "carriers")}
UNION ALL {_build_code_mismatches_sql("src_airport", "airports")}
UNION ALL {_build_code_mismatches_sql("dest_airport", "airports")}
"""

EARLY_ARRIVING_REFERENCES_SQL = f"""
WITH events AS (
    SELECT 'airline' AS dataset, airline_id AS id, received_at, true AS in_route FROM {VALID_ROUTES}
    UNION ALL SELECT 'airport', unnest([src_airport_id, dest_airport_id]), received_at, true FROM {VALID_ROUTES}
    UNION ALL SELECT 'airline', airline_id, received_at, false FROM {VALID_AIRLINES}
    UNION ALL SELECT 'airport', airport_id, received_at, false FROM {VALID_AIRPORTS}
)
SELECT dataset, id, min(received_at) FILTER (in_route) AS first_named,
       min(received_at) FILTER (NOT in_route) AS first_received,
       (first_received::DATE - first_named::DATE)::INTEGER AS days_early
FROM events
WHERE id >= 0
GROUP BY dataset, id
HAVING first_named < coalesce(first_received, 'infinity')
"""
