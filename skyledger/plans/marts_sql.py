"""DuckDB queries that reproduce the ``marts`` results from the archive tables."""

from skyledger.sources.archive_sql import (
    CURRENT_AIRLINES,
    CURRENT_AIRPORTS,
    CURRENT_PLANES,
    CURRENT_ROUTES,
    ROUTE_KEY,
    build_distance_km_sql,
    build_valid_coordinates_sql,
)

_ROUTE_DIMENSION_JOINS = f"""{CURRENT_ROUTES} AS route
LEFT JOIN {CURRENT_AIRLINES} AS carrier USING (airline_id)
LEFT JOIN {CURRENT_AIRPORTS} AS src ON src.airport_id = src_airport_id
LEFT JOIN {CURRENT_AIRPORTS} AS dest ON dest.airport_id = dest_airport_id"""

ENRICHED_ROUTES_SQL = f"""
SELECT {ROUTE_KEY}, stops, carrier.name AS airline_name, src.name AS src_name, src.country AS src_country,
       dest.name AS dest_name, dest.country AS dest_country,
       CASE WHEN {build_valid_coordinates_sql("src")} AND {build_valid_coordinates_sql("dest")} THEN {build_distance_km_sql("src", "dest")} END AS distance_km
FROM {_ROUTE_DIMENSION_JOINS}
"""

COUNTRY_PAIRS_SQL = f"""
SELECT src.country AS src_country, dest.country AS dest_country, count(*) AS routes,
       count(DISTINCT airline) AS airlines, count(*) FILTER (stops = 0) AS nonstop_routes,
       count(*) FILTER (carrier.country NOT IN (src.country, dest.country)) AS third_country_routes
FROM {_ROUTE_DIMENSION_JOINS}
WHERE src.airport_id IS NOT NULL AND dest.airport_id IS NOT NULL
GROUP BY src.country, dest.country
"""

NETWORK_SUMMARIES_SQL = f"""
WITH gold AS {CURRENT_ROUTES},
     bases AS (SELECT DISTINCT ON (airline) airline, src_airport AS main_base
               FROM gold GROUP BY airline, src_airport ORDER BY count(*) DESC, src_airport)
SELECT route.airline, count(*) AS routes,
       list_unique(list(route.src_airport) || list(route.dest_airport))::BIGINT AS airports,
       count(*) FILTER (route.codeshare = 'Y') AS codeshare_routes,
       count(*) FILTER (back.airline IS NULL) AS one_way_routes, main_base
FROM gold AS route
JOIN bases USING (airline)
LEFT JOIN gold AS back
       ON back.airline = route.airline AND back.src_airport = route.dest_airport
      AND back.dest_airport = route.src_airport
GROUP BY route.airline, main_base
"""

TOP_AIRPORTS_SQL = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, airport_id))::INTEGER AS place,
       airport_id, name, count(*) AS routes, count(DISTINCT airline) AS airlines,
       count(DISTINCT dest_airport) AS destinations
FROM {CURRENT_ROUTES} JOIN {CURRENT_AIRPORTS} ON airport_id = src_airport_id
GROUP BY country, airport_id, name
QUALIFY place <= 3
"""

PLANE_USAGE_SQL = rf"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY {ROUTE_KEY}) AS codes
    FROM (SELECT DISTINCT {ROUTE_KEY}, unnest(string_split(equipment, ' ')) AS iata_code FROM {CURRENT_ROUTES})
    WHERE iata_code NOT IN ('', '\N')
)
SELECT name, iata_code, count(airline) AS routes, count(DISTINCT airline) AS airlines,
       count(*) FILTER (codes = 1) AS sole_routes
FROM {CURRENT_PLANES} LEFT JOIN listed USING (iata_code)
GROUP BY name, iata_code
"""
