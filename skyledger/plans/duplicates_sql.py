"""DuckDB reference queries for the matches that ``duplicates`` must find in the archive tables."""

from skyledger.sources.archive_sql import (
    CURRENT_AIRLINES,
    CURRENT_AIRPORTS,
    build_distance_km_sql,
    build_valid_coordinates_sql,
)

# The latitude prefilter is safe because 0.01 degrees of latitude is always more than 1 km.
CLOSE_AIRPORT_PAIRS = f"""
WITH placed AS MATERIALIZED (SELECT * FROM {CURRENT_AIRPORTS} AS airport WHERE {build_valid_coordinates_sql("airport")})
SELECT a.airport_id, b.airport_id AS other_airport_id, {build_distance_km_sql("a", "b")} AS distance_km,
       a.city = b.city AS same_city
FROM placed AS a JOIN placed AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE a.airport_id < b.airport_id AND distance_km <= 1
"""

# The most obvious duplicates: airlines in the same country whose names match case-insensitively.
SAME_NAME_AIRLINES = f"""
SELECT list(airline_id) AS airline_ids
FROM {CURRENT_AIRLINES}
WHERE regexp_matches(name, '^[A-Za-z]{{3}}') AND regexp_matches(country, '^[A-Za-z]{{3}}')
GROUP BY lower(name), country
HAVING count(*) > 1
"""
