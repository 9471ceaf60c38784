"""DuckDB reference queries for ``cleansing``, run against the archive tables."""

from skyledger.sources.archive_sql import (
    CURRENT_AIRLINES,
    CURRENT_AIRPORTS,
    build_valid_coordinates_sql,
)

COUNTRY_SPELLINGS = rf"""
SELECT country, count(*) AS holders,
       first(country) OVER (PARTITION BY lower(replace(country, ' ', '')) ORDER BY count(*) DESC, country) AS standard
FROM (SELECT country FROM {CURRENT_AIRLINES} UNION ALL SELECT country FROM {CURRENT_AIRPORTS})
WHERE NOT regexp_full_match(country, '\\N| *')
GROUP BY country
"""

POSITION_FAULTS = f"""
WITH airports AS MATERIALIZED (
    SELECT *, {build_valid_coordinates_sql("airport")} AS valid, abs(longitude) <= 90 AND abs(latitude) <= 180 AS valid_mirrored,
           lower(replace(country, ' ', '')) AS land, floor(latitude / 5) AS north, floor(longitude / 5) AS east
    FROM {CURRENT_AIRPORTS} AS airport
), cells AS (SELECT land, north, east, count(*) AS held FROM airports WHERE valid OR valid_mirrored GROUP BY ALL)
SELECT airport_id, a.country, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN valid_mirrored AND mirrored.held >= 3 * here.held AND abs(a.north - a.east) > 1 THEN 'swapped'
            WHEN NOT valid THEN 'out_of_range' END AS fault
FROM airports AS a
LEFT JOIN cells AS here ON here.land = a.land AND here.north = a.north AND here.east = a.east
LEFT JOIN cells AS mirrored ON mirrored.land = a.land AND mirrored.north = a.east AND mirrored.east = a.north
WHERE fault IS NOT NULL
"""
