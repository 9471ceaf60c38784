"""DuckDB SQL fragments for the archive views and business rules, shared by the ``*_sql`` modules.

They are handwritten rather than generated from the dataset definitions, so they can catch errors in those definitions.
"""

ROUTE_KEY = "airline, src_airport, dest_airport"
ROUTE_VALUE_COLUMNS = (
    "airline_id, src_airport_id, dest_airport_id, codeshare, stops, equipment"
)
ROUTE_COLUMNS = "airline, airline_id, src_airport, src_airport_id, dest_airport, dest_airport_id, codeshare, stops, equipment"

AIRLINE_RULES = (
    "airline_id >= 0 AND name IS NOT NULL AND iata IS NOT NULL AND country IS NOT NULL"
)
AIRPORT_RULES = (
    "airport_id >= 0 AND name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL"
)
PLANE_RULES = "name IS NOT NULL AND iata_code IS NOT NULL AND icao_code IS NOT NULL"
ROUTE_RULES = (
    "airline IS NOT NULL AND src_airport IS NOT NULL AND dest_airport IS NOT NULL"
)

ALIAS_EXPR = "array_to_string([word[1] FOR word IN string_split(name, ' ')], '')"
DST_REGION_EXPR = """CASE dst WHEN 'E' THEN 'Europe' WHEN 'A' THEN 'US/Canada' WHEN 'S' THEN 'South America'
    WHEN 'O' THEN 'Australia' WHEN 'Z' THEN 'New Zealand' ELSE 'Unknown' END"""
TIME_ZONE_EXPR = r"CASE WHEN tz_database <> '\N' THEN tz_database ELSE 'IST' END"

CLEAN_AIRLINE_COLUMNS = (
    f"airline_id, name, {ALIAS_EXPR} AS alias, iata, icao, callsign, country, active"
)
CLEAN_AIRPORT_COLUMNS = f"""airport_id, name, city, country, iata, icao, latitude, longitude, altitude, timezone,
    {DST_REGION_EXPR} AS dst, {TIME_ZONE_EXPR} AS tz_database, type, source"""


def build_latest_records_sql(relation: str, key: str) -> str:
    """Build a subquery that selects the latest record for each key, by batch date and then record ID."""
    return f"(SELECT DISTINCT ON ({key}) * FROM {relation} ORDER BY batch_date DESC, record_id DESC)"


def build_valid_coordinates_sql(airport_alias: str) -> str:
    """Build a predicate that checks that an airport's latitude and longitude are in range."""
    return (
        f"abs({airport_alias}.latitude) <= 90 AND abs({airport_alias}.longitude) <= 180"
    )


def build_distance_km_sql(src_alias: str, dest_alias: str) -> str:
    """Build an expression for the great-circle (haversine) distance between two airports, in km."""
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({dest_alias}.latitude - {src_alias}.latitude) / 2) ** 2
        + cos(radians({src_alias}.latitude)) * cos(radians({dest_alias}.latitude))
        * sin(radians({dest_alias}.longitude - {src_alias}.longitude) / 2) ** 2)))"""


VALID_AIRLINES = f"(SELECT * FROM airline_feed WHERE {AIRLINE_RULES})"
VALID_AIRPORTS = f"(SELECT * FROM airport_feed WHERE {AIRPORT_RULES})"
VALID_PLANES = f"(SELECT * FROM plane_feed WHERE {PLANE_RULES})"
VALID_ROUTES = f"(SELECT * FROM route_feed WHERE {ROUTE_RULES})"

CURRENT_AIRLINES = build_latest_records_sql(VALID_AIRLINES, "airline_id")
CURRENT_AIRPORTS = build_latest_records_sql(VALID_AIRPORTS, "airport_id")
CURRENT_PLANES = build_latest_records_sql(VALID_PLANES, "name")
CURRENT_ROUTES = build_latest_records_sql(VALID_ROUTES, ROUTE_KEY)

# Parses a CSV line into a list of unquoted, unescaped field values.
CSV_FIELDS_EXPR = r"""[
    nullif(CASE WHEN field[1] = '"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END, '')
    FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
]"""
