"""DuckDB queries that reproduce the ``linked_loads`` results from the archive tables, with a 2024-04-01 run cutoff."""

from skyledger.sources.archive_sql import (
    CURRENT_ROUTES,
    VALID_AIRLINES,
    VALID_AIRPORTS,
    VALID_ROUTES,
    ROUTE_KEY,
    build_latest_records_sql,
)

LOADED_AND_PENDING_ROUTES_SQL = f"""
WITH carriers AS (SELECT airline_id AS id, min(received_at) AS known FROM {VALID_AIRLINES} GROUP BY id),
     airports AS (SELECT airport_id AS id, min(received_at) AS known FROM {VALID_AIRPORTS} GROUP BY id),
     judged AS MATERIALIZED (
         SELECT r.*, c.id IS NOT NULL AND s.id IS NOT NULL AND d.id IS NOT NULL AS linked,
                received_at < TIMESTAMP '2024-04-01'
                AND greatest(c.known, s.known, d.known) >= TIMESTAMP '2024-04-01' AS released
         FROM {VALID_ROUTES} AS r
         LEFT JOIN carriers AS c ON c.id = airline_id
         LEFT JOIN airports AS s ON s.id = src_airport_id
         LEFT JOIN airports AS d ON d.id = dest_airport_id)
SELECT {ROUTE_KEY}, record_id, batch_date AS load_date, released, waiting_records
FROM (SELECT {ROUTE_KEY}, count(DISTINCT record_id) FILTER (NOT linked) AS waiting_records FROM judged GROUP BY ALL)
LEFT JOIN {build_latest_records_sql("(FROM judged WHERE linked)", ROUTE_KEY)} USING ({ROUTE_KEY})
"""


def _build_dimension_sql(source_sql: str, key: str, fk_columns: str) -> str:
    return f"""(
    SELECT id, row_number() OVER (ORDER BY min(run), id) AS sk, NOT bool_or(delivered) AS placeholder
    FROM (SELECT {key} AS id, if(batch_date < DATE '2024-04-01', 1, 2) AS run, true AS delivered FROM {source_sql}
          UNION ALL SELECT unnest([{fk_columns}]), run, false FROM routes)
    WHERE id >= 0 GROUP BY id)"""


ROUTES_WITH_SURROGATE_KEYS_SQL = f"""
WITH early AS (SELECT * FROM {VALID_ROUTES} WHERE batch_date < DATE '2024-04-01'),
     routes AS MATERIALIZED (
         SELECT *, 1 AS run FROM {build_latest_records_sql("early", ROUTE_KEY)} UNION ALL SELECT *, 2 FROM {CURRENT_ROUTES}),
     carriers AS {_build_dimension_sql(VALID_AIRLINES, "airline_id", "airline_id")},
     airports AS {_build_dimension_sql(VALID_AIRPORTS, "airport_id", "src_airport_id, dest_airport_id")}
SELECT {ROUTE_KEY}, coalesce(c.sk, 0) AS airline_sk, coalesce(s.sk, 0) AS src_sk, coalesce(d.sk, 0) AS dest_sk,
       (c.placeholder IS TRUE)::INT + (s.placeholder IS TRUE)::INT + (d.placeholder IS TRUE)::INT AS placeholders
FROM routes
LEFT JOIN carriers AS c ON c.id = airline_id
LEFT JOIN airports AS s ON s.id = src_airport_id
LEFT JOIN airports AS d ON d.id = dest_airport_id
WHERE run = 2
"""
