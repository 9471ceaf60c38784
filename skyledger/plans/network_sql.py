"""DuckDB equivalents of the ``network`` jobs, run against the archive tables."""

from skyledger.sources.archive_sql import VALID_ROUTES

_GRAPH_CTES = rf"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT src_airport AS src, dest_airport AS dest FROM {VALID_ROUTES}
    WHERE src_airport <> dest_airport AND '\N' NOT IN (src_airport, dest_airport)
), airports AS MATERIALIZED (
    SELECT airport, count(src) AS out_links, count(*) OVER () AS n
    FROM (SELECT src AS airport FROM links UNION SELECT dest FROM links) LEFT JOIN links ON src = airport
    GROUP BY airport
)"""

ONE_STOP_ALTERNATIVES_SQL = f"""{_GRAPH_CTES}
SELECT src AS src_airport, dest AS dest_airport, count(via) AS vias, min(via) AS first_via
FROM links
LEFT JOIN (SELECT a.src, a.dest AS via, b.dest FROM links AS a JOIN links AS b ON b.src = a.dest) USING (src, dest)
GROUP BY src, dest
"""

CONNECTED_COMPONENTS_SQL = f"""{_GRAPH_CTES}, both_ways AS (SELECT src, dest FROM links UNION SELECT dest, src FROM links),
labels (airport, component) USING KEY (airport) AS (
    SELECT airport, airport FROM airports
    UNION ALL
    SELECT dest, min(moved.component)
    FROM labels AS moved JOIN both_ways ON src = moved.airport JOIN recurring.labels AS known ON known.airport = dest
    WHERE moved.component < known.component
    GROUP BY dest
)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

LEGS_FROM_HUB_SQL = f"""{_GRAPH_CTES},
reached (airport, legs, previous_airport) USING KEY (airport) AS (
    (SELECT airport, 0, NULL::VARCHAR FROM airports ORDER BY out_links DESC, airport LIMIT 1)
    UNION ALL
    SELECT dest, min(legs) + 1, min(src)
    FROM reached JOIN links ON src = airport
    WHERE dest NOT IN (SELECT airport FROM recurring.reached)
    GROUP BY dest
)
SELECT airport, legs, previous_airport FROM airports LEFT JOIN reached USING (airport)
"""

_PAGERANK_ITERATION_CTES = ", ".join(
    f"""scores_{iteration + 1} AS MATERIALIZED (
    SELECT airports.*, 0.15 / n + 0.85 * (coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores_{iteration} WHERE out_links = 0) / n) AS score
    FROM airports
    LEFT JOIN (SELECT dest, sum(score / out_links) AS received
               FROM scores_{iteration} JOIN links ON src = airport GROUP BY dest) ON dest = airport)"""
    for iteration in range(20)
)

PAGERANK_SQL = f"""{_GRAPH_CTES}, scores_0 AS (SELECT *, 1 / n AS score FROM airports), {_PAGERANK_ITERATION_CTES}
SELECT airport, score, out_links FROM scores_20
"""
