"""DuckDB queries over the archive that return baseline predictions for the airports scored by ``imputation``."""

from skyledger.sources.archive_sql import CURRENT_AIRPORTS, build_valid_coordinates_sql


def _build_country_baseline_sql(label_expr: str) -> str:
    """Build a query for each unlabelled or holdout airport's label, its country's mode and all training labels."""
    return f"""
    WITH labelled AS (
        SELECT airport_id, country, {label_expr} AS known, known IS NOT NULL AND airport_id % 5 > 0 AS trains
        FROM {CURRENT_AIRPORTS} AS airport WHERE {build_valid_coordinates_sql("airport")}
    ), commonest AS (
        SELECT DISTINCT ON (country) country, known AS guess FROM labelled WHERE trains
        GROUP BY country, known ORDER BY count(*) DESC, known
    )
    SELECT airport_id, known, guess, (SELECT list(DISTINCT known) FROM labelled WHERE trains) AS training_labels
    FROM labelled LEFT JOIN commonest USING (country)
    WHERE NOT trains
    """


DST_BASELINE_SQL = _build_country_baseline_sql(
    "CASE WHEN dst IN ('E', 'A', 'S', 'O', 'Z', 'N') THEN dst END"
)

TIME_ZONE_BASELINE_SQL = _build_country_baseline_sql(r"nullif(tz_database, '\N')")
