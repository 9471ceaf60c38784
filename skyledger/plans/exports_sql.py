"""DuckDB queries that reproduce the results of ``exports`` from the archive tables."""

from skyledger.sources.archive_sql import CLEAN_AIRLINE_COLUMNS, CURRENT_AIRLINES

EXPORTED_AIRLINES = f"""
SELECT airline_id, nullif(name, '') AS name, nullif(alias, '') AS alias, nullif(iata, '') AS iata,
       nullif(icao, '') AS icao, nullif(callsign, '') AS callsign, nullif(country, '') AS country,
       nullif(active, '') AS active, batch_date AS load_date
FROM (SELECT {CLEAN_AIRLINE_COLUMNS}, batch_date FROM {CURRENT_AIRLINES})
"""

STORED_ROWS_BY_MODE = """
SELECT file_format, save_mode, count(batch_date) AS stored_rows,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM (SELECT file_format, unnest(['overwrite', 'append', 'ignore', 'error']) AS save_mode
      FROM (VALUES ('csv'), ('parquet'), ('other')) AS formats (file_format))
LEFT JOIN airline_feed
       ON file_format <> 'other'
      AND (save_mode = 'append' OR (save_mode = 'overwrite') = (batch_date >= DATE '2024-04-01'))
GROUP BY file_format, save_mode
"""
