"""DuckDB reference queries over the archive tables for the exact values that ``estimates`` approximates."""

from skyledger.sources.archive_sql import VALID_ROUTES, ROUTE_KEY

EXACT_GOLD_GROWTH = f"""
SELECT batch_date, count(*) AS good_rows, count(DISTINCT ({ROUTE_KEY})) AS batch_keys,
       sum(count_if(is_new)) OVER (ORDER BY batch_date) AS gold_keys
FROM (SELECT *, row_number() OVER (PARTITION BY {ROUTE_KEY} ORDER BY batch_date) = 1 AS is_new FROM {VALID_ROUTES})
GROUP BY batch_date
ORDER BY batch_date
"""

SORTED_ARRIVAL_DELAYS = """
SELECT dataset, list_sort(list(date_sub('second', batch_date::TIMESTAMP, received_at))) AS delays
FROM (SELECT 'airline' AS dataset, batch_date, received_at FROM airline_feed
      UNION ALL SELECT 'airport', batch_date, received_at FROM airport_feed
      UNION ALL SELECT 'plane', batch_date, received_at FROM plane_feed
      UNION ALL SELECT 'route', batch_date, received_at FROM route_feed)
WHERE received_at::DATE > batch_date
GROUP BY dataset
"""

ROUTE_CODE_COUNTS = f"""
SELECT column_name, code, count(*) AS exact_rows
FROM route_feed UNPIVOT (code FOR column_name IN ({ROUTE_KEY}))
GROUP BY column_name, code
"""
