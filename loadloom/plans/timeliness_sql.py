"""DuckDB SQL equivalents of the `timeliness` jobs."""

from loadloom.plans.common_sql import ENERGY_ROWS, IN_PERIOD, WEATHER_ROWS

DELIVERY_LATENESS = f"""
SELECT source, area, count(*) AS n_rows, count(*) FILTER (delay >= 1) AS n_late,
       count(*) FILTER (delay >= 24) AS n_day_late, count(*) FILTER (delay >= 168) AS n_week_late,
       count(*) FILTER (delay >= 720) AS n_month_late, max(delay) AS max_delay_hours
FROM (SELECT source, area, date_sub('hour', timestamp, max(timestamp) OVER w) AS delay
      FROM (SELECT 'energy_raw' AS source, area, '' AS city, row_id, timestamp FROM ({ENERGY_ROWS})
            UNION ALL SELECT 'weather_raw', area, city, row_id, timestamp FROM ({WEATHER_ROWS}))
      WHERE timestamp IS NOT NULL WINDOW w AS (PARTITION BY source, area, city ORDER BY row_id))
GROUP BY source, area"""

LOAD_REVISIONS = f"""
SELECT area, timestamp, count(*) AS n_rows, first(load_actual ORDER BY row_id) AS first_mw,
       last(load_actual ORDER BY row_id) AS latest_mw, latest_mw - first_mw AS revision_mw
FROM ({ENERGY_ROWS}) WHERE {IN_PERIOD}
GROUP BY area, timestamp HAVING first_mw IS DISTINCT FROM latest_mw"""
