"""DuckDB reference queries for the `anomalies` jobs."""

from loadloom.plans.common_sql import DEDUPED_ENERGY, DEDUPED_WEATHER, ON_FULL_HOUR

LOAD_SPIKES = f"""
WITH loads AS (FROM ({DEDUPED_ENERGY}) WHERE isfinite(load_mw)),
usual AS (
    SELECT area, centre AS timestamp, median(load_mw) AS usual_mw
    FROM (SELECT *, timestamp + to_hours(unnest([-3, -2, -1, 1, 2, 3])) AS centre FROM loads)
    GROUP BY area, centre HAVING count(*) >= 3)
SELECT area, timestamp, load_mw, usual_mw,
       CASE WHEN load_mw > usual_mw THEN 'spike' WHEN load_mw > 0 THEN 'dip' ELSE 'dropout' END
           AS kind
FROM loads JOIN usual USING (area, timestamp)
WHERE abs(load_mw - usual_mw) > 0.3 * abs(usual_mw)"""

STUCK_SENSOR_RUNS = f"""
SELECT area, city, measure, value, min(timestamp) AS first_time, max(timestamp) AS last_time,
       count(*) AS n_hours
FROM (SELECT *, timestamp - to_hours(row_number() OVER w) AS run
      FROM (UNPIVOT (FROM ({DEDUPED_WEATHER}) WHERE {ON_FULL_HOUR})
            ON temp_c, humidity_pct, wind_speed_kmh, pressure_hpa INTO NAME measure VALUE value)
      WINDOW w AS (PARTITION BY area, city, measure, value ORDER BY timestamp))
GROUP BY area, city, measure, value, run HAVING n_hours >= 4"""
