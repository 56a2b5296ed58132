"""DuckDB SQL equivalents of the jobs in `dashboards`."""

from loadloom.plans.common_sql import (
    DAY_TYPE,
    DEDUPED_ENERGY,
    ON_FULL_HOUR,
    local_time_sql,
)
from loadloom.plans.store_sql import FINITE_HOURS

LOAD_WEATHER_SERIES = f"""
SELECT area, timestamp, load_mw, temp_c, {DAY_TYPE} AS day_type
FROM ({FINITE_HOURS}) WHERE coalesce(load_mw, temp_c) IS NOT NULL"""

DASHBOARD_ROLLUPS = f"""
SELECT area, grain, date_trunc(grain, timestamp)::DATE AS period_start, count(*) AS n_hours,
       avg(load_mw) AS load_mean, min(load_mw) AS load_min, max(load_mw) AS load_max,
       avg(temp_c) AS temp_mean
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({FINITE_HOURS})) GROUP BY ALL"""

DAY_OFF_ANNOTATIONS = f"""
WITH off_hours AS (
    SELECT *, (lag(timestamp) OVER (PARTITION BY area ORDER BY timestamp) + INTERVAL 1 HOUR)
              IS DISTINCT FROM timestamp AS starts
    FROM ({FINITE_HOURS}) WHERE 1 IN (is_weekend, is_holiday))
SELECT area, min(timestamp) AS start_time, max(timestamp) + INTERVAL 1 HOUR AS end_time,
       count(*) AS n_hours, count(*) FILTER (is_holiday = 1) AS holiday_hours,
       avg(load_mw) AS load_mean
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY area ORDER BY timestamp) AS run FROM off_hours)
GROUP BY area, run"""

DAILY_ENERGY_SUMMARY = f"""
SELECT area, {local_time_sql("timestamp")}::DATE AS local_date,
       ((epoch(timezone('Europe/Vienna', (local_date + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Vienna', local_date::TIMESTAMP))) / 3600)::INT AS hours_in_day,
       count(load_mw)::INT AS load_hours, sum(load_mw) AS load_mwh, sum(solar_mw) AS solar_mwh,
       sum(wind_mw) AS wind_mwh, max(load_mw) AS peak_mw,
       first(timestamp ORDER BY load_mw DESC, timestamp) FILTER (load_mw IS NOT NULL) AS peak_time
FROM ({DEDUPED_ENERGY}) WHERE {ON_FULL_HOUR} GROUP BY area, local_date"""
