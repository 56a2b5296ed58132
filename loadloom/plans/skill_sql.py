"""DuckDB SQL equivalents of the `skill` jobs."""

from loadloom.plans.common_sql import ON_FULL_HOUR, local_time_sql
from loadloom.plans.hourly_sql import ENERGY_HOURLY
from loadloom.plans.provider_sql import FORECAST_PAIRS

FORECAST_COMPARISON = f"""
WITH pairs AS ({FORECAST_PAIRS}),
hours AS (
    SELECT p.area, date_trunc('week', p.timestamp) AS week, abs(p.residual) AS own,
           abs(b.load_mw - p.y) AS rival
    FROM pairs p
    JOIN ({ENERGY_HOURLY}) b
      ON b.area = p.area AND b.timestamp + INTERVAL 168 HOUR = p.timestamp AND isfinite(b.load_mw)),
areas AS (
    SELECT area, count(*) AS n_hours, count(DISTINCT week) AS n_weeks, avg(own) AS mae,
           avg(rival) AS rival_mae, avg(own - rival) AS difference
    FROM hours GROUP BY area),
weeks AS (
    SELECT area, sum(own - rival - difference) AS surprise
    FROM hours JOIN areas USING (area) GROUP BY area, week)
SELECT areas.*, sqrt(squares * n_weeks / nullif(n_weeks - 1, 0)) / n_hours AS standard_error,
       CASE WHEN n_weeks < 10 OR abs(difference) <= 2.262 * standard_error THEN 'undecided'
            WHEN difference < 0 THEN 'better' ELSE 'worse' END AS verdict
FROM areas
JOIN (SELECT area, sum(surprise ** 2) AS squares FROM weeks GROUP BY area) USING (area)"""

DAILY_PEAK_ERRORS = f"""
SELECT *, forecast_peak_mw - peak_mw AS error_mw,
       date_diff('hour', peak_time, forecast_peak_time) AS error_hours,
       n_hours * 3600 = epoch(timezone('Europe/Vienna', (local_date + 1)::TIMESTAMP))
                      - epoch(timezone('Europe/Vienna', local_date::TIMESTAMP)) AS complete
FROM (SELECT area, {local_time_sql("timestamp")}::DATE AS local_date, count(*) AS n_hours,
             max(y) AS peak_mw, first(timestamp ORDER BY y DESC, timestamp) AS peak_time,
             max(yhat) AS forecast_peak_mw,
             first(timestamp ORDER BY yhat DESC, timestamp) AS forecast_peak_time
      FROM ({FORECAST_PAIRS}) WHERE {ON_FULL_HOUR} GROUP BY area, local_date)"""
