"""DuckDB SQL equivalents of the `provider` jobs."""

from loadloom.plans.almanac_sql import CALENDAR_HOURLY
from loadloom.plans.common_sql import DEDUPED_ENERGY, expand_template, error_metrics_sql
from loadloom.plans.hourly_sql import WEATHER_MEAN_HOURLY

FORECAST_PAIRS = f"""
SELECT area, timestamp, load_mw AS y, load_forecast AS yhat, yhat - y AS residual
FROM ({DEDUPED_ENERGY}) WHERE isfinite(load_mw) AND isfinite(load_forecast)"""

PROVIDER_BASELINE = f"""
SELECT area, count(*) AS n_rows, {error_metrics_sql("load_mw", "load_forecast", "mae", "rmse", "rmae")}
FROM (FROM ({DEDUPED_ENERGY}) WINDOW w AS (PARTITION BY area ORDER BY timestamp)
      QUALIFY {expand_template("lag(load_mw, @) OVER w IS NOT NULL", (1, 24, 168), " AND ")})
JOIN ({WEATHER_MEAN_HOURLY}) USING (area, timestamp)
WHERE year(timestamp) = 2019
  AND load_mw + load_forecast + solar_mw + wind_mw + pressure_hpa IS NOT NULL
GROUP BY area"""

FORECAST_RESIDUALS = f"""
SELECT area, timestamp, row_number() OVER (w ORDER BY timestamp) AS position, y, yhat, residual,
       min(least(y, yhat)) OVER w AS axis_min, max(greatest(y, yhat)) OVER w AS axis_max
FROM ({FORECAST_PAIRS}) WINDOW w AS (PARTITION BY area)"""

FORECAST_DENSITY = f"""
SELECT area, {expand_template("floor(@ / 100) * 100 AS @_from", ("y", "yhat"))}, count(*) AS n
FROM ({FORECAST_PAIRS}) GROUP BY ALL"""

FORECAST_ERROR_BREAKDOWN = f"""
SELECT area, dimension, bucket::INT AS bucket, count(*) AS n,
       {error_metrics_sql("y", "yhat", "bias", "mae", "rmse")}
FROM (SELECT *, unnest(['year', 'month', 'weekday', 'hour', 'all']) AS dimension,
             unnest([year(timestamp), month(timestamp), isodow(timestamp) - 1, hour(timestamp), 0])
                 AS bucket
      FROM ({FORECAST_PAIRS}))
GROUP BY area, dimension, bucket"""

WORST_FORECAST_HOURS = f"""
SELECT area, rank::INT AS rank, timestamp, y, yhat, residual, temp_c, is_holiday
FROM (SELECT *, row_number() OVER (PARTITION BY area ORDER BY abs(residual) DESC, timestamp) AS rank
      FROM ({FORECAST_PAIRS}) QUALIFY rank <= 10)
LEFT JOIN ({WEATHER_MEAN_HOURLY}) USING (area, timestamp)
LEFT JOIN ({CALENDAR_HOURLY}) USING (area, timestamp)"""

FORECAST_INTERVALS = f"""
WITH pairs AS (SELECT *, date_trunc('month', timestamp) AS start FROM ({FORECAST_PAIRS}))
SELECT area, timestamp, y, yhat, yhat - band[2] AS lower_mw, yhat - band[1] AS upper_mw,
       residual BETWEEN band[1] AND band[2] AS covered
FROM pairs
JOIN (SELECT area, p.start + INTERVAL 1 MONTH AS start,
             quantile_cont(residual, [(1 - 0.9::DOUBLE) / 2, (1 + 0.9::DOUBLE) / 2]) AS band
      FROM pairs p GROUP BY area, p.start HAVING count(*) >= 168) USING (area, start)"""
