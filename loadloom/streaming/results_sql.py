"""DuckDB SQL for the expected result of each streaming job once all input is processed."""

from loadloom.plans.common_sql import (
    IMPLAUSIBLE_WEATHER,
    DEDUPED_ENERGY,
    DEDUPED_WEATHER,
    WEATHER_COLUMNS,
    WEATHER_ROWS,
    expand_template,
    error_metrics_sql,
    finite_or_null_sql,
)
from loadloom.plans.features_sql import FEATURES_HOURLY
from loadloom.plans.hourly_sql import LOAD_LAG_SUBQUERIES
from loadloom.plans.ingest_sql import WEATHER_TREE_INGEST
from loadloom.plans.store_sql import LATEST_WRITES

STREAM_ENERGY_HOURLY = (
    f"SELECT * EXCLUDE (load_forecast, price_day_ahead) FROM ({DEDUPED_ENERGY})"
)

STREAM_FORECAST_ERROR = f"""
SELECT area, timestamp::DATE AS date, count(*) AS n,
       {error_metrics_sql("load_mw", "load_forecast", "bias", "mae", "rmse", "rmae")}
FROM ({DEDUPED_ENERGY}) WHERE isfinite(load_mw) AND isfinite(load_forecast) GROUP BY area, date"""

STREAM_WEATHER_FILES = f"""
SELECT area, timestamp, count(*) AS n_stations, {expand_template("avg(@) AS @", WEATHER_COLUMNS)}
FROM ({WEATHER_TREE_INGEST}) GROUP BY area, timestamp"""

_IMPLAUSIBLE_COUNTS = ", ".join(
    f"count(*) FILTER ({rule}) AS bad_{name}"
    for name, rule in IMPLAUSIBLE_WEATHER.items()
)

STREAM_WEATHER_QUALITY = f"""
SELECT area, coalesce(strftime(timestamp, '%Y-%m-%d'), 'invalid') AS day, count(*) AS n_rows,
       count(*) - count(temp + rhum + prcp + wspd + pres) AS n_incomplete, {_IMPLAUSIBLE_COUNTS}
FROM ({WEATHER_ROWS}) GROUP BY area, day"""

STREAM_STATION_UPTIME = f"""
WITH instants AS (
    SELECT *, (timestamp - lag(timestamp) OVER (PARTITION BY area, city ORDER BY timestamp)
               <= INTERVAL 1 HOUR) IS NOT TRUE AS starts
    FROM (SELECT DISTINCT area, city, timestamp FROM ({WEATHER_ROWS}) WHERE timestamp IS NOT NULL))
SELECT area, city, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS n_instants
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY area, city ORDER BY timestamp) AS run
      FROM instants)
GROUP BY area, city, run"""

STREAM_LOAD_WEATHER_JOIN = f"""
SELECT area, timestamp, load_mw, solar_mw, wind_mw, count(city) AS n_stations,
       {expand_template("avg(@) AS @", WEATHER_COLUMNS)}
FROM ({DEDUPED_ENERGY}) LEFT JOIN ({DEDUPED_WEATHER}) USING (area, timestamp) GROUP BY ALL"""

FEATURES_INCREMENTAL_REFRESH = FEATURES_HOURLY

STREAM_LAG_FEATURES = f"""
WITH hours AS (
    SELECT area, _time AS timestamp, {finite_or_null_sql("_value")} AS load_mw
    FROM ({LATEST_WRITES}) WHERE _measurement = 'features_hourly' AND _field = 'load_mw')
SELECT *, {LOAD_LAG_SUBQUERIES} FROM hours h"""

STORE_UPSERT = LATEST_WRITES
