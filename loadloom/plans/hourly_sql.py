"""DuckDB SQL equivalents of the `hourly` jobs."""

from loadloom.plans.common_sql import (
    DEDUPED_ENERGY,
    DEDUPED_WEATHER,
    ON_FULL_HOUR,
    WEATHER_COLUMNS,
    expand_template,
)

ENERGY_HOURLY = (
    f"SELECT area, timestamp, load_mw, solar_mw, wind_mw FROM ({DEDUPED_ENERGY})"
)

WEATHER_CITY_HOURLY = f"SELECT * EXCLUDE (province) FROM ({DEDUPED_WEATHER})"

WEATHER_MEAN_HOURLY = f"""
SELECT area, timestamp, {expand_template("avg(@) AS @", WEATHER_COLUMNS)} FROM ({DEDUPED_WEATHER}) GROUP BY ALL"""

WEATHER_WIDE_HOURLY = f"""
SELECT area, timestamp, {expand_template("max(t) FILTER (province = @) AS temp_c_@", range(1, 10))},
       avg(t) AS temp_c_mean, stddev_pop(t) AS temp_c_std
FROM (SELECT area, timestamp, province, avg(temp_c) AS t
      FROM ({DEDUPED_WEATHER}) WHERE province BETWEEN 1 AND 9 GROUP BY ALL)
GROUP BY area, timestamp"""

_FILL_TEMPLATE = (
    "coalesce(last_value(@ IGNORE NULLS) OVER up, last_value(@ IGNORE NULLS) OVER down)"
)

WEATHER_GAP_FILL = f"""
WITH kept AS (SELECT *, true AS seen FROM ({DEDUPED_WEATHER}) WHERE {ON_FULL_HOUR}),
spine AS (
    SELECT area, city,
           unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
    FROM kept GROUP BY area, city)
SELECT area, city, timestamp, {expand_template(_FILL_TEMPLATE + " AS @", WEATHER_COLUMNS)}, seen IS NOT NULL AS observed,
       {expand_template(f"(@ IS NULL AND {_FILL_TEMPLATE} IS NOT NULL)::INT", WEATHER_COLUMNS, " + ")} AS n_filled
FROM spine LEFT JOIN kept USING (area, city, timestamp)
WINDOW up AS (PARTITION BY area, city ORDER BY timestamp),
       down AS (PARTITION BY area, city ORDER BY timestamp DESC)"""

_LAGS = (1, 24, 168)
LOAD_LAG_SUBQUERIES = expand_template(
    """(SELECT load_mw FROM hours WHERE area = h.area AND timestamp = h.timestamp - to_hours(@))
       AS load_lag_@""",
    _LAGS,
)

LOAD_LAGS_BY_TIME = f"""
WITH hours AS ({ENERGY_HOURLY})
SELECT area, timestamp, load_mw, {LOAD_LAG_SUBQUERIES},
       ({expand_template("lag(timestamp, @) OVER w + to_hours(@) <> timestamp", _LAGS, " OR ")}) IS TRUE
           AS rows_shifted
FROM hours h WINDOW w AS (PARTITION BY area ORDER BY timestamp)"""

SERIES_PREVIEW = f"""
SELECT area, row_number() OVER (PARTITION BY area ORDER BY timestamp)::INT AS position,
       * EXCLUDE (area)
FROM ({ENERGY_HOURLY}) QUALIFY position <= 5"""
