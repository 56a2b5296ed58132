"""DuckDB SQL equivalents of the jobs in `features`."""

from loadloom.plans.almanac_sql import (
    CALENDAR_HOURLY,
    DAYLIGHT_HOURLY,
    DAYLIGHT_LOCAL_HOURLY,
    HOLIDAY_DATES,
)
from loadloom.plans.common_sql import (
    FIELDS,
    ON_FULL_HOUR,
    WEATHER_COLUMNS,
    expand_template,
)
from loadloom.plans.hourly_sql import (
    ENERGY_HOURLY,
    WEATHER_MEAN_HOURLY,
    WEATHER_WIDE_HOURLY,
)

FEATURES_HOURLY = f"""
SELECT * FROM ({ENERGY_HOURLY})
LEFT JOIN ({WEATHER_MEAN_HOURLY}) USING (area, timestamp)
LEFT JOIN ({DAYLIGHT_HOURLY}) USING (area, timestamp)
LEFT JOIN ({CALENDAR_HOURLY}) USING (area, timestamp)"""

FEATURES_HOURLY_V2 = f"""
SELECT * FROM ({ENERGY_HOURLY})
LEFT JOIN ({WEATHER_WIDE_HOURLY}) USING (area, timestamp)
LEFT JOIN ({DAYLIGHT_LOCAL_HOURLY}) USING (area, timestamp)
LEFT JOIN ({CALENDAR_HOURLY}) USING (area, timestamp)"""

MERGE_REPORT = f"""
WITH features AS ({FEATURES_HOURLY_V2}),
gaps AS (
    UNPIVOT (SELECT area, count(*) - count(COLUMNS(* EXCLUDE (area))) FROM features GROUP BY area)
    ON COLUMNS(* EXCLUDE (area)) INTO NAME column_name VALUE n_missing),
extent AS (
    SELECT area, count(*) AS n_rows, min(timestamp) AS first_time, max(timestamp) AS last_time
    FROM features GROUP BY area)
SELECT area,
       row_number() OVER (PARTITION BY area ORDER BY n_missing DESC, column_name)::INT AS rank,
       column_name, n_missing, n_rows, first_time, last_time
FROM gaps JOIN extent USING (area) QUALIFY rank <= 15"""

FEATURE_COVERAGE = f"""
SELECT *, (area, year(month_start)) IN (SELECT (area, year(date)) FROM ({HOLIDAY_DATES}))
              AS holidays_listed
FROM (SELECT area, date_trunc('month', timestamp)::DATE AS month_start, count(*) AS n_hours,
             count(load_mw + solar_mw + wind_mw) AS n_energy,
             count({expand_template("@", WEATHER_COLUMNS, " + ")}) AS n_weather, count(daylight_seconds) AS n_daylight,
             count({expand_template("@", FIELDS, " + ")}) AS n_complete
      FROM ({FEATURES_HOURLY}) WHERE {ON_FULL_HOUR} GROUP BY area, month_start)"""
