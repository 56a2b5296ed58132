"""DuckDB reference queries for the `almanac` jobs that have exact results."""

from loadloom.plans.common_sql import (
    ALL_HOURS,
    LISTED_DATE,
    SUN_DATE,
    expand_template,
    local_time_sql,
)

HOLIDAY_DATES = f"""
SELECT DISTINCT area, {LISTED_DATE} AS date FROM holidays_raw WHERE date IS NOT NULL"""

CALENDAR_HOURLY = f"""
SELECT s.area, timestamp, (isodow(timestamp) - 1)::INT AS weekday,
       (isodow(timestamp) > 5)::INT AS is_weekend, (h.date IS NOT NULL)::INT AS is_holiday
FROM (SELECT area, {ALL_HOURS} AS timestamp FROM (SELECT DISTINCT area FROM energy_raw)) s
LEFT JOIN ({HOLIDAY_DATES}) h ON h.area = s.area AND h.date = timestamp::DATE"""

SUN_DAYS = f"""
SELECT area, {SUN_DATE} AS day, sunrise_avg_seconds AS sunrise, sunset_avg_seconds AS sunset,
       sunset - sunrise AS seconds
FROM sun_daily QUALIFY row_number() OVER (PARTITION BY area, day ORDER BY row_id) = 1"""

_SUN_HOURS = (
    f"SELECT area, {ALL_HOURS} AS timestamp FROM (SELECT DISTINCT area FROM sun_daily)"
)

DAYLIGHT_HOURLY = f"""
SELECT s.area, timestamp, seconds / 3600 AS daylight_hours, seconds AS daylight_seconds
FROM ({_SUN_HOURS}) s LEFT JOIN ({SUN_DAYS}) d ON d.area = s.area AND day = timestamp::DATE"""

_FILL_TEMPLATE = "coalesce(last_value(@ IGNORE NULLS) OVER up, last_value(@ IGNORE NULLS) OVER down) AS @"

DAYLIGHT_LOCAL_HOURLY = f"""
SELECT area, timestamp, seconds / 3600 AS daylight_hours, seconds AS daylight_seconds,
       (clock - sunrise) / 3600 AS hours_since_sunrise,
       (sunset - clock) / 3600 AS hours_until_sunset,
       (sunrise <= clock AND clock < sunset)::INT AS is_daylight
FROM (SELECT s.area, timestamp, hour(wall) * 3600 AS clock,
             {expand_template(_FILL_TEMPLATE, ("sunrise", "sunset", "seconds"))}
      FROM (SELECT *, {local_time_sql("timestamp")} AS wall FROM ({_SUN_HOURS})) s
      LEFT JOIN ({SUN_DAYS}) d ON d.area = s.area AND day = wall::DATE
      WINDOW up AS (PARTITION BY s.area ORDER BY timestamp),
             down AS (PARTITION BY s.area ORDER BY timestamp DESC))
WHERE sunrise IS NOT NULL AND sunset IS NOT NULL"""
