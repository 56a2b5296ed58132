"""DuckDB SQL equivalents of the `load_analysis` jobs, except for the regression."""

from loadloom.plans.almanac_sql import DAYLIGHT_LOCAL_HOURLY, HOLIDAY_DATES
from loadloom.plans.common_sql import (
    DAY_TYPE,
    FIELDS,
    DEDUPED_ENERGY,
    correlation_sql,
    expand_template,
    local_time_sql,
)
from loadloom.plans.store_sql import FINITE_HOURS

_FACTOR_CORRELATION_TEMPLATE = f"""
SELECT area, '@' AS factor, count(load_mw + @) AS n, {correlation_sql("load_mw", "@")} AS r
FROM hours GROUP BY area"""

LOAD_DRIVER_CORRELATIONS = f"""
WITH hours AS MATERIALIZED ({FINITE_HOURS})
{expand_template(_FACTOR_CORRELATION_TEMPLATE, (*FIELDS[1:], "hour", "month"), " UNION ALL ")}"""

LOAD_PROFILE_BY_DAY_TYPE = f"""
SELECT area, month, {DAY_TYPE} AS day_type, hour, count(*) AS n, avg(load_mw) AS load_mean,
       stddev_samp(load_mw) AS load_std
FROM ({FINITE_HOURS}) WHERE load_mw IS NOT NULL GROUP BY ALL"""

LOAD_TEMPERATURE_CURVE = f"""
SELECT area, floor(temp_c)::BIGINT AS temp_bin, count(*) AS n, avg(load_mw) AS load_mean,
       avg(excess) AS excess_mean
FROM (SELECT *, load_mw - avg(load_mw) OVER (PARTITION BY area, hour) AS excess
      FROM ({FINITE_HOURS}) WHERE load_mw + temp_c IS NOT NULL)
GROUP BY ALL"""

HOLIDAY_LOAD_EFFECT = f"""
WITH loads AS (
    SELECT area, timestamp::DATE AS date, load_mw FROM ({DEDUPED_ENERGY}) WHERE load_mw IS NOT NULL),
holidays AS ({HOLIDAY_DATES})
SELECT h.*, count(o.load_mw) AS n_reference, avg(o.load_mw) AS reference_mw,
       holiday_mw / nullif(avg(o.load_mw), 0) AS load_ratio
FROM (SELECT area, date, count(*) AS n_hours, avg(load_mw) AS holiday_mw
      FROM loads SEMI JOIN holidays USING (area, date) GROUP BY ALL) h
LEFT JOIN (FROM loads ANTI JOIN holidays USING (area, date)) o
       ON o.area = h.area AND abs(o.date - h.date) = 7
GROUP BY h.area, h.date, n_hours, holiday_mw"""

DAYLIGHT_LOAD_EFFECT = f"""
SELECT area, hour({local_time_sql("timestamp")})::INT AS local_hour,
       count(*) FILTER (is_daylight = 1) AS n_light, count(*) FILTER (is_daylight = 0) AS n_dark,
       avg(load_mw) FILTER (is_daylight = 1) AS light_mw,
       avg(load_mw) FILTER (is_daylight = 0) AS dark_mw, dark_mw / nullif(light_mw, 0) AS dark_ratio
FROM ({DEDUPED_ENERGY}) JOIN ({DAYLIGHT_LOCAL_HOURLY}) USING (area, timestamp)
WHERE load_mw IS NOT NULL GROUP BY area, local_hour"""

LOAD_AUTOCORRELATION = f"""
WITH hours AS ({DEDUPED_ENERGY})
SELECT a.area, lag_hours::INT AS lag_hours, count(b.load_mw) AS n,
       {correlation_sql("a.load_mw", "b.load_mw")} AS r
FROM (SELECT *, unnest(range(1, 169)) AS lag_hours FROM hours) a
LEFT JOIN (FROM hours WHERE isfinite(load_mw)) b
       ON b.area = a.area
      AND b.timestamp = CASE WHEN isfinite(a.load_mw) THEN a.timestamp - to_hours(lag_hours) END
GROUP BY a.area, lag_hours"""
