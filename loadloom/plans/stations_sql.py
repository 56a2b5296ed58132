"""DuckDB SQL equivalents of the `stations` jobs."""

from loadloom.plans.common_sql import (
    DEDUPED_ENERGY,
    DEDUPED_WEATHER,
    PLAUSIBLE_TEMPERATURES,
    correlation_sql,
)

_DEVIATIONS = """
SELECT area, city, count(*) AS n, avg(off) AS bias_c, sqrt(avg(off * off)) AS rms_c,
       max(abs(off)) AS max_abs_c
FROM (SELECT area, city, temp_c - avg(temp_c) OVER w AS off FROM readings
      WINDOW w AS (PARTITION BY area, timestamp) QUALIFY count(*) OVER w > 1)
GROUP BY area, city"""

STATION_TEMPERATURE_BIAS = f"""
WITH readings AS (FROM ({DEDUPED_WEATHER}) WHERE temp_c IS NOT NULL) {_DEVIATIONS}"""

OUTAGE_ADJUSTED_TEMPERATURE = f"""
WITH readings AS ({PLAUSIBLE_TEMPERATURES})
SELECT area, timestamp, count(*) AS n_stations, avg(temp_c) AS temp_c,
       avg(temp_c) - avg(coalesce(bias_c, 0)) AS adjusted_c
FROM readings LEFT JOIN ({_DEVIATIONS}) USING (area, city)
GROUP BY area, timestamp"""

STATION_LOAD_SENSITIVITY = f"""
SELECT area, city, count(*) AS n, {correlation_sql("load_mw", "temp_c")} AS r,
       CASE WHEN min(temp_c) < max(temp_c) THEN regr_slope(load_mw, temp_c) END AS mw_per_degree
FROM ({PLAUSIBLE_TEMPERATURES}) JOIN ({DEDUPED_ENERGY}) USING (area, timestamp)
WHERE isfinite(load_mw) GROUP BY area, city"""
