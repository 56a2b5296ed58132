"""DuckDB SQL equivalents of the jobs in `balance`."""

from loadloom.plans.common_sql import (
    DEDUPED_ENERGY,
    ON_FULL_HOUR,
    PLAUSIBLE_TEMPERATURES,
    expand_template,
)

LOAD_DURATION_CURVE = f"""
SELECT area, year, measure, len(powers) AS n_hours, percent::INT AS percent,
       powers[floor(place)::INT] * (1 - place % 1) + powers[ceil(place)::INT] * (place % 1) AS mw
FROM (SELECT *, 1 + percent * (len(powers) - 1) / 100 AS place
      FROM (SELECT area, year, measure, list(mw ORDER BY mw DESC) AS powers,
                   unnest([1, 99] || range(0, 101, 5)) AS percent
            FROM (SELECT area, year(timestamp)::INT AS year,
                         unnest(['load_mw', 'residual_mw']) AS measure,
                         unnest([load_mw, load_mw - solar_mw - wind_mw]) AS mw
                  FROM ({DEDUPED_ENERGY}) WHERE {ON_FULL_HOUR})
            WHERE isfinite(mw) GROUP BY area, year, measure))"""

_WEIGHTED_PRICE_TEMPLATE = """sum(@_mw * price_day_ahead) FILTER (isfinite(@_mw))
    / nullif(sum(@_mw) FILTER (isfinite(@_mw)), 0) AS @_price"""

CAPTURE_PRICES = f"""
SELECT area, date_trunc('month', timestamp)::DATE AS month_start, count(*) AS n_hours,
       avg(price_day_ahead) AS base_price, {expand_template(_WEIGHTED_PRICE_TEMPLATE, ("load", "solar", "wind"))}
FROM ({DEDUPED_ENERGY}) WHERE {ON_FULL_HOUR} AND isfinite(price_day_ahead)
GROUP BY area, month_start"""

HEATING_ENERGY = f"""
WITH days AS (
    FROM (SELECT area, timestamp::DATE AS day, sum(load_mw) AS used FROM ({DEDUPED_ENERGY})
          WHERE {ON_FULL_HOUR} AND isfinite(load_mw) GROUP BY area, day HAVING count(*) = 24)
    JOIN (SELECT area, timestamp::DATE AS day, greatest(15 - avg(temp_c), 0) AS cold
          FROM ({PLAUSIBLE_TEMPERATURES}) GROUP BY area, day) USING (area, day))
SELECT area, date_trunc('month', day)::DATE AS month_start, worth AS mwh_per_degree_day,
       count(*) AS n_days, sum(cold) AS degree_days, sum(used) AS load_mwh,
       sum(cold * worth) AS heating_mwh
FROM days
JOIN (SELECT area, CASE WHEN min(cold) < max(cold) THEN regr_slope(used, cold) END AS worth
      FROM days GROUP BY area) USING (area)
GROUP BY area, month_start, worth"""
