"""DuckDB SQL equivalent of the forecast hours and features in `next_day`, without predictions."""

from loadloom.plans.almanac_sql import HOLIDAY_DATES, SUN_DAYS
from loadloom.plans.common_sql import ON_FULL_HOUR
from loadloom.plans.hourly_sql import ENERGY_HOURLY

NEXT_DAY_FEATURES = f"""
WITH past AS (
    SELECT area, timestamp, load_mw FROM ({ENERGY_HOURLY})
    WHERE {ON_FULL_HOUR} AND isfinite(load_mw)),
hours AS (
    SELECT area, NULL::INT AS horizon, timestamp FROM past
    UNION ALL
    SELECT area, horizon::INT, last + to_hours(horizon)
    FROM (SELECT area, max(timestamp) AS last, unnest(range(1, 25)) AS horizon
          FROM past GROUP BY area)),
features AS (
    SELECT h.*, hour(h.timestamp)::INT AS hour, month(h.timestamp)::INT AS month,
           (isodow(h.timestamp) - 1)::INT AS weekday, (isodow(h.timestamp) > 5)::INT AS is_weekend,
           (o.date IS NOT NULL)::INT AS is_holiday, s.seconds / 3600 AS daylight_hours,
           d.load_mw AS load_lag_24, w.load_mw AS load_lag_168
    FROM hours h
    LEFT JOIN ({HOLIDAY_DATES}) o ON o.area = h.area AND o.date = h.timestamp::DATE
    LEFT JOIN ({SUN_DAYS}) s ON s.area = h.area AND s.day = h.timestamp::DATE
    LEFT JOIN past d ON d.area = h.area AND d.timestamp + INTERVAL 24 HOUR = h.timestamp
    LEFT JOIN past w ON w.area = h.area AND w.timestamp + INTERVAL 168 HOUR = h.timestamp)
SELECT *, (SELECT count(daylight_hours + load_lag_24 + load_lag_168)
           FROM features WHERE horizon IS NULL) AS n_train
FROM features WHERE horizon IS NOT NULL"""
