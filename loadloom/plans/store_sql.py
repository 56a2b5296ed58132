"""DuckDB SQL equivalents of the `store` jobs."""

from loadloom.plans.common_sql import FIELDS, expand_template, finite_or_null_sql
from loadloom.plans.features_sql import FEATURES_HOURLY

LATEST_WRITES = """
SELECT area, _measurement, _field, timezone('UTC', _time) AS _time, _value, write_id
FROM measurements
QUALIFY row_number() OVER (
    PARTITION BY area, _measurement, _field, _time ORDER BY write_id DESC) = 1"""

STORE_FEATURE_TABLE = f"""
SELECT area, _time AS timestamp,
       {expand_template("max(_value) FILTER (_field = '@' AND NOT isnan(_value)) AS @", FIELDS)}
FROM ({LATEST_WRITES})
WHERE _measurement = 'features_hourly' AND year(_time) BETWEEN 2015 AND 2019
GROUP BY area, _time"""

FINITE_HOURS = f"""
SELECT area, timestamp, {expand_template(finite_or_null_sql("@") + " AS @", FIELDS)},
       hour(timestamp)::INT AS hour, month(timestamp)::INT AS month
FROM ({STORE_FEATURE_TABLE})"""

STORE_PUBLISH = f"""
SELECT area, timestamp AS _time, 'features_hourly' AS _measurement, _field, _value
FROM (UNPIVOT ({FEATURES_HOURLY}) ON {expand_template("@", FIELDS)} INTO NAME _field VALUE _value)"""

STORE_INVENTORY = f"""
SELECT area, _measurement, _field, sum(writes)::BIGINT AS n_writes, count(*) AS n_points,
       count(*) FILTER (versions > 1) AS n_rewritten,
       count(*) FILTER (isfinite(_value) IS NOT TRUE) AS n_not_finite,
       min(_time) AS first_time, max(_time) AS last_time
FROM ({LATEST_WRITES})
JOIN (SELECT area, _measurement, _field, timezone('UTC', _time) AS _time, count(*) AS writes,
             count(DISTINCT write_id) AS versions
      FROM measurements GROUP BY ALL) USING (area, _measurement, _field, _time)
GROUP BY area, _measurement, _field"""
