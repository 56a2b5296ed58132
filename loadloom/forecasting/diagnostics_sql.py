"""DuckDB SQL equivalents of the `diagnostics` jobs."""

from loadloom.forecasting.training_sql import FEATURE_VECTORS
from loadloom.plans.common_sql import FIELDS, correlation_sql

_NAMES = [*FIELDS, "hour", "month", "load_lag_1", "load_lag_24", "load_lag_168"]

_VALUES = f"""
SELECT area, timestamp, split, unnest({_NAMES}) AS feature, unnest(range({len(_NAMES)})) AS place,
       unnest([label] || features) AS value
FROM ({FEATURE_VECTORS})"""

FEATURE_REDUNDANCY = f"""
WITH train AS (FROM ({_VALUES}) WHERE split = 'train' AND place > 0)
SELECT a.feature, b.feature AS other, count(*) AS n, {correlation_sql("a.value", "b.value")} AS r,
       abs(r) >= 0.95 AS redundant
FROM train a JOIN train b USING (area, timestamp) WHERE a.place < b.place
GROUP BY a.feature, b.feature HAVING r IS NOT NULL"""

FEATURE_DRIFT = f"""
WITH cells AS ({_VALUES})
SELECT area, feature, n_train, count(*) AS n_test, train_mean, avg(value) AS test_mean,
       CASE WHEN low < high THEN (test_mean - train_mean) / std END AS shift,
       count(*) FILTER (value < low OR value > high) AS n_outside
FROM cells
JOIN (SELECT area, feature, count(*) AS n_train, avg(value) AS train_mean,
             stddev_samp(value) AS std, min(value) AS low, max(value) AS high
      FROM cells WHERE split = 'train' GROUP BY area, feature) USING (area, feature)
WHERE split = 'test' GROUP BY area, feature, n_train, train_mean, std, low, high"""
