"""DuckDB SQL equivalents of the jobs in `training`."""

from loadloom.plans.common_sql import (
    FIELDS,
    SPLIT,
    expand_template,
    error_metrics_sql,
    finite_or_null_sql,
)
from loadloom.plans.features_sql import FEATURES_HOURLY_V2
from loadloom.plans.store_sql import STORE_FEATURE_TABLE

_LAGS = ("load_lag_1", "load_lag_24", "load_lag_168")
_NUMERIC_COLUMNS = (*FIELDS, "hour", "month", *_LAGS)


def _with_lags(hourly_sql: str) -> str:
    return f"""
    SELECT *, hour(timestamp)::INT AS hour, month(timestamp)::INT AS month,
           {expand_template("lag(load_mw, @) OVER w AS load_lag_@", (1, 24, 168))}, {SPLIT} AS split
    FROM ({hourly_sql}) WINDOW w AS (PARTITION BY area ORDER BY timestamp)"""


_LAGGED = f"""
SELECT * FROM ({_with_lags(STORE_FEATURE_TABLE)}) WHERE {expand_template("@ IS NOT NULL", _LAGS, " AND ")}"""

TRAINING_TABLE = f"{_LAGGED} AND pressure_hpa + solar_mw + wind_mw IS NOT NULL"

_USABLE = (
    f"{TRAINING_TABLE} AND {expand_template('isfinite(@)', _NUMERIC_COLUMNS, ' AND ')}"
)

FEATURE_VECTORS = f"""
SELECT area, timestamp, split, load_mw AS label, [{expand_template("@", _NUMERIC_COLUMNS[1:])}] AS features
FROM ({_USABLE})"""

_DETAILED_COLUMNS = (
    *("load_mw", "solar_mw", "wind_mw", "daylight_hours", "daylight_seconds"),
    *("weekday", "is_weekend", "is_holiday"),
    *(f"temp_c_{suffix}" for suffix in (*range(1, 10), "mean", "std")),
    *("hour", "month", "load_lag_24", "load_lag_168"),
)

TRAINING_TABLE_V2 = f"""
SELECT area, timestamp, split, {expand_template("@", _DETAILED_COLUMNS)}
FROM ({_with_lags(FEATURES_HOURLY_V2)}) WHERE {expand_template("isfinite(@)", _DETAILED_COLUMNS, " AND ")}"""

_COUNTS = [
    ("table", "rows", "count(*)"),
    *((name, "missing", f"count(*) - count({name})") for name in _NUMERIC_COLUMNS),
]
_STATISTICS = [
    (name, metric, f"{function}({finite_or_null_sql(name)})")
    for name in FIELDS[:8]
    for metric, function in zip(
        ("count", "mean", "std", "min", "max"),
        ("count", "avg", "stddev_samp", "min", "max"),
        strict=True,
    )
]
_REPORT_LINES = "\nUNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{subject}' AS subject, '{metric}' AS metric, "
    f"({sql})::DOUBLE AS value FROM rows_{stage}"
    for stage, checks in (("before", _COUNTS), ("after", _COUNTS + _STATISTICS))
    for subject, metric, sql in checks
)

TRAINING_REPORT = f"""
WITH rows_before AS MATERIALIZED ({_LAGGED}), rows_after AS MATERIALIZED ({TRAINING_TABLE})
{_REPORT_LINES}"""

NAIVE_LAG_BASELINES = f"""
SELECT area, baseline, count(*) AS n, {error_metrics_sql("load_mw", "forecast", "mae", "rmse", "rmae")}
FROM (UNPIVOT ({_USABLE} AND split = 'test') ON {expand_template("@", _LAGS)}
      INTO NAME baseline VALUE forecast)
GROUP BY area, baseline"""
