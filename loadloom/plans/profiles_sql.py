"""DuckDB SQL equivalents of the `profiles` jobs."""

from collections.abc import Iterable
from itertools import combinations

from loadloom.plans.common_sql import (
    ENERGY_ROWS,
    GENERATION_COLUMNS,
    IMPLAUSIBLE_WEATHER,
    LISTED_DATE,
    DAY_LENGTH_MINUTES,
    RAW_ENERGY_COLUMNS,
    RAW_WEATHER_COLUMNS,
    WEATHER_ROWS,
    correlation_sql,
    expand_template,
    parse_timestamp_sql,
)

_Metric = tuple[str, str, str]

_DISTRIBUTION_TEMPLATES = {
    "mean": "avg(@)",
    "std": "stddev_samp(@)",
    "min": "min(@)",
    "p25": "quantile_cont(@, 0.25)",
    "p50": "quantile_cont(@, 0.5)",
    "p75": "quantile_cont(@, 0.75)",
    "max": "max(@)",
}


def _count_metric(subject: str, metric: str, condition: str) -> _Metric:
    return subject, metric, f"count(*) FILTER ({condition})"


def _missing_metrics(columns: Iterable[str]) -> list[_Metric]:
    return [_count_metric(name, "missing", f"{name} IS NULL") for name in columns]


def _summary_metrics(columns: Iterable[str]) -> list[_Metric]:
    templates = {"count": "count(@)"} | _DISTRIBUTION_TEMPLATES
    return [
        (c, name, expand_template(sql, [c]))
        for c in columns
        for name, sql in templates.items()
    ]


def _correlation_metrics(columns: Iterable[str]) -> list[_Metric]:
    return [
        (f"{a}~{b}", "corr", correlation_sql(a, b)) for a, b in combinations(columns, 2)
    ]


def _build_report_sql(table: str, metrics: Iterable[_Metric]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT area, '{subject}' AS subject, '{metric}' AS metric, ({sql})::DOUBLE AS value "
        f"FROM {table} GROUP BY area"
        for subject, metric, sql in metrics
    )


_TIMESTAMP_COLUMNS = ("utc_timestamp", "cet_cest_timestamp")
_ENERGY_METRICS = [
    *_missing_metrics([*_TIMESTAMP_COLUMNS, *RAW_ENERGY_COLUMNS]),
    *(
        _count_metric(name, "invalid", f"{parse_timestamp_sql(name)} IS NULL")
        for name in _TIMESTAMP_COLUMNS
    ),
    *(
        _count_metric(name, "negative", f"{name} < 0")
        for name in ("load_actual", *GENERATION_COLUMNS)
    ),
    *_summary_metrics([*RAW_ENERGY_COLUMNS, "load_difference"]),
    *_correlation_metrics(["load_actual", "price_day_ahead", *GENERATION_COLUMNS]),
]

ENERGY_REPORT = f"""
WITH raw AS MATERIALIZED (
    SELECT *, load_actual - load_forecast AS load_difference FROM ({ENERGY_ROWS}))
{_build_report_sql("raw", _ENERGY_METRICS)}"""

_WEATHER_METRICS = [
    ("table", "rows", "count(*)"),
    ("table", "cities", "count(DISTINCT city)"),
    ("table", "duplicates", "count(*) - count(DISTINCT (city, timestamp))"),
    _count_metric("table", "invalid_times", "timestamp IS NULL"),
    *_missing_metrics(["time", *RAW_WEATHER_COLUMNS]),
    *(
        _count_metric(name, "implausible", rule)
        for name, rule in IMPLAUSIBLE_WEATHER.items()
    ),
    *_summary_metrics(["pres", "rhum", "temp", "wspd"]),
    *_correlation_metrics(["pres", "rhum", "temp", "wspd"]),
]

WEATHER_REPORT = f"""
WITH raw AS MATERIALIZED ({WEATHER_ROWS})
{_build_report_sql("raw", _WEATHER_METRICS)}
UNION ALL SELECT area, city, 'mean_temp', avg(temp) FROM raw GROUP BY area, city"""

_HOLIDAY_METRICS = [
    *_missing_metrics(["year", "holiday_name", "date_raw"]),
    _count_metric("table", "invalid_dates", "computed IS NULL"),
    _count_metric("table", "weekday_mismatches", "(stated = computed) IS NOT TRUE"),
]

HOLIDAY_REPORT = rf"""
WITH raw AS (
    SELECT *, regexp_extract(date_raw, '\((.*?)\)', 1) AS stated,
           ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag']
               [isodow({LISTED_DATE})] AS computed
    FROM holidays_raw),
years AS (SELECT area, year, count(*) AS per_year FROM raw GROUP BY ALL)
{_build_report_sql("raw", _HOLIDAY_METRICS)}
UNION ALL {_build_report_sql("years", _summary_metrics(["per_year"]))}
UNION ALL SELECT area, year::VARCHAR, 'by_year', per_year FROM years
UNION ALL SELECT area, computed, 'by_weekday', count(*) FROM raw
          WHERE computed IS NOT NULL GROUP BY area, computed
UNION ALL SELECT area, holiday_name, 'top_name', count(*) FROM raw
          WHERE holiday_name IS NOT NULL GROUP BY area, holiday_name
          QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, holiday_name)
                  <= 10"""

_MINUTES_STATS_TEMPLATE = ", ".join(
    f"{sql} AS {name}_@" for name, sql in _DISTRIBUTION_TEMPLATES.items()
)

DAY_LENGTH_REPORT = f"""
SELECT area, city, count(*) AS n_rows, count(*) - count(month) AS missing_month,
       count(*) - count(day_length) AS missing_length, count(*) - count(minutes) AS n_unparsed,
       count(*) FILTER (minutes NOT BETWEEN 0 AND 1440) AS n_implausible,
       {expand_template(_MINUTES_STATS_TEMPLATE, ["minutes"])},
       first(month ORDER BY minutes DESC, row_id) FILTER (minutes IS NOT NULL) AS longest_month,
       first(month ORDER BY minutes, row_id) FILTER (minutes IS NOT NULL) AS shortest_month,
       {correlation_sql("place", "minutes")} AS trend
FROM (SELECT * REPLACE (lower(city) AS city), {DAY_LENGTH_MINUTES} AS minutes,
             row_number() OVER (PARTITION BY area, lower(city) ORDER BY row_id) AS place
      FROM day_length_monthly)
GROUP BY area, city"""

_MEASURE_STATS_TEMPLATE = f"""
SELECT '@' AS measure, count(@) AS n, count(*) - count(@) AS n_missing,
       {", ".join(f"{sql} AS {name}" for name, sql in _DISTRIBUTION_TEMPLATES.items())}
FROM ({WEATHER_ROWS})"""

WEATHER_OVERALL_STATISTICS = expand_template(
    _MEASURE_STATS_TEMPLATE, RAW_WEATHER_COLUMNS, " UNION ALL "
)
