"""DuckDB SQL expressions and subqueries shared across jobs."""

from collections.abc import Iterable


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def nan_to_null_sql(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def finite_or_null_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def parse_timestamp_sql(column: str) -> str:
    pattern = (
        r" *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?[0-5]\d)? *"
    )
    trimmed = f"trim({column})"
    sign = f"CASE {trimmed}[20] WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    offset_minutes = (
        f"try_cast({trimmed}[21:22] AS INT) * 60 + try_cast({trimmed}[-2:] AS INT)"
    )
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') THEN
        try_cast({trimmed}[:19] AS TIMESTAMP) - to_minutes(coalesce({sign} * ({offset_minutes}), 0)) END"""


def local_time_sql(column: str) -> str:
    return f"timezone('Europe/Vienna', timezone('UTC', {column}))"


def correlation_sql(a: str, b: str) -> str:
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    has_variance = expand_template(
        f"min(@) {non_null_filter} < max(@) {non_null_filter}", (a, b), " AND "
    )
    return f"CASE WHEN {has_variance} THEN corr({a}, {b}) END"


def error_metrics_sql(actual: str, forecast: str, *metric_names: str) -> str:
    error = f"{forecast} - {actual}"
    metric_exprs = {
        "bias": f"avg({error})",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg(({error}) ** 2))",
        "rmae": f"avg(abs({error})) / nullif(avg({actual}), 0)",
    }
    return ", ".join(f"{metric_exprs[name]} AS {name}" for name in metric_names)


IN_PERIOD = (
    "timestamp BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2019-12-31 23:00:00'"
)
ON_FULL_HOUR = "timestamp = date_trunc('hour', timestamp)"
ALL_HOURS = (
    "unnest(range(TIMESTAMP '2015-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 HOUR))"
)
SPLIT = "CASE WHEN timestamp < TIMESTAMP '2019-01-01' THEN 'train' ELSE 'test' END"
DAY_TYPE = "CASE 1 WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END"

SUN_DATE = r"CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_cast(date AS DATE) END"
LISTED_DATE = (
    r"try_strptime(regexp_extract(date_raw, '\d\d\.\d\d\.\d{4}'), '%d.%m.%Y')::DATE"
)
DAY_LENGTH_MINUTES = r"""CASE WHEN regexp_matches(day_length || ':', '^( *[+-]?(\d+\.?\d*|\.\d+) *:){2}') THEN
    split_part(day_length, ':', 1)::DOUBLE * 60 + split_part(day_length, ':', 2)::DOUBLE END"""

RAW_WEATHER_COLUMNS = (
    "temp",
    "rhum",
    "prcp",
    "wspd",
    "pres",
    "snow",
    "wpgt",
    "tsun",
    "coco",
)
WEATHER_COLUMNS = (
    "temp_c",
    "precip_mm",
    "humidity_pct",
    "wind_speed_kmh",
    "pressure_hpa",
)
WEATHER_RENAMED = """temp AS temp_c, prcp AS precip_mm, rhum AS humidity_pct,
    wspd AS wind_speed_kmh, pres AS pressure_hpa"""
IMPLAUSIBLE_WEATHER = {
    "temp": "temp < -30 OR temp > 45",
    "rhum": "rhum < 0 OR rhum > 100",
    "prcp": "prcp < 0",
    "wspd": "wspd < 0",
    "pres": "pres < 850 OR pres > 1100",
}
GENERATION_COLUMNS = ("solar_generation_actual", "wind_onshore_generation_actual")
RAW_ENERGY_COLUMNS = (
    "load_actual",
    "load_forecast",
    "price_day_ahead",
    *GENERATION_COLUMNS,
)
FIELDS = (
    *("load_mw", "solar_mw", "wind_mw", *WEATHER_COLUMNS),
    *("daylight_hours", "daylight_seconds", "weekday", "is_weekend", "is_holiday"),
)

ENERGY_ROWS = f"""
SELECT * REPLACE ({expand_template(nan_to_null_sql("@") + " AS @", RAW_ENERGY_COLUMNS)}),
       {parse_timestamp_sql("utc_timestamp")} AS timestamp
FROM energy_raw"""

DEDUPED_ENERGY = f"""
SELECT area, timestamp, row_id, load_actual AS load_mw, solar_generation_actual AS solar_mw,
       wind_onshore_generation_actual AS wind_mw, load_forecast, price_day_ahead
FROM ({ENERGY_ROWS}) WHERE {IN_PERIOD}
QUALIFY row_number() OVER (PARTITION BY area, timestamp ORDER BY row_id) = 1"""

WEATHER_ROWS = f"""
SELECT * REPLACE (lower(city) AS city, {expand_template(nan_to_null_sql("@") + " AS @", RAW_WEATHER_COLUMNS)}),
       {parse_timestamp_sql("time")} AS timestamp
FROM weather_raw"""

DEDUPED_WEATHER = f"""
SELECT area, city, timestamp, {WEATHER_RENAMED}, province
FROM ({WEATHER_ROWS}) WHERE {IN_PERIOD}
QUALIFY row_number() OVER (PARTITION BY area, city, timestamp ORDER BY row_id) = 1"""

PLAUSIBLE_TEMPERATURES = f"FROM ({DEDUPED_WEATHER}) WHERE temp_c BETWEEN -30 AND 45"
