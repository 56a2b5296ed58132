"""Weather time series per station, and aggregates per market area."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions import quoted
from loadloom.functions.numbers import Limits, row_mean, row_std
from loadloom.operators.cleaning import (
    KeepFirst,
    clean_series,
    keep_all,
    keep_first,
    keep_first_sorted,
    with_timestamp,
)
from loadloom.operators.columns import require_columns
from loadloom.operators.reshape import pivot_wide
from loadloom.period import Period
from loadloom.series.energy import AREA_HOUR_KEYS
from loadloom.session import small_shuffle_tasks
from loadloom.workspace import get_task_count

# All raw measures. The last four are sparse and only used for profiling.
RAW_MEASURES = ("temp", "rhum", "prcp", "wspd", "pres", "snow", "wpgt", "tsun", "coco")

# Maps raw column names to cleaned names.
WEATHER_NAMES = {
    "temp": "temp_c",
    "prcp": "precip_mm",
    "rhum": "humidity_pct",
    "wspd": "wind_speed_kmh",
    "pres": "pressure_hpa",
}
WEATHER_MEASURES = tuple(WEATHER_NAMES.values())

# Plausible ranges in Celsius, %, mm, km/h and hPa. Violations are reported but kept by cleaning.
WEATHER_LIMITS = {
    "temp": Limits(-30, 45),
    "rhum": Limits(0, 100),
    "prcp": Limits(low=0),
    "wspd": Limits(low=0),
    "pres": Limits(850, 1100),
}

PROVINCES = tuple(range(1, 10))
STATION = ["area", "city"]
STATION_HOUR = [*STATION, "timestamp"]

MEASURES_SCHEMA = ", ".join(f"{name} double" for name in WEATHER_MEASURES)
STATION_HOURS_SCHEMA = (
    f"area string, city string, timestamp timestamp, {MEASURES_SCHEMA}"
)

# Number of readings that a single task can comfortably process.
_TASK_READINGS = 1_000_000
# A smaller target for tasks that sort, aggregate and join, since all three steps buffer rows.
_JOINED_READINGS = 250_000
# Number of hash buckets for row counts: enough to detect skewed hours with a negligible shuffle.
_HOUR_GROUPS = 1024


def with_station(rows: DataFrame) -> DataFrame:
    """Lowercase ``city``, which together with ``area`` forms the station key."""
    return rows.withColumn("city", F.lower("city"))


def station_provinces(station_register: DataFrame) -> DataFrame:
    """Return the first valid ``province`` for each registered station, by ``row_id``."""
    columns = ["row_id", *STATION, "province"]
    stations_df = with_station(
        require_columns(station_register, columns, "station_register")
    ).select(*columns)
    valid_df = stations_df.filter(F.col("province").isin(*PROVINCES))
    return keep_first(valid_df, STATION, "row_id").drop("row_id")


def parse_raw_weather(raw: DataFrame) -> DataFrame:
    """Normalize the station key and parse ``timestamp`` (null if invalid), keeping all rows."""
    require_columns(raw, [*STATION, "time"], "weather_raw")
    return with_timestamp(with_station(raw), "time")


def deduplicate_weather(
    raw: DataFrame,
    period: Period,
    columns: Mapping[str, str] = WEATHER_NAMES,
    keep: KeepFirst = keep_first,
) -> DataFrame:
    """Keep the lowest-``row_id`` row per station and valid timestamp, even with all-null values."""
    require_columns(raw, ["row_id", *STATION, "time", *columns], "weather_raw")
    return clean_series(
        with_station(raw), STATION, "time", columns, "row_id", period, keep=keep
    )


def keep_first_by_hour(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate like `keep_first`, in a shuffle by area and hour that aggregations can reuse.

    This skips map-side deduplication, so the rows are counted first. Falls back to `keep_first` if
    an hour is skewed, or if the input is too small for a second shuffle to matter.
    """
    bucket_counts = rows.groupBy(F.pmod(F.hash(*AREA_HOUR_KEYS), _HOUR_GROUPS)).count()
    n_rows, max_bucket_rows = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    if (
        n_rows or 0
    ) <= _TASK_READINGS or max_bucket_rows - n_rows / _HOUR_GROUPS > _TASK_READINGS:
        return keep_first(rows, keys, order)
    # Timestamps are more selective than names, so comparing them first makes the sort cheaper.
    sort_keys = sorted(keys, key=lambda name: name != "timestamp")
    return keep_first_sorted(rows.repartition(*AREA_HOUR_KEYS), sort_keys, order)


@contextmanager
def one_shuffle_by_hour(raw: DataFrame, period: Period) -> Iterator[KeepFirst]:
    """Yield a `keep_first_sorted` variant for ``raw`` whose shuffle hourly means and joins reuse.

    Compute them inside the ``with`` block, where the partition count scales with the row count.
    Skewed hours are first deduplicated in a separate shuffle so that they do not overload a task.
    If the input is too small for a second shuffle to matter, yields plain `keep_first_sorted`.
    """
    spark = raw.sparkSession
    bucket = F.pmod(F.hash(*AREA_HOUR_KEYS), _HOUR_GROUPS)
    bucket_counts = dict(
        clean_stations(raw, period, keep_all).groupBy(bucket).count().collect()
    )
    n_rows = sum(bucket_counts.values())
    skewed_buckets = [
        key
        for key, n in bucket_counts.items()
        if n - n_rows / _HOUR_GROUPS > _JOINED_READINGS
    ]

    def deduplicate(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
        if skewed_buckets:
            deduplicated_df = keep_first_sorted(
                rows.filter(bucket.isin(skewed_buckets)), keys, order
            )
            rows = rows.filter(~bucket.isin(skewed_buckets)).unionByName(
                deduplicated_df
            )
        sort_keys = sorted(keys, key=lambda name: name != "timestamp")
        return keep_first_sorted(rows.repartition(*AREA_HOUR_KEYS), sort_keys, order)

    if n_rows <= _TASK_READINGS:
        yield keep_first_sorted
    else:
        with small_shuffle_tasks(
            spark, get_task_count(spark, n_rows, _JOINED_READINGS)
        ):
            yield deduplicate


def clean_stations(
    raw: DataFrame, period: Period, keep: KeepFirst = keep_first
) -> DataFrame:
    """Return a cleaned series of the five measures per station, keeping out-of-range values."""
    return deduplicate_weather(raw, period, keep=keep).drop("row_id")


def plausible_temperatures(raw: DataFrame, period: Period) -> DataFrame:
    """Return the cleaned station readings whose ``temp_c`` is non-null and within range."""
    readings_df = clean_stations(raw, period).select(*STATION_HOUR, "temp_c")
    return readings_df.filter(~WEATHER_LIMITS["temp"].broken_by("temp_c"))


def area_means(stations: DataFrame) -> DataFrame:
    """Compute ``n_stations`` and the unweighted mean of each measure per area and timestamp."""
    means = (F.avg(name).alias(name) for name in WEATHER_MEASURES)
    return stations.groupBy(*AREA_HOUR_KEYS).agg(
        F.count("*").alias("n_stations"), *means
    )


def mean_weather(stations: DataFrame) -> DataFrame:
    """Return one mean weather series per area; see `area_means`.

    Cleaning spreads each hour's stations across partitions, so partial aggregation would barely
    reduce the row count. Repartitioning first shuffles the readings instead of partial sums and
    counts, which takes half as many columns.
    """
    return area_means(stations.repartition(*AREA_HOUR_KEYS)).drop("n_stations")


def pivot_temperatures(
    stations: DataFrame, pivot_column: str, pivot_values: Sequence[object]
) -> DataFrame:
    """Pivot to one ``temp_c_<value>`` column per listed province or city, and add row statistics.

    Each column has equal weight in ``temp_c_mean`` and ``temp_c_std`` (the population standard
    deviation), regardless of how many stations contribute to it.
    """
    column_names = {value: f"temp_c_{value}" for value in pivot_values}
    columns = [quoted(name) for name in column_names.values()]
    return (
        pivot_wide(stations, AREA_HOUR_KEYS, pivot_column, column_names, "temp_c")
        .withColumn("temp_c_mean", row_mean(columns))
        .withColumn("temp_c_std", row_std(columns, "temp_c_mean"))
    )


def wide_temperatures(
    raw: DataFrame,
    period: Period,
    cities: Sequence[str] = (),
    keep: KeepFirst = keep_first,
) -> DataFrame:
    """Pivot each area's clean temperatures by province or ``cities``; see `pivot_temperatures`."""
    pivot_column, extra_columns = (
        ("city", {}) if cities else ("province", {"province": "province"})
    )
    stations = deduplicate_weather(
        raw, period, extra_columns | {"temp": "temp_c"}, keep
    )
    return pivot_temperatures(stations, pivot_column, temperature_pivot_values(cities))


def temperature_pivot_values(cities: Sequence[str]) -> Sequence[object]:
    """Return the pivot values: the lowercased cities, or all provinces if no cities are given."""
    return [city.lower() for city in cities] or PROVINCES
