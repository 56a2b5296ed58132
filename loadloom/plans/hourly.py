"""Jobs that transform raw energy and weather data into hourly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions import any_of
from loadloom.functions.numbers import count_non_null
from loadloom.functions.times import add_hours, hours_between, on_full_hour
from loadloom.operators.cleaning import keep_first_sorted
from loadloom.operators.ordered import (
    fill_gaps,
    top_n_per_key,
    with_row_lags,
    with_time_lags,
)
from loadloom.operators.profiling import series_extent
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import (
    AREA_HOUR_KEYS,
    ENERGY_MEASURES,
    LOAD_LAGS,
    clean_energy,
)
from loadloom.series.weather import (
    STATION,
    WEATHER_MEASURES,
    clean_stations,
    mean_weather,
    wide_temperatures,
)
from loadloom.sources.sinks import publish, write_parquet
from loadloom.sources.tables import read_table
from loadloom.workspace import get_job_dir, materialize


def energy_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Publish cleaned load, solar and wind time series for each area.

    In ``strict`` mode, an invalid timestamp fails the job before existing output is modified.
    """
    energy = clean_energy(read_table(spark, source_dir, "energy_raw"), period, strict)
    if strict:
        energy = materialize(energy)
    return publish(
        energy, get_job_dir(spark, output_dir, "energy_hourly"), order_by=AREA_HOUR_KEYS
    )


def weather_city_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish each station's cleaned weather series, with CSV output partitioned by station."""
    raw = read_table(spark, source_dir, "weather_raw")
    stations = clean_stations(raw, period, keep_first_sorted)
    return publish_stations(
        stations, get_job_dir(spark, output_dir, "weather_city_hourly")
    )


def publish_stations(stations: DataFrame, job_dir: str) -> DataFrame:
    """Write cleaned hourly station data and a summary of row count and time range per station."""
    published = publish(stations, job_dir, partition_by=STATION, order_by=["timestamp"])
    write_parquet(series_extent(published, STATION), f"{job_dir}/stations")
    return published


def weather_mean_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish each area's hourly weather, averaged across its stations."""
    raw = read_table(spark, source_dir, "weather_raw")
    means = mean_weather(clean_stations(raw, period, keep_first_sorted))
    return publish(
        means,
        get_job_dir(spark, output_dir, "weather_mean_hourly"),
        order_by=AREA_HOUR_KEYS,
    )


def weather_wide_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Publish each area's hourly temperature pivoted by province, with mean and standard deviation.

    If ``cities`` is given, pivot on those cities instead.
    """
    wide = wide_temperatures(
        read_table(spark, source_dir, "weather_raw"), period, cities
    )
    return publish(
        wide,
        get_job_dir(spark, output_dir, "weather_wide_hourly"),
        order_by=AREA_HOUR_KEYS,
    )


def weather_gap_fill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Fill hourly gaps within each station's time range using forward fill, then backward fill.

    ``observed`` flags hours present in the source and ``n_filled`` counts the imputed measures in
    each row. Stations that never report a measure are listed under ``incomplete_stations``.
    """
    job_dir = get_job_dir(spark, output_dir, "weather_gap_fill")
    stations = clean_stations(read_table(spark, source_dir, "weather_raw"), period)
    filled = write_parquet(fill_station_hours(stations), f"{job_dir}/parquet")
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"missing_{name}") for name in WEATHER_MEASURES
    ]
    incomplete = filled.filter(count_non_null(WEATHER_MEASURES) < len(WEATHER_MEASURES))
    write_parquet(
        incomplete.groupBy(*STATION).agg(*null_counts), f"{job_dir}/incomplete_stations"
    )
    return filled


def fill_station_hours(stations: DataFrame) -> DataFrame:
    """Impute null measures in on-the-hour rows, then forward-fill those rows into missing hours.

    Cleaned on-the-hour rows are unique, so a station has at most 8,784 per year regardless of
    duplicates in the source. Only these rows are shuffled and sorted, and only once; the missing
    hours are generated afterwards.
    """
    next_timestamp = F.lead("timestamp").over(
        Window.partitionBy(*STATION).orderBy("timestamp")
    )
    observations = stations.filter(on_full_hour()).withColumns(
        {"n_known": count_non_null(WEATHER_MEASURES), "following": next_timestamp}
    )
    gap_hours = F.coalesce(hours_between("timestamp", "following") - 1, F.lit(0))
    is_observed = F.col("ahead") == 0
    n_filled = count_non_null(WEATHER_MEASURES) - F.when(
        is_observed, F.col("n_known")
    ).otherwise(0)
    return (
        fill_gaps(observations, STATION, "timestamp", WEATHER_MEASURES)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), gap_hours)))
        .select(
            *STATION,
            add_hours("timestamp", F.col("ahead")).alias("timestamp"),
            *WEATHER_MEASURES,
            is_observed.alias("observed"),
            n_filled.alias("n_filled"),
        )
    )


def load_lags_by_time(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute time-based load lags and flag rows where row-based lags would be misaligned."""
    energy = clean_energy(read_table(spark, source_dir, "energy_raw"), period)
    row_lags = {f"time_{n}_rows_back": n for n in LOAD_LAGS.values()}
    is_shifted = any_of(
        F.col(name) != add_hours("timestamp", -n) for name, n in row_lags.items()
    )
    flagged = with_row_lags(energy, ["area"], "timestamp", row_lags).select(
        *AREA_HOUR_KEYS, "load_mw", is_shifted.eqNullSafe(True).alias("rows_shifted")
    )
    lagged = with_time_lags(flagged, ["area"], "load_mw", LOAD_LAGS)
    return lagged.select(*AREA_HOUR_KEYS, "load_mw", *LOAD_LAGS, "rows_shifted")


def series_preview(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    n_rows: int = 5,
) -> DataFrame:
    """Return the earliest ``n_rows`` cleaned energy rows per area for manual inspection."""
    energy = clean_energy(read_table(spark, source_dir, "energy_raw"), period)
    preview = top_n_per_key(energy, ["area"], ["timestamp"], n_rows, rank="position")
    return preview.select("area", "position", "timestamp", *ENERGY_MEASURES)
