"""Jobs that build the hourly feature tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import all_of, quoted
from loadloom.functions.times import on_full_hour
from loadloom.operators.cleaning import (
    KeepFirst,
    clean_series,
    is_missing,
    keep_first,
    keep_first_sorted,
)
from loadloom.operators.columns import require_columns
from loadloom.operators.ordered import top_n_per_key
from loadloom.operators.profiling import extent_aggregates
from loadloom.operators.reshape import join_on_timestamp
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.series.calendar import CALENDAR_COLUMNS, holiday_dates
from loadloom.series.daylight import (
    DAY_LENGTH_COLUMNS,
    SUN_COLUMNS,
    clean_sun_days,
    fill_sun_days,
)
from loadloom.series.energy import AREA_HOUR_KEYS, ENERGY_MEASURES, clean_energy
from loadloom.series.features import (
    FEATURE_FIELDS,
    assemble_detailed_features,
    assemble_features,
)
from loadloom.series.weather import (
    WEATHER_MEASURES,
    clean_stations,
    mean_weather,
    temperature_pivot_values,
    wide_temperatures,
)
from loadloom.sources.csv_files import read_csv
from loadloom.sources.filesystem import Location
from loadloom.sources.sinks import write_csv, write_parquet
from loadloom.sources.tables import read_table, read_tables
from loadloom.workspace import get_job_dir, run_concurrently

RAW_SOURCES = ("energy_raw", "weather_raw", "sun_daily", "holidays_raw")

# Upstream jobs whose CSV output can be joined into the feature table, mapped to their columns.
PROCESSED_SERIES = {
    "energy_hourly": ENERGY_MEASURES,
    "weather_mean_hourly": WEATHER_MEASURES,
    "daylight_hourly": DAY_LENGTH_COLUMNS,
    "calendar_hourly": CALENDAR_COLUMNS,
}
_INTEGER_COLUMNS = ("daylight_seconds", "is_daylight", *CALENDAR_COLUMNS)


def processed_detailed_series(cities: Sequence[str] = ()) -> dict[str, Sequence[str]]:
    """Return the equivalent of `PROCESSED_SERIES` for the detailed feature table."""
    suffixes = (*temperature_pivot_values(cities), "mean", "std")
    return {
        "energy_hourly": ENERGY_MEASURES,
        "weather_wide_hourly": [f"temp_c_{suffix}" for suffix in suffixes],
        "daylight_local_hourly": SUN_COLUMNS,
        "calendar_hourly": CALENDAR_COLUMNS,
    }


def build_features(
    spark: SparkSession,
    source_dir: str,
    period: Period,
    dedup_fn: KeepFirst = keep_first,
) -> DataFrame:
    """Build the feature table as a single lazy plan over the four raw sources.

    ``dedup_fn`` deduplicates the weather rows.
    """
    energy_df, weather_df, sun_df, holidays_df = read_tables(
        spark, source_dir, *RAW_SOURCES
    )
    return assemble_features(
        clean_energy(energy_df, period),
        mean_weather(clean_stations(weather_df, period, dedup_fn)),
        clean_sun_days(sun_df, period),
        holiday_dates(holidays_df),
    )


def build_detailed_features(
    spark: SparkSession,
    source_dir: str,
    period: Period,
    zone: str,
    cities: Sequence[str] = (),
    dedup_fn: KeepFirst = keep_first,
) -> DataFrame:
    """Build the detailed feature table as a single lazy plan, like `build_features`."""
    energy_df, weather_df, sun_df, holidays_df = read_tables(
        spark, source_dir, *RAW_SOURCES
    )
    return assemble_detailed_features(
        clean_energy(energy_df, period),
        wide_temperatures(weather_df, period, cities, dedup_fn),
        fill_sun_days(sun_df, period, zone),
        holiday_dates(holidays_df),
        zone,
    )


def features_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    processed: bool = False,
) -> DataFrame:
    """Publish load, generation, mean weather, day length and calendar features per area and hour.

    If ``processed`` is true, ``source_dir`` is the output directory of the four jobs in
    `PROCESSED_SERIES`, and their CSV outputs are joined instead of the raw sources.
    """
    if processed:
        features_df = merge_processed(spark, source_dir, PROCESSED_SERIES, period)
    else:
        features_df = build_features(spark, source_dir, period, keep_first_sorted)
    return publish_features(
        features_df, get_job_dir(spark, output_dir, "features_hourly")
    )


def features_hourly_v2(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    cities: Sequence[str] = (),
    processed: bool = False,
) -> DataFrame:
    """Publish the detailed feature table, with temperatures by province and local sun features.

    If ``cities`` is given, temperatures are pivoted by those cities instead. If ``processed`` is
    true, ``source_dir`` is the output directory of the four jobs in `processed_detailed_series`,
    and their CSV outputs are joined instead of the raw sources.
    """
    if processed:
        features_df = merge_processed(
            spark, source_dir, processed_detailed_series(cities), period
        )
    else:
        features_df = build_detailed_features(spark, source_dir, period, zone, cities)
    return publish_features(
        features_df, get_job_dir(spark, output_dir, "features_hourly_v2")
    )


def merge_processed(
    spark: SparkSession,
    source_dir: str,
    columns_by_job: Mapping[str, Sequence[str]],
    period: Period,
) -> DataFrame:
    """Join processed CSV series onto the first one, dropping invalid and duplicate timestamps."""
    missing_jobs = [
        job
        for job in columns_by_job
        if not Location(spark, f"{source_dir}/{job}/csv").exists()
    ]
    if missing_jobs:
        raise FileNotFoundError(f"{source_dir} lacks the CSV output of {missing_jobs}")

    def read_job_output(job: str, columns: Sequence[str]) -> DataFrame:
        ddl_fields = (
            f"{name} {'int' if name in _INTEGER_COLUMNS else 'double'}"
            for name in columns
        )
        schema = ", ".join(
            ["row_id bigint", "area string", "timestamp string", *ddl_fields]
        )
        df = read_csv(spark, f"{source_dir}/{job}/csv", schema)
        require_columns(df, [*AREA_HOUR_KEYS, *columns], job)
        column_map = {name: name for name in columns}
        return clean_series(
            df, ["area"], "timestamp", column_map, "row_id", period
        ).drop("row_id")

    base_df, *other_dfs = (
        read_job_output(job, columns) for job, columns in columns_by_job.items()
    )
    return join_on_timestamp(base_df, other_dfs, ["area"])


def publish_features(df: DataFrame, job_dir: str) -> DataFrame:
    """Write a feature table as Parquet and CSV, along with a completeness report.

    The report covers row count, time range and missing values.
    """
    written_df = write_parquet(df, f"{job_dir}/parquet", order_by=AREA_HOUR_KEYS)
    run_concurrently(
        df.sparkSession,
        lambda: write_csv(written_df, f"{job_dir}/csv", order_by=AREA_HOUR_KEYS),
        lambda: write_parquet(
            summarize_completeness(written_df, []), f"{job_dir}/completeness"
        ),
    )
    return written_df


def summarize_completeness(features: DataFrame, keys: list[str]) -> DataFrame:
    """Return the missing value count, row count and time range per key and column."""
    columns = [name for name in features.columns if name != "area"]
    missing_counts = [
        F.count_if(is_missing(features, name)).alias(name) for name in columns
    ]
    totals_df = features.groupBy(*keys).agg(*extent_aggregates(), *missing_counts)
    id_columns = [name for name in totals_df.columns if name not in columns]
    return totals_df.unpivot(
        id_columns, [quoted(name) for name in columns], "column_name", "n_missing"
    )


def merge_report(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    n_columns: int = 15,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Rank the columns of the detailed feature table by missing value count within each area."""
    features_df = build_detailed_features(spark, source_dir, period, zone, cities)
    completeness_df = summarize_completeness(features_df, ["area"])
    return top_n_per_key(
        completeness_df, ["area"], [F.desc("n_missing"), "column_name"], n_columns
    ).select(
        "area", "rank", "column_name", "n_missing", "n_rows", "first_time", "last_time"
    )


def feature_coverage(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count on-the-hour rows where all of a source's features are non-null, per area and month.

    A missing holiday list produces flags of 0 rather than nulls, so ``holidays_listed`` indicates
    whether the area has any holiday in that month's year.
    """
    columns_by_metric = {
        "n_energy": ENERGY_MEASURES,
        "n_weather": WEATHER_MEASURES,
        "n_daylight": DAY_LENGTH_COLUMNS,
        "n_complete": FEATURE_FIELDS,
    }
    monthly_df = (
        build_features(spark, source_dir, period, keep_first_sorted)
        .filter(on_full_hour())
        .groupBy("area", F.trunc("timestamp", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            *(
                F.count_if(all_of(map(F.isnotnull, cols))).alias(name)
                for name, cols in columns_by_metric.items()
            ),
        )
    )
    holidays_df = holiday_dates(read_table(spark, source_dir, "holidays_raw"))
    holiday_years_df = holidays_df.select(
        "area", F.year("date").alias("year"), F.lit(True).alias("listed")
    )
    return (
        monthly_df.withColumn("year", F.year("month_start"))
        .join(holiday_years_df.distinct(), ["area", "year"], "left")
        .select(*monthly_df.columns, F.isnotnull("listed").alias("holidays_listed"))
    )
