"""Data quality reports on the raw sources, without deduplication or period filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.aggregates import (
    value_at_max,
    value_at_min,
    basic_statistics,
    pearson,
    sum_if,
)
from loadloom.functions.calendar import weekday_name
from loadloom.functions.numbers import nan_to_null
from loadloom.functions.times import parse_instant, parse_minutes
from loadloom.operators.columns import union_by_name
from loadloom.operators.instants import build_time_bitmasks
from loadloom.operators.ordered import with_range_slice, top_n_per_key, with_position
from loadloom.operators.profiling import (
    QUARTILES,
    STATISTICS,
    unpivot_metrics,
    correlation_checks,
    describe,
    limit_checks,
    missing_checks,
    run_checks,
    value_counts,
)
from loadloom.series.calendar import with_listed_date
from loadloom.series.daylight import DAY_MINUTES_LIMITS
from loadloom.series.energy import (
    ENERGY_LIMITS,
    ENERGY_COLUMN_MAP,
    RAW_TIMESTAMP_COLUMNS,
)
from loadloom.series.weather import (
    RAW_MEASURES,
    STATION,
    WEATHER_LIMITS,
    parse_raw_weather,
    with_station,
)
from loadloom.sources.sinks import write_parquet
from loadloom.sources.tables import read_table
from loadloom.workspace import get_job_dir, materialize, run_concurrently

AREA_KEYS = ["area"]
PROFILED_WEATHER_COLUMNS = ("pres", "rhum", "temp", "wspd")
TOP_HOLIDAY_NAMES = 10


def energy_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile raw energy data per area.

    Reports missing values, invalid timestamps, negative values, statistics and correlations.
    The subject ``load_difference`` is the actual load minus the provider's forecast.
    """
    raw = read_table(spark, source_dir, "energy_raw")
    correlation_cols = [*ENERGY_COLUMN_MAP, "price_day_ahead"]
    measures = [*correlation_cols, "load_forecast"]
    checks = (
        missing_checks(raw, [*RAW_TIMESTAMP_COLUMNS, *measures])
        | {
            (name, "invalid"): F.count_if(parse_instant(name).isNull())
            for name in RAW_TIMESTAMP_COLUMNS
        }
        | limit_checks(ENERGY_LIMITS, "negative")
        | correlation_checks(correlation_cols)
    )
    differences = raw.withColumn(
        "load_difference", F.col("load_actual") - F.col("load_forecast")
    )
    statistics = describe(differences, AREA_KEYS, [*measures, "load_difference"])
    sections = [
        run_checks(raw, AREA_KEYS, checks),
        unpivot_metrics(statistics, AREA_KEYS, "measure", STATISTICS),
    ]
    return _write_report(sections, get_job_dir(spark, output_dir, "energy_report"))


def weather_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile raw weather data per area.

    Reports missing values, duplicates, out-of-range values, statistics and correlations.
    """
    raw = read_table(spark, source_dir, "weather_raw")
    checks = (
        missing_checks(raw, ["time", *RAW_MEASURES])
        | limit_checks(WEATHER_LIMITS, "implausible")
        | correlation_checks(PROFILED_WEATHER_COLUMNS)
    )
    station_stats, statistics = run_concurrently(
        spark,
        lambda: materialize(_station_totals(raw)),
        lambda: describe(raw, AREA_KEYS, PROFILED_WEATHER_COLUMNS),
    )
    totals = {
        ("table", name): F.sum(name) for name in ("rows", "invalid_times", "duplicates")
    }
    sections = [
        run_checks(raw, AREA_KEYS, checks),
        run_checks(
            station_stats, AREA_KEYS, totals | {("table", "cities"): F.count("*")}
        ),
        unpivot_metrics(station_stats, AREA_KEYS, "city", ["mean_temp"]),
        unpivot_metrics(statistics, AREA_KEYS, "measure", STATISTICS),
    ]
    return _write_report(sections, get_job_dir(spark, output_dir, "weather_report"))


def _station_totals(raw: DataFrame) -> DataFrame:
    """Compute row, invalid timestamp and duplicate counts and the mean temperature per station.

    Rows with invalid timestamps count as duplicates of each other.
    """
    temp = nan_to_null("temp")
    aggs = (
        F.count("*").alias("n"),
        F.count(temp).alias("n_temps"),
        F.sum(temp).alias("temps"),
    )
    bitmasks = build_time_bitmasks(parse_raw_weather(raw), STATION, *aggs)
    return bitmasks.groupBy(*STATION).agg(
        F.sum("n").alias("rows"),
        sum_if(F.isnull("mask"), "n").alias("invalid_times"),
        F.sum(F.col("n") - F.coalesce(F.bit_count("mask"), F.lit(1))).alias(
            "duplicates"
        ),
        F.try_divide(F.sum("temps"), F.sum("n_temps")).alias("mean_temp"),
    )


def holiday_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile raw holiday data per area.

    Reports invalid dates, weekday mismatches, and counts by year, weekday and name.
    """
    raw = read_table(spark, source_dir, "holidays_raw")
    holidays = with_listed_date(raw).withColumn("true_weekday", weekday_name("date"))
    weekday_matches = (F.col("weekday") == F.col("true_weekday")).eqNullSafe(True)
    checks = missing_checks(raw, ["year", "holiday_name", "date_raw"]) | {
        ("table", "invalid_dates"): F.count_if(F.isnull("date")),
        ("table", "weekday_mismatches"): F.count_if(~weekday_matches),
    }
    year_counts = value_counts(raw, AREA_KEYS, "year", "by_year")
    # There is only one value per area and year, so Spark's built-in exact percentile is cheap.
    year_stats = basic_statistics("by_year") | {
        name: F.percentile("by_year", quantile) for name, quantile in QUARTILES.items()
    }
    weekday_counts = value_counts(holidays, AREA_KEYS, "true_weekday", "by_weekday")
    name_counts = value_counts(raw, AREA_KEYS, "holiday_name", "top_name")
    name_counts = top_n_per_key(
        name_counts, AREA_KEYS, [F.desc("top_name"), "holiday_name"], TOP_HOLIDAY_NAMES
    )
    sections = [
        run_checks(holidays, AREA_KEYS, checks),
        run_checks(
            year_counts,
            AREA_KEYS,
            {("per_year", name): expr for name, expr in year_stats.items()},
        ),
        unpivot_metrics(year_counts, AREA_KEYS, "year", ["by_year"]),
        unpivot_metrics(weekday_counts, AREA_KEYS, "true_weekday", ["by_weekday"]),
        unpivot_metrics(name_counts, AREA_KEYS, "holiday_name", ["top_name"]),
    ]
    return _write_report(sections, get_job_dir(spark, output_dir, "holiday_report"))


def _write_report(sections: list[DataFrame], job_dir: str) -> DataFrame:
    return write_parquet(union_by_name(sections), f"{job_dir}/parquet")


def day_length_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile manually entered monthly day lengths per city.

    Reports parse failures, statistics, the months with the longest and shortest days, and trend.
    """
    raw = with_station(read_table(spark, source_dir, "day_length_monthly"))
    parsed = with_range_slice(
        raw.withColumn("minutes", parse_minutes("day_length")), *STATION, "row_id"
    )
    summary = (
        with_position(parsed, STATION, "row_id", F.col("slice"))
        .groupBy(*STATION)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("month")).alias("missing_month"),
            F.count_if(F.isnull("day_length")).alias("missing_length"),
            F.count_if(F.isnull("minutes")).alias("n_unparsed"),
            F.count_if(DAY_MINUTES_LIMITS.broken_by("minutes")).alias("n_implausible"),
            value_at_max("month", "minutes", "row_id").alias("longest_month"),
            value_at_min("month", "minutes", "row_id").alias("shortest_month"),
            pearson("position", "minutes").alias("trend"),
        )
    )
    stat_cols = [
        F.col(name).alias(f"{name}_minutes") for name in STATISTICS if name != "count"
    ]
    trailing_cols = ["longest_month", "shortest_month", "trend"]
    return summary.join(describe(parsed, STATION, ["minutes"]), STATION).select(
        *(name for name in summary.columns if name not in trailing_cols),
        *stat_cols,
        *trailing_cols,
    )


def weather_overall_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute statistics for each raw weather measure across all areas, with exact quartiles."""
    statistics = describe(
        read_table(spark, source_dir, "weather_raw"), [], RAW_MEASURES
    )
    return statistics.select(
        "measure",
        F.col("count").alias("n"),
        F.col("missing").alias("n_missing"),
        *(name for name in STATISTICS if name != "count"),
    )
