"""Jobs that build the tables for dashboard panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import calendar
from loadloom.functions.aggregates import value_at_max
from loadloom.functions.times import (
    HOUR_MICROS,
    add_hours,
    hours_in_local_day,
    local_date,
    on_full_hour,
)
from loadloom.operators.ordered import merge_spans
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.store import (
    nullify_infinite_fields,
    store_feature_table,
    read_stored_features,
)
from loadloom.series.energy import AREA_HOUR_KEYS, ENERGY_MEASURES, clean_energy
from loadloom.sources.sinks import write_parquet
from loadloom.sources.tables import read_table
from loadloom.workspace import get_job_dir

GRAINS = ("day", "week", "month")


def load_weather_series(
    spark: SparkSession,
    source_dir: str,
    start: datetime = DEFAULT_PERIOD.start,
    stop: datetime = DEFAULT_PERIOD.stop,
    day_type: str | None = None,
) -> DataFrame:
    """Return hourly load, temperature and day type, optionally filtered by ``day_type``."""
    hourly_df = nullify_infinite_fields(
        store_feature_table(spark, source_dir, start=start, stop=stop)
    )
    series_df = hourly_df.dropna("all", subset=["load_mw", "temp_c"]).select(
        *AREA_HOUR_KEYS, "load_mw", "temp_c", calendar.day_type().alias("day_type")
    )
    return (
        series_df
        if day_type is None
        else series_df.filter(F.col("day_type") == day_type)
    )


def dashboard_rollups(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write daily, weekly and monthly load and temperature rollups, partitioned by grain.

    Hourly rows are pre-aggregated by day once, and every grain is rolled up from that result.
    """
    daily_df = (
        nullify_infinite_fields(read_stored_features(spark, source_dir, period))
        .groupBy("area", F.to_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("n_hours"),
            F.min("load_mw").alias("load_min"),
            F.max("load_mw").alias("load_max"),
            *(F.sum(name).alias(f"sum_{name}") for name in ("load_mw", "temp_c")),
            *(F.count(name).alias(f"n_{name}") for name in ("load_mw", "temp_c")),
        )
    )
    period_starts = {grain: F.to_date(F.date_trunc(grain, "date")) for grain in GRAINS}
    rollups_df = (
        daily_df.withColumns(period_starts)
        .unpivot(daily_df.columns, list(GRAINS), "grain", "period_start")
        .groupBy("area", "grain", "period_start")
        .agg(
            F.sum("n_hours").alias("n_hours"),
            F.try_divide(F.sum("sum_load_mw"), F.sum("n_load_mw")).alias("load_mean"),
            F.min("load_min").alias("load_min"),
            F.max("load_max").alias("load_max"),
            F.try_divide(F.sum("sum_temp_c"), F.sum("n_temp_c")).alias("temp_mean"),
        )
    )
    job_dir = get_job_dir(spark, output_dir, "dashboard_rollups")
    return write_parquet(rollups_df, f"{job_dir}/parquet", partition_by=["grain"])


def day_off_annotations(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Merge consecutive weekend and holiday hours into intervals for chart shading."""
    hourly_df = nullify_infinite_fields(read_stored_features(spark, source_dir, period))
    day_off_hours_df = hourly_df.filter("is_weekend = 1 OR is_holiday = 1").select(
        "area",
        F.col("timestamp").alias("first_time"),
        F.col("timestamp").alias("last_time"),
        F.lit(1).alias("n_hours"),
        F.col("is_holiday").eqNullSafe(1).cast("int").alias("holiday_hours"),
        F.col("load_mw").alias("load_sum"),
        F.isnotnull("load_mw").cast("int").alias("n_loads"),
    )
    return merge_spans(
        day_off_hours_df, ["area"], lambda gap: gap == HOUR_MICROS
    ).select(
        "area",
        F.col("first_time").alias("start_time"),
        add_hours("last_time", 1).alias("end_time"),
        "n_hours",
        "holiday_hours",
        F.try_divide("load_sum", "n_loads").alias("load_mean"),
    )


def daily_energy_summary(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Aggregate hourly mean power into total energy and peak load per area and local day."""
    hourly_df = clean_energy(
        read_table(spark, source_dir, "energy_raw"), period
    ).filter(on_full_hour())
    return (
        hourly_df.withColumn("local_date", local_date("timestamp", zone))
        .groupBy("area", "local_date")
        .agg(
            hours_in_local_day("local_date", zone).alias("hours_in_day"),
            F.count("load_mw").cast("int").alias("load_hours"),
            *(F.sum(name).alias(f"{name}h") for name in ENERGY_MEASURES),
            F.max("load_mw").alias("peak_mw"),
            value_at_max("timestamp", "load_mw", "timestamp").alias("peak_time"),
        )
    )
