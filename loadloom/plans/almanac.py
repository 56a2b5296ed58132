"""Jobs that build daily and hourly calendar and daylight features for a period."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.cleaning import format_sample_rows, require_no_missing
from loadloom.operators.columns import require_columns
from loadloom.operators.spines import expand_to_dates, expand_to_hours
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.series.calendar import (
    AREA_DATE_KEYS,
    CALENDAR_COLUMNS,
    holiday_dates,
    with_calendar,
)
from loadloom.series.daylight import (
    DAY_LENGTH_COLUMNS,
    SUN_COLUMNS,
    SUNRISE,
    SUNSET,
    clean_sun_days,
    densify_sun_days,
    fill_sun_days,
    with_sun_position,
)
from loadloom.series.energy import AREA_HOUR_KEYS
from loadloom.series.sun_times import mean_sun_times, sun_times
from loadloom.sources.places import validate_places, usable_places
from loadloom.sources.sinks import publish, write_csv, write_metrics, write_parquet
from loadloom.sources.tables import read_table, read_tables
from loadloom.workspace import (
    get_job_dir,
    materialize,
    run_concurrently,
    repartition_for_expansion,
)

log = logging.getLogger(__name__)


def calendar_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write weekday, weekend and holiday flags for every hour of every area with energy data."""
    job_dir = get_job_dir(spark, output_dir, "calendar_hourly")
    energy, holidays = read_tables(spark, source_dir, "energy_raw", "holidays_raw")
    areas = require_columns(energy, ["area"], "energy_raw").select("area").distinct()
    days = _prepare_for_hourly_expansion(
        with_calendar(expand_to_dates(areas, period), holiday_dates(holidays))
    )
    hours = expand_to_hours(days).select(*AREA_HOUR_KEYS, *CALENDAR_COLUMNS)
    holiday_counts = days.filter("is_holiday = 1").agg(
        F.count_distinct("date").alias("holiday_dates"),
        F.count("*").alias("area_holiday_dates"),
    )
    run_concurrently(
        spark,
        lambda: write_csv(hours, f"{job_dir}/csv"),
        lambda: write_metrics(
            spark, holiday_counts.first().asDict(), f"{job_dir}/figures"
        ),
    )
    return hours


def daylight_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write each area's day lengths, both daily and repeated for every hour of each UTC date."""
    job_dir = get_job_dir(spark, output_dir, "daylight_hourly")
    raw = read_table(spark, source_dir, "sun_daily")
    daily = clean_sun_days(raw, period).select(*AREA_DATE_KEYS, *DAY_LENGTH_COLUMNS)
    days = _prepare_for_hourly_expansion(densify_sun_days(raw, period))
    hours = expand_to_hours(days).select(*AREA_HOUR_KEYS, *DAY_LENGTH_COLUMNS)
    run_concurrently(
        spark,
        lambda: write_csv(daily, f"{job_dir}/daily_csv", order_by=AREA_DATE_KEYS),
        lambda: write_csv(hours, f"{job_dir}/csv"),
    )
    return hours


def daylight_local_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    strict: bool = False,
) -> DataFrame:
    """Write hourly daylight features relative to sunrise and sunset in local time.

    Gaps in the sun times are filled. Areas that remain incomplete are excluded and written to
    ``rejected_areas``, or fail the job if ``strict`` is set.
    """
    job_dir = get_job_dir(spark, output_dir, "daylight_local_hourly")
    raw = read_table(spark, source_dir, "sun_daily")
    days = _prepare_for_hourly_expansion(fill_sun_days(raw, period, zone))
    if strict:
        require_no_missing(days, [SUNRISE, SUNSET])
    daily = clean_sun_days(raw, period.local_days(zone))
    hours = expand_to_hours(days.filter("complete"), zone).filter(period.has_hour())
    hours = with_sun_position(hours, zone).select(*AREA_HOUR_KEYS, *SUN_COLUMNS)
    run_concurrently(
        spark,
        lambda: _report_incomplete(
            days.filter("NOT complete"), f"{job_dir}/rejected_areas"
        ),
        lambda: write_csv(daily, f"{job_dir}/daily_csv", order_by=AREA_DATE_KEYS),
        lambda: write_csv(hours, f"{job_dir}/csv"),
    )
    return hours


def _prepare_for_hourly_expansion(days: DataFrame) -> DataFrame:
    """Repartition daily rows across all cores and materialize them.

    Hourly rows are cheaper to regenerate than to read back.
    """
    return materialize(
        repartition_for_expansion(days, *AREA_DATE_KEYS).sortWithinPartitions(
            *AREA_DATE_KEYS
        )
    )


def _report_incomplete(days: DataFrame, report_dir: str) -> None:
    if sample := format_sample_rows(days.drop("complete")):
        log.warning(
            "areas without any sunrise or sunset are left out, such as:\n%s", sample
        )
    reason = F.when(F.isnull(SUNRISE), "no_sunrise").otherwise("no_sunset")
    write_parquet(days.select("area", reason.alias("reason")).distinct(), report_dir)


def place_sun_times(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute local sunrise, sunset and day length for every place and date."""
    places = usable_places(
        validate_places(read_table(spark, source_dir, "place_files"))
    )
    return sun_times(places, period, zone)


def area_sun_times(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Publish each area's daily sunrise and sunset, averaged over its places."""
    days = mean_sun_times(place_sun_times(spark, source_dir, period, zone))
    return publish(
        days, get_job_dir(spark, output_dir, "area_sun_times"), order_by=AREA_DATE_KEYS
    )
