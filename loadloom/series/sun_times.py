"""Compute sunrise and sunset times from coordinates.

The solar ephemeris depends only on the date, so it is computed once per date. Each place and date
then needs only a few multiplications and arc cosines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.solar import (
    SECONDS_PER_DEGREE,
    half_day_seconds,
    horizon_terms,
    sun_position,
)
from loadloom.functions.times import (
    DAY_SECONDS,
    clock_label,
    local_midnight,
    local_seconds,
)
from loadloom.operators.spines import date_spine, explode_period_dates
from loadloom.period import Period
from loadloom.series.calendar import AREA_DATE_KEYS
from loadloom.series.daylight import SUNRISE, SUNSET
from loadloom.workspace import get_task_count

# Sign of each event's offset from solar noon.
_EVENT_SIGNS = {"sunrise": -1.0, "sunset": 1.0}
_DAY = float(DAY_SECONDS)


def _build_solar_ephemeris(spark: SparkSession, period: Period, zone: str) -> DataFrame:
    """Return each local date's bounds, solar terms at ``noon`` UTC and their rates per second.

    ``noon`` is in epoch seconds. All other times are offsets from it in seconds.
    """

    def compute_solar_terms(time: Column) -> dict[str, Column]:
        declination, equation_of_time = sun_position(time)
        return {
            "secant": F.sec(declination),
            "tangent": F.tan(declination),
            "lead": equation_of_time,
        }

    noon = F.col("noon")
    terms = compute_solar_terms(noon)
    next_day_terms = compute_solar_terms(noon + _DAY)
    rates = {
        f"{name}_rate": (next_day_terms[name] - terms[name]) / _DAY for name in terms
    }
    bounds = {
        name: F.unix_seconds(local_midnight(F.date_add("date", day_offset), zone))
        - noon
        for day_offset, name in enumerate(("day_start", "day_stop"))
    }
    dates_df = date_spine(spark, period).withColumn(
        "noon", (F.unix_date("date") + 0.5) * _DAY
    )
    return dates_df.withColumns(terms | rates | bounds)


def _event_time(side: float, near: Column) -> Column:
    """Estimate sunrise or sunset for the date's solar day, using the solar terms at ``near``."""
    secant, tangent, equation_of_time = (
        F.col(name) + F.col(f"{name}_rate") * near
        for name in ("secant", "tangent", "lead")
    )
    half_day = half_day_seconds(F.col("dip"), F.col("tan_latitude"), secant, tangent)
    return F.col("mean_noon") - equation_of_time + side * half_day


def _shift_to_local_date(side: float, time: Column) -> Column:
    """Use the next or previous solar day's event if ``time`` falls outside the local date.

    This can happen far from the time zone's meridian.
    """
    shift = F.when(time < F.col("day_start"), _DAY).otherwise(-_DAY)
    return F.when(_is_within_day(time), time).otherwise(
        _event_time(side, time + shift) + shift
    )


def _is_within_day(time: Column) -> Column:
    return (time >= F.col("day_start")) & (time < F.col("day_stop"))


def _clock_seconds(time: Column, zone: str) -> Column:
    timestamp = F.timestamp_seconds(F.floor(F.col("noon") + time))
    return F.when(_is_within_day(time), local_seconds(timestamp, zone))


def sun_times(places: DataFrame, period: Period, zone: str) -> DataFrame:
    """Compute sunrise and sunset per place and local date, in wall-clock seconds since midnight.

    An event that does not occur on the date, as in polar night, is null. Places are
    range-partitioned, which co-locates each area for aggregation unless it exceeds one partition.
    The broadcast ephemeris has one row per date in the period, regardless of the input size.
    """
    spark = places.sparkSession
    dip, tan_latitude = horizon_terms(F.col("latitude"))
    mean_noon = F.col("longitude") * -SECONDS_PER_DEGREE
    place_terms_df = places.withColumns(
        {"dip": dip, "tan_latitude": tan_latitude, "mean_noon": mean_noon}
    )
    events_df = (
        place_terms_df.repartitionByRange(get_task_count(spark), "area", "place")
        .withColumn("date", explode_period_dates(period))
        .join(F.broadcast(_build_solar_ephemeris(spark, period, zone)), "date")
        .withColumns(dict.fromkeys(_EVENT_SIGNS, F.col("mean_noon")))
    )
    for refine in (_event_time, _event_time, _shift_to_local_date):
        estimates = {
            name: refine(side, F.col(name)) for name, side in _EVENT_SIGNS.items()
        }
        events_df = events_df.withColumns(estimates)
    local_times = [
        _clock_seconds(F.col(name), zone).alias(f"{name}_seconds")
        for name in _EVENT_SIGNS
    ]
    return events_df.select("area", "place", "date", *local_times).withColumn(
        "daylight_seconds", F.col("sunset_seconds") - F.col("sunrise_seconds")
    )


def mean_sun_times(df: DataFrame) -> DataFrame:
    """Average sunrise and sunset per area and date over places that have both, in whole seconds."""
    sunrise = F.col("sunrise_seconds")
    sunset = F.col("sunset_seconds")
    has_both_events = sunrise.isNotNull() & sunset.isNotNull()
    means_df = df.groupBy(*AREA_DATE_KEYS).agg(
        F.rint(F.avg(F.when(has_both_events, sunrise))).cast("int").alias(SUNRISE),
        F.rint(F.avg(F.when(has_both_events, sunset))).cast("int").alias(SUNSET),
    )
    labels = clock_label(SUNRISE).alias("sunrise_avg"), clock_label(SUNSET).alias(
        "sunset_avg"
    )
    return means_df.filter(F.isnotnull(SUNRISE)).select(
        *AREA_DATE_KEYS, *labels, SUNRISE, SUNSET
    )
