"""Derive hourly daylight features from daily sunrise and sunset times.

Joins, gap filling and validation run at daily grain, which has 24 times fewer rows than hourly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import Limits
from loadloom.functions.times import HOUR_SECONDS, local_seconds, parse_iso_date
from loadloom.operators.cleaning import keep_first
from loadloom.operators.columns import evaluate_once, require_columns
from loadloom.operators.ordered import fill_gaps
from loadloom.operators.spines import expand_to_dates
from loadloom.period import Period
from loadloom.series.calendar import AREA_DATE_KEYS

SUNRISE = "sunrise_avg_seconds"
SUNSET = "sunset_avg_seconds"
DAY_LENGTH_COLUMNS = ("daylight_hours", "daylight_seconds")
SUN_COLUMNS = (
    *DAY_LENGTH_COLUMNS,
    "hours_since_sunrise",
    "hours_until_sunset",
    "is_daylight",
)
DAY_MINUTES_LIMITS = Limits(0, 24 * 60)


def with_day_length(df: DataFrame) -> DataFrame:
    """Add the time from sunrise to sunset in hours and in seconds."""
    seconds = F.try_subtract(SUNSET, SUNRISE)
    return df.withColumns(
        {"daylight_hours": seconds / HOUR_SECONDS, "daylight_seconds": seconds}
    )


def clean_sun_days(raw: DataFrame, period: Period) -> DataFrame:
    """Return sun times and day length per area and valid date, keeping the lowest ``row_id``."""
    columns = ["row_id", *AREA_DATE_KEYS, SUNRISE, SUNSET]
    selected = require_columns(raw, columns, "sun_daily").select(*columns)
    parsed = evaluate_once(selected, date=parse_iso_date("date")).filter(
        period.has_day()
    )
    return with_day_length(keep_first(parsed, AREA_DATE_KEYS, "row_id").drop("row_id"))


def densify_sun_days(raw: DataFrame, period: Period) -> DataFrame:
    """Join `clean_sun_days` onto a per-area date spine, leaving nulls for missing dates."""
    daily = clean_sun_days(raw, period)
    return expand_to_dates(raw.select("area").distinct(), period).join(
        daily, AREA_DATE_KEYS, "left"
    )


def fill_sun_days(raw: DataFrame, period: Period, zone: str) -> DataFrame:
    """Return sun times for each local date in the period, gap-filled from the area's nearest days.

    ``complete`` is false for every row of an area that has no sunrise or no sunset values at all.
    """
    daily = densify_sun_days(raw, period.local_days(zone))
    filled = fill_gaps(daily, ["area"], "date", [SUNRISE, SUNSET, *DAY_LENGTH_COLUMNS])
    return filled.withColumn(
        "complete", F.col(SUNRISE).isNotNull() & F.col(SUNSET).isNotNull()
    )


def with_sun_position(df: DataFrame, zone: str) -> DataFrame:
    """Add hours since sunrise, hours until sunset and a daylight flag, in ``zone`` local time."""
    time_of_day = local_seconds("timestamp", zone).cast("long")
    sunrise, sunset = F.col(SUNRISE), F.col(SUNSET)
    return df.withColumns(
        {
            "hours_since_sunrise": (time_of_day - sunrise) / HOUR_SECONDS,
            "hours_until_sunset": (sunset - time_of_day) / HOUR_SECONDS,
            "is_daylight": ((sunrise <= time_of_day) & (time_of_day < sunset)).cast(
                "int"
            ),
        }
    )
