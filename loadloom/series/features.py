"""Hourly feature tables that join energy with weather, daylight and calendar data.

Daylight and holidays are joined at daily grain. No hourly spine is built, so the cost scales with
the number of energy rows rather than the length of the period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import quoted
from loadloom.functions.times import local_date, on_full_hour
from loadloom.operators.reshape import join_on_timestamp
from loadloom.series.calendar import (
    AREA_DATE_KEYS,
    CALENDAR_COLUMNS,
    with_calendar,
    with_calendar_by_local_date,
)
from loadloom.series.daylight import DAY_LENGTH_COLUMNS, SUN_COLUMNS, with_sun_position
from loadloom.series.energy import ENERGY_MEASURES
from loadloom.series.weather import WEATHER_MEASURES

MEASUREMENT = "features_hourly"
FEATURE_FIELDS = (
    *ENERGY_MEASURES,
    *WEATHER_MEASURES,
    *DAY_LENGTH_COLUMNS,
    *CALENDAR_COLUMNS,
)
TIME_FEATURES = ("hour", "month")


def null_unless_full_hour(columns: Sequence[str]) -> list[Column]:
    """Null out ``columns`` between full hours, where daylight and calendar values are undefined."""
    return [F.when(on_full_hour(), F.col(name)).alias(name) for name in columns]


def assemble_features(
    energy: DataFrame, weather: DataFrame, sun_days: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Enrich each energy row with mean weather, plus day length and calendar data by UTC date."""
    hourly_df = join_on_timestamp(energy, [weather], ["area"])
    enriched_df = with_calendar(
        hourly_df.withColumn("date", F.to_date("timestamp")), holidays
    ).join(
        sun_days.select(*AREA_DATE_KEYS, *DAY_LENGTH_COLUMNS), AREA_DATE_KEYS, "left"
    )
    return enriched_df.select(
        *hourly_df.columns,
        *null_unless_full_hour(DAY_LENGTH_COLUMNS + CALENDAR_COLUMNS),
    )


def assemble_detailed_features(
    energy: DataFrame,
    temperatures: DataFrame,
    sun_days: DataFrame,
    holidays: DataFrame,
    zone: str,
) -> DataFrame:
    """Enrich each energy row with temperature columns, local sun features and calendar data.

    ``sun_days`` must be gap-filled and keyed by local date; see `daylight.fill_sun_days`.
    """
    hourly_df = join_on_timestamp(energy, [temperatures], ["area"])
    dated_df = hourly_df.withColumn("date", local_date("timestamp", zone))
    enriched_df = with_calendar_by_local_date(dated_df, holidays).join(
        sun_days.filter("complete"), AREA_DATE_KEYS, "left"
    )
    return with_sun_position(enriched_df, zone).select(
        *map(quoted, hourly_df.columns),
        *null_unless_full_hour(SUN_COLUMNS + CALENDAR_COLUMNS),
    )


def with_time_features(df: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` (0 to 23) and ``month`` (1 to 12) as integer columns."""
    return df.withColumns({"hour": F.hour("timestamp"), "month": F.month("timestamp")})
