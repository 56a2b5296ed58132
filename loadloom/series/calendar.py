"""Holiday, weekday and weekend features, all based on the UTC date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.calendar import (
    first_dotted_date,
    first_parenthesised,
    is_weekend,
)
from loadloom.operators.columns import evaluate_once, require_columns

CALENDAR_COLUMNS = ("weekday", "is_weekend", "is_holiday")
AREA_DATE_KEYS = ["area", "date"]


def with_listed_date(raw_holidays: DataFrame) -> DataFrame:
    """Parse ``date`` (null if invalid) and the accompanying ``weekday`` from ``date_raw``."""
    require_columns(raw_holidays, ["area", "date_raw"], "holidays_raw")
    parsed = evaluate_once(raw_holidays, date=first_dotted_date("date_raw"))
    return parsed.withColumn("weekday", first_parenthesised("date_raw"))


def clean_holidays(raw_holidays: DataFrame) -> DataFrame:
    """Return holidays with a valid date, replacing the source ``year`` with that date's year."""
    return (
        with_listed_date(raw_holidays)
        .filter(F.col("date").isNotNull())
        .select(
            "area",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            "date",
            "weekday",
            "holiday_name",
        )
    )


def undated_holidays(raw_holidays: DataFrame) -> DataFrame:
    """Return the raw holiday rows that have no valid date, unchanged."""
    return (
        with_listed_date(raw_holidays)
        .filter(F.col("date").isNull())
        .select(*raw_holidays.columns)
    )


def holiday_dates(raw_holidays: DataFrame) -> DataFrame:
    """Return the distinct holiday dates per area."""
    return with_listed_date(raw_holidays).select(*AREA_DATE_KEYS).dropna().distinct()


def with_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `CALENDAR_COLUMNS` for each row's area and ``date``; ``holidays`` must be distinct."""
    flagged = df.join(
        holidays.withColumn("_listed", F.lit(True)), AREA_DATE_KEYS, "left"
    )
    return flagged.withColumns(
        _build_calendar_columns(F.col("date"), F.col("_listed"))
    ).drop("_listed")


def with_calendar_by_local_date(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `CALENDAR_COLUMNS` based on ``timestamp`` to hourly rows keyed by a local ``date``.

    Local and UTC dates differ by at most one day in any time zone, so each holiday is exploded to
    three local dates. Rows that also join another table on local date then need only one shuffle.
    """
    candidate_dates = F.sequence(F.date_sub("date", 1), F.date_add("date", 1))
    lookup = (
        holidays.select(
            "area",
            F.col("date").alias("_holiday"),
            F.explode(candidate_dates).alias("date"),
        )
        .groupBy(*AREA_DATE_KEYS)
        .agg(F.collect_set("_holiday").alias("_nearby"))
    )
    utc_date = F.to_date("timestamp")
    calendar_columns = _build_calendar_columns(
        utc_date, F.array_contains("_nearby", utc_date)
    )
    return (
        df.join(lookup, AREA_DATE_KEYS, "left")
        .withColumns(calendar_columns)
        .drop("_nearby")
    )


def _build_calendar_columns(date: Column, is_holiday: Column) -> dict[str, Column]:
    return {
        "weekday": F.weekday(date),
        "is_weekend": is_weekend(date).cast("int"),
        "is_holiday": is_holiday.eqNullSafe(True).cast("int"),
    }
