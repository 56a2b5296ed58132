"""Gap-free date, month and hour spines, generated by expanding the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column
from loadloom.functions.times import HOUR_SECONDS, local_midnight
from loadloom.period import Period
from loadloom.workspace import repartition_for_expansion


def steps(start: ColumnOrName, end: ColumnOrName, step: str) -> Column:
    """Generate one row per ``step`` (e.g. ``1 MONTH``) from ``start`` to ``end``, inclusive.

    Produces no rows if ``start`` is after ``end``.
    """
    is_ascending = as_column(start) <= as_column(end)
    return F.explode(
        F.when(is_ascending, F.sequence(start, end, F.expr(f"INTERVAL {step}")))
    )


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per ``date`` in the period."""
    day = F.date_add(F.lit(period.first_day), F.col("id").cast("int"))
    return spark.range(period.n_days).select(day.alias("date"))


def explode_period_dates(period: Period) -> Column:
    """Return an expression that explodes into one row per date in the period."""
    return steps(F.lit(period.first_day), F.lit(period.last_day), "1 DAY")


def expand_to_dates(df: DataFrame, period: Period) -> DataFrame:
    """Repeat every row for each ``date`` in the period."""
    return repartition_for_expansion(df, *df.columns).withColumn(
        "date", explode_period_dates(period)
    )


def expand_to_hours(days: DataFrame, zone: str = "UTC") -> DataFrame:
    """Repeat every row for each full UTC hour (``timestamp``) of its ``date`` in ``zone``.

    Dates with a DST transition produce 23 or 25 rows.
    """
    start, stop = (
        F.ceil(
            F.unix_seconds(local_midnight(F.date_add("date", day_offset), zone))
            / HOUR_SECONDS
        )
        for day_offset in (0, 1)
    )
    return days.withColumn(
        "timestamp", F.explode(F.when(start < stop, F.sequence(start, stop - 1)))
    ).withColumn("timestamp", F.timestamp_seconds(F.col("timestamp") * HOUR_SECONDS))


def expand_to_months(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Repeat every row for each ``month_start`` from the month of ``start`` up to ``end``."""
    return ranges.withColumn(
        "month_start", steps(F.trunc(start, "month"), end, "1 MONTH")
    )


def split_into_chunks(
    ranges: DataFrame, start: str, end: str, max_days: int
) -> DataFrame:
    """Split date ranges by month, then into chunks of at most ``max_days``.

    Adds ``month_start`` and the inclusive ``chunk_start`` and ``chunk_end``. The first chunk starts
    on the first of the month, and the last one ends at ``end``.
    """
    month_end = F.least(F.last_day("month_start"), end)
    return (
        expand_to_months(ranges, start, end)
        .withColumn("chunk_start", steps("month_start", month_end, f"{max_days} DAYS"))
        .withColumn(
            "chunk_end", F.least(F.date_add("chunk_start", max_days - 1), month_end)
        )
    )
