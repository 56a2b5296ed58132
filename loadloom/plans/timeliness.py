"""Jobs that report late-arriving data and revisions in the raw sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.numbers import nan_to_null
from loadloom.functions.times import hours_between
from loadloom.operators.cleaning import with_timestamp
from loadloom.operators.columns import union_by_name
from loadloom.operators.ordered import with_range_slice, with_running_max
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import AREA_HOUR_KEYS
from loadloom.series.weather import STATION, parse_raw_weather
from loadloom.sources.tables import read_table, read_tables

# Maps each output column to the minimum delay, in hours, of the rows it counts.
LATENESS_THRESHOLD_HOURS = {
    "n_late": 1,
    "n_day_late": 24,
    "n_week_late": 7 * 24,
    "n_month_late": 30 * 24,
}


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure row lateness per source and area, to show how long published data may still change.

    A row's delay is the number of whole hours between its event time and the latest one seen so
    far in its series (an area's energy or a station's weather). Invalid timestamps are excluded.
    """
    energy, weather = read_tables(spark, source_dir, "energy_raw", "weather_raw")
    summaries = {
        "energy_raw": _summarize_lateness(
            with_timestamp(energy, "utc_timestamp"), ["area"]
        ),
        "weather_raw": _summarize_lateness(parse_raw_weather(weather), STATION),
    }
    return union_by_name(
        summary.select(F.lit(name).alias("source"), "*")
        for name, summary in summaries.items()
    )


def _summarize_lateness(df: DataFrame, keys: list[str]) -> DataFrame:
    events = df.filter("timestamp IS NOT NULL").select(*keys, "row_id", "timestamp")
    sliced = with_range_slice(events, *keys, "row_id")
    delay = hours_between("timestamp", "newest")
    return (
        with_running_max(sliced, keys, "row_id", F.col("slice"), "timestamp", "newest")
        .groupBy("area")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(delay >= hours).alias(name)
                for name, hours in LATENESS_THRESHOLD_HOURS.items()
            ),
            F.max(delay).alias("max_delay_hours"),
        )
    )


def load_revisions(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List hours whose latest delivered load differs from the first, which deduplication keeps."""
    energy = with_timestamp(
        read_table(spark, source_dir, "energy_raw"), "utc_timestamp"
    )
    load = nan_to_null("load_actual")
    first = F.col("first_mw")
    latest = F.col("latest_mw")
    return (
        energy.filter(period.has_hour())
        .groupBy(*AREA_HOUR_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.min_by(load, "row_id").alias("first_mw"),
            F.max_by(load, "row_id").alias("latest_mw"),
        )
        .filter(~first.eqNullSafe(latest))
        .withColumn("revision_mw", latest - first)
    )
