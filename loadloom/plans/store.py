"""Jobs that write to and read from the long-format measurement store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.aggregates import has_multiple_values
from loadloom.functions.numbers import finite_or_null
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.plans.features import RAW_SOURCES, build_features
from loadloom.series.features import FEATURE_FIELDS, MEASUREMENT
from loadloom.series.weather import one_shuffle_by_hour
from loadloom.sources.measurement_store import (
    POINT,
    publish_points,
    select_points,
    pivot_points,
    write_order,
)
from loadloom.sources.tables import read_table, require_sources
from loadloom.workspace import get_job_dir, scratch_table


def store_feature_table(
    spark: SparkSession,
    source_dir: str,
    measurement: str = MEASUREMENT,
    start: datetime = DEFAULT_PERIOD.start,
    stop: datetime = DEFAULT_PERIOD.stop,
    fields: Sequence[str] = FEATURE_FIELDS,
) -> DataFrame:
    """Read one measurement from ``start`` (inclusive) to ``stop`` (exclusive) as a wide table."""
    points = select_points(
        read_table(spark, source_dir, "measurements"), measurement, start, stop
    )
    return pivot_points(points, fields)


def read_stored_features(
    spark: SparkSession, source_dir: str, period: Period
) -> DataFrame:
    """Read the stored feature rows for the given period."""
    return store_feature_table(spark, source_dir, start=period.start, stop=period.stop)


def nullify_infinite_fields(hours: DataFrame) -> DataFrame:
    """Replace infinite feature values with null, as required for charts and statistics."""
    return hours.withColumns({field: finite_or_null(field) for field in FEATURE_FIELDS})


def store_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the write, point, rewrite and non-finite counts and time range of each series."""
    writes = read_table(spark, source_dir, "measurements")
    points = writes.groupBy(*POINT).agg(
        F.count("*").alias("n_writes"),
        has_multiple_values(write_order(writes)).alias("rewritten"),
        F.max_by(finite_or_null("_value"), write_order(writes)).alias("value"),
    )
    return points.groupBy("area", "_measurement", "_field").agg(
        F.sum("n_writes").alias("n_writes"),
        F.count("*").alias("n_points"),
        F.count_if("rewritten").alias("n_rewritten"),
        F.count_if(F.isnull("value")).alias("n_not_finite"),
        F.min("_time").alias("first_time"),
        F.max("_time").alias("last_time"),
    )


def store_publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Write the feature table to the store, and fail unless it reads back unchanged.

    The job's output directory can be used as the ``source_dir`` of any job that reads the store.
    """
    require_sources(spark, source_dir, RAW_SOURCES)
    with one_shuffle_by_hour(
        read_table(spark, source_dir, "weather_raw"), period
    ) as materialize:
        features = scratch_table(
            build_features(spark, source_dir, period, materialize), "features"
        )
    store_path = (
        f"{get_job_dir(spark, output_dir, 'store_publish')}/measurements.parquet"
    )
    return publish_points(features, store_path, measurement, FEATURE_FIELDS)
