"""Reader for Parquet feature tables written by other tools."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadloom.operators.columns import MissingColumnsError, require_columns
from loadloom.session import configure, temporary_settings

TIME_COLUMNS = ("timestamp", "_time")

_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
# The setting is session-wide, so one thread must not restore it while another still needs it.
_schema_inference_lock = threading.Lock()


def read_feature_files(
    spark: SparkSession, path: str, label: str = "load_mw", **options: object
) -> DataFrame:
    """Read features whose time column is ``timestamp`` or ``_time``, in any precision.

    Spark has no nanosecond type, so such timestamps are read as longs and floored to microseconds.
    Timezone-naive timestamps are treated as UTC. ``options`` are passed to Spark's Parquet reader.
    """
    with _schema_inference_lock, temporary_settings(spark, {_NANOS_AS_LONG: "true"}):
        schema = spark.read.parquet(path, **options).schema
    df = configure(spark).read.schema(schema).parquet(path, **options)
    time_column = next((name for name in TIME_COLUMNS if name in df.columns), None)
    if time_column is None:
        raise MissingColumnsError(f"{path} has no time column; found {df.columns}")
    require_columns(df, [label], path)

    if isinstance(df.schema[time_column].dataType, LongType):
        timestamp = F.timestamp_micros(
            F.expr(f"({time_column} - pmod({time_column}, 1000)) div 1000")
        )
    else:
        timestamp = F.col(time_column).cast("timestamp")
    return df.withColumn(time_column, timestamp).withColumnRenamed(
        time_column, "timestamp"
    )
