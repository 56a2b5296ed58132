"""Streaming sources that ingest new files incrementally."""

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loadloom.operators.cleaning import require_empty
from loadloom.operators.columns import require_columns
from loadloom.sources.deliveries import DEFAULT_DELIVERY_COUNT, split_into_deliveries
from loadloom.sources.filesystem import Location, fingerprint_files
from loadloom.sources.tables import SCHEMAS, read_table, require_sources
from loadloom.sources.text_files import relative_path
from loadloom.workspace import materialize, repartition_for_expansion, get_task_count

BATCH_BYTES = 16 << 30

# Columns required to identify a row in each source.
_KEY_COLUMNS = {
    "energy_raw": ("row_id", "area", "utc_timestamp"),
    "weather_raw": ("row_id", "area", "city", "time"),
    "weather_files": ("path",),
    "measurements": ("area", "_measurement", "_field", "_time"),
}

# By default, Spark ignores files over a week older than the newest one, even if unprocessed.
_MAX_FILE_AGE = "36500d"


def arrivals(
    spark: SparkSession,
    source_dir: str,
    name: str,
    work_dir: str,
    batch_bytes: int = BATCH_BYTES,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream a source with its declared types, in micro-batches of up to about ``batch_bytes``.

    Parquet directories, partitioned or not, and the weather directory tree are monitored for new
    files. A single file or CSV source is treated as historical data: its rows are split into
    ``deliveries`` under ``work_dir`` and replayed. Later runs pick up added rows, but fail if rows
    have been deleted or modified.
    """
    (path,) = require_sources(spark, source_dir, [name])
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if path.endswith(".csv") or Location(spark, path).is_file():
        history_df = read_table(spark, source_dir, name)
        schema = _intersect_declared_schema(history_df, name)
        checksum, total_bytes = fingerprint_files(spark, [path])
        n_deliveries = max(deliveries, math.ceil(total_bytes / batch_bytes))
        replay_dir = f"{work_dir}/replay/{name}"
        _replay_history(
            history_df.to(schema), replay_dir, f"version-{checksum}", n_deliveries
        )
        reader = reader.option("maxFilesPerTrigger", get_task_count(spark)).schema(
            schema
        )
        return _with_write_order(
            reader.parquet(replay_dir, recursiveFileLookup=True), name
        )

    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if path.endswith(".parquet"):
        return _with_write_order(_read_file_stream(spark, reader, path, name), name)
    files_df = reader.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        relative_path(spark, path).alias("path"), F.col("value").alias("content")
    )


def _intersect_declared_schema(df: DataFrame, name: str) -> StructType:
    """Return the declared fields present in ``df``, so missing columns are not read as null."""
    require_columns(df, _KEY_COLUMNS[name], name)
    return StructType(
        [f for f in StructType.fromDDL(SCHEMAS[name]) if f.name in df.columns]
    )


def _read_file_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, name: str
) -> DataFrame:
    try:
        return reader.schema(
            _intersect_declared_schema(spark.read.parquet(path), name)
        ).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # Partition columns are only discovered at stream startup, and this directory is still empty.
    stream = reader.schema(SCHEMAS[name]).parquet(path, recursiveFileLookup=True)
    is_unpartitioned = ~relative_path(spark, path).rlike("=.*/")
    return stream.filter(
        F.assert_true(is_unpartitioned, f"{path} is partitioned; start again").isNull()
    )


def _with_write_order(stream: DataFrame, name: str) -> DataFrame:
    """Derive ``write_id`` from the file modification time for published stores, which lack it.

    Points from newer files therefore take precedence.
    """
    if name != "measurements" or "write_id" in stream.columns:
        return stream
    return stream.withColumn(
        "write_id", F.unix_micros("_metadata.file_modification_time")
    )


def _replay_history(
    history_df: DataFrame, replay_dir: str, version: str, n_deliveries: int
) -> None:
    """Append new rows to ``replay_dir``, split into deliveries by the first column.

    Each delivery has the same number of files, so that micro-batches align with deliveries.
    """
    spark = history_df.sparkSession
    versions = [
        name for name in Location(spark, replay_dir).names() if not name.startswith("_")
    ]
    if version in versions:
        return
    key, key_type = history_df.dtypes[0]
    if versions:
        existing_df = spark.read.schema(history_df.schema).parquet(
            replay_dir, recursiveFileLookup=True
        )
        missing_df = existing_df.exceptAll(history_df).select(key)
        require_empty(missing_df, "rows that were streamed have since changed or gone")
        history_df = materialize(history_df.exceptAll(existing_df))
    deliveries = split_into_deliveries(
        history_df, F.hash(key) if key_type == "string" else key, n_deliveries
    )
    staging_dir = f"{replay_dir}/_draft-{uuid.uuid4().hex}"
    for index, delivery_df in enumerate(
        [delivery.rows for delivery in deliveries] or [history_df]
    ):
        repartition_for_expansion(delivery_df).write.parquet(f"{staging_dir}/{index}")
    Location(spark, staging_dir).rename_to(Location(spark, f"{replay_dir}/{version}"))
