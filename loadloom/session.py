"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The library uses UTC for timezone-naive strings, dates and hours of day. Parquet is written with
# typed timestamps, whose statistics let time filters skip row groups.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# An hourly reading compresses to a few bytes, so Spark's minimum partition of a few megabytes holds
# nearly a million rows and leaves cores idle on small inputs. These minimums do not affect large
# inputs. File size also understates the data size, so it must be scaled up for broadcast decisions.
_DEFAULT_CONF = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.fileCompressionFactor": "10",
    # An executor and its Python workers hold several copies of each batch outside the managed heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3800k",
}

# Scan tasks deduplicate readings in memory at about 200 bytes per row. Spark's default splits can
# hold tens of millions of readings, which would all spill to disk.
READINGS_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression more than doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without this, a stream that checkpoints in every batch would fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``settings`` and ``spark-submit``."""
    builder = SparkSession.builder.appName("loadloom")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=_STARTUP_CONF | dict(settings or {})).getOrCreate()
    )


def configure(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the required settings, plus defaults for any keys that the session has not set.

    All readers call this, so jobs also work with an externally created session.
    """
    defaults = _DEFAULT_CONF | dict(extra_defaults or {})
    missing_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (_REQUIRED_CONF | missing_defaults).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def small_shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least ``tasks`` shuffle partitions, coalescing only small ones."""
    partitions_key = "spark.sql.shuffle.partitions"
    overrides = {
        partitions_key: str(max(tasks, int(spark.conf.get(partitions_key)))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    unset_keys = [key for key in overrides if spark.conf.get(key, None) is None]
    try:
        with temporary_settings(spark, overrides):
            yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
