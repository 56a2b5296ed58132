"""Writers for tables and reports."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions import quoted
from loadloom.functions.csv_text import csv_record
from loadloom.functions.times import ISO_INSTANT_FORMAT
from loadloom.session import configure
from loadloom.sources.filesystem import Location

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampFormat": ISO_INSTANT_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Name prefixes of the files and folders left by Spark writes, including incomplete ones.
_WRITER_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging-",
    "__magic",
)


def table_writer(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    rebalance: bool = True,
) -> DataFrameWriter:
    """Return a writer that overwrites the table in ``folder``; raise if it has unrelated files.

    With ``keep_other_partitions``, only the partitions present in ``rows`` are overwritten. With
    ``rebalance``, a small partition gets one file and a skewed one is split across tasks.
    """
    allowed_prefixes = (*_WRITER_PREFIXES, *(f"{name}=" for name in partition_by[:1]))
    entries = Location(configure(rows.sparkSession), folder).names()
    unexpected = [name for name in entries if not name.startswith(allowed_prefixes)]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds more than an earlier output, such as {unexpected[0]}"
        )

    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    if order_by:
        rows = rows.sortWithinPartitions(*partition_by, *order_by)
    # Dynamic overwrite commits one partition at a time, which is unnecessary for the first write.
    overwrite_mode = "dynamic" if keep_other_partitions and entries else "static"
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    return writer.partitionBy(*partition_by)


def write_csv(rows: DataFrame, folder: str, **layout) -> None:
    """Write UTF-8 CSV with a header, ISO dates and UTC times; see `table_writer` for ``layout``."""
    table_writer(rows, folder, **layout).options(**CSV_OPTIONS).csv(folder)


def write_csv_per_key(
    rows: DataFrame, folder: str, key: str, order: str, header: Column, cells: Column
) -> None:
    """Write one CSV file per key, allowing each key to have different columns.

    ``header`` and ``cells`` are string arrays, and ``header`` must be constant within a key. A
    single task writes each file, so use this for series whose size is bounded by a date range.
    Spark's CSV writer supports only one header, so the text writer is used and the files end in
    ``.txt``.
    """
    is_first = F.row_number().over(Window.partitionBy(key).orderBy(order)) == 1
    text = F.concat_ws("\n", F.when(is_first, csv_record(header)), csv_record(cells))
    lines = rows.select(key, order, text.alias("_text")).sortWithinPartitions(
        key, order
    )
    table_writer(lines.drop(order), folder, partition_by=[key], rebalance=False).text(
        folder
    )


def write_parquet(rows: DataFrame, folder: str, **layout) -> DataFrame:
    """Write Parquet and read the table back, so downstream steps avoid recomputing it."""
    table_writer(rows, folder, **layout).parquet(folder)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return written_df.select(*map(quoted, rows.columns))


def publish(rows: DataFrame, folder: str, **csv_layout) -> DataFrame:
    """Write a table to ``<folder>/parquet`` and copy it to ``<folder>/csv``, computing it once."""
    written_df = write_parquet(rows, f"{folder}/parquet")
    write_csv(written_df, f"{folder}/csv", **csv_layout)
    return written_df


def write_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], folder: str
) -> None:
    """Log a job's metrics and write them alongside its output as a single JSON line."""
    log.info("%s: %s", folder, dict(metrics))
    metrics_df = spark.range(1, numPartitions=1).select(
        *(F.lit(v).alias(k) for k, v in metrics.items())
    )
    table_writer(metrics_df, folder).json(folder, ignoreNullFields=False)
