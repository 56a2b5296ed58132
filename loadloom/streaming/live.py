"""Shared streaming infrastructure: input sources, the micro-batch loop and state tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.times import month_label
from loadloom.operators.cleaning import keep_last
from loadloom.sources.arrivals import BATCH_BYTES, arrivals
from loadloom.sources.deliveries import DEFAULT_DELIVERY_COUNT
from loadloom.sources.filesystem import Location
from loadloom.sources.stored_table import MAX_LAYERS, StoredTable


@dataclass(frozen=True)
class BatchSizeConfig:
    """Limits on the cost of a micro-batch: its input bytes and how much stored history it reads.

    Each month of a stored table is split into ``area_buckets`` partitions, so a late row affects
    only one. The bucket count cannot change once a job's directory has been initialized.
    """

    batch_bytes: int = BATCH_BYTES
    area_buckets: int = 4


DEFAULT_SIZING = BatchSizeConfig()


class LiveTable(ABC):
    """A result table that is updated incrementally per micro-batch, with its state in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, sizing: BatchSizeConfig = DEFAULT_SIZING
    ):
        self.spark = spark
        self.folder = folder
        self._sizing = sizing
        bucket_count_file = Location(spark, f"{folder}/area_buckets.txt")
        if not bucket_count_file.exists():
            bucket_count_file.create_bytes(b"%d" % sizing.area_buckets)
        if (bucket_count := int(bucket_count_file.read_bytes())) != sizing.area_buckets:
            raise ValueError(f"{folder} is laid out in {bucket_count} area buckets")

    @abstractmethod
    def apply(self, batch: DataFrame, number: int) -> None:
        """Process a micro-batch. Batch numbers increase, but a restart may replay the last batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def arrivals(
        self, source_dir: str, name: str, deliveries: int = DEFAULT_DELIVERY_COUNT
    ) -> DataFrame:
        """Open a source as a stream for `follow`; see `arrivals.arrivals`."""
        batch_bytes = self._sizing.batch_bytes
        return arrivals(
            self.spark, source_dir, name, self.folder, batch_bytes, deliveries
        )

    def follow(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Process the data that arrived since the last run and return the result.

        If ``every`` gives a trigger interval, such as ``5 minutes``, run until the query is stopped.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer.foreachBatch(self.apply).trigger(**trigger).start().awaitTermination()
        return self.read()

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        span: Column | None = None,
        series: Sequence[str] = (),
    ) -> StoredTable:
        """Return a stored table under ``folder`` whose files are sorted by ``keys``.

        It is partitioned by ``span``, by default the month of ``timestamp``, and by area bucket.
        """
        bucket = F.pmod(F.hash("area"), F.lit(self._sizing.area_buckets))
        partition = F.concat_ws(
            "-b", month_label("timestamp") if span is None else span, bucket
        )
        table_dir = f"{self.folder}/{name}"
        return StoredTable(
            self.spark, table_dir, schema, partition, resolve, MAX_LAYERS, keys, series
        )

    def derived_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        span: Column | None = None,
        series: Sequence[str] = (),
    ) -> StoredTable:
        """Return a `table` for recomputed rows that keeps each key's row from the latest ``batch``."""
        keep_latest = partial(keep_last, keys=keys, order="batch")
        return self.table(
            name, f"{schema}, batch bigint", keys, keep_latest, span, series
        )


def with_batch_number(df: DataFrame, number: int) -> DataFrame:
    """Add the ``batch`` column that versions rows in a `LiveTable.derived_table`."""
    return df.withColumn("batch", F.lit(number))
