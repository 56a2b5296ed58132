"""Upserts from the measurement store's write log into a table of current points."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.times import month_label
from loadloom.sources.deliveries import DEFAULT_DELIVERY_COUNT, split_into_deliveries
from loadloom.sources.measurement_store import POINT, POINTS_SCHEMA, last_writes
from loadloom.streaming.live import DEFAULT_SIZING, LiveTable, BatchSizeConfig
from loadloom.workspace import get_job_dir


class LivePoints(LiveTable):
    """The latest write per point. Each batch is committed in ``deliveries`` chunks, in id order."""

    def __init__(
        self, spark: SparkSession, folder: str, deliveries: int, sizing: BatchSizeConfig
    ):
        super().__init__(spark, folder, sizing)
        self._deliveries = deliveries
        self._points = self.table(
            "table",
            POINTS_SCHEMA,
            POINT,
            last_writes,
            month_label("_time"),
            series=POINT[:-1],
        )

    def apply(self, batch: DataFrame, number: int) -> None:
        progress = self._points.progress()
        last_committed_id = (
            progress["write_id"] if progress.get("batch") == number else None
        )
        for delivery in split_into_deliveries(
            batch, "write_id", self._deliveries, last_committed_id
        ):
            self._points.merge(delivery.rows, batch=number, write_id=delivery.last_id)

    def read(self) -> DataFrame:
        return self._points.read()


def store_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_DELIVERY_COUNT,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Upsert the write log into a stored points table in batches, with last-write-wins semantics.

    Subsequent runs apply the writes that arrived since the previous run, regardless of id.
    """
    table = LivePoints(
        spark, get_job_dir(spark, output_dir, "store_upsert"), batches, sizing
    )
    return table.follow(table.arrivals(source_dir, "measurements", deliveries=1))
