"""Streaming load lag features that handle late-arriving and updated points."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.numbers import finite_or_null
from loadloom.functions.times import add_hours
from loadloom.operators.cleaning import keep_last
from loadloom.operators.ordered import with_time_lags
from loadloom.series.energy import AREA_HOUR_KEYS, LOAD_LAGS
from loadloom.series.features import MEASUREMENT
from loadloom.streaming.live import (
    DEFAULT_SIZING,
    LiveTable,
    BatchSizeConfig,
    with_batch_number,
)
from loadloom.workspace import get_job_dir

_LOADS_SCHEMA = "area string, timestamp timestamp, load_mw double"

# Hour offsets from a changed load to the rows it affects, and to the loads needed to recompute them.
_AFFECTED_HOUR_OFFSETS = (0, *LOAD_LAGS.values())
_INPUT_HOUR_OFFSETS = {
    lead - lag for lead in _AFFECTED_HOUR_OFFSETS for lag in _AFFECTED_HOUR_OFFSETS
}


class LiveLags(LiveTable):
    """Each stored load with its lags of exactly one hour, one day and one week."""

    def __init__(self, spark: SparkSession, folder: str, sizing: BatchSizeConfig):
        super().__init__(spark, folder, sizing)
        self._loads = self.table(
            "loads",
            f"{_LOADS_SCHEMA}, write_id bigint",
            AREA_HOUR_KEYS,
            lambda df: keep_last(df, AREA_HOUR_KEYS, "write_id"),
        )
        lags_schema = ", ".join(f"{name} double" for name in LOAD_LAGS)
        self._lags = self.derived_table(
            "lags", f"{_LOADS_SCHEMA}, {lags_schema}", AREA_HOUR_KEYS
        )

    def apply(self, batch: DataFrame, number: int) -> None:
        incoming_df = batch.select(
            "area",
            F.col("_time").alias("timestamp"),
            finite_or_null("_value").alias("load_mw"),
            "write_id",
        )
        changed_df = self._loads.merge(incoming_df).rows
        input_keys = _shift_timestamps(changed_df, _INPUT_HOUR_OFFSETS)
        partitions = self._loads.partitions_for(input_keys)
        lags_df = with_time_lags(
            self._loads.read(partitions, input_keys), ["area"], "load_mw", LOAD_LAGS
        )
        affected_df = lags_df.join(
            _shift_timestamps(changed_df, _AFFECTED_HOUR_OFFSETS),
            AREA_HOUR_KEYS,
            "left_semi",
        )
        self._lags.merge_unique(with_batch_number(affected_df, number))

    def read(self) -> DataFrame:
        return self._lags.read().drop("batch")


def _shift_timestamps(df: DataFrame, hour_offsets: Iterable[int]) -> DataFrame:
    shifted = F.explode(
        F.array(*(add_hours("timestamp", offset) for offset in sorted(hour_offsets)))
    )
    return df.select("area", shifted.alias("timestamp")).distinct()


def select_load_points(points_df: DataFrame) -> DataFrame:
    """Filter the measurement store to the load points that `LiveLags` consumes."""
    return points_df.filter(
        (F.col("_measurement") == MEASUREMENT) & (F.col("_field") == "load_mw")
    )


def stream_lag_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Maintain hourly load lag features, recomputing the rows that depend on a late-arriving load."""
    job_dir = get_job_dir(spark, output_dir, "stream_lag_features")
    table = LiveLags(spark, job_dir, sizing)
    return table.follow(
        select_load_points(table.arrivals(source_dir, "measurements")), every
    )
