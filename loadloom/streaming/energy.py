"""Streaming jobs over raw energy data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.aggregates import error_metrics
from loadloom.functions.numbers import is_finite
from loadloom.functions.times import month_label, parse_instant
from loadloom.operators.cleaning import keep_first
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.calendar import AREA_DATE_KEYS
from loadloom.series.energy import AREA_HOUR_KEYS, PAIR_COLUMN_MAP, deduplicate_energy
from loadloom.sources.sinks import write_parquet
from loadloom.streaming.live import (
    DEFAULT_SIZING,
    LiveTable,
    BatchSizeConfig,
    with_batch_number,
)
from loadloom.workspace import get_job_dir, run_concurrently

_KEY_SCHEMA = "area string, timestamp timestamp, row_id bigint"
ENERGY_SCHEMA = f"{_KEY_SCHEMA}, load_mw double, solar_mw double, wind_mw double"


def first_per_hour(rows: DataFrame) -> DataFrame:
    """Deduplicate by area and hour, keeping the lowest ``row_id`` regardless of arrival order."""
    return keep_first(rows, AREA_HOUR_KEYS, "row_id")


class LiveEnergy(LiveTable):
    """One cleaned row per area and timestamp. Rows with invalid timestamps go to ``rejected_rows``."""

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, sizing: BatchSizeConfig
    ):
        super().__init__(spark, folder, sizing)
        self._period = period
        self._hours = self.table("hours", ENERGY_SCHEMA, AREA_HOUR_KEYS, first_per_hour)

    def apply(self, batch: DataFrame, number: int) -> None:
        rejected_df = batch.filter(parse_instant("utc_timestamp").isNull())
        run_concurrently(
            self.spark,
            lambda: self._hours.merge_unique(deduplicate_energy(batch, self._period)),
            lambda: write_parquet(
                rejected_df, f"{self.folder}/rejected_rows/batch={number}"
            ),
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class LiveForecastError(LiveTable):
    """The provider's forecast error per area and UTC date.

    A late-arriving row with a lower ``row_id`` replaces one that was already aggregated, so the
    metrics are not additive. Each batch recomputes the affected days from their deduplicated rows.
    """

    _METRICS = ("bias", "mae", "rmse", "rmae")

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, sizing: BatchSizeConfig
    ):
        super().__init__(spark, folder, sizing)
        self._period = period
        self._hours = self.table(
            "hours",
            f"{_KEY_SCHEMA}, date date, y double, yhat double",
            AREA_HOUR_KEYS,
            first_per_hour,
        )
        metrics_schema = ", ".join(f"{name} double" for name in self._METRICS)
        self._days = self.derived_table(
            "days",
            f"area string, date date, n bigint, {metrics_schema}",
            AREA_DATE_KEYS,
            month_label("date"),
        )

    def apply(self, batch: DataFrame, number: int) -> None:
        incoming_df = deduplicate_energy(batch, self._period, PAIR_COLUMN_MAP)
        change = self._hours.merge_unique(
            incoming_df.withColumn("date", F.to_date("timestamp"))
        )
        hourly_df = self._hours.read(change.partitions, change.keys(*AREA_DATE_KEYS))
        actual = F.when(is_finite("y") & is_finite("yhat"), F.col("y"))
        daily_df = hourly_df.groupBy(*AREA_DATE_KEYS).agg(
            F.count(actual).alias("n"), *error_metrics(actual, "yhat", *self._METRICS)
        )
        self._days.merge_unique(with_batch_number(daily_df, number))

    def read(self) -> DataFrame:
        return self._days.read().filter("n > 0").drop("batch")


def stream_energy_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Clean energy rows as they arrive, keeping one stored row per area and hour."""
    job_dir = get_job_dir(spark, output_dir, "stream_energy_hourly")
    table = LiveEnergy(spark, job_dir, period, sizing)
    return table.follow(table.arrivals(source_dir, "energy_raw"), every)


def stream_forecast_error(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Monitor the provider's forecast error per area and day as energy rows arrive."""
    job_dir = get_job_dir(spark, output_dir, "stream_forecast_error")
    table = LiveForecastError(spark, job_dir, period, sizing)
    return table.follow(table.arrivals(source_dir, "energy_raw"), every)
