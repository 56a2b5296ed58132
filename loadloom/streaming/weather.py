"""Streaming jobs over raw weather rows and monthly weather files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import any_of
from loadloom.functions.times import HOUR_MICROS, month_label
from loadloom.operators.cleaning import is_missing, keep_first
from loadloom.operators.instants import (
    MASK_SCHEMA,
    RUN_SCHEMA,
    build_time_bitmasks,
    masks_to_runs,
    subtract_masks,
    union_masks,
)
from loadloom.operators.ordered import merge_spans
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import AREA_HOUR_KEYS
from loadloom.series.weather import (
    MEASURES_SCHEMA,
    STATION,
    STATION_HOUR,
    STATION_HOURS_SCHEMA,
    WEATHER_LIMITS,
    area_means,
    parse_raw_weather,
)
from loadloom.sources.csv_files import ORIGIN_TYPE, CsvTable
from loadloom.sources.sinks import write_parquet
from loadloom.sources.weather_tree import read_stations, rejected_files
from loadloom.streaming.live import (
    DEFAULT_SIZING,
    LiveTable,
    BatchSizeConfig,
    with_batch_number,
)
from loadloom.workspace import get_job_dir, materialize, run_concurrently

# Uptime intervals can span months, so their table is partitioned by a hash of the city instead.
_INTERVAL_PARTITIONS = 4


class LiveWeatherMeans(LiveTable):
    """Hourly mean weather per area, from batches of files (``path`` and ``content`` columns).

    Invalid files are recorded in ``rejected_files``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, sizing: BatchSizeConfig
    ):
        super().__init__(spark, folder, sizing)
        self._period = period
        self._stations = self.table(
            "stations",
            f"{STATION_HOURS_SCHEMA}, origin {ORIGIN_TYPE}",
            AREA_HOUR_KEYS,
            lambda df: keep_first(df, STATION_HOUR, "origin"),
        )
        self._means = self.derived_table(
            "means",
            f"area string, timestamp timestamp, n_stations bigint, {MEASURES_SCHEMA}",
            AREA_HOUR_KEYS,
        )

    def apply(self, batch: DataFrame, number: int) -> None:
        files = CsvTable(batch)
        rejected_df = rejected_files(files)
        change, _ = run_concurrently(
            self.spark,
            lambda: self._stations.merge_unique(read_stations(files, self._period)),
            lambda: write_parquet(
                rejected_df, f"{self.folder}/rejected_files/batch={number}"
            ),
        )
        stations_df = self._stations.read(
            change.partitions, change.keys(*AREA_HOUR_KEYS)
        )
        self._means.merge_unique(with_batch_number(area_means(stations_df), number))

    def read(self) -> DataFrame:
        return self._means.read().drop("batch")


class LiveWeatherQuality(LiveTable):
    """Counts of raw, incomplete and implausible weather rows per area and day.

    Counts are additive, so a batch does not read stored rows. The batch number is committed
    atomically with the counts, which prevents double counting when a batch is replayed.
    """

    _COUNTS = ("n_rows", "n_incomplete", *(f"bad_{name}" for name in WEATHER_LIMITS))

    def __init__(self, spark: SparkSession, folder: str, sizing: BatchSizeConfig):
        super().__init__(spark, folder, sizing)
        sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
        self._days = self.table(
            "days",
            ", ".join(
                [
                    "area string, day string",
                    *(f"{name} bigint" for name in self._COUNTS),
                ]
            ),
            ["area", "day"],
            lambda df: df.groupBy("area", "day").agg(*sum_exprs),
            span=F.substring_index("day", "-", 2),
        )

    def apply(self, batch: DataFrame, number: int) -> None:
        if number <= self._days.progress().get("batch", -1):
            return
        is_incomplete = any_of(is_missing(batch, name) for name in WEATHER_LIMITS)
        counts_df = (
            parse_raw_weather(batch)
            .groupBy("area", F.to_date("timestamp").alias("day"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(is_incomplete).alias("n_incomplete"),
                *(
                    F.count_if(rule.broken_by(name)).alias(f"bad_{name}")
                    for name, rule in WEATHER_LIMITS.items()
                ),
            )
            .withColumn(
                "day", F.coalesce(F.col("day").cast("string"), F.lit("invalid"))
            )
        )
        self._days.merge_unique(counts_df, batch=number)

    def read(self) -> DataFrame:
        return self._days.read()


def unite_stretches(spans: DataFrame) -> DataFrame:
    """Merge each station's intervals that overlap or are at most one hour apart."""
    return merge_spans(spans, STATION, lambda gap: gap <= HOUR_MICROS)


class LiveStationUptime(LiveTable):
    """Contiguous reporting intervals per station.

    Only previously unseen timestamps extend the intervals, so their counts are additive and a
    station's history is not rescanned.
    """

    def __init__(self, spark: SparkSession, folder: str, sizing: BatchSizeConfig):
        super().__init__(spark, folder, sizing)
        self._seen = self.table(
            "instants",
            f"area string, city string, {MASK_SCHEMA}",
            STATION,
            lambda masks: union_masks(masks, STATION),
            span=month_label("mask_start"),
        )
        self._stretches = self.table(
            "stretches",
            f"area string, city string, {RUN_SCHEMA}",
            STATION,
            unite_stretches,
            span=F.pmod(F.hash("city"), F.lit(_INTERVAL_PARTITIONS)),
        )

    def apply(self, batch: DataFrame, number: int) -> None:
        valid_df = parse_raw_weather(batch).filter("timestamp IS NOT NULL")
        incoming_masks = materialize(build_time_bitmasks(valid_df, STATION))
        # Commit intervals first, so a batch replayed before that commit finds the same new timestamps.
        if number > self._stretches.progress().get("batch", -1):
            affected_keys = incoming_masks.select(*STATION, "mask_start")
            seen_masks = self._seen.read(
                self._seen.partitions_for(incoming_masks), affected_keys
            )
            unseen_masks = subtract_masks(incoming_masks, seen_masks, STATION)
            self._stretches.merge(masks_to_runs(unseen_masks, STATION), batch=number)
        self._seen.merge_unique(incoming_masks)

    def read(self) -> DataFrame:
        return self._stretches.read()


def stream_weather_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Update each area's hourly mean weather as monthly station files arrive."""
    job_dir = get_job_dir(spark, output_dir, "stream_weather_files")
    table = LiveWeatherMeans(spark, job_dir, period, sizing)
    return table.follow(table.arrivals(source_dir, "weather_files"), every)


def stream_weather_quality(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Monitor incoming weather data per area and day for missing and implausible values."""
    job_dir = get_job_dir(spark, output_dir, "stream_weather_quality")
    table = LiveWeatherQuality(spark, job_dir, sizing)
    stream = table.arrivals(source_dir, "weather_raw")
    return table.follow(stream.select(*STATION, "time", *WEATHER_LIMITS), every)


def stream_station_uptime(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Track each station's contiguous reporting intervals to surface outages as they happen."""
    job_dir = get_job_dir(spark, output_dir, "stream_station_uptime")
    table = LiveStationUptime(spark, job_dir, sizing)
    stream = table.arrivals(source_dir, "weather_raw")
    return table.follow(stream.select(*STATION, "time"), every)
