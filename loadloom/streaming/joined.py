"""Incremental joins of the energy and weather streams, independent of arrival order."""

from abc import abstractmethod
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.cleaning import keep_all, keep_first, keep_first_sorted
from loadloom.operators.columns import union_by_name
from loadloom.operators.reshape import join_on_timestamp
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.plans.features import RAW_SOURCES
from loadloom.series import energy, weather
from loadloom.series.calendar import holiday_dates
from loadloom.series.daylight import clean_sun_days
from loadloom.series.energy import AREA_HOUR_KEYS, ENERGY_COLUMN_MAP
from loadloom.series.features import assemble_features
from loadloom.series.weather import (
    MEASURES_SCHEMA,
    STATION,
    STATION_HOUR,
    WEATHER_NAMES,
)
from loadloom.sources.deliveries import (
    DEFAULT_DELIVERY_COUNT,
    Delivery,
    split_into_deliveries,
)
from loadloom.sources.stored_table import ChangeSet, KeyLookup
from loadloom.sources.tables import read_tables
from loadloom.streaming.energy import ENERGY_SCHEMA, first_per_hour
from loadloom.streaming.live import (
    DEFAULT_SIZING,
    LiveTable,
    BatchSizeConfig,
    with_batch_number,
)
from loadloom.workspace import get_job_dir, materialize, run_concurrently, scratch_table

_SIDES = ("energy", "weather")
_HOURS_SCHEMA = (
    "area string, timestamp timestamp, load_mw double, solar_mw double, wind_mw double"
)


def union_sources(energy_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Union both sources into one table or stream with an ``energy`` or ``weather`` struct per row."""
    energy_struct = F.struct(
        "row_id", "area", "utc_timestamp", *ENERGY_COLUMN_MAP
    ).alias("energy")
    weather_struct = F.struct("row_id", *STATION, "time", *WEATHER_NAMES).alias(
        "weather"
    )
    return union_by_name(
        [energy_raw.select(energy_struct), weather_raw.select(weather_struct)]
    )


def _split_by_source(batch: DataFrame) -> list[DataFrame]:
    """Split a batch from `union_sources` into its raw energy and raw weather rows."""
    return [batch.filter(F.isnotnull(side)).select(f"{side}.*") for side in _SIDES]


def _filter_to_delivery(
    raw: DataFrame, after: int | None, delivery: Delivery | None
) -> DataFrame:
    """Return rows with ids in ``(after, delivery.last_id]``, or no rows if ``delivery`` is None."""
    if delivery is None:
        return raw.limit(0)
    pending_df = raw if after is None else raw.filter(F.col("row_id") > after)
    return pending_df.filter(F.col("row_id") <= delivery.last_id)


def _affected_hours(*changes: ChangeSet) -> KeyLookup:
    """Build a lookup of the area-hour keys affected by the given merges."""
    outlines = (
        change.rows if change.outline is None else change.outline for change in changes
    )
    return KeyLookup(
        keys=union_by_name(
            change.rows.select(*AREA_HOUR_KEYS) for change in changes
        ).distinct(),
        outline=union_by_name(outline.select(*AREA_HOUR_KEYS) for outline in outlines),
        covered=frozenset(layer for change in changes for layer in change.layers),
    )


class LiveJoin(LiveTable):
    """Base class that stores both sources' cleaned rows and recomputes the hours a batch affects.

    Batches come from `union_sources`, so a single writer handles both sides of the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Period,
        sizing: BatchSizeConfig,
        schema: str,
    ):
        super().__init__(spark, folder, sizing)
        self._period = period
        self._energy = self.table(
            "energy", ENERGY_SCHEMA, AREA_HOUR_KEYS, first_per_hour, series=["area"]
        )
        self._stations = self.table(
            "stations",
            f"{weather.STATION_HOURS_SCHEMA}, row_id bigint",
            AREA_HOUR_KEYS,
            lambda df: keep_first(df, STATION_HOUR, "row_id"),
            series=["area"],
        )
        self.result = self.derived_table(
            "result", schema, AREA_HOUR_KEYS, series=["area"]
        )

    @abstractmethod
    def combine(self, energy_df: DataFrame, stations_df: DataFrame) -> DataFrame:
        """Build result rows from cleaned hourly energy rows and all station rows for those hours."""

    def both_arrivals(
        self, source_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
    ) -> DataFrame:
        """Open the energy and weather sources as a single stream for `follow`."""
        readers = (
            partial(self.arrivals, source_dir, f"{side}_raw", deliveries)
            for side in _SIDES
        )
        return union_sources(*run_concurrently(self.spark, *readers))

    def apply(self, batch: DataFrame, number: int) -> None:
        self._upsert(*_split_by_source(batch), number)

    def _upsert(
        self,
        energy_raw: DataFrame,
        weather_raw: DataFrame,
        number: int,
        **progress: int | None,
    ) -> None:
        new_energy_df = energy.deduplicate_energy(
            energy_raw, self._period, keep=keep_all
        )
        new_stations_df = weather.deduplicate_weather(
            weather_raw, self._period, keep=keep_all
        )
        energy_change, weather_change = run_concurrently(
            self.spark,
            lambda: self._energy.merge_sorted(
                new_energy_df,
                keep_first_sorted,
                AREA_HOUR_KEYS,
                "row_id",
                along="timestamp",
            ),
            lambda: self._stations.merge_sorted(
                new_stations_df,
                keep_first_sorted,
                STATION_HOUR,
                "row_id",
                along="timestamp",
            ),
        )
        partitions = {*energy_change.partitions, *weather_change.partitions}
        affected_keys = _affected_hours(energy_change, weather_change)
        energy_df = self._energy.read(partitions, affected_keys).drop("row_id")
        result_df = self.combine(
            energy_df, self._stations.read_around(partitions, affected_keys)
        )
        self.result.merge_unique(
            with_batch_number(result_df, number), batch=number, **progress
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("batch")


class LiveLoadWeather(LiveJoin):
    """Cleaned hourly energy rows joined with the area's station count and mean weather."""

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, sizing: BatchSizeConfig
    ):
        schema = f"{_HOURS_SCHEMA}, n_stations bigint, {MEASURES_SCHEMA}"
        super().__init__(spark, folder, period, sizing, schema)

    def combine(self, energy_df: DataFrame, stations_df: DataFrame) -> DataFrame:
        joined_df = join_on_timestamp(
            energy_df, [weather.area_means(stations_df)], ["area"]
        )
        return joined_df.fillna(0, ["n_stations"])


class LiveFeatures(LiveJoin):
    """The hourly feature table, with raw sun times and holidays as static inputs.

    Each batch is committed in ``deliveries`` chunks, in ascending ``row_id`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sun: DataFrame,
        holidays: DataFrame,
        period: Period,
        deliveries: int,
        sizing: BatchSizeConfig,
    ):
        schema = (
            f"{_HOURS_SCHEMA}, {MEASURES_SCHEMA}, daylight_hours double, daylight_seconds int, "
            "weekday int, is_weekend int, is_holiday int"
        )
        super().__init__(spark, folder, period, sizing, schema)
        self._sun_days = materialize(clean_sun_days(sun, period))
        self._holidays = materialize(holiday_dates(holidays))
        self._deliveries = deliveries

    def apply(self, batch: DataFrame, number: int) -> None:
        progress = self.result.progress()
        offsets = {
            side: progress[side] if progress.get("arrival") == number else None
            for side in _SIDES
        }
        pending = [
            split_into_deliveries(batch, f"{side}.row_id", self._deliveries, offset)
            for side, offset in offsets.items()
        ]
        # A micro-batch gets no predicate pushdown, so each action on it scans both sources in full.
        # In a Parquet copy, an id range filter skips the other source and the other deliveries.
        staged_dfs = _split_by_source(scratch_table(batch, "batch"))
        for commit_number, chunks in enumerate(
            zip_longest(*pending), start=progress.get("batch", -1) + 1
        ):
            energy_raw, weather_raw = map(
                _filter_to_delivery, staged_dfs, offsets.values(), chunks
            )
            offsets |= {
                side: chunk.last_id
                for side, chunk in zip(_SIDES, chunks, strict=True)
                if chunk
            }
            self._upsert(
                energy_raw, weather_raw, commit_number, arrival=number, **offsets
            )

    def combine(self, energy_df: DataFrame, stations_df: DataFrame) -> DataFrame:
        # Station rows are stored sorted by hour, so partial aggregation reduces them before the shuffle.
        means_df = weather.area_means(stations_df).drop("n_stations")
        return assemble_features(energy_df, means_df, self._sun_days, self._holidays)


def stream_load_weather_join(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Incrementally join the energy and weather streams into hourly load and mean weather."""
    job_dir = get_job_dir(spark, output_dir, "stream_load_weather_join")
    table = LiveLoadWeather(spark, job_dir, period, sizing)
    return table.follow(table.both_arrivals(source_dir), every)


def features_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    batches: int = DEFAULT_DELIVERY_COUNT,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Incrementally refresh the stored feature table from unprocessed energy and weather rows.

    Each run processes the rows that arrived since the previous run, regardless of id, in ``batches``
    deliveries. Progress is committed with each, so an interrupted run resumes at the first
    uncommitted delivery.
    """
    *_, sun, holidays = read_tables(spark, source_dir, *RAW_SOURCES)
    job_dir = get_job_dir(spark, output_dir, "features_incremental_refresh")
    table = LiveFeatures(spark, job_dir, sun, holidays, period, batches, sizing)
    return table.follow(table.both_arrivals(source_dir, deliveries=1))
