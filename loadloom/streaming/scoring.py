"""Streaming inference over the measurement store with a saved model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.forecasting.model import (
    DEFAULT_BOOSTING,
    BoostingParams,
    LoadModel,
    predictions,
)
from loadloom.forecasting.rows import FEATURES, LABEL, TEST_START, HoldOut, usable_rows
from loadloom.forecasting.training import read_usable_rows
from loadloom.functions.times import month_label
from loadloom.operators.cleaning import keep_last_sorted
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.calendar import AREA_DATE_KEYS
from loadloom.series.energy import AREA_HOUR_KEYS, LOAD_LAGS
from loadloom.series.features import FEATURE_FIELDS, MEASUREMENT
from loadloom.sources.measurement_store import (
    POINT,
    POINTS_SCHEMA,
    last_writes,
    select_points,
    pivot_points,
)
from loadloom.streaming.live import (
    DEFAULT_SIZING,
    LiveTable,
    BatchSizeConfig,
    with_batch_number,
)
from loadloom.workspace import get_job_dir, materialize


class LivePredictions(LiveTable):
    """Predictions for every usable hour from ``start`` onward, from batches of one measurement.

    Lags are row-based, so across a gap a point can affect arbitrarily distant later hours. A small
    table of daily row counts identifies the days a batch can affect and the days that supply their
    lags, and only those are read and scored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: LoadModel,
        start: datetime,
        sizing: BatchSizeConfig,
    ):
        super().__init__(spark, folder, sizing)
        self._model = model
        self._start = start
        dated_schema = f"{POINTS_SCHEMA}, date date"
        self._points = self.table(
            "points",
            dated_schema,
            AREA_DATE_KEYS,
            last_writes,
            month_label("date"),
            series=["area"],
        )
        self._sizes = self.derived_table(
            "day_sizes",
            "area string, date date, n_rows bigint",
            AREA_DATE_KEYS,
            F.year("date"),
        )
        self._predictions = self.derived_table(
            "predictions",
            "area string, timestamp timestamp, load_mw double, prediction double",
            AREA_HOUR_KEYS,
        )

    def apply(self, batch: DataFrame, number: int) -> None:
        incoming_df = batch.withColumn("date", F.to_date("_time"))
        change = self._points.merge_sorted(
            incoming_df, keep_last_sorted, [*POINT, "date"], "write_id"
        )
        changed_keys = change.keys(*AREA_DATE_KEYS)
        # Aggregate the points in storage order first, so the joins shuffle only daily and hourly rows.
        counts_df = (
            self._points.read_around(change.partitions, changed_keys)
            .groupBy(*AREA_DATE_KEYS)
            .agg(F.count_distinct("_time").alias("n_rows"))
            .join(changed_keys, AREA_DATE_KEYS, "left_semi")
        )
        changed_areas = self._sizes.merge_unique(
            with_batch_number(counts_df, number)
        ).keys("area")

        days_df = materialize(
            self._days_in_reach(self._sizes.read(matching=changed_areas), number)
        )
        partitions = self._points.partitions_for(days_df)
        if not partitions:
            return
        hourly_df = materialize(
            pivot_points(
                self._points.read_around(partitions, days_df.select(*AREA_DATE_KEYS)),
                FEATURE_FIELDS,
            )
            .withColumn("date", F.to_date("timestamp"))
            .join(days_df, AREA_DATE_KEYS, "left_semi")
        )
        affected_df = (
            hourly_df.filter(F.col("timestamp") >= self._start)
            .select(*AREA_HOUR_KEYS, "date")
            .join(days_df.filter("affected"), AREA_DATE_KEYS, "left_semi")
        )
        usable_df = usable_rows(hourly_df, self._start).join(
            affected_df, AREA_HOUR_KEYS, "left_semi"
        )
        scored_df = self._model.predict(usable_df)
        # An affected hour that cannot be scored is upserted with nulls to retract its prediction.
        result_df = affected_df.join(scored_df, AREA_HOUR_KEYS, "left").select(
            *AREA_HOUR_KEYS, LABEL, "prediction"
        )
        self._predictions.merge_unique(with_batch_number(result_df, number))

    def _days_in_reach(self, sizes: DataFrame, number: int) -> DataFrame:
        """Return the days to rescore (``affected``) and the lookback days needed for their lags."""
        max_lag = max(LOAD_LAGS.values())
        asc_window = Window.partitionBy("area").orderBy("date")
        desc_window = Window.partitionBy("area").orderBy(F.desc("date"))
        end_offset = F.col("rows_up_to")
        start_offset = F.col("rows_up_to") - F.col("n_rows")
        last_changed_end = F.max(F.when(F.col("batch") == number, end_offset)).over(
            asc_window
        )
        next_affected_start = F.min(F.when(F.col("affected"), start_offset)).over(
            desc_window
        )
        in_scoring_period = F.col("date") >= F.to_date(F.lit(self._start))
        return (
            sizes.withColumn("rows_up_to", F.sum("n_rows").over(asc_window))
            .withColumn(
                "affected",
                in_scoring_period & (start_offset - last_changed_end < max_lag),
            )
            .withColumn("needed", next_affected_start - end_offset < max_lag)
            .filter("needed")
            .select(*AREA_DATE_KEYS, "affected")
        )

    def read(self) -> DataFrame:
        return self._predictions.read().filter("prediction IS NOT NULL").drop("batch")


def stream_model_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    model_dir: str | None = None,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Score the hours from ``test_start`` onward with the model in ``model_dir`` as points arrive.

    Without ``model_dir``, the first run fits a model on the earlier hours and later runs reuse it.
    """
    job_dir = get_job_dir(spark, output_dir, "stream_model_scoring")
    if model_dir is None:
        model_dir = f"{job_dir}/model"
        if not LoadModel.versions(spark, model_dir):
            split = HoldOut.of(read_usable_rows(spark, source_dir, period, test_start))
            if not split.n_train:
                return predictions(None, split.test).drop("residual")
            LoadModel.fit(split, FEATURES, boosting).save(spark, model_dir)

    model = LoadModel.load(spark, model_dir, FEATURES)
    table = LivePredictions(spark, job_dir, model, test_start, sizing)
    stream = table.arrivals(source_dir, "measurements")
    return table.follow(
        select_points(stream, MEASUREMENT, period.start, period.stop), every
    )
