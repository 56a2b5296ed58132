"""Champion/challenger retraining, triggered once enough new hourly rows have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.model import DEFAULT_BOOSTING, BoostingParams, LoadModel
from loadloom.forecasting.rows import FEATURES, LABEL, HoldOut, lagged_rows
from loadloom.functions.times import month_label
from loadloom.operators.cleaning import filter_finite, keep_last_sorted
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import AREA_HOUR_KEYS
from loadloom.series.features import FEATURE_FIELDS, MEASUREMENT
from loadloom.sources.measurement_store import (
    POINT,
    POINTS_SCHEMA,
    last_writes,
    select_points,
    pivot_points,
)
from loadloom.sources.stored_table import StoredTable
from loadloom.streaming.live import (
    DEFAULT_SIZING,
    LiveTable,
    BatchSizeConfig,
    with_batch_number,
)
from loadloom.workspace import get_job_dir, materialize, create_small_dataframe

MIN_NEW_HOURS = 168
VALIDATION_SHARE = 0.2

_AREA_TIME = ("area", "_time")
_EVALUATIONS_SCHEMA = (
    "batch bigint, trained_until timestamp, n_train bigint, n_valid bigint, "
    "challenger_rmse double, serving_rmse double, promoted boolean, serving_version int"
)


class LiveModel(LiveTable):
    """Selects the serving model from batches of one measurement; the result is the evaluation log.

    A challenger is trained on all but the most recent 20% of the hourly rows. Both it and the serving
    model are evaluated on that holdout set, which neither was trained on, and the challenger is
    promoted only if its RMSE is lower. The evaluation and the resulting serving version are committed
    atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        boosting: BoostingParams = DEFAULT_BOOSTING,
        min_new_hours: int = MIN_NEW_HOURS,
        sizing: BatchSizeConfig = DEFAULT_SIZING,
    ):
        super().__init__(spark, folder, sizing)
        self._boosting = boosting
        self._min_new_hours = min_new_hours
        self._points = self.table(
            "points",
            POINTS_SCHEMA,
            _AREA_TIME,
            last_writes,
            month_label("_time"),
            series=["area"],
        )
        features_schema = ", ".join(f"{name} double" for name in FEATURE_FIELDS)
        self._hours = self.derived_table(
            "hours",
            f"area string, timestamp timestamp, {features_schema}",
            AREA_HOUR_KEYS,
        )
        year_partition = F.year("trained_until")
        self._contests = StoredTable(
            spark,
            f"{folder}/contests",
            _EVALUATIONS_SCHEMA,
            year_partition,
            lambda df: df,
        )

    def serving_model(self) -> LoadModel | None:
        """Load the current serving model, or return None if no model has been promoted yet."""
        version = self._contests.progress().get("serving_version")
        if version is None:
            return None
        return LoadModel.load(self.spark, f"{self.folder}/model", FEATURES, version)

    def apply(self, batch: DataFrame, number: int) -> None:
        state = self._contests.progress()
        if number <= state.get("batch", -1):
            return
        change = self._points.merge_sorted(batch, keep_last_sorted, POINT, "write_id")
        changed_keys = change.keys(*_AREA_TIME)
        # Pivot the points in storage order first, so only hourly rows are shuffled for the join.
        pivoted_df = pivot_points(
            self._points.read_around(change.partitions, changed_keys), FEATURE_FIELDS
        )
        affected_df = pivoted_df.join(
            changed_keys.toDF(*AREA_HOUR_KEYS), AREA_HOUR_KEYS, "left_semi"
        )
        upserted_df = self._hours.merge_unique(
            with_batch_number(affected_df, number)
        ).rows
        n_pending = state.get("waiting", 0) + upserted_df.count()
        state |= {"batch": number, "waiting": n_pending}
        evaluations = (
            self._hold_contest(state) if n_pending >= self._min_new_hours else []
        )
        self._contests.merge(
            create_small_dataframe(self.spark, evaluations, _EVALUATIONS_SCHEMA),
            **state,
        )

    def _hold_contest(self, state: dict[str, int]) -> list[tuple]:
        """Train and evaluate a challenger and update ``state``; skip if either split is empty."""
        hourly_df = self._hours.read().drop("batch")
        features_df = materialize(
            filter_finite(lagged_rows(hourly_df), [LABEL, *FEATURES])
        )
        epoch_micros = F.unix_micros("timestamp")
        cutoff = features_df.agg(
            F.percentile_approx(epoch_micros, 1 - VALIDATION_SHARE)
        ).first()[0]
        if cutoff is None:
            return []
        cutoff = max(cutoff, state.get("serving_trained_until", cutoff))
        split = HoldOut.by(features_df, epoch_micros < cutoff)
        if not (split.n_train and split.n_test):
            return []

        challenger = LoadModel.fit(split, FEATURES, self._boosting)
        serving = self.serving_model()
        challenger_rmse = challenger.rmse(split.test)
        serving_rmse = serving.rmse(split.test) if serving else None
        promoted = serving is None or challenger_rmse < serving_rmse
        if promoted:
            state["serving_version"] = challenger.save(
                self.spark, f"{self.folder}/model"
            )
            state["serving_trained_until"] = cutoff
        state["waiting"] = 0
        outcome = (challenger_rmse, serving_rmse, promoted, state["serving_version"])
        return [(state["batch"], cutoff, split.n_train, split.n_test, *outcome)]

    def read(self) -> DataFrame:
        return self._contests.read()


def continuous_retraining(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    min_new_hours: int = MIN_NEW_HOURS,
    batches: int = 2,
    every: str | None = None,
    sizing: BatchSizeConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Retrain the load model as data arrives, promoting a new model only if its RMSE is lower.

    Every batch can trigger training, so a single historical file is replayed in only a few
    ``batches``. By default, its older half produces the initial model and its newer half triggers
    the first challenger.
    """
    job_dir = get_job_dir(spark, output_dir, "continuous_retraining")
    table = LiveModel(spark, job_dir, boosting, min_new_hours, sizing)
    stream = table.arrivals(source_dir, "measurements", batches)
    return table.follow(
        select_points(stream, MEASUREMENT, period.start, period.stop), every
    )
