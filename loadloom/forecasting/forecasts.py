"""Jobs that train a global load model across all areas and score the test set.

The models use each hour's observed weather and generation, so their errors are lower than those of
an ex-ante forecast would be.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.forecasting.leaf_masks import fed_back
from loadloom.forecasting.model import (
    DEFAULT_BOOSTING,
    IMPORTANCES_SCHEMA,
    BoostingParams,
    LoadModel,
    feature_array,
    fit_if_possible,
    predictions,
    load_or_fit_model,
    with_prediction,
)
from loadloom.forecasting.rows import (
    FEATURES,
    LABEL,
    LAG_VARIANTS,
    TEST_START,
    HoldOut,
    detailed_rows,
    usable_rows,
)
from loadloom.forecasting.training import read_usable_rows
from loadloom.functions.aggregates import error_metrics
from loadloom.functions.times import DAY_HOURS, add_hours
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.features import build_detailed_features, build_features
from loadloom.series.energy import AREA_HOUR_KEYS, forecast_pairs
from loadloom.series.weather import keep_first_by_hour
from loadloom.sources.feature_files import read_feature_files
from loadloom.sources.sinks import write_metrics, write_parquet
from loadloom.sources.tables import read_table
from loadloom.workspace import get_job_dir, run_concurrently, create_small_dataframe

REPORTED_IMPORTANCES = 30

_RECURSIVE_SCHEMA = "area string, timestamp timestamp, step int, load_mw double, one_step double, prediction double"


def load_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the load model on the hours before ``test_start`` and predict the remaining hours.

    Set ``model_dir`` to the ``model`` directory of a previous run to reuse it and skip training.
    """
    holdout = HoldOut.of(read_usable_rows(spark, source_dir, period, test_start))
    job_dir = get_job_dir(spark, output_dir, "load_forecast")
    return publish_forecast(
        holdout, load_or_fit_model(holdout, FEATURES, boosting, model_dir), job_dir
    )


def province_temperature_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    feature_files: str | None = None,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Train and evaluate a model with per-province temperatures and no one-hour load lag.

    Features are read from the Parquet table ``feature_files``. If it is omitted, the job first
    writes its own feature table, optionally using ``cities`` instead of the provinces.
    """
    job_dir = get_job_dir(spark, output_dir, "province_temperature_model")
    if feature_files is None:
        feature_files = f"{job_dir}/features"
        features_df = build_detailed_features(
            spark, source_dir, period, zone, cities, keep_first_by_hour
        )
        write_parquet(features_df, feature_files)
    hourly_df, features = detailed_rows(
        read_feature_files(spark, feature_files), test_start
    )
    holdout = HoldOut.of(hourly_df)
    return publish_forecast(
        holdout, fit_if_possible(holdout, features, boosting), job_dir
    )


def publish_forecast(
    holdout: HoldOut, model: LoadModel | None, job_dir: str
) -> DataFrame:
    """Write the test ``predictions``, metrics (``figures``), ``importances`` and ``model``."""
    spark = holdout.train.sparkSession
    predictions_df = write_parquet(
        predictions(model, holdout.test), f"{job_dir}/predictions"
    )
    errors = (
        predictions_df.agg(*error_metrics(LABEL, "prediction", "rmse", "mae"))
        .first()
        .asDict()
    )
    metrics = {"n_train": holdout.n_train, "n_test": holdout.n_test} | errors
    write_metrics(spark, metrics, f"{job_dir}/figures")
    if model is not None:
        importances_df = create_small_dataframe(
            spark, model.importances()[:REPORTED_IMPORTANCES], IMPORTANCES_SCHEMA
        )
        run_concurrently(
            spark,
            lambda: model.save(spark, f"{job_dir}/model"),
            lambda: write_parquet(importances_df, f"{job_dir}/importances"),
        )
    return predictions_df


def model_vs_provider(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Evaluate the day-ahead model and the provider's forecast on the same hours of each area."""
    features_df = build_features(spark, source_dir, period, keep_first_by_hour)
    holdout = HoldOut.of(usable_rows(features_df, test_start))
    model = fit_if_possible(holdout, LAG_VARIANTS["lags_24_168"], boosting)
    provider_df = (
        forecast_pairs(read_table(spark, source_dir, "energy_raw"), period)
        .filter(F.col("timestamp") >= test_start)
        .select(*AREA_HOUR_KEYS, F.col("yhat").alias("forecast_mw"))
    )
    scored_df = with_prediction(model, holdout.test).join(provider_df, AREA_HOUR_KEYS)
    predictions_df = write_parquet(
        scored_df.select(*AREA_HOUR_KEYS, LABEL, "forecast_mw", "prediction"),
        f"{get_job_dir(spark, output_dir, 'model_vs_provider')}/predictions",
    )
    return predictions_df.groupBy("area").agg(
        F.count("*").alias("n_rows"),
        *error_metrics(LABEL, "forecast_mw", "mae", "rmse", "rmae", prefix="provider_"),
        *error_metrics(LABEL, "prediction", "mae", "rmse", "rmae", prefix="model_"),
    )


def recursive_day_ahead(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each test day recursively, using each prediction as the next hour's lagged load.

    For comparison, ``one_step`` is the prediction from the observed lagged load. Error metrics per
    forecast step are written to ``errors_by_step``. See `load_forecast` for ``model_dir``.
    """
    job_dir = get_job_dir(spark, output_dir, "recursive_day_ahead")
    holdout = HoldOut.of(read_usable_rows(spark, source_dir, period, test_start))
    model = load_or_fit_model(holdout, FEATURES, boosting, model_dir)
    scored_df = (
        predict_recursively(model, holdout.test)
        if model
        else create_small_dataframe(spark, [], _RECURSIVE_SCHEMA)
    )
    predictions_df = write_parquet(scored_df, f"{job_dir}/predictions")
    errors_df = predictions_df.groupBy("step").agg(
        F.count("*").alias("n"), *error_metrics(LABEL, "prediction", "rmse", "mae")
    )
    write_parquet(errors_df, f"{job_dir}/errors_by_step")
    return predictions_df


def predict_recursively(model: LoadModel, df: DataFrame) -> DataFrame:
    """Predict recursively over each sequence of consecutive hours per area and UTC date.

    A model with leaf masks scores all sequences in a batch together, step by step. Otherwise each
    sequence (at most 24 hours) is collected into one row and scored with one projection per step.
    Both paths run all steps in a single stage and avoid a join per step.
    """
    day_window = Window.partitionBy("area", "date").orderBy("timestamp")
    is_consecutive = add_hours(F.lag("timestamp").over(day_window), 1).eqNullSafe(
        F.col("timestamp")
    )
    if model.masks is not None:
        start_position = F.max(F.when(F.col("starts"), F.col("position"))).over(
            day_window
        )
        inputs = feature_array(model.features).alias("features")
        predict_partition = partial(
            fed_back, model=model.masks, feature=model.features.index("load_lag_1")
        )
        return (
            df.select(
                *AREA_HOUR_KEYS, LABEL, inputs, F.to_date("timestamp").alias("date")
            )
            .withColumns(
                {"starts": ~is_consecutive, "position": F.row_number().over(day_window)}
            )
            .withColumn("step", F.col("position") - start_position + 1)
            .sortWithinPartitions("area", "date", "timestamp")
            .select(*AREA_HOUR_KEYS, "step", F.col(LABEL).cast("double"), "features")
            .mapInArrow(predict_partition, _RECURSIVE_SCHEMA)
        )

    sequences_df = (
        model.predict(df, output="one_step")
        .withColumn("date", F.to_date("timestamp"))
        .withColumn("starts", (~is_consecutive).cast("int"))
        .withColumn("chain", F.sum("starts").over(day_window))
        .groupBy("area", "date", "chain")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("timestamp", LABEL, "one_step", *model.features)
                )
            ).alias("hours")
        )
        .withColumn("step_0", F.col("hours")[0]["one_step"])
    )
    for index in range(1, DAY_HOURS):
        # Pad shorter sequences with their first hour; the padded predictions are never read.
        hour = F.coalesce(F.get("hours", index), F.get("hours", 0))
        inputs = {name: F.col("current")[name] for name in model.features}
        inputs["load_lag_1"] = F.col(f"step_{index - 1}")
        sequences_df = model.predict(
            sequences_df.withColumn("current", hour), f"step_{index}", inputs
        )

    step_predictions = F.array(*(f"step_{index}" for index in range(DAY_HOURS)))
    return (
        sequences_df.select("area", "hours", step_predictions.alias("estimates"))
        .select("area", "estimates", F.posexplode("hours").alias("index", "current"))
        .select(
            "area",
            "current.timestamp",
            (F.col("index") + 1).alias("step"),
            f"current.{LABEL}",
            "current.one_step",
            F.get("estimates", "index").alias("prediction"),
        )
    )
