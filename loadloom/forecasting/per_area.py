"""Train a separate load model for each area."""

from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting import area_trees
from loadloom.forecasting.model import DEFAULT_BOOSTING, BoostingParams, feature_array
from loadloom.forecasting.rows import FEATURES, LABEL, TEST_START, split_counts
from loadloom.forecasting.training import read_usable_rows
from loadloom.functions.aggregates import error_metrics
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import AREA_HOUR_KEYS
from loadloom.sources.sinks import write_parquet
from loadloom.workspace import (
    get_job_dir,
    materialize,
    run_concurrently,
    repartition_for_expansion,
)

_FITTED_SCHEMA = (
    "area string, timestamp timestamp, load_mw double, is_train boolean, prediction double, "
    "n_train bigint, importances array<double>"
)

# Pickle the task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(area_trees)


def per_area_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Fit a model per area and predict its test hours; write ``errors`` and ``skipped_areas``."""
    job_dir = get_job_dir(spark, output_dir, "per_area_forecast")
    features_df = materialize(read_usable_rows(spark, source_dir, period, test_start))
    scored_df = fit_per_area(features_df, feature_array(FEATURES), boosting).filter(
        "NOT is_train"
    )
    predictions_df = write_parquet(
        scored_df.select(*AREA_HOUR_KEYS, LABEL, "prediction", "n_train"),
        f"{job_dir}/predictions",
    )
    errors_df = predictions_df.groupBy("area").agg(
        *error_metrics(LABEL, "prediction", "rmse", "mae")
    )
    skipped_df = (
        features_df.groupBy("area")
        .agg(*split_counts())
        .filter("least(n_train, n_test) = 0")
    )
    run_concurrently(
        spark,
        lambda: write_parquet(errors_df, f"{job_dir}/errors"),
        lambda: write_parquet(skipped_df, f"{job_dir}/skipped_areas"),
    )
    return predictions_df


def fit_per_area(
    df: DataFrame, features: Column, boosting: BoostingParams
) -> DataFrame:
    """Fit a model on each area's training rows and add a ``prediction`` to all of its rows.

    ``features`` is an array of finite doubles whose length may vary by area. Feature
    ``importances`` are stored on one row per area. Areas without training rows are dropped.

    An MLlib fit takes over a thousand Spark jobs, which doesn't scale to thousands of areas, so
    each area is fitted within a single task. Group size is bounded: five years have 43,824 hours.
    """
    params = {
        name: getattr(boosting, name) for name in ("trees", "depth", "step", "bins")
    }

    def forecast_group(area_table: pa.Table) -> pa.Table:
        return area_trees.forecast_area(area_table, params)

    is_train = (F.col("split") == "train").alias("is_train")
    assembled_df = df.select(
        *AREA_HOUR_KEYS, LABEL, is_train, features.alias("features")
    )
    return (
        repartition_for_expansion(assembled_df, "area")
        .groupBy("area")
        .applyInArrow(forecast_group, _FITTED_SCHEMA)
    )
