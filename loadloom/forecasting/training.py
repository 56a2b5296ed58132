"""Jobs that prepare and profile model training data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.model import feature_array
from loadloom.forecasting.rows import (
    FEATURES,
    LABEL,
    REQUIRED_MEASURES,
    TEST_START,
    detailed_rows,
    lagged_rows,
    split_counts,
    training_rows,
    usable_rows,
)
from loadloom.functions.aggregates import basic_statistics, error_metrics
from loadloom.functions.numbers import finite_or_null
from loadloom.operators.cleaning import drop_missing
from loadloom.operators.profiling import missing_checks, run_checks
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.features import build_detailed_features
from loadloom.plans.store import read_stored_features
from loadloom.series.energy import AREA_HOUR_KEYS, ENERGY_MEASURES, LOAD_LAGS
from loadloom.series.weather import WEATHER_MEASURES
from loadloom.sources.sinks import write_metrics, write_parquet
from loadloom.workspace import get_job_dir


def training_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Write the stored features with time features, three row lags and a chronological split."""
    job_dir = get_job_dir(spark, output_dir, "training_table")
    training_df = training_rows(
        read_stored_features(spark, source_dir, period), test_start
    )
    written_df = write_parquet(training_df, f"{job_dir}/parquet")
    write_metrics(
        spark, written_df.agg(*split_counts()).first().asDict(), f"{job_dir}/figures"
    )
    return written_df


def read_usable_rows(
    spark: SparkSession, source_dir: str, period: Period, test_start: datetime
) -> DataFrame:
    """Read the feature store and return the rows with a finite label and features."""
    return usable_rows(read_stored_features(spark, source_dir, period), test_start)


def feature_vectors(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Assemble each usable row's unscaled features into an array, in the model's feature order."""
    return read_usable_rows(spark, source_dir, period, test_start).select(
        *AREA_HOUR_KEYS,
        "split",
        F.col(LABEL).alias("label"),
        feature_array(FEATURES).alias("features"),
    )


def training_table_v2(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    test_start: datetime = TEST_START,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Build the training table with temperature features per province, or for the given ``cities``."""
    hourly_df = build_detailed_features(spark, source_dir, period, zone, cities)
    training_df, _ = detailed_rows(hourly_df, test_start)
    return training_df


def training_report(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report row and missing-value counts before and after dropping incomplete rows.

    Also includes summary statistics for the remaining rows.
    """
    lagged_df = lagged_rows(read_stored_features(spark, source_dir, period))
    counts = {("table", "rows"): F.count("*")} | missing_checks(
        lagged_df, [LABEL, *FEATURES]
    )
    statistics = {
        (name, metric): value
        for name in (*ENERGY_MEASURES, *WEATHER_MEASURES)
        for metric, value in basic_statistics(finite_or_null(name)).items()
    }
    after_metrics_df = run_checks(
        drop_missing(lagged_df, REQUIRED_MEASURES), [], counts | statistics
    )
    return (
        run_checks(lagged_df, [], counts)
        .select(F.lit("before").alias("stage"), "*")
        .union(after_metrics_df.select(F.lit("after"), "*"))
    )


def naive_lag_baselines(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Evaluate naive previous-hour, -day and -week baselines per area on the models' test set."""
    return (
        read_usable_rows(spark, source_dir, period, test_start)
        .filter("split = 'test'")
        .unpivot(["area", LABEL], list(LOAD_LAGS), "baseline", "forecast")
        .groupBy("area", "baseline")
        .agg(
            F.count("*").alias("n"),
            *error_metrics(LABEL, "forecast", "mae", "rmse", "rmae"),
        )
    )
