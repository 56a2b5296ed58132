"""Jobs that measure forecast skill against a baseline and at the daily peak.

They evaluate the provider's forecast or, if ``predictions`` is set, the output of a model job.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.aggregates import value_at_max
from loadloom.functions.times import (
    add_hours,
    hours_between,
    hours_in_local_day,
    local_date,
    on_full_hour,
)
from loadloom.operators.cleaning import filter_finite, keep_first
from loadloom.operators.columns import union_by_name
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.provider import read_forecast_pairs
from loadloom.plans.store import read_stored_features
from loadloom.series.energy import AREA_HOUR_KEYS, LOAD_LAGS, clean_energy
from loadloom.sources.tables import find_source, read_table

# Minimum sample size and t-statistic for a significant result. The critical value is the two-sided
# 5 percent point of Student's t for ten weeks, so it is conservative for larger samples.
MIN_WEEKS, CRITICAL_T = 10, 2.262


def forecast_comparison(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    predictions: str | None = None,
    rival: str | None = None,
) -> DataFrame:
    """Test per area whether a forecast significantly outperforms a baseline on the same hours.

    The baseline is read from the predictions directory ``rival``. It defaults to a seasonal naive
    forecast: the actual load one week earlier.
    """
    pairs = read_forecast_pairs(spark, source_dir, period, predictions)
    if rival is None:
        loads = _read_actual_loads(
            spark, source_dir, period, pairs if predictions else None
        )
        week_later = add_hours("timestamp", LOAD_LAGS["load_lag_168"]).alias(
            "timestamp"
        )
        baseline = loads.select("area", week_later, F.col("load_mw").alias("rival"))
    else:
        baseline = read_forecast_pairs(spark, source_dir, period, rival)
        baseline = baseline.select(*AREA_HOUR_KEYS, F.col("yhat").alias("rival"))
    return compare_errors(pairs.join(baseline, AREA_HOUR_KEYS))


def _read_actual_loads(
    spark: SparkSession, source_dir: str, period: Period, model_pairs: DataFrame | None
) -> DataFrame:
    """Read the finite ``load_mw`` per area and hour, including hours without a forecast.

    ``model_pairs`` supplies the loads for a model's test hours. Other hours fall back to the raw
    energy table and then the measurement store, where these exist in ``source_dir``.
    """
    sources = (
        [] if model_pairs is None else [model_pairs.withColumnRenamed("y", "load_mw")]
    )
    if find_source(spark, source_dir, "energy_raw"):
        sources.append(
            clean_energy(read_table(spark, source_dir, "energy_raw"), period)
        )
    if model_pairs is not None and find_source(spark, source_dir, "measurements"):
        sources.append(read_stored_features(spark, source_dir, period))
    ranked = union_by_name(
        df.select(*AREA_HOUR_KEYS, "load_mw", F.lit(rank).alias("rank"))
        for rank, df in enumerate(sources)
    )
    return keep_first(filter_finite(ranked, ["load_mw"]), AREA_HOUR_KEYS, "rank")


def compare_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the MAE of ``yhat`` minus that of ``rival`` per area, and test its significance.

    Hourly errors are autocorrelated, so treating them as independent would overstate significance.
    The standard error is therefore clustered by calendar week.
    """
    weekly_errors = forecasts.groupBy("area", F.trunc("timestamp", "week")).agg(
        F.count("*").alias("n"),
        *(
            F.sum(F.abs(F.col(name) - F.col("y"))).alias(name)
            for name in ("yhat", "rival")
        ),
    )
    error_diff = F.col("yhat") - F.col("rival")
    area_window = Window.partitionBy("area")
    expected_diff = (
        F.col("n") * F.sum(error_diff).over(area_window) / F.sum("n").over(area_window)
    )
    area_stats = (
        weekly_errors.withColumn("surprise", error_diff - expected_diff)
        .groupBy("area")
        .agg(
            F.sum("n").alias("n_hours"),
            F.count("*").alias("n_weeks"),
            (F.sum("yhat") / F.sum("n")).alias("mae"),
            (F.sum("rival") / F.sum("n")).alias("rival_mae"),
            (F.sum(error_diff) / F.sum("n")).alias("difference"),
            (F.stddev_samp("surprise") * F.sqrt(F.count("*")) / F.sum("n")).alias(
                "standard_error"
            ),
        )
    )
    margin = F.when(F.col("n_weeks") >= MIN_WEEKS, CRITICAL_T * F.col("standard_error"))
    difference = F.col("difference")
    verdict = F.when(difference < -margin, "better").when(difference > margin, "worse")
    return area_stats.withColumn("verdict", verdict.otherwise("undecided"))


def daily_peak_errors(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    predictions: str | None = None,
) -> DataFrame:
    """Compute the forecast error in peak load magnitude and timing per area and local day.

    Both errors are forecast minus actual, and ties resolve to the earliest hour. If a day is not
    ``complete``, its true peak may fall in a missing hour.
    """
    daily_peaks = (
        read_forecast_pairs(spark, source_dir, period, predictions)
        .filter(on_full_hour())
        .groupBy("area", local_date("timestamp", zone).alias("local_date"))
        .agg(
            F.count("*").alias("n_hours"),
            F.max("y").alias("peak_mw"),
            value_at_max("timestamp", "y", "timestamp").alias("peak_time"),
            F.max("yhat").alias("forecast_peak_mw"),
            value_at_max("timestamp", "yhat", "timestamp").alias("forecast_peak_time"),
        )
    )
    return daily_peaks.withColumns(
        {
            "error_mw": F.col("forecast_peak_mw") - F.col("peak_mw"),
            "error_hours": hours_between("peak_time", "forecast_peak_time"),
            "complete": F.col("n_hours") == hours_in_local_day("local_date", zone),
        }
    )
