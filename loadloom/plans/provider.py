"""Jobs that evaluate the load forecast the data provider delivers alongside the actual load.

Jobs that accept ``predictions``, a model job's output directory of that name, evaluate the model
instead when it is set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.rows import TEST_START, with_load_lags
from loadloom.functions.aggregates import error_metrics
from loadloom.functions.times import time_block
from loadloom.operators.cleaning import drop_missing
from loadloom.operators.columns import conform_columns
from loadloom.operators.ordered import BLOCK_DURATION, top_n_per_key, with_position
from loadloom.operators.profiling import describe
from loadloom.operators.reshape import join_summary, join_on_timestamp
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.calendar import holiday_dates, with_calendar
from loadloom.series.energy import (
    AREA_HOUR_KEYS,
    ENERGY_MEASURES,
    energy_with_forecast,
    finite_pairs,
    forecast_pairs,
)
from loadloom.series.features import null_unless_full_hour
from loadloom.series.weather import clean_stations, mean_weather, parse_raw_weather
from loadloom.sources.feature_files import read_feature_files
from loadloom.sources.sinks import write_parquet
from loadloom.sources.tables import read_table, read_tables
from loadloom.workspace import get_job_dir, materialize


def provider_baseline(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Score the provider's forecast per area on the test hours retained in the training table."""
    energy, weather = read_tables(spark, source_dir, "energy_raw", "weather_raw")
    in_test_period = F.col("timestamp") >= test_start
    hours_with_pressure = (
        drop_missing(
            clean_stations(weather, period).filter(in_test_period), ["pressure_hpa"]
        )
        .select(*AREA_HOUR_KEYS)
        .distinct()
    )
    test_df = with_load_lags(energy_with_forecast(energy, period)).filter(
        in_test_period
    )
    return (
        drop_missing(test_df, [*ENERGY_MEASURES, "forecast_mw"])
        .join(hours_with_pressure, AREA_HOUR_KEYS, "left_semi")
        .groupBy("area")
        .agg(
            F.count("*").alias("n_rows"),
            *error_metrics("load_mw", "forecast_mw", "mae", "rmse", "rmae"),
        )
    )


def read_forecast_pairs(
    spark: SparkSession, source_dir: str, period: Period, predictions: str | None
) -> DataFrame:
    """Read actual/forecast load pairs from the provider's data, or from ``predictions`` if set."""
    if predictions is None:
        return forecast_pairs(read_table(spark, source_dir, "energy_raw"), period)
    column_map = {
        "area": "area",
        "timestamp": "timestamp",
        "load_mw": "y",
        "prediction": "yhat",
    }
    predictions_df = conform_columns(read_feature_files(spark, predictions), column_map)
    return finite_pairs(predictions_df.filter(period.has_hour()))


def forecast_residuals(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    predictions: str | None = None,
) -> DataFrame:
    """Return a forecast's residual series and the data for its actual-versus-forecast plot."""
    return build_plot_data(read_forecast_pairs(spark, source_dir, period, predictions))


def build_plot_data(pairs: DataFrame) -> DataFrame:
    """Add a chronological row number and the shared ``y``/``yhat`` axis limits per area."""
    limits = {
        "axis_min": (F.min, F.least("y", "yhat")),
        "axis_max": (F.max, F.greatest("y", "yhat")),
    }
    numbered = with_position(
        pairs, ["area"], "timestamp", time_block("timestamp", BLOCK_DURATION), limits
    )
    return numbered.select(
        *AREA_HOUR_KEYS, "position", "y", "yhat", "residual", *limits
    )


def forecast_density(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    cell_mw: float = 100.0,
    predictions: str | None = None,
) -> DataFrame:
    """Compute a 2D histogram of hourly actual versus forecast load, for plotting as a heat map.

    Each bin is a square of side ``cell_mw`` with lower edges ``y_from`` and ``yhat_from``.
    """
    bin_edges = [
        (F.floor(F.col(c) / cell_mw) * cell_mw).alias(f"{c}_from")
        for c in ("y", "yhat")
    ]
    pairs = read_forecast_pairs(spark, source_dir, period, predictions)
    return pairs.groupBy("area", *bin_edges).agg(F.count("*").alias("n"))


def forecast_error_breakdown(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    predictions: str | None = None,
) -> DataFrame:
    """Compute each area's forecast error metrics by year, month, weekday and hour, and overall."""
    pairs = read_forecast_pairs(spark, source_dir, period, predictions)
    buckets = {
        "year": F.year("timestamp"),
        "month": F.month("timestamp"),
        "weekday": F.weekday("timestamp"),
        "hour": F.hour("timestamp"),
        "all": F.lit(0),
    }
    return (
        pairs.withColumns(buckets)
        .unpivot(["area", "y", "yhat"], list(buckets), "dimension", "bucket")
        .groupBy("area", "dimension", "bucket")
        .agg(
            F.count("*").alias("n"), *error_metrics("y", "yhat", "bias", "mae", "rmse")
        )
    )


def forecast_intervals(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    coverage: float = 0.9,
    min_hours: int = 168,
    predictions: str | None = None,
) -> DataFrame:
    """Compute prediction intervals around a forecast with the given nominal ``coverage``.

    Bounds use the area's residual quantiles from the previous month, which avoids look-ahead. A
    month is omitted if the previous month has fewer than ``min_hours`` pairs.
    """
    pairs = materialize(read_forecast_pairs(spark, source_dir, period, predictions))
    with_month = pairs.withColumn("month", F.trunc("timestamp", "month"))
    keys = ["area", "month"]
    quantiles = {"low": (1 - coverage) / 2, "high": (1 + coverage) / 2}
    residual_bounds = (
        describe(with_month, keys, ["residual"], quantiles)
        .filter(F.col("count") >= min_hours)
        .select("area", F.add_months("month", 1).alias("month"), *quantiles)
    )
    return join_summary(with_month, residual_bounds, keys).select(
        *AREA_HOUR_KEYS,
        "y",
        "yhat",
        (F.col("yhat") - F.col("high")).alias("lower_mw"),
        (F.col("yhat") - F.col("low")).alias("upper_mw"),
        F.col("residual").between(F.col("low"), F.col("high")).alias("covered"),
    )


def worst_forecast_hours(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    n_hours: int = 10,
    predictions: str | None = None,
) -> DataFrame:
    """List each area's largest forecast errors with the hour's temperature and holiday flag.

    The top errors are written out first so that Spark knows how small the table is and can
    semi-join the raw weather against it without shuffling the weather.
    """
    weather, raw_holidays = read_tables(
        spark, source_dir, "weather_raw", "holidays_raw"
    )
    pairs = read_forecast_pairs(spark, source_dir, period, predictions)
    top_errors = write_parquet(
        top_n_per_key(
            pairs, ["area"], [F.abs("residual").desc(), "timestamp"], n_hours
        ),
        f"{get_job_dir(spark, output_dir, 'worst_forecast_hours')}/misses",
    )
    matched_weather = parse_raw_weather(weather).join(
        top_errors, AREA_HOUR_KEYS, "left_semi"
    )
    enriched = join_on_timestamp(
        top_errors, [mean_weather(clean_stations(matched_weather, period))], ["area"]
    )
    with_date = enriched.withColumn("date", F.to_date("timestamp"))
    output_columns = ["area", "rank", "timestamp", "y", "yhat", "residual", "temp_c"]
    return with_calendar(with_date, holiday_dates(raw_holidays)).select(
        *output_columns, *null_unless_full_hour(["is_holiday"])
    )
