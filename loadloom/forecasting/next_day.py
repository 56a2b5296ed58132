"""Ex-ante forecast of the hours after the last observed load, using features known in advance."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.model import (
    DEFAULT_BOOSTING,
    BoostingParams,
    load_or_fit_model,
    with_prediction,
)
from loadloom.forecasting.rows import DAY_AHEAD_LAGS, LABEL, HoldOut
from loadloom.functions.times import DAY_HOURS, add_hours, on_full_hour
from loadloom.operators.cleaning import filter_finite
from loadloom.operators.ordered import with_time_lags
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.calendar import (
    AREA_DATE_KEYS,
    CALENDAR_COLUMNS,
    holiday_dates,
    with_calendar,
)
from loadloom.series.daylight import clean_sun_days
from loadloom.series.energy import AREA_HOUR_KEYS, clean_energy
from loadloom.series.features import TIME_FEATURES, with_time_features
from loadloom.sources.sinks import write_parquet
from loadloom.sources.tables import read_tables
from loadloom.workspace import get_job_dir, scratch_table

KNOWN_FUTURE_FEATURES = (
    *TIME_FEATURES,
    *CALENDAR_COLUMNS,
    "daylight_hours",
    *DAY_AHEAD_LAGS,
)


def next_day_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the full history and forecast the 24 hours after each area's last observed load.

    The model uses calendar features, day length and exact 24- and 168-hour load lags, but no
    weather. Forecast hours with missing features get a null prediction and are written to
    ``unpredicted_hours`` with the names of those features. The trained model is saved to ``model``;
    set ``model_dir`` to reuse a previous run's model and skip training.
    """
    job_dir = get_job_dir(spark, output_dir, "next_day_forecast")
    hourly_df = scratch_table(
        _build_history_and_horizon(spark, source_dir, period), "hours"
    )
    is_past = F.col("horizon").isNull()
    is_complete = F.size("missing_features") == 0
    holdout = HoldOut.by(hourly_df.filter(is_complete), is_past)
    model = load_or_fit_model(holdout, KNOWN_FUTURE_FEATURES, boosting, model_dir)
    if model is not None and model_dir is None:
        model.save(spark, f"{job_dir}/model")

    incomplete_df = hourly_df.filter(~is_past & ~is_complete)
    write_parquet(
        incomplete_df.select("area", "horizon", "timestamp", "missing_features"),
        f"{job_dir}/unpredicted_hours",
    )
    forecasts_df = with_prediction(model, holdout.test).unionByName(
        with_prediction(None, incomplete_df)
    )
    n_train = F.lit(holdout.n_train).cast("long").alias("n_train")
    return write_parquet(
        forecasts_df.select(
            "area",
            "horizon",
            "timestamp",
            *KNOWN_FUTURE_FEATURES,
            n_train,
            "prediction",
        ),
        f"{job_dir}/forecasts",
    )


def _build_history_and_horizon(
    spark: SparkSession, source_dir: str, period: Period
) -> DataFrame:
    """Build features for observed and future hours; ``horizon`` is set only for future hours."""
    table_names = ("energy_raw", "sun_daily", "holidays_raw")
    energy_df, sun_df, holidays_df = read_tables(spark, source_dir, *table_names)
    history_df = filter_finite(
        clean_energy(energy_df, period).filter(on_full_hour()), [LABEL]
    )
    future_df = (
        history_df.groupBy("area")
        .agg(F.max("timestamp").alias("last"))
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(DAY_HOURS))))
        .select(
            "area", add_hours("last", F.col("horizon")).alias("timestamp"), "horizon"
        )
    )
    hourly_df = history_df.select(*AREA_HOUR_KEYS, LABEL).unionByName(
        future_df, allowMissingColumns=True
    )
    lagged_df = with_time_features(
        with_time_lags(hourly_df, ["area"], LABEL, DAY_AHEAD_LAGS)
    )
    daylight_df = clean_sun_days(
        sun_df, Period(period.first_day, period.last_day + timedelta(days=1))
    )
    missing_features = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in KNOWN_FUTURE_FEATURES))
    )
    return (
        with_calendar(
            lagged_df.withColumn("date", F.to_date("timestamp")),
            holiday_dates(holidays_df),
        )
        .join(daylight_df, AREA_DATE_KEYS, "left")
        .select(
            *AREA_HOUR_KEYS,
            "horizon",
            LABEL,
            *KNOWN_FUTURE_FEATURES,
            missing_features.alias("missing_features"),
        )
    )
