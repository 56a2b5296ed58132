"""Load and generation time series per market area."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import Limits
from loadloom.operators.cleaning import (
    KeepFirst,
    clean_series,
    filter_finite,
    keep_first,
)
from loadloom.operators.columns import require_columns
from loadloom.period import Period

# Maps raw column names to cleaned names. All values are mean power in MW.
ENERGY_COLUMN_MAP = {
    "load_actual": "load_mw",
    "solar_generation_actual": "solar_mw",
    "wind_onshore_generation_actual": "wind_mw",
}
ENERGY_MEASURES = tuple(ENERGY_COLUMN_MAP.values())
ENERGY_LIMITS = dict.fromkeys(ENERGY_COLUMN_MAP, Limits(low=0))

# Present in the raw data but excluded from the cleaned series.
EXTRA_ENERGY_COLUMNS = ("load_forecast", "price_day_ahead")

# Maps actual load and the provider's forecast to the names used by forecast evaluation jobs.
PAIR_COLUMN_MAP = {"load_actual": "y", "load_forecast": "yhat"}

# Each raw row has both a UTC and a local timestamp.
RAW_TIMESTAMP_COLUMNS = ("utc_timestamp", "cet_cest_timestamp")

# Load lags in hours: one hour, one day and one week.
LOAD_LAGS = {"load_lag_1": 1, "load_lag_24": 24, "load_lag_168": 168}

AREA_HOUR_KEYS = ["area", "timestamp"]


def deduplicate_energy(
    raw: DataFrame,
    period: Period,
    columns: Mapping[str, str] = ENERGY_COLUMN_MAP,
    strict: bool = False,
    keep: KeepFirst = keep_first,
) -> DataFrame:
    """Keep the lowest-``row_id`` row per area and valid timestamp, even if its values are null."""
    require_columns(raw, ["row_id", "area", "utc_timestamp", *columns], "energy_raw")
    return clean_series(
        raw, ["area"], "utc_timestamp", columns, "row_id", period, strict, keep
    )


def clean_energy(raw: DataFrame, period: Period, strict: bool = False) -> DataFrame:
    """Return cleaned load, solar and wind series per area, keeping negative values and outliers."""
    return deduplicate_energy(raw, period, strict=strict).drop("row_id")


def energy_with_forecast(raw: DataFrame, period: Period) -> DataFrame:
    """Return the `clean_energy` series plus the provider's load forecast as ``forecast_mw``."""
    columns = ENERGY_COLUMN_MAP | {"load_forecast": "forecast_mw"}
    return deduplicate_energy(raw, period, columns).drop("row_id")


def forecast_pairs(raw: DataFrame, period: Period) -> DataFrame:
    """Pair the cleaned load with the provider's forecast; see `finite_pairs`."""
    return finite_pairs(deduplicate_energy(raw, period, PAIR_COLUMN_MAP).drop("row_id"))


def finite_pairs(df: DataFrame) -> DataFrame:
    """Keep rows with a finite load ``y`` and forecast ``yhat``, and add their ``residual``."""
    return filter_finite(df, ["y", "yhat"]).withColumn(
        "residual", F.col("yhat") - F.col("y")
    )
