"""Build model training and test sets from feature tables."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import quoted
from loadloom.functions.times import DAY_HOURS
from loadloom.operators.cleaning import drop_missing, filter_finite
from loadloom.operators.columns import require_columns, select_features
from loadloom.operators.ordered import with_row_lags, with_time_lags
from loadloom.series.energy import AREA_HOUR_KEYS, LOAD_LAGS
from loadloom.series.features import FEATURE_FIELDS, TIME_FEATURES, with_time_features
from loadloom.series.weather import WEATHER_MEASURES
from loadloom.workspace import scratch_table

LABEL = "load_mw"
TEST_START = datetime(2019, 1, 1, tzinfo=UTC)

# Lags shorter than 24 hours are not available at day-ahead forecast time.
DAY_AHEAD_LAGS = {name: n for name, n in LOAD_LAGS.items() if n >= DAY_HOURS}

OBSERVED_FEATURES = tuple(name for name in FEATURE_FIELDS if name != LABEL)
FEATURES = (*OBSERVED_FEATURES, *TIME_FEATURES, *LOAD_LAGS)
LAG_VARIANTS = {
    "all_lags": FEATURES,
    "lags_24_168": (*OBSERVED_FEATURES, *TIME_FEATURES, *DAY_AHEAD_LAGS),
    "no_lags": (*OBSERVED_FEATURES, *TIME_FEATURES),
}
DETAILED_FEATURES = (*OBSERVED_FEATURES, "temp_c_*", *TIME_FEATURES, *DAY_AHEAD_LAGS)

# Maps each measure that is unavailable at forecast time to its 24-hour lag column.
PREVIOUS_DAY_COLUMNS = {
    name: f"{name}_day_before" for name in ("solar_mw", "wind_mw", *WEATHER_MEASURES)
}

# These measures have gaps; rows missing any of them are dropped from the training table.
REQUIRED_MEASURES = ("pressure_hpa", "solar_mw", "wind_mw")


def with_load_lags(hourly_df: DataFrame, lags: dict[str, int] = LOAD_LAGS) -> DataFrame:
    """Add row-based load lags per area and drop rows where any lag is missing."""
    return drop_missing(
        with_row_lags(require_columns(hourly_df, [LABEL]), ["area"], LABEL, lags), lags
    )


def with_split(df: DataFrame, test_start: datetime) -> DataFrame:
    """Add ``split``: ``train`` before ``test_start`` and ``test`` from then on."""
    is_train = F.col("timestamp") < test_start
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def split_counts() -> list[Column]:
    """Return the ``n_train`` and ``n_test`` row count aggregates."""
    return [
        F.count_if(F.col("split") == name).alias(f"n_{name}")
        for name in ("train", "test")
    ]


def lagged_rows(hourly_df: DataFrame) -> DataFrame:
    """Return feature rows with time features and lags. Lags are computed before any filtering."""
    return with_time_features(with_load_lags(hourly_df)).select(
        *AREA_HOUR_KEYS, LABEL, *FEATURES
    )


def training_rows(hourly_df: DataFrame, test_start: datetime) -> DataFrame:
    """Return the `lagged_rows` that have all `REQUIRED_MEASURES`, with a ``split`` column."""
    return with_split(
        drop_missing(lagged_rows(hourly_df), REQUIRED_MEASURES), test_start
    )


def usable_rows(hourly_df: DataFrame, test_start: datetime) -> DataFrame:
    """Return the `training_rows` whose label and `FEATURES` are all finite."""
    return filter_finite(training_rows(hourly_df, test_start), [LABEL, *FEATURES])


def detailed_rows(
    hourly_df: DataFrame, test_start: datetime
) -> tuple[DataFrame, list[str]]:
    """Return the usable rows of any feature table and its columns matching `DETAILED_FEATURES`."""
    lagged_df = with_time_features(with_load_lags(hourly_df, DAY_AHEAD_LAGS))
    features = select_features(lagged_df, LABEL, DETAILED_FEATURES)
    numeric_cols = [LABEL, *map(quoted, features)]
    split_df = with_split(filter_finite(lagged_df, numeric_cols), test_start)
    return split_df.select(*AREA_HOUR_KEYS, "split", *numeric_cols), features


def day_ahead_rows(hourly_df: DataFrame, test_start: datetime) -> DataFrame:
    """Return rows whose observed features and exact time-based day-ahead lags are all finite."""
    struct_df = hourly_df.withColumn("observed", F.struct(LABEL, *PREVIOUS_DAY_COLUMNS))
    lagged_df = with_time_lags(struct_df, ["area"], "observed", DAY_AHEAD_LAGS)
    measure_lags = {
        name: F.col("load_lag_24")[measure]
        for measure, name in PREVIOUS_DAY_COLUMNS.items()
    }
    load_lags = {name: F.col(name)[LABEL] for name in DAY_AHEAD_LAGS}
    numeric_cols = [LABEL, *LAG_VARIANTS["lags_24_168"], *measure_lags]
    df = with_time_features(lagged_df.withColumns(measure_lags | load_lags)).select(
        *AREA_HOUR_KEYS, *numeric_cols
    )
    return with_split(filter_finite(df, numeric_cols), test_start)


@dataclass(frozen=True)
class HoldOut:
    """A chronological train/test split with row counts."""

    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int

    @classmethod
    def of(cls, df: DataFrame) -> "HoldOut":
        """Materialize ``df`` and split it on its ``split`` column."""
        return cls.by(scratch_table(df, "hold_out"), F.col("split") == "train")

    @classmethod
    def by(cls, df: DataFrame, is_train: Column) -> "HoldOut":
        """Split on ``is_train`` and count both sets. ``df`` should be cheap to rescan."""
        counts = df.agg(F.count_if(is_train), F.count_if(~is_train)).first()
        return cls(df.filter(is_train), df.filter(~is_train), *counts)
