"""From delivered files to a model per area that sees the temperature of each of its cities."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.forecasts import REPORTED_IMPORTANCES
from loadloom.forecasting.model import DEFAULT_BOOSTING, BoostingParams, feature_array
from loadloom.forecasting.per_area import fit_per_area
from loadloom.forecasting.rows import (
    DAY_AHEAD_LAGS,
    LABEL,
    TEST_START,
    split_counts,
    with_split,
)
from loadloom.functions.aggregates import error_metrics
from loadloom.functions.times import iso_instant
from loadloom.operators.cleaning import require_empty
from loadloom.operators.ordered import top_n_per_key, with_row_lags
from loadloom.operators.reshape import join_summary
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.from_files import process_files
from loadloom.series.calendar import AREA_DATE_KEYS, CALENDAR_COLUMNS
from loadloom.series.daylight import DAY_LENGTH_COLUMNS, fill_sun_days
from loadloom.series.energy import AREA_HOUR_KEYS, ENERGY_COLUMN_MAP
from loadloom.series.features import (
    TIME_FEATURES,
    assemble_detailed_features,
    with_time_features,
)
from loadloom.series.weather import with_station
from loadloom.sources.sinks import write_csv_per_key, write_parquet
from loadloom.sources.tables import conform_to_schema
from loadloom.workspace import (
    get_job_dir,
    materialize,
    run_concurrently,
    create_small_dataframe,
)

# Features common to all areas. Each area's city temperatures are appended after these.
SHARED_FEATURES = (
    "solar_mw",
    "wind_mw",
    *DAY_LENGTH_COLUMNS,
    *CALENDAR_COLUMNS,
    *TIME_FEATURES,
    *DAY_AHEAD_LAGS,
    "temp_c_mean",
    "temp_c_std",
)

_REPORT_COLUMNS = (
    "split",
    "n_cities",
    "temp_c_mean",
    "temp_c_std",
    *DAY_AHEAD_LAGS,
    LABEL,
)


def city_model_from_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    measures: Mapping[str, str] = ENERGY_COLUMN_MAP,
    cities: Sequence[str] = (),
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a load model per area from raw files, using per-city temperature features.

    The result includes every hour of energy data. ``split`` is ``unused`` where the load or a
    feature is missing; all other rows get a prediction if their area has training data. ``cities``
    filters the stations by name, and the job fails if a requested city has no usable file.

    Writes each area's ``features`` as CSV with one column per city, row counts and test metrics to
    ``areas``, and feature importances to ``importances``. Areas with no cities, training rows or
    test rows are listed in ``incomplete_areas``. Files are processed in restartable stages, as in
    `features_from_files`.
    """
    job_dir = get_job_dir(spark, output_dir, "city_model_from_files")
    _, tables = process_files(spark, source_dir, job_dir, period, zone, measures)
    energy_df, stations_df, holidays_df, sun_days_df = tables
    if cities:
        stations_df = _filter_by_cities(stations_df, cities)
    sorted_cities = F.sort_array(F.collect_set("city"))
    cities_df = materialize(
        stations_df.groupBy("area").agg(sorted_cities.alias("cities"))
    )

    sun_daily_df = conform_to_schema(
        sun_days_df.withColumn("row_id", F.lit(0)), "sun_daily"
    )
    hourly_df = assemble_detailed_features(
        energy_df,
        _aggregate_temperatures(stations_df),
        fill_sun_days(sun_daily_df, period, zone),
        holidays_df.select(*AREA_DATE_KEYS).distinct(),
        zone,
    )
    df = materialize(_build_model_input(hourly_df, cities_df, test_start))
    scored_df = materialize(
        fit_per_area(df.filter("split != 'unused'"), F.col("features"), boosting)
    )
    predictions_df = scored_df.select(*AREA_HOUR_KEYS, "prediction")
    result_df = write_parquet(
        df.select(*AREA_HOUR_KEYS, *_REPORT_COLUMNS).join(
            predictions_df, AREA_HOUR_KEYS, "left"
        ),
        f"{job_dir}/predictions",
    )
    run_concurrently(
        spark,
        lambda: _write_feature_tables(df, f"{job_dir}/features"),
        lambda: _write_area_reports(result_df, job_dir),
        lambda: write_parquet(
            _top_importances(scored_df, cities_df), f"{job_dir}/importances"
        ),
    )
    return result_df


def _filter_by_cities(stations_df: DataFrame, cities: Sequence[str]) -> DataFrame:
    requested_df = with_station(
        create_small_dataframe(stations_df.sparkSession, [*zip(cities)], "city string")
    )
    missing_df = requested_df.join(
        stations_df.select("city").distinct(), "city", "left_anti"
    )
    require_empty(missing_df, "cities have no usable file")
    return stations_df.join(F.broadcast(requested_df), "city", "left_semi")


def _aggregate_temperatures(stations_df: DataFrame) -> DataFrame:
    """Compute a ``by_city`` temperature map, mean and standard deviation per area and hour."""
    return stations_df.groupBy(*AREA_HOUR_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("city", "temp_c"))).alias("by_city"),
        F.avg("temp_c").alias("temp_c_mean"),
        F.stddev_pop("temp_c").alias("temp_c_std"),
    )


def _build_model_input(
    df: DataFrame, cities_df: DataFrame, test_start: datetime
) -> DataFrame:
    """Assign each hourly row a split and a ``features`` array ordered as in `_feature_names`."""
    lagged_df = with_time_features(with_row_lags(df, ["area"], LABEL, DAY_AHEAD_LAGS))
    city_temps = F.transform("cities", lambda city: F.try_element_at("by_city", city))
    is_usable = F.isnotnull(LABEL) & F.forall(
        "features", lambda value: value.isNotNull()
    )
    return (
        with_split(join_summary(lagged_df, cities_df, ["area"], "left"), test_start)
        .withColumn("cities", F.coalesce("cities", F.array()))
        .withColumn("features", F.concat(feature_array(SHARED_FEATURES), city_temps))
        .withColumn("split", F.when(is_usable, F.col("split")).otherwise("unused"))
        .withColumn("n_cities", F.size("cities"))
        .select(*AREA_HOUR_KEYS, *_REPORT_COLUMNS, "cities", "features")
    )


def _feature_names() -> Column:
    city_feature_names = F.transform(
        "cities", lambda city: F.concat(F.lit("temp_c_"), city)
    )
    return F.concat(F.lit(list(SHARED_FEATURES)), city_feature_names)


def _write_feature_tables(df: DataFrame, output_dir: str) -> None:
    header = F.concat(F.lit([*AREA_HOUR_KEYS, "split", LABEL]), _feature_names())
    numeric_fields = F.array_prepend("features", F.col(LABEL)).cast("array<string>")
    fields = F.concat(
        F.array("area", iso_instant("timestamp"), "split"), numeric_fields
    )
    write_csv_per_key(df, output_dir, "area", "timestamp", header, fields)


def _write_area_reports(predictions_df: DataFrame, job_dir: str) -> None:
    test_label = F.when(F.col("split") == "test", F.col(LABEL))
    metrics_df = predictions_df.groupBy("area", "n_cities").agg(
        *split_counts(), *error_metrics(test_label, "prediction", "rmse", "mae")
    )
    report_df = write_parquet(metrics_df, f"{job_dir}/areas")
    incomplete_df = report_df.filter("least(n_cities, n_train, n_test) = 0").drop(
        "rmse", "mae"
    )
    write_parquet(incomplete_df, f"{job_dir}/incomplete_areas")


def _top_importances(scored_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    entry_col = F.explode(
        F.arrays_zip(_feature_names().alias("feature"), "importances")
    )
    importances_df = (
        scored_df.filter("importances IS NOT NULL")
        .join(cities_df, "area")
        .select("area", entry_col.alias("entry"))
        .select("area", "entry.feature", F.col("entry.importances").alias("importance"))
    )
    return top_n_per_key(
        importances_df,
        ["area"],
        [F.desc("importance"), "feature"],
        REPORTED_IMPORTANCES,
    )
