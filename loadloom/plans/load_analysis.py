"""Jobs that analyze load drivers: weather, daylight, calendar effects and autocorrelation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.aggregates import pearson
from loadloom.functions.calendar import day_type
from loadloom.functions.times import local_date, on_full_hour
from loadloom.operators.autocorrelation import autocorrelation
from loadloom.operators.cleaning import drop_missing
from loadloom.operators.regression import fit_least_squares
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.store import nullify_infinite_fields, read_stored_features
from loadloom.series.calendar import AREA_DATE_KEYS, holiday_dates, with_calendar
from loadloom.series.daylight import fill_sun_days, with_sun_position
from loadloom.series.energy import clean_energy
from loadloom.series.features import FEATURE_FIELDS, TIME_FEATURES, with_time_features
from loadloom.sources.tables import read_table, read_tables

# Maps each predictor in the load regression to its coefficient column.
REGRESSION_FACTORS = {
    "temp_c": "mw_per_degree",
    "daylight_hours": "mw_per_daylight_hour",
    "is_weekend": "weekend_mw",
    "is_holiday": "holiday_mw",
}


def _hours(spark: SparkSession, source_dir: str, period: Period) -> DataFrame:
    return with_time_features(
        nullify_infinite_fields(read_stored_features(spark, source_dir, period))
    )


def load_driver_correlations(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Correlate each area's load with every other stored feature, the hour and the month."""
    factors = [name for name in (*FEATURE_FIELDS, *TIME_FEATURES) if name != "load_mw"]
    pairs = _hours(spark, source_dir, period).unpivot(
        ["area", "load_mw"], factors, "factor", "x"
    )
    return pairs.groupBy("area", "factor").agg(
        F.regr_count("load_mw", "x").alias("n"), pearson("load_mw", "x").alias("r")
    )


def load_driver_regression(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Regress each area's load (MW) on temperature, daylight hours and weekend/holiday flags."""
    features = drop_missing(
        _hours(spark, source_dir, period), ["load_mw", *REGRESSION_FACTORS]
    )
    return fit_least_squares(features, ["area"], "load_mw", REGRESSION_FACTORS)


def load_profile_by_day_type(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the mean and standard deviation of load by area, month, day type and hour."""
    return (
        drop_missing(_hours(spark, source_dir, period), ["load_mw"])
        .groupBy("area", "month", day_type().alias("day_type"), "hour")
        .agg(
            F.count("*").alias("n"),
            F.avg("load_mw").alias("load_mean"),
            F.stddev_samp("load_mw").alias("load_std"),
        )
    )


def load_temperature_curve(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute mean load and mean excess over the hour-of-day baseline per area and one-degree bin.

    Pre-aggregating by temperature bin and hour of day avoids joining the baseline back to the rows.
    """
    bin_totals = (
        drop_missing(_hours(spark, source_dir, period), ["load_mw", "temp_c"])
        .groupBy("area", "hour", F.floor("temp_c").alias("temp_bin"))
        .agg(F.count("*").alias("n"), F.sum("load_mw").alias("load"))
    )
    hour_window = Window.partitionBy("area", "hour")
    baseline_load = F.sum("load").over(hour_window) / F.sum("n").over(hour_window)
    return (
        bin_totals.withColumn("excess", F.col("load") - F.col("n") * baseline_load)
        .groupBy("area", "temp_bin")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("load") / F.sum("n")).alias("load_mean"),
            (F.sum("excess") / F.sum("n")).alias("excess_mean"),
        )
    )


def holiday_load_effect(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each holiday's mean load with that of non-holidays one week before and after it."""
    energy, holidays = read_tables(spark, source_dir, "energy_raw", "holidays_raw")
    daily_load = (
        drop_missing(clean_energy(energy, period), ["load_mw"])
        .groupBy("area", F.to_date("timestamp").alias("date"))
        .agg(F.count("*").alias("n_hours"), F.sum("load_mw").alias("load"))
    )
    flagged_days = with_calendar(daily_load, holiday_dates(holidays))
    reference_load = (
        flagged_days.filter("is_holiday = 0")
        .withColumn(
            "date", F.explode(F.array(F.date_sub("date", 7), F.date_add("date", 7)))
        )
        .groupBy(*AREA_DATE_KEYS)
        .agg(
            F.sum("n_hours").alias("n_reference"),
            (F.sum("load") / F.sum("n_hours")).alias("reference_mw"),
        )
    )
    return (
        flagged_days.filter("is_holiday = 1")
        .select(
            *AREA_DATE_KEYS,
            "n_hours",
            (F.col("load") / F.col("n_hours")).alias("holiday_mw")
        )
        .join(reference_load, AREA_DATE_KEYS, "left")
        .fillna(0, ["n_reference"])
        .withColumn("load_ratio", F.try_divide("holiday_mw", "reference_mw"))
    )


def daylight_load_effect(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compare each area's mean load in daylight and in darkness for each local hour of day."""
    energy, sun_daily = read_tables(spark, source_dir, "energy_raw", "sun_daily")
    hourly_load = (
        drop_missing(clean_energy(energy, period), ["load_mw"])
        .filter(on_full_hour())
        .withColumn("date", local_date("timestamp", zone))
        .join(fill_sun_days(sun_daily, period, zone).filter("complete"), AREA_DATE_KEYS)
    )
    light_load, dark_load = (
        F.when(F.col("is_daylight") == flag, F.col("load_mw")) for flag in (1, 0)
    )
    return (
        with_sun_position(hourly_load, zone)
        .groupBy(
            "area", F.hour(F.from_utc_timestamp("timestamp", zone)).alias("local_hour")
        )
        .agg(
            F.count(light_load).alias("n_light"),
            F.count(dark_load).alias("n_dark"),
            F.avg(light_load).alias("light_mw"),
            F.avg(dark_load).alias("dark_mw"),
        )
        .withColumn("dark_ratio", F.try_divide("dark_mw", "light_mw"))
    )


def load_autocorrelation(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    max_lag: int = 168,
) -> DataFrame:
    """Compute each area's load autocorrelation up to ``max_lag`` hours, to select lag features."""
    energy = clean_energy(read_table(spark, source_dir, "energy_raw"), period)
    return autocorrelation(energy, ["area"], "load_mw", max_lag)
