"""Jobs that compare each area's load with its generation, prices and heating demand."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.aggregates import slope
from loadloom.functions.numbers import finite_or_null
from loadloom.functions.times import DAY_HOURS, on_full_hour
from loadloom.operators.cleaning import filter_finite
from loadloom.operators.profiling import describe
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.calendar import AREA_DATE_KEYS
from loadloom.series.energy import (
    ENERGY_MEASURES,
    ENERGY_COLUMN_MAP,
    clean_energy,
    deduplicate_energy,
)
from loadloom.series.weather import plausible_temperatures
from loadloom.sources.tables import read_table, read_tables

DURATION_PERCENTS = (0, 1, *range(5, 100, 5), 99, 100)


def load_duration_curve(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the load duration curve per area and year using exact percentiles.

    Each row holds the power exceeded in ``percent`` of the hours, for either load or residual load
    (load minus solar and wind). Percent 0 is the annual peak and 100 is the annual minimum.
    """
    hourly_df = clean_energy(
        read_table(spark, source_dir, "energy_raw"), period
    ).filter(on_full_hour())
    load, solar, wind = (finite_or_null(name) for name in ENERGY_MEASURES)
    measures = {"load_mw": load, "residual_mw": load - solar - wind}
    quantiles = {f"top_{percent}": 1 - percent / 100 for percent in DURATION_PERCENTS}
    measures_df = hourly_df.withColumns({"year": F.year("timestamp"), **measures})
    curve_points = F.arrays_zip(F.lit(list(DURATION_PERCENTS)), F.array(*quantiles))
    return (
        describe(measures_df, ["area", "year"], list(measures), quantiles)
        .withColumnRenamed("count", "n_hours")
        .filter("n_hours > 0")
        .select(
            "area",
            "year",
            "measure",
            "n_hours",
            F.inline(curve_points).alias("percent", "mw"),
        )
    )


def capture_prices(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the mean day-ahead price and the capture prices per area and month.

    The load, solar and wind capture prices are power-weighted averages over the hours that have a
    price. They are null when the total power is zero or missing.
    """
    raw_df = read_table(spark, source_dir, "energy_raw")
    energy_df = deduplicate_energy(
        raw_df, period, ENERGY_COLUMN_MAP | {"price_day_ahead": "price"}
    )

    def weighted_price(measure: str) -> Column:
        power = finite_or_null(measure)
        price = F.try_divide(F.sum(power * F.col("price")), F.sum(power))
        return price.alias(measure.replace("_mw", "_price"))

    return (
        filter_finite(energy_df.filter(on_full_hour()), ["price"])
        .groupBy("area", F.trunc("timestamp", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("price").alias("base_price"),
            *(weighted_price(measure) for measure in ENERGY_MEASURES),
        )
    )


def heating_energy(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    base_c: float = 15.0,
) -> DataFrame:
    """Estimate monthly heating energy per area from heating degree days.

    Degree days measure how far a UTC day's mean temperature falls below ``base_c``. Energy per
    degree day is the regression slope of daily energy on degree days, fitted per area over all
    days with a temperature reading and all 24 hourly load values.
    """
    energy_df, weather_df = read_tables(spark, source_dir, "energy_raw", "weather_raw")
    utc_date = F.to_date("timestamp").alias("date")
    daily_load_df = (
        filter_finite(
            clean_energy(energy_df, period).filter(on_full_hour()), ["load_mw"]
        )
        .groupBy("area", utc_date)
        .agg(F.sum("load_mw").alias("load_mwh"), F.count("*").alias("n_hours"))
        .filter(F.col("n_hours") == DAY_HOURS)
    )
    degree_days_df = (
        plausible_temperatures(weather_df, period)
        .groupBy("area", utc_date)
        .agg(F.greatest(base_c - F.avg("temp_c"), F.lit(0.0)).alias("degree_days"))
    )
    mwh_per_degree_day = slope(
        "load_mwh", "degree_days", over=Window.partitionBy("area")
    )
    return (
        daily_load_df.join(degree_days_df, AREA_DATE_KEYS)
        .withColumn("mwh_per_degree_day", mwh_per_degree_day)
        .groupBy(
            "area", F.trunc("date", "month").alias("month_start"), "mwh_per_degree_day"
        )
        .agg(
            F.count("*").alias("n_days"),
            F.sum("degree_days").alias("degree_days"),
            F.sum("load_mwh").alias("load_mwh"),
        )
        .withColumn("heating_mwh", F.col("degree_days") * F.col("mwh_per_degree_day"))
    )
