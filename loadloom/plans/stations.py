"""Jobs that assess how well the unweighted mean of an area's stations represents its weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.aggregates import pearson, root_mean_square, slope
from loadloom.operators.cleaning import drop_missing, filter_finite
from loadloom.operators.reshape import join_summary
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import AREA_HOUR_KEYS, clean_energy
from loadloom.series.weather import STATION, clean_stations, plausible_temperatures
from loadloom.sources.tables import read_table, read_tables


def station_temperature_bias(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each station's temperature bias relative to the mean of its area's stations."""
    stations = clean_stations(read_table(spark, source_dir, "weather_raw"), period)
    return _compute_station_deviations(drop_missing(stations, ["temp_c"]))


def _compute_station_deviations(readings: DataFrame) -> DataFrame:
    """Summarize each station's deviation from the area mean, over hours with multiple stations."""
    area_means = (
        readings.groupBy(*AREA_HOUR_KEYS)
        .agg(F.avg("temp_c").alias("area_c"), F.count("*").alias("n_stations"))
        .filter("n_stations > 1")
    )
    deviation = F.col("temp_c") - F.col("area_c")
    return (
        join_summary(readings, area_means, AREA_HOUR_KEYS)
        .groupBy(*STATION)
        .agg(
            F.count("*").alias("n"),
            F.avg(deviation).alias("bias_c"),
            root_mean_square(deviation).alias("rms_c"),
            F.max(F.abs(deviation)).alias("max_abs_c"),
        )
    )


def outage_adjusted_temperature(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute an hourly temperature per area that is robust to station outages.

    The unweighted mean ``temp_c`` rises when a mountain station stops reporting. ``adjusted_c``
    subtracts each station's mean bias before averaging. Both exclude faulty sensor readings.
    """
    readings = plausible_temperatures(
        read_table(spark, source_dir, "weather_raw"), period
    )
    return (
        join_summary(readings, _compute_station_deviations(readings), STATION, "left")
        .groupBy(*AREA_HOUR_KEYS)
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("temp_c").alias("temp_c"),
            F.avg(F.col("temp_c") - F.coalesce("bias_c", F.lit(0))).alias("adjusted_c"),
        )
    )


def station_load_sensitivity(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Regress area load on each station's temperature, to help select stations for a model."""
    energy, weather = read_tables(spark, source_dir, "energy_raw", "weather_raw")
    loads = filter_finite(clean_energy(energy, period), ["load_mw"])
    return (
        join_summary(plausible_temperatures(weather, period), loads, AREA_HOUR_KEYS)
        .groupBy(*STATION)
        .agg(
            F.count("*").alias("n"),
            pearson("load_mw", "temp_c").alias("r"),
            slope("load_mw", "temp_c").alias("mw_per_degree"),
        )
    )
