"""Approximate aggregations with bounded-size, mergeable sketches, where exact ones are costly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.numbers import finite_or_null, is_finite
from loadloom.functions.times import month_label
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import clean_energy
from loadloom.series.weather import (
    STATION,
    STATION_HOUR,
    WEATHER_NAMES,
    parse_raw_weather,
)
from loadloom.sources.sinks import write_parquet
from loadloom.sources.tables import read_table
from loadloom.workspace import get_job_dir

WEATHER_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
LOAD_PERCENTS = tuple(range(5, 100, 5))

# The relative rank error is at most 1 / 2,000.
_PERCENTILE_ACCURACY = 2_000
# About 25 KB per KLL sketch, with a rank error of about 0.3 percent.
_KLL_SIZE = 1_024
# 2**15 HyperLogLog registers, for a standard error of about 0.6 percent.
_HLL_BITS = 15


def weather_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the `WEATHER_QUANTILES` of each area's finite raw weather values in one pass."""
    raw_weather = read_table(spark, source_dir, "weather_raw")
    probabilities = list(WEATHER_QUANTILES.values())
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.min(name).alias("min"),
            F.percentile_approx(name, probabilities, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
            F.max(name).alias("max"),
        )
        for name in WEATHER_NAMES
    ]
    estimates = [
        F.get("estimates", i).alias(name) for i, name in enumerate(WEATHER_QUANTILES)
    ]
    return (
        raw_weather.withColumns({name: finite_or_null(name) for name in WEATHER_NAMES})
        .groupBy("area")
        .agg(F.inline(F.array(*summaries)))
        .filter("n > 0")
        .select("area", "measure", "n", "min", *estimates, "max")
    )


def load_distribution_approx(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate each area's yearly load percentiles from stored monthly sketches.

    If ``months`` is set, e.g. ``["2019-03"]``, only those partitions are recomputed. Yearly
    percentiles are always derived from all sketches in the job directory.
    """
    energy = clean_energy(read_table(spark, source_dir, "energy_raw"), period)
    if months is not None:
        energy = energy.filter(month_label("timestamp").isin(list(months)))
    sketches = (
        energy.filter(is_finite("load_mw"))
        .groupBy("area", F.trunc("timestamp", "month").alias("month"))
        .agg(F.kll_sketch_agg_double("load_mw", _KLL_SIZE).alias("sketch"))
        .withColumn("month", month_label("month"))
    )
    sketch_dir = (
        f"{get_job_dir(spark, output_dir, 'load_distribution_approx')}/sketches"
    )
    stored = write_parquet(
        sketches, sketch_dir, partition_by=["month"], keep_other_partitions=True
    )
    return yearly_percentiles(stored)


def yearly_percentiles(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches per area and year, and extract the `LOAD_PERCENTS` percentiles."""
    yearly = sketches.groupBy(
        "area", F.left("month", F.lit(4)).cast("int").alias("year")
    ).agg(F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    ranks = F.lit([percent / 100 for percent in LOAD_PERCENTS])
    return yearly.select(
        "area",
        "year",
        F.kll_sketch_get_n_double("sketch").alias("n"),
        F.posexplode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias(
            "index", "load_mw"
        ),
    ).select(
        "area",
        "year",
        F.get(F.lit(list(LOAD_PERCENTS)), "index").alias("percent"),
        "n",
        "load_mw",
    )


def weather_coverage_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct station and station-hour counts per month and across ``all`` months."""
    keys = {"stations": STATION, "station_hours": STATION_HOUR}
    monthly = (
        parse_raw_weather(read_table(spark, source_dir, "weather_raw"))
        .filter("timestamp IS NOT NULL")
        .groupBy(F.trunc("timestamp", "month").alias("period"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(*key), _HLL_BITS).alias(n)
                for n, key in keys.items()
            ),
        )
        .withColumn("period", month_label("period"))
    )
    overall = monthly.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in keys),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in keys}
    return monthly.unionByName(overall).withColumns(estimates)
