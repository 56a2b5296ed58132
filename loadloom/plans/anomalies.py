"""Jobs that detect anomalous values that pass range checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.numbers import count_non_null, row_median
from loadloom.functions.times import HOUR_MICROS, add_hours, on_full_hour
from loadloom.operators.cleaning import filter_finite
from loadloom.operators.instants import build_time_bitmasks, masks_to_runs
from loadloom.operators.ordered import merge_spans, with_time_lags
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import AREA_HOUR_KEYS, clean_energy
from loadloom.series.weather import STATION, STATION_HOUR, clean_stations
from loadloom.sources.tables import read_table

# Precipitation is excluded because it can legitimately stay at zero for days.
STUCK_SENSOR_MEASURES = ("temp_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa")


def load_spikes(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    reach_hours: int = 3,
    tolerance: float = 0.3,
) -> DataFrame:
    """Find loads that deviate sharply from the surrounding hours, suggesting a metering fault.

    The baseline ``usual_mw`` is the median of the loads up to ``reach_hours`` before and after, at
    least half of which must be non-null. A load is flagged if its relative deviation from the
    baseline exceeds ``tolerance``.
    """
    hours = clean_energy(read_table(spark, source_dir, "energy_raw"), period)
    offsets = range(1, reach_hours + 1)
    lags = {f"before_{n}": n for n in offsets} | {f"after_{n}": -n for n in offsets}
    load = F.col("load_mw")
    baseline = F.col("usual_mw")
    kind = F.when(load > baseline, "spike").when(load > 0, "dip").otherwise("dropout")
    return (
        with_time_lags(filter_finite(hours, ["load_mw"]), ["area"], "load_mw", lags)
        .filter(count_non_null(list(lags)) >= reach_hours)
        .select(*AREA_HOUR_KEYS, "load_mw", row_median(list(lags)).alias("usual_mw"))
        .filter(F.abs(load - baseline) > tolerance * F.abs(baseline))
        .withColumn("kind", kind)
    )


def stuck_sensor_runs(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    min_hours: int = 4,
    measures: Sequence[str] = STUCK_SENSOR_MEASURES,
) -> DataFrame:
    """Find runs where a station reports the same value for ``min_hours`` or more consecutive hours.

    Only readings equal to the previous hour's value are merged into runs.
    """
    stations = clean_stations(read_table(spark, source_dir, "weather_raw"), period)
    hours = stations.filter(on_full_hour()).select(
        *STATION_HOUR, F.struct(*measures).alias("now")
    )
    current, prev = F.col("now"), F.col("before")
    repeats = (
        with_time_lags(hours, STATION, "now", {"before": 1})
        .withColumns(
            {
                name: F.when(current[name] == prev[name], current[name])
                for name in measures
            }
        )
        .unpivot(STATION_HOUR, list(measures), "measure", "value")
        .filter("value IS NOT NULL")
    )
    run_keys = [*STATION, "measure", "value"]
    partial_runs = masks_to_runs(build_time_bitmasks(repeats, run_keys), run_keys)
    return (
        merge_spans(partial_runs, run_keys, lambda gap: gap == HOUR_MICROS)
        .select(
            *run_keys,
            add_hours("first_time", -1).alias("first_time"),
            "last_time",
            (F.col("n_instants") + 1).alias("n_hours"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )
