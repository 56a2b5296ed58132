"""Jobs that report data quality issues in the raw sources, by row or by station."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions import any_of, sum_of
from loadloom.functions.aggregates import sum_if
from loadloom.functions.calendar import first_dotted_date
from loadloom.functions.numbers import Limits, nan_to_null
from loadloom.functions.times import (
    add_hours,
    hours_between,
    iso_instant,
    local_date,
    local_seconds,
    on_full_hour,
    parse_instant,
    parse_iso_date,
    parse_minutes,
)
from loadloom.operators.columns import evaluate_once, union_by_name
from loadloom.operators.instants import build_time_bitmasks, masks_to_runs
from loadloom.operators.profiling import extent_aggregates
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.features import RAW_SOURCES
from loadloom.series.daylight import DAY_MINUTES_LIMITS
from loadloom.series.energy import ENERGY_LIMITS, RAW_TIMESTAMP_COLUMNS, clean_energy
from loadloom.series.weather import (
    STATION,
    STATION_HOUR,
    WEATHER_LIMITS,
    WEATHER_NAMES,
    parse_raw_weather,
    with_station,
)
from loadloom.sources.sinks import write_parquet
from loadloom.sources.tables import find_source, read_table, read_tables
from loadloom.workspace import get_job_dir

_DAY_LENGTHS = "day_length_monthly"

# String columns and their parser, by source.
_PARSED_COLUMNS = {
    "energy_raw": (RAW_TIMESTAMP_COLUMNS, parse_instant),
    "weather_raw": (["time"], parse_instant),
    "sun_daily": (["date"], parse_iso_date),
    "holidays_raw": (["date_raw"], first_dotted_date),
    _DAY_LENGTHS: (["day_length"], parse_minutes),
}


def source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows per area in the four raw sources; an area is ``ready`` if it appears in all."""
    energy, weather, sun, holidays = read_tables(spark, source_dir, *RAW_SOURCES)
    count_columns = ["energy_rows", "weather_rows", "sun_rows", "holiday_rows"]
    source_counts = [
        energy.groupBy("area").agg(F.count("*").alias("energy_rows")),
        sun.groupBy("area").agg(F.count("*").alias("sun_rows")),
        holidays.groupBy("area").agg(F.count("*").alias("holiday_rows")),
        with_station(weather)
        .groupBy(*STATION)
        .agg(F.count("*").alias("weather_rows"), F.lit(1).alias("stations")),
    ]
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*count_columns, "stations")
    ]
    areas = union_by_name(source_counts).groupBy("area").agg(*totals)
    return areas.withColumn("ready", F.least(*count_columns) > 0)


def unparsed_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a quarantine table of every timestamp, date and duration that fails to parse."""
    tables = _read_audit_sources(spark, source_dir, *_PARSED_COLUMNS)
    failures = union_by_name(
        _find_unparsed_values(df, *_PARSED_COLUMNS[source]).withColumn(
            "source", F.lit(source)
        )
        for source, df in tables.items()
    )
    return write_parquet(
        failures.select("source", "column_name", "area", "row_id", "raw_text"),
        f"{get_job_dir(spark, output_dir, 'unparsed_rows')}/parquet",
    )


def _read_audit_sources(
    spark: SparkSession, source_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read sources by name. The manually entered day lengths are optional; no feature uses them."""
    table_names = [
        n for n in names if n != _DAY_LENGTHS or find_source(spark, source_dir, n)
    ]
    return dict(
        zip(table_names, read_tables(spark, source_dir, *table_names), strict=True)
    )


def _find_unparsed_values(
    df: DataFrame, columns: Sequence[str], parse: Callable[[str], Column]
) -> DataFrame:
    id_columns = [name for name in ("area", "row_id") if name in df.columns]
    raw_values = df.unpivot(id_columns, list(columns), "column_name", "raw_text")
    return raw_values.filter(parse("raw_text").isNull())


def range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every energy, weather and day-length value outside its plausible range."""
    limits = {
        "energy_raw": ENERGY_LIMITS,
        "weather_raw": WEATHER_LIMITS,
        _DAY_LENGTHS: {"day_length": DAY_MINUTES_LIMITS},
    }
    tables = _read_audit_sources(spark, source_dir, *limits)
    if _DAY_LENGTHS in tables:
        minutes = parse_minutes("day_length")
        tables[_DAY_LENGTHS] = evaluate_once(tables[_DAY_LENGTHS], day_length=minutes)
    return union_by_name(
        _find_range_violations(df, limits[source]).withColumn("source", F.lit(source))
        for source, df in tables.items()
    ).select("source", "row_id", "column_name", "area", "value")


def _find_range_violations(df: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    violations = {name: rule.broken_by(name) for name, rule in limits.items()}
    return (
        df.filter(any_of(violations.values()))
        .withColumns(
            {
                name: F.when(violated, F.col(name))
                for name, violated in violations.items()
            }
        )
        .unpivot(["row_id", "area"], list(limits), "column_name", "value")
        .filter("value IS NOT NULL")
    )


def timestamp_alignment(
    spark: SparkSession, source_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Normalise each energy row's UTC time, and check that its local time is the same instant."""
    utc, local = (parse_instant(name) for name in RAW_TIMESTAMP_COLUMNS)
    df = evaluate_once(
        read_table(spark, source_dir, "energy_raw"), utc=utc, local=local
    )
    status = (
        F.when(F.isnull("utc"), "bad_utc")
        .when(F.isnull("local"), "bad_local")
        .when(F.col("utc") != F.col("local"), "mismatch")
        .otherwise("ok")
    )
    return df.select(
        "row_id",
        "area",
        iso_instant("utc").alias("utc_iso"),
        local_date("utc", zone).alias("local_date"),
        local_seconds("utc", zone).alias("local_seconds"),
        status.alias("status"),
    )


def station_extent(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the invalid, out-of-period, duplicate and retained raw rows for each station."""
    df = parse_raw_weather(read_table(spark, source_dir, "weather_raw"))
    flagged = df.withColumn("inside", period.has_hour())
    in_period = F.col("inside")
    n_rows = F.col("n_rows")
    n_timestamps = F.bit_count("mask")
    return (
        build_time_bitmasks(flagged, [*STATION, "inside"], *extent_aggregates())
        .groupBy(*STATION)
        .agg(
            F.sum(n_rows).alias("n_raw"),
            sum_if(in_period.isNull(), n_rows).alias("n_invalid"),
            sum_if(~in_period, n_rows).alias("n_outside"),
            sum_if(in_period, n_rows - n_timestamps).alias("n_repeated"),
            sum_if(in_period, n_timestamps).alias("n_kept"),
            F.min(F.when(in_period, F.col("first_time"))).alias("first_time"),
            F.max(F.when(in_period, F.col("last_time"))).alias("last_time"),
        )
    )


def duplicate_hour_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate station hours and flag those where keeping the first row loses a value."""
    measures = list(WEATHER_NAMES)
    non_null_mask = sum_of(
        F.isnotnull(name).cast("int") * 2**i for i, name in enumerate(measures)
    )
    versions = (
        parse_raw_weather(read_table(spark, source_dir, "weather_raw"))
        .filter("timestamp IS NOT NULL")
        .groupBy(*STATION_HOUR, *(nan_to_null(name).alias(name) for name in measures))
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("row_id"))
    )
    return (
        versions.groupBy(*STATION_HOUR)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("row_id").alias("kept_row_id"),
            (F.min_by(non_null_mask, "row_id") != F.bit_or(non_null_mask)).alias(
                "loses_value"
            ),
        )
        .filter("n_rows > 1")
    )


def energy_gaps(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find gaps in each area's hourly load; ``n_absent`` counts the hours with no row at all.

    Cleaned on-the-hour rows are collapsed into runs first, so the per-area window only processes
    those runs.
    """
    hours = clean_energy(read_table(spark, source_dir, "energy_raw"), period).filter(
        on_full_hour()
    )
    run_keys = ["area", "covered"]
    masks = build_time_bitmasks(
        hours.withColumn("covered", F.isnotnull("load_mw")), run_keys
    )
    area_window = Window.partitionBy("area").orderBy("first_time")
    previous_end = F.lag("last_time").over(area_window)
    n_hours = hours_between(previous_end, "first_time") - 1
    n_null_load = F.col("n_empty") - F.lag("n_empty").over(area_window)
    return (
        masks_to_runs(masks, run_keys)
        .withColumn(
            "n_empty", sum_if(~F.col("covered"), "n_instants").over(area_window)
        )
        .filter("covered")
        .select(
            "area",
            add_hours(previous_end, 1).alias("gap_start"),
            add_hours("first_time", -1).alias("gap_end"),
            n_hours.alias("n_hours"),
            (n_hours - n_null_load).alias("n_absent"),
        )
        .filter("n_hours > 0")
    )
