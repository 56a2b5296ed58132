"""All-or-nothing ingestion of each energy export and each weather station."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.cleaning import require_empty
from loadloom.operators.columns import union_by_name
from loadloom.operators.reshape import join_summary
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.series.energy import ENERGY_COLUMN_MAP
from loadloom.series.weather import STATION
from loadloom.sources.energy_exports import TIME_COLUMN, EnergyExports
from loadloom.sources.filesystem import Location
from loadloom.sources.sinks import write_parquet
from loadloom.sources.tables import read_csv_files, require_sources
from loadloom.sources.weather_tree import read_stations, require_stations, station_files
from loadloom.workspace import get_job_dir, materialize, run_concurrently

_REPORT_COLUMNS = (
    "source",
    "unit",
    "status",
    "fault_path",
    "fault_line",
    "fault_text",
    "n_rows",
)


def strict_file_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    measures: Mapping[str, str] = ENERGY_COLUMN_MAP,
    expected_stations: Sequence[str] = (),
    fail_on_fault: bool = False,
) -> DataFrame:
    """Load fully valid exports and stations, and report the first error for each rejected one.

    A unit is one export, or all files of one station. A bad header or an overlong line rejects
    either. A non-empty, invalid timestamp rejects an export, but only drops its row in a station
    file.

    Each run is staged and then renamed to a new numbered directory, so a failed run leaves earlier
    output intact. The directory holds the cleaned rows of the loaded units under ``energy`` and
    ``weather``, and a ``units`` report with any ``absent_columns``. The run fails on any validation
    error if ``fail_on_fault`` is set. It also fails if any of the ``expected_stations``, given as
    ``<area>/<city>`` directories, has no file.
    """
    require_sources(spark, source_dir, ["energy_files", "weather_files"])
    exports = EnergyExports(read_csv_files(spark, source_dir, "energy_files"), measures)
    weather_csv = read_csv_files(spark, source_dir, "weather_files")
    files = materialize(station_files(weather_csv))
    if expected_stations:
        require_stations(files, expected_stations)
    units = materialize(
        union_by_name([_export_statuses(exports, measures), _station_statuses(files)])
    )
    if fail_on_fault:
        require_empty(units.filter("status != 'loaded'"), "files have faults")

    job_dir = get_job_dir(spark, output_dir, "strict_file_load")
    staging_dir = f"{job_dir}/_draft-{uuid.uuid4().hex}"

    def stage(source: str, df: DataFrame) -> DataFrame:
        valid_units = units.filter(
            (F.col("source") == source) & (F.col("status") == "loaded")
        )
        valid_df = join_summary(df, valid_units.select("unit"), ["unit"])
        staged = write_parquet(valid_df, f"{staging_dir}/{source}").withColumn(
            "source", F.lit(source)
        )
        return staged.groupBy("source", "unit").agg(F.count("*").alias("n_rows"))

    energy = exports.hours(period, per_file=True).withColumnRenamed("path", "unit")
    weather = read_stations(weather_csv, period).withColumn(
        "unit", F.concat_ws("/", *STATION)
    )
    counts = run_concurrently(
        spark,
        lambda: stage("energy", energy),
        lambda: stage("weather", weather.drop("origin")),
    )
    report = units.join(union_by_name(counts), ["source", "unit"], "left").fillna(
        0, ["n_rows"]
    )
    write_parquet(report, f"{staging_dir}/units")

    run_dir = (
        f"{job_dir}/{max(Location(spark, job_dir).numbered_entries(), default=0) + 1}"
    )
    Location(spark, staging_dir).rename_to(Location(spark, run_dir))
    return spark.read.parquet(f"{run_dir}/units").select(*_REPORT_COLUMNS)


def _export_statuses(exports: EnergyExports, measures: Mapping[str, str]) -> DataFrame:
    reason = F.col("reason")
    lacks_time_column = reason.eqNullSafe("no_time_column")
    has_complete_area = F.exists("areas", lambda area: F.size(area["absent"]) == 0)
    status = (
        F.when(reason == "empty", "empty")
        .when(lacks_time_column | ~has_complete_area, "missing_columns")
        .when(reason == "line_too_long", "unreadable")
        .when(F.col("line").isNotNull(), "bad_time")
        .otherwise("loaded")
    )
    missing = (
        F.when(lacks_time_column, F.lit([TIME_COLUMN]))
        .when(F.size("areas") > 0, F.flatten("areas.absent"))
        .otherwise(F.lit([f"<area>_{suffix}" for suffix in measures]))
    )
    return exports.verdicts.join(exports.first_bad_times(), "path", "left").select(
        F.lit("energy").alias("source"),
        F.col("path").alias("unit"),
        status.alias("status"),
        F.when(status != "loaded", F.col("path")).alias("fault_path"),
        F.when(status == "bad_time", F.col("line")).alias("fault_line"),
        F.when(status == "bad_time", F.col("text")).alias("fault_text"),
        F.when(status == "missing_columns", missing).alias("absent_columns"),
    )


def _station_statuses(files: DataFrame) -> DataFrame:
    missing = F.when(F.col("status") == "missing_columns", F.col("absent_columns"))
    error = F.when(
        F.col("status") != "ok", F.struct("path", "status", missing.alias("absent"))
    )
    return (
        files.groupBy(F.concat_ws("/", *STATION).alias("unit"))
        .agg(F.min(error).alias("first"))
        .select(
            F.lit("weather").alias("source"),
            "unit",
            F.coalesce("first.status", F.lit("loaded")).alias("status"),
            F.col("first.path").alias("fault_path"),
            F.col("first.absent").alias("absent_columns"),
        )
    )
