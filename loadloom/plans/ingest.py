"""Jobs that read delivered files and stored pages. Bad files are set aside, with the reason."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.cleaning import require_empty
from loadloom.period import DEFAULT_PERIOD, Period
from loadloom.plans.hourly import publish_stations
from loadloom.series.calendar import AREA_DATE_KEYS, clean_holidays, undated_holidays
from loadloom.series.energy import AREA_HOUR_KEYS, ENERGY_COLUMN_MAP
from loadloom.series.weather import STATION
from loadloom.sources.energy_exports import EnergyExports
from loadloom.sources.holiday_pages import extract_holidays
from loadloom.sources.places import (
    validate_places,
    rejected_places,
    usable_places,
    write_places,
)
from loadloom.sources.sinks import publish, write_parquet
from loadloom.sources.tables import read_csv_files, read_table
from loadloom.sources.weather_tree import (
    audit_files,
    read_stations,
    rejected_files,
    require_stations,
)
from loadloom.workspace import get_job_dir, materialize, run_concurrently


def energy_export_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    measures: Mapping[str, str] = ENERGY_COLUMN_MAP,
) -> DataFrame:
    """Publish cleaned energy series from wide CSV exports with columns for multiple areas.

    ``measures`` maps column suffixes in the exports to output column names. Excluded input is
    listed under ``rejected_files`` and ``skipped_areas``.
    """
    job_dir = get_job_dir(spark, output_dir, "energy_export_ingest")
    exports = EnergyExports(read_csv_files(spark, source_dir, "energy_files"), measures)

    def write_rejects() -> None:
        write_parquet(exports.rejected_files(), f"{job_dir}/rejected_files")
        write_parquet(exports.skipped_areas(), f"{job_dir}/skipped_areas")

    energy, _ = run_concurrently(
        spark,
        lambda: publish(exports.hours(period), job_dir, order_by=AREA_HOUR_KEYS),
        write_rejects,
    )
    return energy


def weather_file_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the status and row count of each weather file, and the file counts per station."""
    job_dir = get_job_dir(spark, output_dir, "weather_file_audit")
    files = read_csv_files(spark, source_dir, "weather_files")
    audit = write_parquet(audit_files(files), f"{job_dir}/parquet")
    file_counts = (
        audit.filter("status != 'bad_name'")
        .groupBy(*STATION)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("status") == "ok").alias("n_ok"),
        )
    )
    write_parquet(file_counts, f"{job_dir}/stations")
    return audit


def weather_tree_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    expected_stations: Sequence[str] = (),
) -> DataFrame:
    """Publish cleaned station series from the weather directory tree, and list ``rejected_files``.

    The job fails before writing if any station in ``expected_stations`` has no valid file.
    Stations are identified by their directory, ``<area>/<city>``.
    """
    job_dir = get_job_dir(spark, output_dir, "weather_tree_ingest")
    files = read_csv_files(spark, source_dir, "weather_files")
    if expected_stations:
        require_stations(audit_files(files).filter("status = 'ok'"), expected_stations)
    stations, _ = run_concurrently(
        spark,
        lambda: publish_stations(read_stations(files, period).drop("origin"), job_dir),
        lambda: write_parquet(rejected_files(files), f"{job_dir}/rejected_files"),
    )
    return stations


def holiday_page_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish raw holiday rows from the saved calendar pages, and list ``rejected_pages``."""
    job_dir = get_job_dir(spark, output_dir, "holiday_page_rows")
    holidays, rejected = extract_holidays(
        read_table(spark, source_dir, "holiday_pages")
    )
    published, _ = run_concurrently(
        spark,
        lambda: publish(holidays, job_dir, order_by=["page_id", "row_no"]),
        lambda: write_parquet(rejected, f"{job_dir}/rejected_pages"),
    )
    return published


def holidays_clean(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish holidays with valid dates from the saved pages; write the rest to ``undated_rows``.

    In ``strict`` mode, a row without a valid date or a page without a holiday table fails the job.
    """
    job_dir = get_job_dir(spark, output_dir, "holidays_clean")
    holidays, rejected = extract_holidays(
        read_table(spark, source_dir, "holiday_pages")
    )
    holidays = materialize(holidays)
    if strict:
        require_empty(rejected, "pages hold no holiday table")
        require_empty(undated_holidays(holidays), "holidays have no real date")
    published, *_ = run_concurrently(
        spark,
        lambda: publish(clean_holidays(holidays), job_dir, order_by=AREA_DATE_KEYS),
        lambda: write_parquet(undated_holidays(holidays), f"{job_dir}/undated_rows"),
        lambda: write_parquet(rejected, f"{job_dir}/rejected_pages"),
    )
    return published


def place_coordinates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the place files, write cleaned copies, and list ``rejected_places``."""
    job_dir = get_job_dir(spark, output_dir, "place_coordinates")
    places = materialize(validate_places(read_table(spark, source_dir, "place_files")))
    valid_places = usable_places(places)
    run_concurrently(
        spark,
        lambda: write_places(valid_places, f"{job_dir}/place_files"),
        lambda: write_parquet(rejected_places(places), f"{job_dir}/rejected_places"),
    )
    return valid_places
