"""Restartable runs that start from the four collections of delivered files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.reshape import join_summary
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.audits import source_coverage
from loadloom.plans.features import publish_features
from loadloom.plans.ingest import (
    energy_export_ingest,
    holidays_clean,
    weather_tree_ingest,
)
from loadloom.series.calendar import AREA_DATE_KEYS
from loadloom.series.daylight import with_day_length
from loadloom.series.energy import ENERGY_COLUMN_MAP, EXTRA_ENERGY_COLUMNS
from loadloom.series.features import assemble_features
from loadloom.series.sun_times import mean_sun_times, sun_times
from loadloom.series.weather import (
    RAW_MEASURES,
    STATION,
    mean_weather,
    station_provinces,
)
from loadloom.sources.csv_files import with_row_id
from loadloom.sources.energy_exports import EnergyExports
from loadloom.sources.holiday_pages import extract_holidays
from loadloom.sources.places import validate_places, rejected_places, usable_places
from loadloom.sources.sinks import publish, write_parquet
from loadloom.sources.stages import StageStore
from loadloom.sources.tables import (
    find_source,
    conform_to_schema,
    read_csv_files,
    read_table,
    require_sources,
)
from loadloom.sources.weather_tree import audit_files, read_lines
from loadloom.workspace import get_job_dir, materialize, run_concurrently

FILE_SOURCES = ("energy_files", "weather_files", "holiday_pages", "place_files")
EXPORTED_MEASURES = {name: name for name in (*ENERGY_COLUMN_MAP, *EXTRA_ENERGY_COLUMNS)}

_REGISTER = "station_register"

# A raw table and its rejected records, keyed by category.
RawTable = tuple[DataFrame, dict[str, DataFrame]]


def features_from_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    measures: Mapping[str, str] = ENERGY_COLUMN_MAP,
) -> DataFrame:
    """Publish the feature table from energy exports, weather files, holiday pages and place files.

    Each source is written to its own stage directory along with its rejected records, and the
    directory is committed only once complete. A rerun with the same ``output_dir`` builds only the
    missing stages, and fails if the source files have changed. ``measures`` maps column suffixes in
    the exports to output column names.
    """
    folder = get_job_dir(spark, output_dir, "features_from_files")
    stages, tables = process_files(spark, source_dir, folder, period, zone, measures)
    energy, stations, holidays, sun_daily = tables
    features = assemble_features(
        energy,
        mean_weather(stations),
        with_day_length(sun_daily),
        holidays.select(*AREA_DATE_KEYS).distinct(),
    )
    return stages.table(
        "features", lambda tmp_dir: publish_features(features, f"{tmp_dir}/features")
    )


def process_files(
    spark: SparkSession,
    source_dir: str,
    folder: str,
    period: Period,
    zone: str,
    measures: Mapping[str, str],
) -> tuple[StageStore, list[DataFrame]]:
    """Return the stage store in ``folder`` and cleaned energy, weather, holiday and sun tables."""
    sources = require_sources(spark, source_dir, FILE_SOURCES)
    stages = StageStore(
        spark, folder, sources, period=period, zone=zone, measures=measures
    )
    jobs = {
        "energy_export_ingest": partial(
            energy_export_ingest, period=period, measures=measures
        ),
        "weather_tree_ingest": partial(weather_tree_ingest, period=period),
        "holidays_clean": holidays_clean,
        "area_sun_times": partial(_publish_sun_times, period=period, zone=zone),
    }
    builders = {name: partial(job, spark, source_dir) for name, job in jobs.items()}
    steps = (partial(stages.table, name, builder) for name, builder in builders.items())
    return stages, run_concurrently(spark, *steps)


def _publish_sun_times(
    spark: SparkSession, source_dir: str, output_dir: str, period: Period, zone: str
) -> None:
    sun_daily, rejected = _sun_days(spark, source_dir, period, zone)
    write_parquet(rejected, f"{output_dir}/area_sun_times/rejected_places")
    publish(sun_daily, f"{output_dir}/area_sun_times", order_by=AREA_DATE_KEYS)


def _sun_days(
    spark: SparkSession, source_dir: str, period: Period, zone: str
) -> tuple[DataFrame, DataFrame]:
    """Return the mean daily sun times per area and the places that failed validation."""
    places = materialize(validate_places(read_table(spark, source_dir, "place_files")))
    return mean_sun_times(
        sun_times(usable_places(places), period, zone)
    ), rejected_places(places)


def raw_tables_from_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    measures: Mapping[str, str] = EXPORTED_MEASURES,
) -> DataFrame:
    """Turn delivered files into the four raw tables, and count each area's rows in them.

    Nothing is cleaned: bad times, repeats and sparse measures stay, so that the job's folder can be
    the ``source_dir`` of the quality reports as well as of the feature tables and models. What
    cannot be read is listed under ``rejected``. ``period`` bounds only the sun times, and
    ``measures`` maps the ends of the exports' column names to the columns of ``energy_raw``.

    Stations get their province from the source ``station_register``. If none gets one, the table
    has no such column, so that a job by province fails rather than returns nothing; give that job
    ``cities`` instead.
    """
    optional_sources = [_REGISTER] if find_source(spark, source_dir, _REGISTER) else []
    sources = require_sources(spark, source_dir, [*FILE_SOURCES, *optional_sources])
    folder = get_job_dir(spark, output_dir, "raw_tables_from_files")
    stages = StageStore(
        spark, folder, sources, period=period, zone=zone, measures=measures
    )
    readers = {
        "energy_raw": partial(_ingest_energy, measures=measures),
        "weather_raw": _ingest_weather,
        "holidays_raw": _ingest_holidays,
        "sun_daily": partial(
            _build_sun_daily, period=period.local_days(zone), zone=zone
        ),
    }

    def build_table(name: str, tmp_dir: str) -> None:
        df, rejected_by_category = readers[name](spark, source_dir)
        for category, rejected in rejected_by_category.items():
            write_parquet(rejected, f"{folder}/rejected/{category}")
        missing_cols = {"province"} - set(df.columns)
        write_parquet(
            conform_to_schema(df, name).drop(*missing_cols), f"{tmp_dir}/{name}.parquet"
        )

    run_concurrently(
        spark,
        *(
            partial(stages.folder, f"{name}.parquet", partial(build_table, name))
            for name in readers
        ),
    )
    return source_coverage(spark, folder)


def _ingest_energy(
    spark: SparkSession, source_dir: str, measures: Mapping[str, str]
) -> RawTable:
    files = read_csv_files(spark, source_dir, "energy_files")
    exports = EnergyExports(files, measures, optional=EXTRA_ENERGY_COLUMNS)
    rejected = {
        "energy_files": exports.rejected_files(),
        "energy_areas": exports.skipped_areas(),
    }
    return with_row_id(exports.rows(), "area"), rejected


def _ingest_weather(spark: SparkSession, source_dir: str) -> RawTable:
    files = read_csv_files(spark, source_dir, "weather_files")
    df = with_row_id(read_lines(files, RAW_MEASURES))
    audit = materialize(audit_files(files))
    if find_source(spark, source_dir, _REGISTER):
        provinces = station_provinces(read_table(spark, source_dir, _REGISTER))
        if not provinces.join(
            audit.filter("status = 'ok'"), STATION, "left_semi"
        ).isEmpty():
            df = join_summary(df, provinces, STATION, "left")
    return df, {"weather_files": audit.filter("status != 'ok'").drop("n_rows")}


def _ingest_holidays(spark: SparkSession, source_dir: str) -> RawTable:
    holidays, rejected = extract_holidays(
        read_table(spark, source_dir, "holiday_pages")
    )
    return holidays, {"holiday_pages": rejected}


def _build_sun_daily(
    spark: SparkSession, source_dir: str, period: Period, zone: str
) -> RawTable:
    sun_daily, rejected = _sun_days(spark, source_dir, period, zone)
    # Rows are already unique by (area, date), so any unique ID is sufficient.
    return sun_daily.withColumn("row_id", F.monotonically_increasing_id()), {
        "places": rejected
    }
