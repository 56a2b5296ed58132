"""Schemas, path resolution and readers for the input tables in a source folder."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.session import READINGS_CONF, configure
from loadloom.sources.csv_files import CsvFiles, CsvFolder, CsvTable, read_csv
from loadloom.sources.filesystem import Location
from loadloom.sources.text_files import read_holiday_page_files, read_place_json_files
from loadloom.workspace import run_concurrently

SCHEMAS = {
    "energy_raw": (
        "row_id bigint, area string, utc_timestamp string, cet_cest_timestamp string, "
        "load_actual double, load_forecast double, price_day_ahead double, "
        "solar_generation_actual double, wind_onshore_generation_actual double"
    ),
    "weather_raw": (
        "row_id bigint, area string, city string, province int, time string, temp double, "
        "rhum double, prcp double, wspd double, pres double, snow double, wpgt double, "
        "tsun double, coco double"
    ),
    "sun_daily": (
        "row_id bigint, area string, date string, sunrise_avg string, sunset_avg string, "
        "sunrise_avg_seconds int, sunset_avg_seconds int"
    ),
    "holidays_raw": "area string, year int, holiday_name string, date_raw string",
    "day_length_monthly": (
        "row_id bigint, area string, city string, month string, day_length string"
    ),
    "measurements": (
        "write_id bigint, area string, _time timestamp, _measurement string, _field string, "
        "_value double"
    ),
    "fetch_requests": (
        "request_id bigint, area string, city string, latitude double, longitude double, "
        "start_date date, end_date date"
    ),
    "weather_responses": (
        "response_id bigint, request_id bigint, area string, city string, chunk_start date, "
        "chunk_end date, fetched_at timestamp, status int, body string"
    ),
    "weather_files": "path string, content string",
    "energy_files": "path string, content string",
    "holiday_pages": "page_id bigint, area string, year int, html string",
    "place_files": "area string, body string",
    "station_register": "row_id bigint, area string, city string, province int",
}

_DOCUMENT_READERS = {
    "holiday_pages": read_holiday_page_files,
    "place_files": read_place_json_files,
}
_FILE_COLLECTIONS = ("weather_files", "energy_files", *_DOCUMENT_READERS)
_READINGS_TABLES = {"energy_raw", "weather_raw", "measurements"}


def find_source(spark: SparkSession, source_dir: str, name: str) -> str | None:
    """Return the path of a source, or None if it does not exist.

    Look for ``<name>.parquet`` first. Fall back to the folder ``<name>`` for file collections, and
    to the file or folder ``<name>.csv`` for tabular sources.
    """
    for suffix in (".parquet", "" if name in _FILE_COLLECTIONS else ".csv"):
        path = f"{source_dir}/{name}{suffix}"
        if Location(spark, path).exists():
            return path
    return None


def require_sources(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> list[str]:
    """Return the source paths, or fail fast with an error listing all missing sources."""
    paths = {name: find_source(spark, source_dir, name) for name in names}
    configure(spark, READINGS_CONF if _READINGS_TABLES & paths.keys() else None)
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise FileNotFoundError(f"{source_dir} lacks the sources {missing}")
    return list(paths.values())


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple sources concurrently, each in the format detected by `find_source`."""
    paths = require_sources(spark, source_dir, names)
    readers = (
        partial(_read, spark, *source) for source in zip(names, paths, strict=True)
    )
    return run_concurrently(spark, *readers)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source; see `read_tables`."""
    (path,) = require_sources(spark, source_dir, [name])
    return _read(spark, name, path)


def read_csv_files(spark: SparkSession, source_dir: str, name: str) -> CsvFiles:
    """Open a collection of CSV files stored as a folder or as a table of paths and contents."""
    (path,) = require_sources(spark, source_dir, [name])
    if path.endswith(".parquet"):
        return CsvTable(spark.read.parquet(path))
    return CsvFolder(spark, path)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match a source's schema, filling missing columns with null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    padded_df = df.withColumns(
        {c: F.lit(None) for c in schema.names if c not in df.columns}
    )
    return padded_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )


def _read(spark: SparkSession, name: str, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if path.endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[name])
    if name in _DOCUMENT_READERS:
        return _DOCUMENT_READERS[name](spark, path)
    raise ValueError(f"{path} is a folder of CSV files; open it with read_csv_files")
