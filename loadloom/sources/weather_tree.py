"""Validate and read monthly weather files stored as ``<area>/<city>/<city>_YYYY_MM.csv``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions import all_of
from loadloom.functions.csv_text import cell_at, column_index
from loadloom.functions.numbers import parse_decimal
from loadloom.operators.cleaning import clean_series, require_empty
from loadloom.period import Period
from loadloom.series.weather import STATION, WEATHER_NAMES, with_station
from loadloom.sources.csv_files import CsvFiles
from loadloom.sources.text_files import partition_value
from loadloom.workspace import create_small_dataframe

REQUIRED_COLUMNS = ("time", *WEATHER_NAMES)

_DELIVERED_PATH_PATTERN = r"^([^/]+)/([^/]+)/[^/]*_(\d{4})_(0[1-9]|1[0-2])\.csv\z"
_COLLECTED_PATH_PATTERN = (
    r"^area=[^/]+/city=[^/]+/year=\d{1,4}/month=\d\d?/part-[^/]+\.csv\z"
)


def _with_status(source: CsvFiles) -> DataFrame:
    """Parse each file's station and month from its path and add a validation ``status``.

    The status is the first failed check, or ``ok``. Both delivered file names and the partition
    folders written by the collection job are accepted.
    """
    path = F.col("path")
    area, city, year, month = (
        F.when(
            path.rlike(_DELIVERED_PATH_PATTERN),
            F.regexp_extract(path, _DELIVERED_PATH_PATTERN, group),
        ).when(path.rlike(_COLLECTED_PATH_PATTERN), partition_value(path, name))
        for group, name in enumerate(("area", "city", "year", "month"), start=1)
    )
    has_required_columns = all_of(
        F.array_contains("header", name) for name in REQUIRED_COLUMNS
    )
    status = (
        F.when(F.col("area").isNull(), "bad_name")
        .when(F.col("header").isNull(), "empty")
        .when(~has_required_columns, "missing_columns")
        .when(F.col("width") > F.size("header"), "unreadable")
        .otherwise("ok")
    )
    files = source.files.withColumns(
        {
            "area": area,
            "city": F.lower(city),
            "year": year.cast("int"),
            "month": month.cast("int"),
        }
    )
    return files.withColumn("status", status)


def audit_files(source: CsvFiles) -> DataFrame:
    """Return each file's station, month and ``status``, plus the row count for ``ok`` files."""
    n_rows = F.when(F.col("status") == "ok", F.col("n_rows")).alias("n_rows")
    return _with_status(source).select(
        "path", *STATION, "year", "month", "status", n_rows
    )


def rejected_files(source: CsvFiles) -> DataFrame:
    """Return the files that failed validation and are skipped entirely, with their ``status``."""
    return audit_files(source).filter("status != 'ok'").drop("n_rows")


def station_files(source: CsvFiles) -> DataFrame:
    """Return the station, ``status`` and ``absent_columns`` of each file with a valid name."""
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header").alias(
        "absent_columns"
    )
    files = _with_status(source).filter("status != 'bad_name'")
    return files.select("path", *STATION, "status", missing_columns)


def require_stations(files: DataFrame, folders: Sequence[str]) -> None:
    """Raise if any station in ``folders`` (as ``<area>/<city>``) has no entry in ``files``."""
    station_keys = [tuple(folder.split("/", 1)) for folder in folders]
    expected_df = create_small_dataframe(
        files.sparkSession, station_keys, "area string, city string"
    )
    missing_df = with_station(expected_df).join(files, STATION, "left_anti")
    require_empty(missing_df, "stations have no usable file")


def read_lines(source: CsvFiles, measures: Sequence[str]) -> DataFrame:
    """Read the rows of ``ok`` files with their ``origin``, leaving the time as a string."""
    column_names = ["time", *measures]
    indices = {f"_at_{name}": column_index("header", name) for name in column_names}
    lines = source.lines(
        _with_status(source).filter("status = 'ok'").withColumns(indices)
    )
    cells = (cell_at("cells", f"_at_{name}").alias(name) for name in column_names)
    raw_df = lines.select("origin", *STATION, *cells)
    return raw_df.withColumns({name: parse_decimal(name) for name in measures})


def read_stations(source: CsvFiles, period: Period) -> DataFrame:
    """Read and clean hourly station data from ``ok`` files.

    Deduplication keeps the first row by path and line, both of which are identified by ``origin``.
    """
    lines = read_lines(source, list(WEATHER_NAMES))
    return clean_series(lines, STATION, "time", WEATHER_NAMES, "origin", period)
