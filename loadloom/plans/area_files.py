"""Jobs that import per-area files whose contents do not identify the area."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadloom.operators.cleaning import format_sample_rows, require_empty
from loadloom.operators.columns import (
    MissingColumnsError,
    require_columns,
    union_by_name,
)
from loadloom.operators.reshape import join_summary
from loadloom.series.features import FEATURE_FIELDS, MEASUREMENT
from loadloom.session import configure
from loadloom.sources.csv_files import (
    ORIGIN_TYPE,
    CsvTable,
    read_csv,
    typed_lines,
    with_row_id,
)
from loadloom.sources.feature_files import read_feature_files
from loadloom.sources.filesystem import Location
from loadloom.sources.sinks import write_parquet
from loadloom.sources.tables import SCHEMAS
from loadloom.sources.text_files import listed_paths, relative_path
from loadloom.workspace import (
    get_job_dir,
    materialize,
    run_concurrently,
    scratch_table,
    create_small_dataframe,
)

# Target raw table for each kind of CSV file.
CSV_KINDS = {"sun": "sun_daily", "day_length": "day_length_monthly"}
KINDS = (*CSV_KINDS, "features")

_PLACE = ("area", "city")
_ROW_KEY_SCHEMA = "kind string, area string, city string, position bigint"
_MANIFEST_SCHEMA = "path string, area string, city string"
# No job reads the string-formatted sun times.
_OPTIONAL_COLUMNS = ("sunrise_avg", "sunset_avg")
_LISTING_TASKS_PER_CORE = 4


def import_area(
    spark: SparkSession,
    source_dir: str,
    area: str,
    city: str = "",
    sun: str | None = None,
    day_length: str | None = None,
    features: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Import one area's sun time, day length and feature files as source tables for other jobs.

    ``sun``, ``day_length`` and ``features`` are paths relative to ``source_dir``; ``city`` applies
    to the day lengths. See `load_area_files` for the outputs.
    """
    path_args = zip(KINDS, (sun, day_length, features), strict=True)
    paths = {kind: path for kind, path in path_args if path}
    return _load_files(
        spark,
        source_dir,
        paths,
        _build_scans(spark, source_dir, paths),
        lambda df: df.withColumns({"area": F.lit(area), "city": F.lit(city)}),
        get_job_dir(spark, output_dir, "import_area"),
    )


def import_areas(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Turn many areas' files, listed in ``manifest.csv``, into sources for other jobs."""
    manifest = read_csv(spark, f"{source_dir}/manifest.csv", _MANIFEST_SCHEMA)
    folder = get_job_dir(spark, output_dir, "import_areas")
    return load_area_files(spark, source_dir, manifest, folder)


def load_area_files(
    spark: SparkSession, root: str, manifest: DataFrame, folder: str
) -> DataFrame:
    """Load all files in the ``sun``, ``day_length`` and ``features`` directories under ``root``.

    ``manifest`` maps the ``path`` of each file or its parent directory, relative to ``root``, to an
    ``area`` and a ``city``. The first two kinds are CSV with a header row; features are Parquet.

    Writes the raw tables ``sun_daily`` and ``day_length_monthly`` to ``folder``, with row IDs in
    line order. Features go to both the ``features`` table and the ``measurements`` store. Other
    jobs can then use ``folder`` as their source directory. Returns each written row with its
    ``kind`` and its ``position`` in its file. No cleaning is applied, except that empty strings
    become null.
    """
    kinds = [kind for kind in KINDS if Location(spark, f"{root}/{kind}").exists()]
    scans = _build_scans(spark, root, {kind: kind for kind in kinds})
    listings = [listed_paths(scan, root) for scan in scans.values()]
    candidate_paths = F.array("path", F.regexp_replace("path", "/[^/]*$", ""))
    entries = require_columns(manifest, ["path", *_PLACE], "the manifest").select(
        F.col("path").alias("listed"), F.struct(*_PLACE).alias("place")
    )
    files = materialize(
        union_by_name([create_small_dataframe(spark, [], "path string"), *listings])
        .withColumn("listed", F.explode(candidate_paths))
        .join(entries.filter("place.area IS NOT NULL"), "listed", "left")
        .groupBy("path")
        .agg(F.collect_set("place").alias("places"))
    )
    require_empty(
        files.filter("size(places) != 1"), "the manifest gives files no single place"
    )
    found_kinds = files.agg(F.collect_set(F.substring_index("path", "/", 1))).first()[0]
    places = files.select("path", F.inline("places"))
    paths = {kind: kind for kind in found_kinds}
    with_place = partial(join_summary, summary=places, keys=["path"])
    return _load_files(spark, root, paths, scans, with_place, folder)


def file_fields(kind: str) -> list[StructField]:
    """Return the schema fields provided by a file of the given kind."""
    if kind in CSV_KINDS:
        schema = StructType.fromDDL(SCHEMAS[CSV_KINDS[kind]])
        return [field for field in schema if field.name not in ("row_id", *_PLACE)]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURE_FIELDS)
    return StructType.fromDDL(f"timestamp timestamp, {feature_ddl}").fields


def _build_scans(
    spark: SparkSession, root: str, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Build a whole-file text scan per kind, listing its files once.

    Listing parallelism is capped because Spark otherwise starts one task per directory, even if the
    directory holds a single file.
    """
    n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    configure(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    )
    return {
        kind: spark.read.text(
            f"{root}/{path}", wholetext=True, recursiveFileLookup=True
        )
        for kind, path in paths.items()
    }


def _load_files(
    spark: SparkSession,
    root: str,
    paths: Mapping[str, str],
    scans: Mapping[str, DataFrame],
    with_place: Callable[[DataFrame], DataFrame],
    folder: str,
) -> DataFrame:
    """Ingest each kind's files under ``root``, assigning area and city by file ``path``."""

    def ingest_kind(kind: str, path: str) -> DataFrame:
        if kind in CSV_KINDS:
            raw = _read_csv(scans[kind], root, kind)
        else:
            raw = _read_features(spark, root, path)
        raw = raw.withColumns(
            {"path": F.col("origin.path"), "number": F.col("origin.number")}
        )
        df = (
            with_row_id(with_place(raw))
            .withColumnRenamed("number", "position")
            .drop("path")
        )
        df = df if kind == "day_length" else df.drop("city")
        written = write_parquet(df, f"{folder}/{CSV_KINDS.get(kind, kind)}.parquet")
        if kind == "features":
            write_parquet(_as_write_log(written), f"{folder}/measurements.parquet")
        return written.withColumn("kind", F.lit(kind))

    tables = run_concurrently(
        spark, *(partial(ingest_kind, *entry) for entry in paths.items())
    )
    fields_ddl = StructType(
        [field for kind in KINDS for field in file_fields(kind)]
    ).toDDL()
    empty_df = create_small_dataframe(spark, [], f"{_ROW_KEY_SCHEMA}, {fields_ddl}")
    df = union_by_name([empty_df, *tables]).select(*empty_df.columns)
    return df.withColumn("city", F.coalesce(F.lower("city"), F.lit("")))


def _read_csv(scan: DataFrame, root: str, kind: str) -> DataFrame:
    """Parse CSV files, reading each one whole because quoted fields may contain line breaks.

    Opening a small file costs more than parsing it, so the contents are staged in a scratch table
    for all later passes.
    """
    contents = scan.select(relative_path(scan.sparkSession, root), "value").toDF(
        "path", "content"
    )
    source = CsvTable(scratch_table(contents.hint("rebalance"), "contents"))
    fields = file_fields(kind)
    required = F.lit(
        [field.name for field in fields if field.name not in _OPTIONAL_COLUMNS]
    )
    missing_columns = F.coalesce(F.array_except(required, "header"), required).alias(
        "absent"
    )
    headers = listed_paths(scan, root).join(source.files, "path", "left")
    if sample := format_sample_rows(
        headers.select("path", missing_columns).filter("size(absent) > 0")
    ):
        raise MissingColumnsError(f"files lack columns, such as:\n{sample}")
    return typed_lines(source, source.files, fields)


def _read_features(spark: SparkSession, root: str, path: str) -> DataFrame:
    df = read_feature_files(
        spark, f"{root}/{path}", recursiveFileLookup=True, mergeSchema=True
    )
    origin = F.struct(
        relative_path(spark, root),
        "_metadata.file_block_start",
        F.col("_metadata.row_index") + 1,
    )
    return df.withColumn("origin", origin.cast(ORIGIN_TYPE)).drop("row_id", *_PLACE)


def _as_write_log(features: DataFrame) -> DataFrame:
    """Unpivot timestamped rows into one write per field, keeping nulls so no hour is lost."""
    field_names = [name for name in FEATURE_FIELDS if name in features.columns]
    values = F.array(*(F.col(name).cast("double") for name in field_names))
    return (
        features.filter("timestamp IS NOT NULL")
        .select(
            "row_id", "area", "timestamp", F.posexplode(values).alias("index", "_value")
        )
        .select(
            (F.col("row_id") * len(field_names) + F.col("index")).alias("write_id"),
            "area",
            F.col("timestamp").alias("_time"),
            F.lit(MEASUREMENT).alias("_measurement"),
            F.lit(field_names)[F.col("index")].alias("_field"),
            "_value",
        )
    )
