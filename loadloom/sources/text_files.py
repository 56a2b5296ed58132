"""Read text files recursively, identifying each by its path relative to the root folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName
from loadloom.sources.filesystem import Location

_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(?://[^/]*)?"


def relative_path(
    spark: SparkSession, root: str, uri: ColumnOrName = "_metadata.file_path"
) -> Column:
    """Return a file's URL-decoded path relative to ``root``."""
    path = F.regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(
        decoded, F.lit(len(Location(spark, root).absolute_path().rstrip("/")) + 2)
    )


def listed_paths(scan_df: DataFrame, root: str) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including files that yield no rows.

    Scans skip empty files, so the result is built from Spark's file listing inside the JVM.
    """
    spark = scan_df.sparkSession
    jvm = spark.sparkContext._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan_df._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    return DataFrame(uris.toDF(), spark).select(
        relative_path(spark, root, "value").alias("path")
    )


def read_text_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read the ``path`` and full ``content`` of non-empty files whose names match ``pattern``."""
    df = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return df.select(
        relative_path(spark, root).alias("path"), F.col("value").alias("content")
    )


def read_holiday_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<area>/<year>*.html`` files as ``holiday_pages``; ``page_id`` is the path's hash."""
    return read_text_files(spark, root, "[0-9][0-9][0-9][0-9]*.html").select(
        F.xxhash64("path").alias("page_id"),
        F.substring_index("path", "/", 1).alias("area"),
        F.substring(F.substring_index("path", "/", -1), 1, 4).cast("int").alias("year"),
        F.col("content").alias("html"),
    )


def read_place_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<area>.json`` files, or the output of `places.write_places`, as ``place_files``."""
    path = F.col("path")
    area = F.when(path.startswith("area="), partition_value(path, "area")).when(
        path.endswith(".json"), F.regexp_replace(path, r"\.json\z", "")
    )
    files = read_text_files(spark, root).select(
        area.alias("area"), F.col("content").alias("body")
    )
    return files.filter(F.col("area").isNotNull())


def partition_value(path: ColumnOrName, name: str) -> Column:
    """Extract and unescape the value of the Spark partition folder ``<name>=<value>`` in a path."""
    escaped = F.regexp_extract(path, f"(?:^|/){name}=([^/]*)/", 1)
    return F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
