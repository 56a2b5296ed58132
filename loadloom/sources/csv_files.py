"""Readers for collections of CSV files whose headers may differ from file to file."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from loadloom.functions.csv_text import (
    cell_at,
    column_index,
    csv_cells,
    csv_header,
    csv_records,
    csv_width,
)
from loadloom.operators.columns import evaluate_once, require_columns
from loadloom.operators.ordered import with_position
from loadloom.session import configure
from loadloom.sources.text_files import listed_paths, relative_path
from loadloom.workspace import (
    materialize,
    repartition_for_expansion,
    repartition_for_parsing,
)

ORIGIN_TYPE = "struct<path: string, split: bigint, number: bigint>"

LARGE_FILE_BYTES = 4 << 20
BLOCK_LINES = 1000


class CsvFiles(ABC):
    """A collection of CSV files that can be validated by header before their lines are parsed.

    ``files`` has one row per file: ``path``, ``header`` (column names, null for an empty file),
    ``n_rows`` (number of data lines) and ``width`` (maximum number of cells in a line).
    """

    files: DataFrame

    @abstractmethod
    def lines(self, selected_files: DataFrame) -> DataFrame:
        """Expand the selected rows of ``files`` to one row per data line, keeping added columns.

        Adds the line's ``cells`` and its ``origin``, which sorts by path and then by position.
        ``origin.number`` is the 1-based data line number within the file.
        """


class CsvTable(CsvFiles):
    """CSV files stored in a table with ``path`` and ``content`` columns.

    Only files larger than `LARGE_FILE_BYTES` are shuffled, in blocks of lines, so that the task
    reading a large file does not also have to parse and explode all of its cells.
    """

    def __init__(self, table: DataFrame):
        table = require_columns(table, ["path", "content"], "the table of files")
        is_large = F.coalesce(F.octet_length("content"), F.lit(0)) > LARGE_FILE_BYTES
        flagged_df = repartition_for_parsing(table, "path").withColumn(
            "_is_large", is_large
        )
        parsed_df = evaluate_once(flagged_df, _records=csv_records("content"))
        self.files = evaluate_once(
            parsed_df.select("path", "_is_large", "_records"),
            header=csv_header(F.get("_records", 0)),
            n_rows=(F.array_size("_records") - 1).cast("long"),
            width=F.array_max(F.transform("_records", csv_width)),
        )

    def lines(self, selected_files: DataFrame) -> DataFrame:
        offsets = F.sequence(F.lit(0), F.array_size("_records"), F.lit(BLOCK_LINES))
        slices = F.transform(
            offsets, lambda offset: F.slice("_records", offset + 1, BLOCK_LINES)
        )
        exploded_blocks = F.posexplode(slices).alias("_split", "_block")
        large_df = selected_files.filter("_is_large").select("*", exploded_blocks)
        small_df = selected_files.filter("NOT _is_large").withColumnRenamed(
            "_records", "_block"
        )
        blocks_df = small_df.withColumn("_split", F.lit(0)).unionByName(
            repartition_for_expansion(large_df.drop("_records"))
        )

        records = blocks_df.select(
            "*", F.posexplode("_block").alias("_line", "_record")
        )
        line_number = F.col("_split") * BLOCK_LINES + F.col("_line")
        return _data_lines(records, line_number).drop("_block", "_line")


class CsvFolder(CsvFiles):
    """CSV files in a directory tree, read line by line so that large files are split across tasks.

    The first pass finds each file's header and width. If lines are requested, a second pass
    materializes them with their numbers, so results do not depend on two scans producing the same
    splits. Multiline quoted fields are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        text_df = configure(spark).read.text(root, recursiveFileLookup=True)
        # The generated IDs are consecutive within a split, but start at an arbitrary offset.
        self._records = text_df.filter("value != ''").select(
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_number"),
            F.col("value").alias("_record"),
        )
        file_stats_df = self._records.groupBy("_uri").agg(
            csv_header(F.min_by("_record", F.struct("_split", "_number"))).alias(
                "header"
            ),
            (F.count("*") - 1).alias("n_rows"),
            F.max(csv_width("_record")).alias("width"),
        )
        nonempty_df = file_stats_df.withColumn(
            "path", relative_path(spark, root, "_uri")
        )
        self.files = materialize(
            listed_paths(text_df, root).join(nonempty_df, "path", "left")
        )

    def lines(self, selected_files: DataFrame) -> DataFrame:
        records, split_offsets_df = self._stored
        # Include the split in the join key to keep large files distributed across tasks.
        joined_df = records.join(
            selected_files.join(split_offsets_df, "_uri"), ["_uri", "_split"]
        )
        return _data_lines(joined_df, F.col("_number") + F.col("_shift")).drop(
            "_number", "_shift"
        )

    @cached_property
    def _stored(self) -> tuple[DataFrame, DataFrame]:
        """The materialized records, and per-split offsets that map their IDs to line numbers."""
        records = materialize(self._records)
        split_stats_df = records.groupBy("_uri", "_split").agg(
            F.min("_number").alias("first"), F.count("*").alias("size")
        )
        preceding_lines = F.sum("size").over(
            Window.partitionBy("_uri").orderBy("_split")
        ) - F.col("size")
        return records, split_stats_df.select(
            "_uri", "_split", (preceding_lines - F.col("first")).alias("_shift")
        )


def _data_lines(records: DataFrame, number: Column) -> DataFrame:
    """Parse each ``_record`` into ``cells`` and add ``origin``, skipping headers (``number`` 0)."""
    origin = F.struct("path", "_split", number).cast(ORIGIN_TYPE)
    lines_df = records.filter(number > 0).withColumn("origin", origin)
    return evaluate_once(lines_df, cells=csv_cells("_record")).drop("_record", "_split")


def with_row_id(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Replace ``origin`` with a 1-based ``row_id`` assigned in ``origin`` order.

    Each file split is numbered independently; only the row counts are combined across splits.
    """
    keyed_df = df.withColumn("origin", F.struct("origin.*", *tiebreakers))
    numbered_df = with_position(
        keyed_df, [], "origin", F.struct("origin.path", "origin.split")
    )
    return numbered_df.withColumnRenamed("position", "row_id").drop("origin")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or directory, matching the columns of ``schema`` by name in each file.

    Values that cannot be cast become null. Columns missing from every file are omitted so that the
    job can report them. A declared ``row_id`` that no file has is generated from the line order.
    """
    source = CsvFolder(spark, path)
    declared_schema = StructType.fromDDL(schema)
    presence_df = source.files.agg(
        *(F.bool_or(F.array_contains("header", n)) for n in declared_schema.names)
    )
    fields = [
        field
        for field, is_present in zip(declared_schema, presence_df.first(), strict=True)
        if is_present
    ]

    df = typed_lines(source, source.files, fields)
    if "row_id" in declared_schema.names and "row_id" not in df.columns:
        df = with_row_id(df)
    return df.select(*(name for name in declared_schema.names if name in df.columns))


def typed_lines(
    source: CsvFiles, selected_files: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Return the ``origin`` and typed ``fields`` of each data line in the selected files.

    Values that are empty, missing or cannot be cast become null.
    """
    indices = {
        f"_at_{field.name}": column_index("header", field.name) for field in fields
    }
    typed_columns = (_typed_cell(field).alias(field.name) for field in fields)
    return source.lines(selected_files.withColumns(indices)).select(
        "origin", *typed_columns
    )


def _typed_cell(field: StructField) -> Column:
    text = F.nullif(cell_at("cells", f"_at_{field.name}"), F.lit(""))
    if isinstance(field.dataType, IntegralType):
        # Tools without a nullable integer type write 7 as 7.0 when a column contains nulls.
        text = F.regexp_replace(text, r"\.0*\z", "")
    return text.try_cast(field.dataType)
