"""Reader for wide-format energy exports with timestamp and ``<area>_<measure>`` columns."""

from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from loadloom.functions.csv_text import cell_at, column_index
from loadloom.functions.numbers import parse_decimal
from loadloom.functions.times import parse_instant
from loadloom.operators.cleaning import clean_series
from loadloom.operators.columns import evaluate_once
from loadloom.period import Period
from loadloom.series.energy import ENERGY_COLUMN_MAP, RAW_TIMESTAMP_COLUMNS
from loadloom.sources.csv_files import CsvFiles, typed_lines
from loadloom.workspace import materialize

TIME_COLUMN = "utc_timestamp"


class EnergyExports:
    """A collection of energy export files.

    ``measures`` maps column name suffixes to output names. An area is read from a file only if the
    file has all of its measures, except those whose output name is listed in ``optional``.
    """

    def __init__(
        self,
        source: CsvFiles,
        measures: Mapping[str, str] = ENERGY_COLUMN_MAP,
        optional: Collection[str] = (),
    ):
        self._source = source
        self._measures = measures
        self._required = [
            suffix for suffix, name in measures.items() if name not in optional
        ]
        rejection_reason = (
            F.when(F.col("header").isNull(), "empty")
            .when(~F.array_contains("header", TIME_COLUMN), "no_time_column")
            .when(F.col("width") > F.size("header"), "line_too_long")
        )
        self._files = evaluate_once(
            source.files, reason=rejection_reason, areas=self._areas_in_header()
        )

    def _areas_in_header(self) -> Column:
        """Return each area that has any measure, with its indices and missing required columns."""
        suffix_pattern = "|".join(rf"\Q{suffix}\E" for suffix in self._measures)
        prefixes = F.transform(
            "header",
            lambda name: F.regexp_extract(name, rf"^(.+)_(?:{suffix_pattern})\z", 1),
        )

        def resolve_area_columns(area: Column) -> Column:
            names = {
                suffix: F.concat(area, F.lit(f"_{suffix}")) for suffix in self._measures
            }
            indices = F.array(
                *(column_index("header", name) for name in names.values())
            )
            required = F.array(*(names[suffix] for suffix in self._required))
            missing = F.filter(required, lambda name: ~F.array_contains("header", name))
            return F.struct(
                area.alias("area"), indices.alias("indices"), missing.alias("absent")
            )

        return F.transform(
            F.array_distinct(F.array_remove(prefixes, "")), resolve_area_columns
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Cached validation results per ``path``: the rejection ``reason`` and header ``areas``."""
        return materialize(self._files.select("path", "reason", "areas"))

    def rejected_files(self) -> DataFrame:
        """Return the ``path`` and rejection ``reason`` of each file that failed validation."""
        return self.verdicts.filter("reason IS NOT NULL").select("path", "reason")

    def skipped_areas(self) -> DataFrame:
        """Return areas in accepted files that lack a required measure, with ``absent_columns``."""
        return (
            self.verdicts.filter("reason IS NULL")
            .select("path", F.inline("areas"))
            .filter(F.size("absent") > 0)
            .select("path", "area", F.col("absent").alias("absent_columns"))
        )

    def rows(self) -> DataFrame:
        """Unpivot to one row per line and valid area, with ``origin`` and unparsed timestamps."""
        accepted_df = self._files.filter("reason IS NULL").withColumns(
            {
                f"_at_{name}": column_index("header", name)
                for name in RAW_TIMESTAMP_COLUMNS
            }
            | {"areas": F.filter("areas", lambda entry: F.size(entry["absent"]) == 0)}
        )
        names = list(self._measures.values())
        timestamp_columns = (
            cell_at("cells", f"_at_{name}").alias(name)
            for name in RAW_TIMESTAMP_COLUMNS
        )
        measure_columns = (
            cell_at("cells", F.get("indices", i)).alias(name)
            for i, name in enumerate(names)
        )
        return (
            self._source.lines(accepted_df)
            .select("*", F.inline("areas"))
            .select("origin", "area", *timestamp_columns, *measure_columns)
            .withColumns({name: parse_decimal(name) for name in names})
        )

    def hours(self, period: Period, per_file: bool = False) -> DataFrame:
        """Return one cleaned row per area and timestamp, keeping the first by path and line.

        With ``per_file``, rows are deduplicated within each file and include its ``path``.
        """
        column_map = {name: name for name in self._measures.values()}
        df = self.rows().withColumn("path", F.col("origin.path"))
        keys = ["path", "area"] if per_file else ["area"]
        return clean_series(df, keys, TIME_COLUMN, column_map, "origin", period).drop(
            "origin"
        )

    def first_bad_times(self) -> DataFrame:
        """Return the ``line`` and ``text`` of the first invalid timestamp per accepted ``path``.

        Empty timestamps are ignored.
        """
        accepted_df = self._files.filter("reason IS NULL")
        timestamps_df = typed_lines(
            self._source, accepted_df, [StructField(TIME_COLUMN, StringType())]
        )
        return (
            timestamps_df.filter(
                F.isnotnull(TIME_COLUMN) & parse_instant(TIME_COLUMN).isNull()
            )
            .groupBy("origin.path")
            .agg(
                F.min("origin.number").alias("line"),
                F.min_by(TIME_COLUMN, "origin.number").alias("text"),
            )
        )
