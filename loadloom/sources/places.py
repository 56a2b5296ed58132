"""Parse and write place files: one JSON object per area, mapping place names to coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.json_text import (
    is_one_json_object,
    parse_json,
    without_embedded_json,
)
from loadloom.operators.cleaning import keep_last
from loadloom.operators.columns import require_columns
from loadloom.sources.sinks import table_writer

COORDINATE_DECIMALS = 6


def validate_places(files: DataFrame) -> DataFrame:
    """Parse each area's places and coordinates, adding a rejection ``reason`` to invalid rows.

    An unparseable file yields one row with a null place. Duplicate names keep their last entry.
    """
    require_columns(files, ["area", "body"], "place_files")
    parsed_body = parse_json(without_embedded_json("body"), "map<string, string>")
    entries = F.when(is_one_json_object("body"), parsed_body)
    places = (
        files.select("area", entries.alias("entries"))
        .filter(F.col("entries").isNull() | (F.size("entries") > 0))
        .select("area", F.posexplode_outer("entries").alias("index", "place", "entry"))
        .withColumn("entry", parse_json("entry", "latitude double, longitude double"))
        .select("area", "place", "index", "entry.*")
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    reason = (
        F.when(F.col("place").isNull(), "no_json_object")
        .when(latitude.isNull() | longitude.isNull(), "missing_coordinate")
        .when(
            (F.abs(latitude) > 90) | (F.abs(longitude) > 180), "impossible_coordinate"
        )
    )
    return (
        keep_last(places, ["area", "place"], "index")
        .drop("index")
        .withColumn("reason", reason)
    )


def usable_places(validated_df: DataFrame) -> DataFrame:
    """Return the valid places, with coordinates rounded to about ten centimetres."""
    rounded_coords = [
        F.bround(c, COORDINATE_DECIMALS).alias(c) for c in ("latitude", "longitude")
    ]
    return validated_df.filter("reason IS NULL").select(
        "area", "place", *rounded_coords
    )


def rejected_places(validated_df: DataFrame) -> DataFrame:
    """Return the files and places that failed validation, with the rejection reason."""
    return validated_df.filter("reason IS NOT NULL")


def write_places(places: DataFrame, folder: str) -> None:
    """Write one JSON object per area to the partition folder ``area=<area>``.

    An area's places all come from one input file, which bounds the size of the aggregated object.
    """
    entry = F.struct("place", F.struct("latitude", "longitude"))
    json_df = places.groupBy("area").agg(
        F.to_json(
            F.map_from_entries(F.sort_array(F.collect_list(entry))), {"pretty": "true"}
        )
    )
    table_writer(json_df, folder, partition_by=["area"]).text(folder)
