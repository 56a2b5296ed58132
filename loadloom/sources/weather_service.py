"""Plan weather service requests and parse stored responses. This module makes no network calls."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.json_text import (
    is_one_json_object,
    parse_json,
    without_embedded_json,
)
from loadloom.operators.cleaning import keep_first, keep_last, with_timestamp
from loadloom.operators.columns import evaluate_once
from loadloom.operators.spines import split_into_chunks
from loadloom.period import Period
from loadloom.series.weather import RAW_MEASURES, STATION, WEATHER_NAMES, with_station
from loadloom.workspace import repartition_for_parsing

# The longest range of hourly data that the service returns in one call.
MAX_CHUNK_DAYS = 30

CHUNK_KEYS = ["request_id", "chunk_start", "chunk_end"]


def plan_chunks(requests: DataFrame, max_days: int = MAX_CHUNK_DAYS) -> DataFrame:
    """Plan each request's API calls: whole months, split into chunks of at most ``max_days``."""
    chunks = split_into_chunks(
        with_station(requests), "start_date", "end_date", max_days
    )
    return chunks.select(
        "request_id", *STATION, "month_start", "chunk_start", "chunk_end"
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Replace each body with its ``records`` as JSON strings, or with a rejection ``reason``."""
    parsed_df = evaluate_once(
        with_station(repartition_for_parsing(responses)),
        _complete=is_one_json_object("body"),
        records=parse_json(without_embedded_json("body"), "data array<string>")["data"],
    )
    reason = (
        F.when(~F.col("status").eqNullSafe(200), "bad_status")
        .when(~F.col("_complete").eqNullSafe(True), "no_json_object")
        .when(F.col("records").isNull(), "no_data_array")
    )
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn("records", F.when(F.col("reason").isNull(), F.col("records")))
        .drop("body", "_complete")
    )


def get_pending_chunks(chunks: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return the chunks without a valid response, with their ``attempts`` and ``last_status``."""
    outcomes = validated_df.groupBy(*CHUNK_KEYS).agg(
        F.count_distinct("response_id").alias("attempts"),
        F.max_by("status", "response_id").alias("last_status"),
        F.bool_or(F.col("reason").isNull()).alias("answered"),
    )
    return (
        chunks.join(outcomes, CHUNK_KEYS, "left")
        .filter("answered IS NOT TRUE")
        .select(
            "request_id",
            *STATION,
            "chunk_start",
            "chunk_end",
            "attempts",
            "last_status",
        )
        .fillna(0, ["attempts"])
    )


def unusable_responses(validated_df: DataFrame) -> DataFrame:
    """Return the distinct invalid responses with their rejection reason."""
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        "response_id", *CHUNK_KEYS, *STATION, "status", "reason"
    ).distinct()


def get_latest_usable_responses(
    validated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the valid response with the highest ``response_id`` per key."""
    valid_df = validated_df.filter("reason IS NULL").select(
        *keys, "response_id", "records"
    )
    return keep_last(valid_df, keys, "response_id")


def parse_observations(
    validated_df: DataFrame, measures: Iterable[str] = RAW_MEASURES
) -> DataFrame:
    """Explode responses to one row per ``record`` with ``record_no``, ``timestamp`` and measures."""
    schema = ", ".join(["time string", *(f"{name} double" for name in measures)])
    records = validated_df.select(
        "*", F.posexplode("records").alias("record_no", "record")
    )
    parsed_df = records.drop("records").select(
        "*", F.inline(F.array(parse_json("record", schema)))
    )
    return with_timestamp(parsed_df, "time")


def station_updates(validated_df: DataFrame, period: Period) -> DataFrame:
    """Return one clean row per station and hour, keeping the latest response's first record."""
    precedence = F.struct(F.bitwise_not("response_id"), "record_no").alias("precedence")
    candidates = (
        parse_observations(validated_df, WEATHER_NAMES)
        .filter(period.has_hour())
        .select(
            *STATION,
            "timestamp",
            *(F.col(raw_name).alias(name) for raw_name, name in WEATHER_NAMES.items()),
            "response_id",
            precedence,
        )
    )
    return keep_first(candidates, [*STATION, "timestamp"], "precedence").drop(
        "precedence"
    )
