"""Exact timestamp sets stored as bitmasks, which shrink an hourly series 64x before any shuffle.

Bit i of ``mask`` represents the timestamp i hours after ``mask_start``. Timestamps that are not
aligned to the hour get separate masks, so the encoding is lossless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.times import HOUR_MICROS, add_hours

MASK_HOURS = 64
MASK_SCHEMA = "mask_start timestamp, mask bigint"
RUN_SCHEMA = "first_time timestamp, last_time timestamp, n_instants bigint"


def build_time_bitmasks(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Encode each key's distinct timestamps as bitmasks, computing ``aggregates`` for each mask.

    ``bit_count(mask)`` counts the timestamps. Rows with a null timestamp share one null mask per
    key.
    """
    offset_micros = F.pmod(F.unix_micros("timestamp"), F.lit(MASK_HOURS * HOUR_MICROS))
    slot = (offset_micros / HOUR_MICROS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot)
    mask_start = add_hours("timestamp", -slot).alias("mask_start")
    return df.groupBy(*keys, mask_start).agg(F.bit_or(bit).alias("mask"), *aggregates)


def union_masks(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the timestamp sets for each key."""
    return masks.groupBy(*keys, "mask_start").agg(F.bit_or("mask").alias("mask"))


def subtract_masks(
    masks: DataFrame, other_masks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the timestamps in ``other_masks`` from ``masks`` for each key."""
    complement = F.bitwise_not(F.coalesce("_known", F.lit(0)))
    return (
        masks.join(
            other_masks.withColumnRenamed("mask", "_known"),
            [*keys, "mask_start"],
            "left",
        )
        .select(*keys, "mask_start", F.col("mask").bitwiseAND(complement).alias("mask"))
        .filter("mask != 0")
    )


def masks_to_runs(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decode each mask into consecutive-hour runs: ``first_time``, ``last_time``, ``n_instants``."""
    mask, slot = F.col("mask"), F.col("slot")
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    shifted_bits = F.bin(F.call_function("shiftrightunsigned", mask, slot))
    trailing_ones = F.length(F.substring_index(shifted_bits, "0", -1)).cast("long")
    return (
        masks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(MASK_HOURS - 1))))
        .filter(F.getbit(run_starts, slot) == 1)
        .withColumn("n_instants", trailing_ones)
        .select(
            *keys,
            add_hours("mask_start", slot).alias("first_time"),
            add_hours("mask_start", slot + F.col("n_instants") - 1).alias("last_time"),
            "n_instants",
        )
    )
