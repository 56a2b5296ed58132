"""Time series autocorrelation."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.functions.numbers import finite_or_null
from loadloom.functions.times import HOUR_MICROS
from loadloom.operators import lag_moments

BLOCK_HOURS = 13 * 168

# Ship the task code with the job so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(lag_moments)


def autocorrelation(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_lag: int,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Compute pair count ``n`` and correlation ``r`` per key and ``lag_hours`` up to ``max_lag``.

    A pair is two finite values exactly ``lag_hours`` apart. Pairs are never materialized as rows:
    each block of a series is reduced to one row of moments per lag, and the moments are then pooled
    across blocks. Timestamps must be unique per key.
    """
    blocks_df = _blocks(df, keys, column, max_lag, max(block_hours, max_lag))
    schema = StructType(
        [
            *(df.schema[key] for key in keys),
            *StructType.fromDDL(lag_moments.MOMENTS_SCHEMA),
        ]
    )
    reduce_blocks = partial(
        lag_moments.moments_of_blocks, keys=list(keys), max_lag=max_lag
    )
    return _pool_moments(
        blocks_df.mapInArrow(reduce_blocks, schema), [*keys, "lag_hours"]
    )


def _blocks(
    df: DataFrame, keys: Sequence[str], column: str, max_lag: int, block_hours: int
) -> DataFrame:
    """Collect each block's values into one row, including a lookback of ``max_lag`` hours.

    Timestamps with different offsets within the hour can never form a pair and go to separate
    blocks, so a block holds at most ``block_hours + max_lag`` values.
    """
    micros = F.unix_micros("timestamp")
    offset = F.pmod(micros, F.lit(HOUR_MICROS))
    hour = ((micros - offset) / HOUR_MICROS).cast("long")
    target_blocks = F.sequence(
        F.floor(hour / block_hours), F.floor((hour + max_lag) / block_hours)
    )
    slot = hour - F.col("block") * block_hours
    point = F.struct(slot.alias("slot"), finite_or_null(column).alias("y"))
    return (
        df.withColumn("block", F.explode(target_blocks))
        .groupBy(*keys, offset, "block")
        .agg(F.collect_list(point).alias("points"))
        .select(
            *keys,
            F.col("points.slot").alias("slots"),
            F.col("points.y").alias("values"),
        )
    )


def _pool_moments(moments_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the correlation from the combined within-block and between-block variation."""
    n = F.col("n")
    window = Window.partitionBy(*group_cols)
    deviations_df = moments_df.withColumns(
        {
            f"shift_{side}": F.col(f"mean_{side}")
            - F.try_divide(
                F.sum(n * F.col(f"mean_{side}")).over(window), F.sum(n).over(window)
            )
            for side in "xy"
        }
    )
    cross_products = F.sum(F.col("products") + n * F.col("shift_x") * F.col("shift_y"))
    norm_x, norm_y = (
        F.when(
            F.min(f"min_{side}") < F.max(f"max_{side}"),
            F.sqrt(F.sum(F.col(f"squares_{side}") + n * F.pow(f"shift_{side}", 2))),
        )
        for side in "xy"
    )
    return deviations_df.groupBy(*group_cols).agg(
        F.sum(n).alias("n"), F.try_divide(cross_products, norm_x * norm_y).alias("r")
    )
