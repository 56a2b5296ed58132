"""Long-to-wide pivots and joins that combine multiple series into one table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_wide(
    rows: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    names: Mapping[object, str],
    value_column: str,
    agg_func: Callable[[Column], Column] = F.avg,
) -> DataFrame:
    """Pivot to one row per key, with an aggregated column for each entry in ``names``.

    ``names`` maps values of ``pivot_column`` to output column names; rows with other values are
    dropped. This is equivalent to a full outer join of the individual series, but needs only one
    shuffle, whereas ``pivot`` needs two.
    """
    columns = [
        agg_func(F.when(F.col(pivot_column) == pivot_value, F.col(value_column))).alias(
            name
        )
        for pivot_value, name in names.items()
    ]
    return (
        rows.filter(F.col(pivot_column).isin(list(names))).groupBy(*keys).agg(*columns)
    )


def join_on_timestamp(
    base: DataFrame, others: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join other series to ``base``. Each must be unique per key and timestamp."""
    for other in others:
        base = base.join(other, [*keys, "timestamp"], "left")
    return base


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key to ``rows``, whose keys may be heavily skewed.

    Adaptive query execution broadcasts the summary if it is small at runtime. Otherwise it splits a
    hot key across tasks, but only if both join inputs come directly from a shuffle. Joining on a
    single struct key forces that extra shuffle on the summary side.
    """
    join_key = F.struct(*keys)
    keyed_summary = summary.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key).join(keyed_summary, "_key", how).drop("_key")
    )
