"""Column-level statistics and helpers for reporting them in long format."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column
from loadloom.functions.aggregates import pearson
from loadloom.functions.numbers import Limits, nan_to_null
from loadloom.operators.cleaning import is_missing
from loadloom.operators.ordered import with_range_slice
from loadloom.workspace import create_small_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("count", "mean", "std", "min", *QUARTILES, "max")

# Aggregate expressions keyed by (subject, metric).
Checks = dict[tuple[str, str], Column]


def missing_checks(df: DataFrame, columns: Iterable[str]) -> Checks:
    """Build checks that count the nulls and NaNs in each column."""
    return {(name, "missing"): F.count_if(is_missing(df, name)) for name in columns}


def limit_checks(limits: Mapping[str, Limits], metric: str) -> Checks:
    """Build checks that count the out-of-range values in each column."""
    return {
        (name, metric): F.count_if(rule.broken_by(name))
        for name, rule in limits.items()
    }


def correlation_checks(columns: Iterable[str]) -> Checks:
    """Build a Pearson correlation check per column pair ``a~b``, using pairwise-complete rows."""
    return {
        (f"{a}~{b}", "corr"): pearson(nan_to_null(a), nan_to_null(b))
        for a, b in combinations(sorted(columns), 2)
    }


def run_checks(df: DataFrame, keys: Sequence[str], checks: Checks) -> DataFrame:
    """Run all checks in one pass and return a ``value`` per key, ``subject`` and ``metric``."""
    results = df.groupBy(*keys).agg(
        *(
            check.cast("double").alias(f"_{i}")
            for i, check in enumerate(checks.values())
        )
    )
    stack_args = [
        arg
        for i, (subject, metric) in enumerate(checks)
        for arg in (F.lit(subject), F.lit(metric), F.col(f"_{i}"))
    ]
    stacked = F.stack(F.lit(len(checks)), *stack_args).alias(
        "subject", "metric", "value"
    )
    return results.select(*keys, stacked)


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], subject: ColumnOrName, metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the ``metrics`` columns into the long format returned by `run_checks`."""
    return df.select(
        *keys,
        as_column(subject).cast("string").alias("subject"),
        *(F.col(name).cast("double") for name in metrics),
    ).unpivot([*keys, "subject"], list(metrics), "metric", "value")


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "n"
) -> DataFrame:
    """Count the occurrences of each non-null value of ``column`` per key."""
    non_null = df.filter(F.col(column).isNotNull())
    return non_null.groupBy(*keys, column).agg(F.count("*").alias(name))


def series_extent(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count and the first and last timestamps of each series."""
    return df.groupBy(*keys).agg(*extent_aggregates())


def extent_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``n_rows``, ``first_time`` and ``last_time``."""
    return [
        F.count("*").alias("n_rows"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ]


def describe(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the ``missing`` count and `STATISTICS` per key and column (``measure``).

    Statistics exclude missing values. ``std`` is the sample standard deviation, and ``quantiles``
    are exact and linearly interpolated. Spark's ``percentile`` would collect all distinct values of
    a group in one buffer. Instead, they are counted, range-partitioned into evenly sized slices
    regardless of group size, and ranked within each slice.
    """
    group_keys = [*keys, "measure"]
    frequencies = with_range_slice(
        _value_frequencies(df, keys, columns), *group_keys, "value"
    ).withColumns(
        {
            "slice": F.struct(*group_keys, "slice"),
            "n": F.when(F.col("value").isNull(), 0).otherwise(F.col("n_rows")),
        }
    )
    ranked = (
        frequencies.withColumn(
            "n_up_to", F.sum("n").over(Window.partitionBy("slice").orderBy("value"))
        )
        .join(_slice_totals(frequencies, group_keys), "slice")
        .withColumn("n_up_to", F.col("n_before") + F.col("n_up_to"))
    )

    count = F.max("count")
    is_constant = F.min("value") == F.max("value")
    sum_squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2))
    return ranked.groupBy(*group_keys).agg(
        (F.sum("n_rows") - count).alias("missing"),
        count.alias("count"),
        F.when(is_constant, F.min("value")).otherwise(F.max("mean")).alias("mean"),
        F.sqrt(
            F.try_divide(F.when(is_constant, 0.0).otherwise(sum_squares), count - 1)
        ).alias("std"),
        F.min("value").alias("min"),
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        F.max("value").alias("max"),
    )


def _value_frequencies(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows per key, measure and value (including null).

    Without keys, every measure appears in the result even if the input is empty.
    """
    counts = (
        df.select(*keys, *(nan_to_null(name).alias(name) for name in columns))
        .unpivot(list(keys), list(columns), "measure", "value")
        .groupBy(*keys, "measure", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    if keys:
        return counts
    placeholders = [(name, None, 0) for name in columns]
    return counts.union(
        create_small_dataframe(df.sparkSession, placeholders, counts.schema.toDDL())
    )


def _slice_totals(frequencies: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each slice's rank offset within its group, along with the group's count and mean."""
    group_window = Window.partitionBy(*group_keys)
    return (
        frequencies.groupBy(*group_keys, "slice")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("total"))
        .select(
            "slice",
            (F.sum("n").over(group_window.orderBy("slice")) - F.col("n")).alias(
                "n_before"
            ),
            F.sum("n").over(group_window).alias("count"),
            F.try_divide(
                F.sum("total").over(group_window), F.sum("n").over(group_window)
            ).alias("mean"),
        )
    )


def _interpolate_quantile(quantile: float) -> Column:
    """Interpolate between the two values around zero-based rank ``quantile * (count - 1)``."""
    rank = quantile * (F.col("count") - 1)
    lower, upper = (
        F.min(F.when(F.col("n_up_to") > index, F.col("value")))
        for index in (F.floor(rank), F.ceil(rank))
    )
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(rank % 1)
    )
