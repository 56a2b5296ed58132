"""Order-dependent series operators: lags, row numbers, interval merging, gap filling and top N.

A window over an entire series would process that series in a single task. These operators instead
partition each series into blocks and do most of the work per block. Only boundary rows or
per-block aggregates are combined across blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName
from loadloom.functions.times import HOUR_MICROS, add_hours, time_block
from loadloom.workspace import materialize

# Much longer than a one-week lag, so few rows are near a boundary, but much shorter than a series.
BLOCK_DURATION = timedelta(weeks=13)


def with_range_slice(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` into evenly sized blocks and add the partition ID as ``slice``.

    Use this as the block for non-temporal sort keys, such as IDs or values. Range boundaries are
    sampled, so the result is materialized to keep them identical for all downstream steps.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def with_row_lags(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    lags: Mapping[str, int],
    block_duration: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """For each name and n in ``lags``, add the value of ``column`` n rows earlier by timestamp.

    Interior rows are lagged within their block. A second window covers only the first and last
    rows of all blocks, which contain every value the first rows need, regardless of gaps in the
    series. Both passes reuse the same shuffle. Timestamps must be unique per key.
    """
    max_lag = max(lags.values())
    block_window = Window.partitionBy(*keys, "_block").orderBy("timestamp")
    boundary_window = Window.partitionBy(*keys).orderBy("timestamp")

    def build_lag_cols(window):
        return {name: F.lag(column, n).over(window) for name, n in lags.items()}

    flagged_df = rows.withColumn(
        "_block", time_block("timestamp", block_duration)
    ).withColumns(
        {
            "_head": F.lag("timestamp", max_lag).over(block_window).isNull(),
            "_tail": F.lead("timestamp", max_lag).over(block_window).isNull(),
        }
    )
    interior_df = flagged_df.withColumns(build_lag_cols(block_window)).filter(
        "NOT _head"
    )
    head_df = (
        flagged_df.filter("_head OR _tail")
        .withColumns(build_lag_cols(boundary_window))
        .filter("_head")
    )
    return interior_df.unionByName(head_df).drop("_block", "_head", "_tail")


def with_time_lags(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    lags: Mapping[str, int],
    block_duration: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """For each name and n in ``lags``, add the value of ``column`` exactly n hours earlier.

    A negative n looks ahead. Rows near a block boundary are replicated to the adjacent block, so
    all lags are computed in one shuffle. Timestamps must be unique per key.
    """
    lag_bounds = min(0, *lags.values()), max(0, *lags.values())
    block_duration = max(block_duration, timedelta(hours=lag_bounds[1] - lag_bounds[0]))
    source_block = time_block("timestamp", block_duration)
    target_blocks = F.sequence(
        *(time_block(add_hours("timestamp", n), block_duration) for n in lag_bounds)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_micros")
    lag_cols = {
        name: F.max(column).over(
            block_window.rangeBetween(-n * HOUR_MICROS, -n * HOUR_MICROS)
        )
        for name, n in lags.items()
    }
    return (
        rows.withColumn("_block", F.explode(target_blocks))
        .withColumn("_micros", F.unix_micros("timestamp"))
        .withColumns(lag_cols)
        .filter(F.col("_block") == source_block)
        .drop("_block", "_micros")
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    aggregates: (
        Mapping[str, tuple[Callable[[ColumnOrName], Column], Column]] | None
    ) = None,
) -> DataFrame:
    """Add ``position``, a 1-based row number per key, sorted by the unique column ``order``.

    ``block`` must be non-decreasing in ``order``. Rows are numbered within their block, then offset
    by the row count of all preceding blocks. ``aggregates`` adds per-key aggregates in the same
    pass: each entry pairs ``F.min``, ``F.max`` or ``F.sum`` with the expression to aggregate.
    """
    aggregates = aggregates or {}
    # The join would otherwise infer this filter on one side only, preventing shuffle reuse.
    blocked_df = rows.withColumn("_block", block).filter("_block IS NOT NULL")
    key_window = Window.partitionBy(*keys)
    offsets_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            F.count("*").alias("_size"),
            *(
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in aggregates.items()
            ),
        )
        .select(
            *keys,
            "_block",
            (F.sum("_size").over(key_window.orderBy("_block")) - F.col("_size")).alias(
                "_offset"
            ),
            *(
                agg_func(name).over(key_window).alias(name)
                for name, (agg_func, _) in aggregates.items()
            ),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    return (
        blocked_df.withColumn("position", F.row_number().over(block_window))
        .join(offsets_df, [*keys, "_block"])
        .withColumn("position", F.col("_offset") + F.col("position"))
        .select(*rows.columns, "position", *aggregates)
    )


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``column`` per key as ``output_col``; see `with_position`."""
    blocked_df = rows.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.max(column).alias("_highest"))
        .select(
            *keys, "_block", F.max("_highest").over(preceding_window).alias("_carried")
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    return (
        blocked_df.withColumn(output_col, F.max(column).over(block_window))
        .join(preceding_max_df, [*keys, "_block"])
        .select(*rows.columns, F.greatest(output_col, "_carried").alias(output_col))
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the ``rank`` column.

    ``order`` must be a total order. Spark keeps only ``n`` rows per key and task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= n)


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    should_merge: Callable[[Column], Column],
    block_duration: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Merge spans from ``first_time`` to ``last_time`` into maximal runs, summing other columns.

    ``should_merge`` takes the gap in microseconds between the latest end of all preceding spans and
    the start of a span, and returns whether that span extends their run. Spans are merged within
    each block first, so only the resulting runs are shuffled across blocks.
    """
    blocked_df = spans.withColumn("_block", time_block("first_time", block_duration))
    return _merge_spans_by_key(
        _merge_spans_by_key(blocked_df, [*keys, "_block"], should_merge).drop("_block"),
        keys,
        should_merge,
    )


def _merge_spans_by_key(
    spans: DataFrame, keys: Sequence[str], should_merge: Callable
) -> DataFrame:
    sum_cols = [
        name for name in spans.columns if name not in (*keys, "first_time", "last_time")
    ]
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    prev_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_flag = F.when(
        should_merge(F.unix_micros("first_time") - F.unix_micros(prev_end)), 0
    )
    return (
        spans.withColumn("_starts", new_run_flag.otherwise(1))
        .withColumn("_run", F.sum("_starts").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_run")
    )


def fill_gaps(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls per key, then backfill any leading nulls, using a single sort.

    Intended for daily or hourly series, whose length is bounded: a year has at most
    8,784 hours.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def fill_column(name: str) -> Column:
        forward_filled = F.last(name, ignorenulls=True).over(running_window)
        return F.coalesce(
            forward_filled, F.first(name, ignorenulls=True).over(full_window)
        )

    return rows.withColumns({name: fill_column(name) for name in columns})
