"""Clean raw rows into time series with valid, unique timestamps."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from loadloom.functions import ColumnOrName, all_of, any_of, quoted
from loadloom.functions.numbers import is_finite, nan_to_null
from loadloom.functions.times import parse_instant
from loadloom.operators.columns import evaluate_once
from loadloom.period import Period

MAX_ROWS_SHOWN = 5

# Deduplication strategy: `keep_first`, `keep_first_sorted` or `keep_all`.
KeepFirst = Callable[[DataFrame, Sequence[str], str], DataFrame]


class BadRowsError(ValueError):
    """Raised when a job in strict mode encounters invalid rows."""


def with_timestamp(rows: DataFrame, time_col: str, strict: bool = False) -> DataFrame:
    """Parse ``time_col`` into ``timestamp``. Invalid strings become null, or fail if ``strict``."""
    parsed = parse_instant(time_col)
    if strict:
        parsed = F.coalesce(
            parsed, F.raise_error(F.format_string("invalid time: %s", time_col))
        )
    return evaluate_once(rows, timestamp=parsed)


def keep_first(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the lowest ``order`` per key. Tied rows must be exact duplicates.

    Uses an aggregation, so even a heavily skewed key is reduced to one row per task before the
    shuffle.
    """
    return _deduplicate_by_aggregation(rows, keys, order, F.min_by)


def keep_first_sorted(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate like `keep_first`, trading a sort for a smaller shuffle of wide rows.

    Duplicates are still reduced to one row per task first, but ``order`` is shuffled once per row
    instead of once per column.
    """
    return _deduplicate_by_window(rows, keys, F.asc_nulls_last(order))


def keep_all(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """No-op replacement for `keep_first` when a downstream step deduplicates in its own shuffle."""
    return rows


def keep_last(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` per key; see `keep_first`."""
    return _deduplicate_by_aggregation(rows, keys, order, F.max_by)


def keep_last_sorted(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate like `keep_last`, using a sort; see `keep_first_sorted`."""
    return _deduplicate_by_window(rows, keys, F.desc_nulls_last(order))


def _deduplicate_by_window(
    rows: DataFrame, keys: Sequence[str], order: Column
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _deduplicate_by_aggregation(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_func: Callable[[ColumnOrName, str], Column],
) -> DataFrame:
    """Select one row per key with ``agg_func``, column by column if ``order`` is an integer.

    This repeats ``order`` for each column but allows hash aggregation and column pruning. Other
    ``order`` types need a sort anyway, so the row is aggregated as a single struct.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if isinstance(rows.schema[order].dataType, IntegralType):
        deduped_df = rows.groupBy(*keys).agg(
            *(agg_func(name, order).alias(name) for name in value_cols)
        )
    else:
        struct_df = rows.groupBy(*keys).agg(
            agg_func(F.struct(*value_cols), order).alias("_row")
        )
        deduped_df = struct_df.select(*keys, "_row.*")
    return deduped_df.select(*rows.columns)


def clean_series(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    column_mapping: Mapping[str, str],
    order: str,
    period: Period | None = None,
    strict: bool = False,
    keep: KeepFirst = keep_first,
) -> DataFrame:
    """Return the first row by ``order`` for each key and valid timestamp in the period.

    The result contains the keys, ``timestamp``, ``order`` and the columns in ``column_mapping``
    (old name to new), with NaN replaced by null. See `with_timestamp` for ``strict``.

    Filters on parsed timestamps cannot be pushed down to the scan. If the input is partitioned by
    ``utc_month`` (e.g. ``2019-01``), partitions outside the period are still pruned.
    """
    value_cols = [
        _column_without_nan(rows, old).alias(new) for old, new in column_mapping.items()
    ]
    time_filter = period.has_hour() if period else F.col("timestamp").isNotNull()
    if period and "utc_month" in rows.columns:
        month_bounds = (
            day.isoformat()[:7] for day in (period.first_day, period.last_day)
        )
        rows = rows.filter(
            F.col("utc_month").between(*month_bounds) | F.isnull("utc_month")
        )
    parsed_df = with_timestamp(rows, time_col, strict).filter(time_filter)
    return keep(
        parsed_df.select(*keys, "timestamp", order, *value_cols),
        [*keys, "timestamp"],
        order,
    )


def _column_without_nan(rows: DataFrame, name: str) -> Column:
    is_floating = isinstance(rows.schema[name].dataType, DoubleType | FloatType)
    column = F.col(quoted(name))
    return nan_to_null(column) if is_floating else column


def is_missing(rows: DataFrame, name: str) -> Column:
    """Return a predicate that is true where a column of any type is null or NaN."""
    return _column_without_nan(rows, name).isNull()


def drop_missing(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null or NaN in ``columns``. Infinite values are kept."""
    return rows.dropna(subset=list(columns))


def filter_finite(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all of ``columns`` are finite numbers."""
    return rows.filter(all_of(is_finite(name) for name in columns))


def format_sample_rows(rows: DataFrame) -> str:
    """Format a few rows for a message, one per line. Return an empty string if there are none.

    Sorting scans all partitions in a single job, whereas a bare ``take`` scans them incrementally.
    """
    sample_rows = rows.orderBy(*rows.columns[:2]).take(MAX_ROWS_SHOWN)
    return "\n".join(str(row.asDict()) for row in sample_rows)


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise `BadRowsError` with sample rows if ``invalid_df`` is not empty."""
    if sample := format_sample_rows(invalid_df):
        raise BadRowsError(f"{message}, such as:\n{sample}")


def require_no_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``rows``, or raise `BadRowsError` if any row has a null or NaN in ``columns``."""
    incomplete_df = rows.filter(any_of(is_missing(rows, name) for name in columns))
    require_empty(incomplete_df, f"rows lack values in {list(columns)}")
    return rows
