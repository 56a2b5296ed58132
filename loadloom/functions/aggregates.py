"""Aggregate expressions with fixed-size buffers, allowing partial aggregation before the shuffle."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``; 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values, avoiding a variance's rounding error."""
    return F.min(value) < F.max(value)


def pearson(col1: ColumnOrName, col2: ColumnOrName) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either side is constant in them.

    Spark's ``corr`` fails on a constant column in ANSI mode.
    """
    x = F.when(as_column(col2).isNotNull(), as_column(col1))
    y = F.when(as_column(col1).isNotNull(), as_column(col2))
    correlation = F.try_divide(
        F.covar_pop(col1, col2), F.stddev_pop(x) * F.stddev_pop(y)
    )
    return F.when(has_multiple_values(x) & has_multiple_values(y), correlation)


def slope(y: ColumnOrName, x: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Compute the least-squares slope of non-null pairs per group or window; null for constant ``x``."""
    aggs = (F.regr_slope(y, x), F.min(x), F.max(x))
    fitted_slope, min_x, max_x = (agg.over(over) if over else agg for agg in aggs)
    return F.when(min_x < max_x, fitted_slope)


def basic_statistics(value: ColumnOrName) -> dict[str, Column]:
    """Return the count, mean, sample standard deviation, minimum and maximum of non-null values."""
    return {
        "count": F.count(value),
        "mean": F.avg(value),
        "std": F.stddev_samp(value),
        "min": F.min(value),
        "max": F.max(value),
    }


def root_mean_square(value: ColumnOrName) -> Column:
    """Return the square root of the mean squared value."""
    return F.sqrt(F.avg(as_column(value) * as_column(value)))


def error_metrics(
    actual: ColumnOrName, forecast: ColumnOrName, *metric_names: str, prefix: str = ""
) -> list[Column]:
    """Return the requested forecast error metrics, where error is forecast minus actual.

    ``bias`` is the mean error, ``mae`` the mean absolute error, ``rmse`` the root mean squared
    error and ``rmae`` the mean absolute error relative to the mean actual value.
    """
    error = as_column(forecast) - as_column(actual)
    mae = F.avg(F.abs(error))
    metrics = {
        "bias": F.avg(error),
        "mae": mae,
        "rmse": root_mean_square(error),
        "rmae": F.try_divide(mae, F.avg(actual)),
    }
    return [metrics[name].alias(prefix + name) for name in metric_names]


def value_at_min(
    result_col: ColumnOrName, value: ColumnOrName, order: ColumnOrName
) -> Column:
    """Return ``result_col`` at the minimum non-null ``value``, breaking ties by ascending ``order``."""
    value = as_column(value)
    return F.min_by(result_col, F.when(value.isNotNull(), F.struct(value, order)))


def value_at_max(
    result_col: ColumnOrName, value: ColumnOrName, order: ColumnOrName
) -> Column:
    """Return ``result_col`` at the maximum non-null ``value``; see `value_at_min`."""
    return value_at_min(result_col, -as_column(value), order)
