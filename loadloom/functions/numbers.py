"""Expressions for null, NaN and infinity handling, numeric parsing and row-wise statistics."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column, sum_of

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


@dataclass(frozen=True)
class Limits:
    """Inclusive bounds on the plausible values of a measure."""

    low: float = -math.inf
    high: float = math.inf

    def broken_by(self, value: ColumnOrName) -> Column:
        """Check whether a value is out of range; null if it is null or NaN."""
        return ~nan_to_null(value).between(self.low, self.high)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; null if it is invalid or not finite.

    A plain cast would also accept ``NaN``, ``1d`` and hexadecimal, and is slow on malformed input.
    """
    text = as_column(text)
    is_decimal = text.rlike(rf"^ *{DECIMAL_PATTERN}(?:[eE][+-]?\d+)? *\z")
    return F.when(is_decimal, finite_or_null(text.try_cast("double")))


def count_non_null(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise count of non-null values."""
    return sum_of(as_column(value).isNotNull().cast("int") for value in values)


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of non-null values; null if all are null."""
    total = sum_of(F.coalesce(value, F.lit(0.0)) for value in values)
    return F.try_divide(total, count_non_null(values))


def row_median(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise median of non-null values; null if all are null."""
    sorted_nulls_last = F.sort_array(F.array(*values), asc=False)
    mid_index = (count_non_null(values) - 1) / 2
    upper, lower = (
        F.get(sorted_nulls_last, round_fn(mid_index).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return (upper + lower) / 2


def row_std(values: Sequence[ColumnOrName], mean: ColumnOrName) -> Column:
    """Return the row-wise population standard deviation of non-null values, given their ``mean``."""
    return F.sqrt(
        row_mean([F.pow(as_column(value) - as_column(mean), 2) for value in values])
    )
