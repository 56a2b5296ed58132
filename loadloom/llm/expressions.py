"""Array algorithms as Spark expressions, all subquadratic in the array length."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates expressions inside a lambda for every element, and may inline a column's
    expression there. Binding the value to a lambda argument avoids both.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    def binary_search(bits: int) -> Column:
        steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(bits))))
        return F.aggregate(steps, F.lit(0), advance)

    return F.when(F.size(sorted_array) < 1 << 11, binary_search(11)).otherwise(
        binary_search(31)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        strides = F.array(*(F.lit(1 << bit) for bit in range(31)))
        return F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(array)),
            array,
            apply_stride,
        )

    return let(values, scan)


def gaps(spans: Column, length: Column) -> Column:
    """Return the intervals of ``range(length)`` not covered by spans sorted by ``start``.

    Adjacent or overlapping spans produce no gap. The first and last gaps may be empty.
    """

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def find_gaps(sorted_spans: Column) -> Column:
        starts = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), F.lit(0))
        ends = F.array_append(sorted_spans["start"], length)
        return F.filter(
            F.zip_with(starts, ends, make_gap),
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(sorted_spans)),
        )

    return let(spans, find_gaps)


def struct_literals(rows: Sequence[Row], fields_ddl: str) -> Column:
    """Convert rows to a constant array of structs: one plan node regardless of row count."""
    rows_json = json.dumps([row.asDict() for row in rows])
    return F.from_json(F.lit(rows_json), f"array<struct<{fields_ddl}>>")


def hex_digits(number: Column, digits: int) -> Column:
    """Return the last ``digits`` lowercase hex digits of a number's two's complement form."""
    return F.lower(F.right(F.lpad(F.hex(number), 16, "0"), F.lit(digits)))
