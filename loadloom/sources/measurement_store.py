"""Long-format measurement store with one point per area, measurement, field and time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import all_of
from loadloom.functions.numbers import count_non_null, nan_to_null
from loadloom.functions.times import month_label
from loadloom.operators.cleaning import format_sample_rows, keep_last
from loadloom.operators.columns import require_columns
from loadloom.sources.sinks import write_parquet
from loadloom.workspace import get_task_count

POINT = ["area", "_measurement", "_field", "_time"]
POINTS_SCHEMA = (
    "area string, _measurement string, _field string, _time timestamp, _value double, "
    "write_id bigint"
)

# Number of points a write task can sort by output partition without spilling.
_TASK_POINTS = 1_500_000


class StoreMismatchError(RuntimeError):
    """Raised when the stored points do not match the imported rows."""


def select_points(
    points: DataFrame, measurement: str, start: datetime, stop: datetime
) -> DataFrame:
    """Return the points of one measurement from ``start`` (inclusive) to ``stop`` (exclusive).

    The filter prunes partitions on a store written by `publish_points`; otherwise it is pushed
    down to the scan.
    """
    time = F.col("_time")
    predicate = (F.col("_measurement") == measurement) & (time >= start) & (time < stop)
    if "month" in points.columns:
        predicate &= F.col("month").between(
            month_label(F.lit(start)), month_label(F.lit(stop))
        )
    return require_columns(points, [*POINT, "_value"], "the store").filter(predicate)


def write_order(points: DataFrame) -> Column:
    """Return ``write_id`` for a write log, or a constant for a (duplicate-free) published store."""
    return F.col("write_id") if "write_id" in points.columns else F.lit(0)


def pivot_points(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pivot to one row per area and ``timestamp`` with a column per field; NaN becomes null.

    For a write log, the value with the highest ``write_id`` is kept. Deduplication and pivoting
    share one aggregation, which combines an hour's points into one row before the shuffle.
    """
    order = write_order(points)
    field_columns = [
        nan_to_null(F.max_by("_value", F.when(F.col("_field") == field, order))).alias(
            field
        )
        for field in fields
    ]
    return points.groupBy("area", F.col("_time").alias("timestamp")).agg(*field_columns)


def unpivot_to_points(
    df: DataFrame, measurement: str, fields: Sequence[str]
) -> DataFrame:
    """Unpivot wide rows to one point per non-null field value."""
    numeric_df = df.select(
        "area", "timestamp", *(F.col(field).cast("double") for field in fields)
    )
    return (
        numeric_df.unpivot(["area", "timestamp"], list(fields), "_field", "_value")
        .filter(F.col("_value").isNotNull())
        .select(
            "area",
            F.col("timestamp").alias("_time"),
            F.lit(measurement).alias("_measurement"),
            "_field",
            "_value",
        )
    )


def publish_points(
    df: DataFrame, folder: str, measurement: str, fields: Sequence[str]
) -> DataFrame:
    """Import rows into the store, verify the import, and return the imported points.

    The store is partitioned by measurement and month. Only this measurement's partitions for the
    months in ``df`` are overwritten. ``df`` is read four times, so pass a table already on disk.
    Rows are shuffled in wide format and unpivoted in the write tasks, so tasks are sized by point
    count rather than shuffle bytes.
    """
    months, n_rows = df.agg(
        F.collect_set(month_label("timestamp")), F.count("*")
    ).first()
    n_tasks = get_task_count(df.sparkSession, n_rows * len(fields), _TASK_POINTS)
    repartitioned_df = df.repartitionByRange(
        n_tasks, F.trunc("timestamp", "month"), "area", "timestamp"
    )
    store_df = write_parquet(
        unpivot_to_points(repartitioned_df, measurement, fields).withColumn(
            "month", month_label("_time")
        ),
        folder,
        partition_by=["_measurement", "month"],
        keep_other_partitions=True,
        rebalance=False,
    )
    imported_df = store_df.filter(
        (F.col("_measurement") == measurement) & F.col("month").isin(months)
    )
    verify_points(imported_df, df, fields)
    return imported_df.drop("month")


def verify_points(
    points: DataFrame, expected_df: DataFrame, fields: Sequence[str]
) -> None:
    """Raise if any point is missing, extra or different compared with ``expected_df``."""
    stored_df = points.groupBy("area", F.col("_time").alias("timestamp")).agg(
        F.count("*").alias("n_points"),
        *(
            F.max(F.when(F.col("_field") == field, F.col("_value"))).alias(
                f"stored_{field}"
            )
            for field in fields
        ),
    )
    values_match = all_of(
        F.col(field).eqNullSafe(F.col(f"stored_{field}")) for field in fields
    )
    counts_match = F.coalesce("n_points", F.lit(0)) == count_non_null(fields)
    joined_df = expected_df.join(stored_df, ["area", "timestamp"], "full")
    if sample := format_sample_rows(joined_df.filter(~(values_match & counts_match))):
        raise StoreMismatchError(
            f"the store differs from the imported rows, as in:\n{sample}"
        )


def last_writes(points: DataFrame) -> DataFrame:
    """Deduplicate a write log, keeping the row with the highest ``write_id`` for each point."""
    return keep_last(points, POINT, "write_id")
