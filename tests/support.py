"""Shared test helpers."""

import csv
import io
import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from loadloom.session import temporary_settings as settings
from loadloom.sources.filesystem import Location
from loadloom.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_dataset_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def utc(iso_timestamp: str, hours: float = 0) -> datetime:
    """Parse an ISO timestamp as UTC and shift it by ``hours``."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC) + timedelta(
        hours=hours
    )


def records(df: DataFrame, *order: str) -> list[dict]:
    """Collect rows as dictionaries, with UTC timestamps regardless of the system time zone."""
    return (df.orderBy(*order) if order else df).toArrow().to_pylist()


def collect_tuples(df: DataFrame, *order: str) -> list[tuple]:
    """Collect rows as tuples; see `records`."""
    return [tuple(record.values()) for record in records(df, *order)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan, or the initial plan if the query has not been executed."""
    buffer = io.StringIO()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        with redirect_stdout(buffer):
            df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Inject a failure just before the ``number``-th commit file and expect the block to raise."""
    original_create_text = Location.create_text
    call_counter = count(1)

    def create_text_or_fail(location: Location, text: str) -> None:
        if next(call_counter) >= number:
            raise InterruptedError("stopped by the test")
        original_create_text(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Location, "create_text", create_text_or_fail)
        yield


def submit_test_jobs(
    request: pytest.FixtureRequest, run_job: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job(**params)`` per selected test in the module and yield futures by test name.

    For module-scoped fixtures. Small jobs mostly wait on Spark's scheduler, so run them concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {test.name: pool.submit(run_job, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


def read_csv_files(directory: Path, pattern: str = "*.csv") -> dict[Path, list[dict]]:
    """Read CSV files recursively with ``csv.DictReader`` and return their rows keyed by path."""
    rows_by_path = {}
    for path in sorted(directory.rglob(pattern)):
        with path.open(encoding="utf-8", newline="") as file:
            rows_by_path[path] = list(csv.DictReader(file))
    return rows_by_path


def write_files(directory: Path, contents: dict[str, str | None]) -> None:
    """Write each string to its relative path under ``directory`` without newline translation."""
    for path, content in contents.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes((content or "").encode())


def make_source_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source's schema, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((col_name, ARROW_TYPES[dtype]) for col_name, dtype in columns)
    )


def write_sources(directory: Path, **tables: list[dict]) -> str:
    """Write source tables as Parquet files to ``directory`` and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_source_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_table(table: pa.Table | DataFrame) -> pa.Table:
    """Strip time zones and nullability constraints, then sort by non-list columns, floats last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_list(dtype):
            return pa.list_(dtype.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    table = table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left.equals(right), f"values differ in {name}"
