"""Helpers for running Arrow functions on executors with bounded batch sizes."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.llm.arrays import lengths_to_offsets, run_offsets
from loadloom.session import configure
from loadloom.sources.filesystem import Location
from loadloom.workspace import get_job_dir

# Processing a batch of text can use up to 50 times its size in memory.
BATCH_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]

_PACKAGE = Path(__file__).parent.parent
_shipped_contexts = WeakSet()
_shipping_lock = threading.Lock()


def arrow_function(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` as a scalar Arrow UDF, which returns one value per input value."""

    def run(values: pa.Array) -> pa.Array:
        _release_memory()
        return func(values)

    _ship_package(spark)
    return F.arrow_udf(run, return_type)


def text_function(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an `arrow_function` that runs on `balanced_slices` of texts, which must be non-null."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = balanced_slices(texts, batch_bytes)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return arrow_function(spark, apply_in_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield dicts of column name to array."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            batch = (
                pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)
            )
            if batch.num_rows:
                yield batch
        _release_memory()

    _ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, output_schema)


def balanced_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return slices of roughly equal byte size, each at most ``batch_bytes`` plus one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    num_slices = -(-offsets[-1] // batch_bytes)
    boundaries = run_offsets(offsets[:-1] * num_slices // max(offsets[-1], 1))
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def text_batches(
    batches: Batches, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch using the `balanced_slices` of its ``text`` column."""
    for batch in batches:
        for row_slice in balanced_slices(batch["text"], batch_bytes):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key value spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def _release_memory() -> None:
    """Release unused memory from Arrow's pool so that NumPy and later tasks can use it."""
    pa.default_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so they don't need it installed."""
    context = configure(spark).sparkContext
    with _shipping_lock:
        # If the package is not a directory, it was imported from an archive submitted with the job.
        if context in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        target = Location(spark, get_job_dir(spark, None, f"{_PACKAGE.name}-tasks.zip"))
        target.create_bytes(buffer.getvalue())
        context.addPyFile(target.uri())
        _shipped_contexts.add(context)
