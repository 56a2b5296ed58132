"""Utilities for intermediate storage, partitioning and concurrent Spark actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

MAX_CONCURRENT_ACTIONS = 4
MAX_BROADCAST_ROWS = 250_000
# Above this task count, tracking shuffle blocks costs more than letting tasks spill.
MAX_SIZED_TASKS = 50_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: the session's ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="loadloom-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def get_job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's path under ``output_dir``, or under a new shared run directory if unset."""
    if output_dir is None:
        output_dir = f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
    job_dir = f"{str(output_dir).rstrip('/')}/{job_name}"
    log.info("%s writes to %s", job_name, job_dir)
    return job_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet so that readers of wide rows benefit from column pruning."""
    spark = df.sparkSession
    path = get_job_dir(spark, None, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for a join, with a broadcast hint if it is small enough."""
    stored_df = materialize(df)
    return (
        stored_df.hint("broadcast")
        if stored_df.count() <= MAX_BROADCAST_ROWS
        else stored_df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def get_task_count(spark: SparkSession, total_work: int = 0, per_task: int = 1) -> int:
    """Return the task count for a workload whose size Spark cannot estimate.

    Uses the larger of the default parallelism and the configured shuffle partition count.
    Passing ``total_work`` can raise the count so that each task handles about ``per_task`` units.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    required_tasks = min(-(-total_work // per_task), MAX_SIZED_TASKS)
    return max(
        spark.sparkContext.defaultParallelism, shuffle_partitions, required_tasks
    )


def repartition_for_expansion(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that expands each row into many.

    The partition count is explicit because adaptive query execution sizes partitions by input
    bytes, which do not reflect the expansion that follows.
    """
    return df.repartition(get_task_count(df.sparkSession), *keys)


def repartition_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition documents for expensive parsing, unless there is at least one file per core.

    ``keys`` must be unique. Without keys, round-robin partitioning spreads duplicates as well.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # Take the length of the JVM array to avoid transferring the file paths to Python.
    n_files = len(df._jdf.inputFiles())
    return df if n_files >= n_cores else repartition_for_expansion(df, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
