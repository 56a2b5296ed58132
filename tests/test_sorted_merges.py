"""Tests for merging a batch into a stored table with a single shuffle."""

from functools import partial
from threading import Lock

import pytest
from pyspark.sql import functions as F

from loadloom.forecasting.model import BoostingParams
from loadloom.jobs import JOBS
from loadloom.operators.cleaning import keep_first, keep_first_sorted
from loadloom.sources import stored_table
from tests.support import assert_same_table, get_physical_plan


@pytest.fixture
def layer_shuffles(monkeypatch):
    """Record the shuffle count of each layer write, keyed by table name."""
    counts_by_table = {}
    original_writer = stored_table.table_writer
    explain_lock = Lock()

    def counting_writer(df, folder, *args, rebalance=True, **kwargs):
        with explain_lock:
            n_shuffles = (
                get_physical_plan(df).count("Exchange hashpartitioning") + rebalance
            )
        counts_by_table.setdefault(folder.split("/")[-3], []).append(n_shuffles)
        return original_writer(df, folder, *args, rebalance=rebalance, **kwargs)

    monkeypatch.setattr(stored_table, "table_writer", counting_writer)
    return counts_by_table


@pytest.mark.parametrize(("task_rows", "shuffles"), [(100, 1), (10, 2)])
def test_merge_sorted_deduplicates_before_shuffle_only_if_series_exceeds_task_size(
    spark, tmp_path, monkeypatch, layer_shuffles, task_rows, shuffles
):
    monkeypatch.setattr(stored_table, "TASK_ROWS", task_rows)
    df = spark.range(900).selectExpr(
        "nullif(id % 11, 0) AS series", "id % 8 AS hour", "id"
    )
    deduplicate = partial(keep_first, keys=["series", "hour"], order="id")
    table = stored_table.StoredTable(
        spark,
        f"{tmp_path}/table",
        df.schema.toDDL(),
        F.col("hour") % 2,
        deduplicate,
        series=["series"],
    )
    table.merge_sorted(df.union(df), keep_first_sorted, ["series", "hour"], "id")
    assert layer_shuffles == {"table": [shuffles]}
    assert_same_table(table.read(), deduplicate(df))


@pytest.mark.parametrize(
    ("name", "options", "tables"),
    [
        ("stream_load_weather_join", {}, ["energy", "stations"]),
        (
            "continuous_retraining",
            {"boosting": BoostingParams(trees=1, depth=1)},
            ["points"],
        ),
        (
            "stream_model_scoring",
            {"boosting": BoostingParams(trees=1, depth=1)},
            ["points"],
        ),
    ],
)
def test_streaming_jobs_shuffle_readings_once(
    spark, awkward_dir, monkeypatch, layer_shuffles, name, options, tables
):
    def abort_read(table, partitions, keys):
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(stored_table.StoredTable, "read_around", abort_read)
    with pytest.raises(Exception, match="stopped by the test"):
        JOBS[name](spark, awkward_dir, **options)
    assert layer_shuffles == dict.fromkeys(tables, [1])
