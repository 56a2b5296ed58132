"""Tests for the optimizations that limit shuffle size and prevent spills in the hourly jobs."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadloom.jobs import JOBS
from loadloom.operators.cleaning import keep_first, keep_first_sorted, keep_last
from loadloom.sources import measurement_store, stored_table
from loadloom.sources.tables import read_table
from loadloom.streaming.joined import LiveLoadWeather
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_table,
    get_physical_plan,
    settings,
    collect_tuples,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_readings_use_small_input_splits_unless_configured(spark, awkward_dir):
    session = spark.newSession()
    read_table(session, awkward_dir, "holidays_raw")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    read_table(session, awkward_dir, "measurements")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "8m"
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    read_table(session, awkward_dir, "weather_raw")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_keep_first_sorted_matches_keep_first_and_deduplicates_before_shuffle(spark):
    df = spark.range(90).selectExpr(
        "nullif(id % 7, 0) AS key", "id", "nullif(id % 3, 1) AS x"
    )
    duplicated_df = df.union(df)
    deduped_df = keep_first_sorted(duplicated_df, ["key"], "id")
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(deduped_df)
    )
    assert_same_table(deduped_df, keep_first(duplicated_df, ["key"], "id"))


def test_large_month_partition_is_published_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(measurement_store, "_TASK_POINTS", 500)
    df = spark.range(5000).selectExpr(
        "'AA' AS area", "timestamp_seconds(id) AS timestamp", "id AS a", "-id AS b"
    )
    measurement_store.publish_points(df, str(tmp_path), "m", ["a", "b"])
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(row_counts) == 10_000 and max(row_counts) < 1000


def create_layered_table(spark, table_dir) -> tuple[stored_table.StoredTable, list]:
    """Return a table where only series b spans two layers, and a list of its resolver's inputs."""
    schema = "series string, hour int, version int"
    resolved_rows = []

    def get_latest_records(df):
        resolved_rows.extend(collect_tuples(df, *df.columns))
        return keep_last(df, ["series", "hour"], "version")

    day = F.floor(F.col("hour") / 24)
    table = stored_table.StoredTable(
        spark, str(table_dir), schema, day, get_latest_records, series=["series"]
    )
    for batch in (
        [("a", 1, 1), ("b", 1, 1), ("b", 2, 1)],
        [("b", 1, 2), ("c", 1, 2), ("d", 1, 2)],
    ):
        table.merge_unique(spark.createDataFrame(batch, schema))
    return table, resolved_rows


@pytest.mark.parametrize(("limit", "shuffled"), [(1, "b"), (0, "abcd")])
def test_read_deduplicates_only_multi_layer_series_within_broadcast_limit(
    spark, tmp_path, monkeypatch, limit, shuffled
):
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_STRETCHES", limit)
    table, resolved_rows = create_layered_table(spark, tmp_path)
    expected = [("a", 1, 1), ("b", 1, 2), ("b", 2, 1), ("c", 1, 2), ("d", 1, 2)]
    assert collect_tuples(table.read(), "series", "hour") == expected
    assert {series for series, _, _ in resolved_rows} == set(shuffled)


def test_read_around_excludes_unrequested_series(spark, tmp_path):
    table, resolved_rows = create_layered_table(spark, tmp_path)
    keys_df = spark.createDataFrame([("b", 1), ("d", 1)], "series string, hour int")
    assert collect_tuples(table.read_around(["0"], keys_df), "series") == [
        ("b", 1, 2),
        ("d", 1, 2),
    ]
    assert resolved_rows == [("b", 1, 1), ("b", 1, 2)]
    assert collect_tuples(table.read_around([], keys_df.limit(0))) == []


@pytest.mark.parametrize("name", ["weather_refresh_merge", "store_upsert"])
def test_single_layer_series_are_read_without_shuffle(spark, awkward_dir, name):
    assert re.search(
        "BroadcastHashJoin .*LeftAnti",
        get_physical_plan(JOBS[name](spark, awkward_dir)),
    )


def test_first_batch_reads_stored_stations_without_shuffle(
    spark, awkward_dir, monkeypatch
):
    plans = []

    def capture_plan_and_abort(self, hours, stations):
        plans.append(get_physical_plan(stations))
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(LiveLoadWeather, "combine", capture_plan_and_abort)
    with settings(spark, NO_BROADCAST_CONF), pytest.raises(
        Exception, match="stopped by the test"
    ):
        JOBS["stream_load_weather_join"](spark, awkward_dir)
    assert "FileScan" in plans[0] and "Exchange hashpartitioning" not in plans[0]


def assert_weather_shuffle_is_minimal(df) -> None:
    """Assert that the plan deduplicates map-side and shuffles no per-measure row id or count."""
    plan = get_physical_plan(df)
    assert re.search(r"Exchange .*city.*\n.*WindowGroupLimit .*Partial", plan)
    assert not re.search(r"Exchange .*\n.*partial_(avg|min_by)\(temp_c", plan)


def test_feature_table_minimizes_weather_shuffle(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "loadloom.plans.features.publish_features", lambda df, folder: df
    )
    assert_weather_shuffle_is_minimal(JOBS["features_hourly"](spark, awkward_dir))


@pytest.mark.parametrize("name", ["weather_city_hourly", "weather_mean_hourly"])
def test_hourly_series_minimize_weather_shuffle(spark, awkward_dir, monkeypatch, name):
    def check_plan_and_abort(df, folder, **kwargs):
        assert_weather_shuffle_is_minimal(df)
        raise InterruptedError

    monkeypatch.setattr("loadloom.plans.hourly.publish", check_plan_and_abort)
    with pytest.raises(InterruptedError):
        JOBS[name](spark, awkward_dir)


def test_feature_coverage_minimizes_weather_shuffle(spark, awkward_dir):
    assert_weather_shuffle_is_minimal(JOBS["feature_coverage"](spark, awkward_dir))
