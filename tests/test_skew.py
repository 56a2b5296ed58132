"""Data skew tests: a hot key with a third or more of the rows must be split across tasks."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loadloom.plans import provider, provider_sql
from loadloom.sources import csv_files
from loadloom.sources.arrivals import arrivals
from loadloom.sources.stored_table import StoredTable
from loadloom.sources.tables import read_table
from loadloom.sources.weather_service import validate_responses
from loadloom.workspace import MAX_SIZED_TASKS, get_task_count
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_table,
    get_physical_plan,
    run_sql,
    settings,
    collect_tuples,
    write_sources,
)

# Lower the AQE thresholds so that kilobytes of test data are handled like gigabytes.
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def test_duplicate_writes_are_replayed_in_evenly_sized_files(spark, awkward, tmp_path):
    source_dir = write_sources(
        tmp_path / "in", measurements=awkward["measurements"][:1] * 900
    )
    arrivals(spark, source_dir, "measurements", f"{tmp_path}/out")
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/**/part-*.parquet")
    ]
    assert sum(row_counts) == 900
    assert max(row_counts) < 900 / 4


def test_duplicate_responses_are_parsed_by_multiple_tasks(spark, awkward, tmp_path):
    source_dir = write_sources(
        tmp_path, weather_responses=awkward["weather_responses"][:1] * 80
    )
    validated_df = validate_responses(
        read_table(spark, source_dir, "weather_responses")
    )
    partition_counts_df = (
        validated_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(n for _, n in collect_tuples(partition_counts_df)) < 80 / 4


def test_hot_stored_table_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "id bigint", F.col("id") % 3, lambda df: df
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        table.merge(spark.range(30_000, numPartitions=8))
    assert table.read(["0"]).count() == 10_000
    assert len(table.read(["0"]).inputFiles()) >= 4


def test_worst_forecast_hours_uses_skew_join_for_hot_weather_key(spark, tmp_path):
    hot_key = {
        "area": "AA",
        "utc_timestamp": "2019-01-01T00:00:00Z",
        "time": "2019-01-01 00:00:00",
    }
    energy_row = hot_key | {"row_id": 1, "load_actual": 900.0, "load_forecast": 100.0}
    source_dir = write_sources(tmp_path, energy_raw=[energy_row], holidays_raw=[])
    weather_rows = [
        hot_key | {"row_id": n, "city": "ort", "temp": n / 7} for n in range(8000)
    ]
    weather_df = read_table(
        spark, write_sources(tmp_path / "one", weather_raw=weather_rows), "weather_raw"
    )
    weather_df.repartition(8).write.parquet(f"{source_dir}/weather_raw.parquet")

    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        worst_hours_df = provider.worst_forecast_hours(spark, source_dir)
        assert_same_table(
            worst_hours_df, run_sql(provider_sql.WORST_FORECAST_HOURS, source_dir)
        )
    assert "skew=true" in get_physical_plan(worst_hours_df)


def test_large_csv_file_stays_distributed_without_broadcast_joins(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(30_000))
    )
    with settings(
        spark, LOW_SKEW_THRESHOLD_CONF | {"spark.sql.files.maxPartitionBytes": "4k"}
    ):
        folder = csv_files.CsvFolder(spark, str(tmp_path))
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            partition_counts_df = (
                folder.lines(folder.files).groupBy(F.spark_partition_id()).count()
            )
            row_counts = [n for _, n in collect_tuples(partition_counts_df)]
    assert sum(row_counts) == 30_000 and max(row_counts) < 30_000 / 2


def test_large_embedded_csv_is_parsed_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 100)
    files = [
        ("large", "n\n" + "\n".join(map(str, range(1, 30_000)))),
        ("small", "n\n1"),
    ]
    table = csv_files.CsvTable(
        spark.createDataFrame(files, "path string, content string")
    )
    numbered_df = table.lines(table.files).filter("origin.number = cells[0]")
    row_counts = [
        n
        for _, n in collect_tuples(numbered_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(row_counts) == 30_000 and max(row_counts) < 30_000 / 4


def test_task_count_scales_with_workload_between_session_default_and_cap(spark):
    assert get_task_count(spark, 5, per_task=100) == get_task_count(spark)
    assert get_task_count(spark, 100_001, per_task=100) == 1001
    assert get_task_count(spark, 10**15, per_task=100) == MAX_SIZED_TASKS
