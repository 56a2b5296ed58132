from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadloom.operators.cleaning import keep_last
from loadloom.plans import collection, collection_sql, store, store_sql
from loadloom.sources.deliveries import split_into_deliveries
from loadloom.sources.filesystem import Location
from loadloom.sources.measurement_store import (
    StoreMismatchError,
    unpivot_to_points,
    verify_points,
)
from loadloom.sources.stored_table import StoredTable
from loadloom.streaming import results_sql
from loadloom.streaming.points import store_upsert
from tests.support import (
    assert_same_table,
    run_sql,
    stopping_at_commit,
    collect_tuples,
    utc,
)

SCHEMA = "key string, version int"


def create_stored_table(spark, table_dir, max_layers):
    def get_latest_records(df):
        return keep_last(df, ["key"], "version")

    return StoredTable(
        spark,
        str(table_dir),
        SCHEMA,
        F.left("key", F.lit(1)),
        get_latest_records,
        max_layers,
    )


@pytest.mark.parametrize("max_layers", [1, 2, 8])
def test_merge_keeps_latest_version_without_rewriting_other_partitions(
    spark, tmp_path, max_layers
):
    table = create_stored_table(spark, tmp_path, max_layers)
    assert collect_tuples(table.read()) == []
    table.merge(
        spark.createDataFrame([("a1", 5), ("a2", 1), ("b1", 1)], SCHEMA), step=1
    )
    original_files = table.read(["b"]).inputFiles()
    for batch in ([("a1", 3), ("a1", 4)], [], [("a2", 2), ("c1", 1)], [("a2", 2)]):
        table.merge(spark.createDataFrame(batch, SCHEMA))

    assert collect_tuples(table.read(), "key") == [
        ("a1", 5),
        ("a2", 2),
        ("b1", 1),
        ("c1", 1),
    ]
    assert table.read(["b"]).inputFiles() == original_files
    assert len(table.read(["a"]).inputFiles()) <= max_layers
    assert table.progress() == {"step": 1}
    keys_df = spark.createDataFrame([("a2",), ("c1",)], "key string")
    assert collect_tuples(table.read(["a", "z"], keys_df)) == [("a2", 2)]


def test_superseded_folders_are_exactly_those_no_longer_read(spark, tmp_path):
    table = create_stored_table(spark, tmp_path, 1)
    for batch in ([("a1", 1), ("b1", 1)], [("a1", 2)]):
        table.merge(spark.createDataFrame(batch, SCHEMA))
    active_dirs = {Path.from_uri(file).parent for file in table.read().inputFiles()}
    superseded_dirs = set(map(Path, table.superseded_folders()))
    assert len(superseded_dirs) == 2
    assert superseded_dirs == set(tmp_path.glob("data/*/part=*")) - active_dirs


def test_interrupted_merge_preserves_previous_state(spark, tmp_path):
    table = create_stored_table(spark, tmp_path, 1)
    table.merge(spark.createDataFrame([("a1", 1)], SCHEMA), step=1)
    with stopping_at_commit(1):
        table.merge(spark.createDataFrame([("a1", 2), ("b1", 2)], SCHEMA), step=2)
    assert (collect_tuples(table.read()), table.progress()) == (
        [("a1", 1)],
        {"step": 1},
    )


def test_open_table_discovers_new_commits_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    writer, reader = (create_stored_table(spark, tmp_path, 8) for _ in range(2))
    for step in (1, 2, 3):
        writer.merge(spark.createDataFrame([("a1", step)], SCHEMA), step=step)
    monkeypatch.delattr(Location, "names")
    assert (collect_tuples(reader.read()), reader.progress()) == (
        [("a1", 3)],
        {"step": 3},
    )


def test_existing_commit_is_never_overwritten(spark, tmp_path):
    commit = Location(spark, f"{tmp_path}/1.json")
    commit.create_text("früh")
    with pytest.raises(FileExistsError):
        commit.create_text("spät")
    assert commit.read_text() == "früh"


def test_deliveries_cover_pending_rows_exactly_once(spark):
    df = spark.range(100).select((F.col("id") * F.col("id") + 2**60).alias("id"))
    deliveries = split_into_deliveries(df, "id", 3, after=2**60)
    ids_by_delivery = [
        [row_id for (row_id,) in collect_tuples(delivery.rows, "id")]
        for delivery in deliveries
    ]
    assert [len(ids) > 25 for ids in ids_by_delivery] == [True] * 3
    assert sum(ids_by_delivery, []) == [n * n + 2**60 for n in range(1, 100)]
    assert split_into_deliveries(df, "id", 3, after=deliveries[-1].last_id) == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (store_upsert, results_sql.STORE_UPSERT),
        (collection.weather_refresh_merge, collection_sql.WEATHER_REFRESH_MERGE),
    ],
    ids=["upsert", "refresh"],
)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, job, statement
):
    with stopping_at_commit(2):
        job(spark, awkward_dir, tmp_path)
    for _ in range(2):
        assert_same_table(
            job(spark, awkward_dir, tmp_path), run_sql(statement, awkward_dir)
        )


def test_store_publish_round_trips_and_preserves_other_measurements(
    spark, awkward_dir, tmp_path
):
    n_points = store.store_publish(
        spark, awkward_dir, tmp_path, measurement="2"
    ).count()
    for _ in range(2):
        store.store_publish(spark, awkward_dir, tmp_path)
    store_dir = f"{tmp_path}/store_publish"
    assert (
        spark.read.parquet(f"{store_dir}/measurements.parquet").count() == 2 * n_points
    )

    time_range = {"start": utc("2019-01-01"), "stop": utc("2019-01-02")}
    wide_df = store.store_feature_table(spark, store_dir, **time_range)
    points_df = unpivot_to_points(wide_df, "features_hourly", wide_df.columns[2:])
    expected_sql = f"FROM ({store_sql.STORE_PUBLISH}) WHERE _time::DATE = '2019-01-01'"
    assert_same_table(points_df, run_sql(expected_sql, awkward_dir))


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("_field != 'a'"),
        lambda df: df.limit(0),
        lambda df: df.union(df.limit(1)),
        lambda df: df.union(df.withColumn("area", F.lit("other"))),
        lambda df: df.withColumn("_value", F.col("_value") + 1e-9),
    ],
    ids=["lost field", "lost hour", "doubled", "foreign", "changed"],
)
def test_verify_points_detects_any_mismatch(spark, damage):
    df = spark.createDataFrame(
        [("AA", utc("2019-01-01"), 1, 2.0), ("AA", utc("2019-01-02"), None, None)],
        "area string, timestamp timestamp, a int, b double",
    )
    points_df = unpivot_to_points(df, "m", ["a", "b"])
    verify_points(points_df, df, ["a", "b"])
    with pytest.raises(StoreMismatchError):
        verify_points(damage(points_df), df, ["a", "b"])
