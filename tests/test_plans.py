"""Test physical plan properties that matter at cluster scale but do not show on small data."""

import inspect
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from loadloom import DEFAULT_PERIOD, Period
from loadloom.functions.times import month_label, parse_instant
from loadloom.jobs import JOBS
from loadloom.operators.ordered import with_range_slice
from loadloom.plans import features, provider, store
from loadloom.series.energy import clean_energy
from loadloom.workspace import materialize, get_shared_dir
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_table,
    get_physical_plan,
    records,
    settings,
    collect_tuples,
    utc,
    write_sources,
)

# Jobs that neither write output nor fit a model are lazy, so the returned plan covers their work.
LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if not {"output_dir", "boosting"} & inspect.signature(job).parameters.keys()
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_jobs_avoid_cross_joins_and_single_partition_sorts(spark, awkward_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    # Only the partial results of a global aggregate may be shuffled to a single partition.
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node
    assert plan.count("BroadcastExchange") == (name == "place_sun_times")


def test_feature_table_scans_each_source_once_with_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(
        features.build_features(spark, awkward_dir, DEFAULT_PERIOD)
    )
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schemas) == len(features.RAW_SOURCES)
    for unused in (
        "price_day_ahead",
        "cet_cest_timestamp",
        "snow",
        "province",
        "holiday_name",
    ):
        assert not any(unused in schema for schema in schemas)


def test_deduplication_uses_partial_aggregation_before_first_shuffle(
    spark, awkward_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            features.build_features(spark, awkward_dir, DEFAULT_PERIOD)
        )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(.*\n(.*)", plan)
    assert (
        sum(
            "HashAggregate" in line and "partial_min_by" in line
            for line in shuffle_inputs
        )
        == 3
    )
    assert "SortAggregate" not in plan


def test_detailed_features_share_one_shuffle_for_both_daily_joins(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        df = features.build_detailed_features(
            spark, awkward_dir, DEFAULT_PERIOD, "Europe/Vienna"
        )
        plan = get_physical_plan(df)
    plan_above_hourly_join, *_ = re.split(r"SortMergeJoin \[area#\d+, timestamp#", plan)
    assert plan_above_hourly_join.count("SortMergeJoin") == 2
    assert plan_above_hourly_join.count("Exchange") == 1


def test_positions_and_offsets_share_one_scan(spark, awkward_dir):
    df = provider.forecast_residuals(spark, awkward_dir)
    df.collect()
    assert get_physical_plan(df).count("FileScan") == 1


def test_time_range_is_pushed_down_to_write_log_scan(spark, awkward_dir):
    plan = get_physical_plan(store.store_feature_table(spark, awkward_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    for condition in (
        "EqualTo(_measurement,",
        "GreaterThanOrEqual(_time,",
        "LessThan(_time,",
    ):
        assert condition in pushed_filters
    assert plan.count("Exchange") == 1


def test_time_range_prunes_published_store_partitions(spark, awkward_dir, tmp_path):
    store.store_publish(
        spark, awkward_dir, tmp_path, Period(date(2018, 12, 30), date(2019, 1, 2))
    )
    hourly_df = store.store_feature_table(
        spark, tmp_path / "store_publish", start=utc("2019-01-01")
    )
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\], PushedFilters", get_physical_plan(hourly_df)
    )
    assert "_measurement" in partition_filters and ">= 2019-01" in partition_filters


def test_period_prunes_monthly_partitions_of_raw_data(spark, awkward_dir, tmp_path):
    raw_df = spark.read.parquet(f"{awkward_dir}/energy_raw.parquet")
    with_month_df = raw_df.withColumn(
        "utc_month", month_label(parse_instant("utc_timestamp"))
    )
    with_month_df.write.partitionBy("utc_month").parquet(f"{tmp_path}/raw")
    january = Period(date(2019, 1, 1), date(2019, 1, 31))
    hourly_df = clean_energy(spark.read.parquet(f"{tmp_path}/raw"), january)
    assert (
        ">= 2019-01"
        in re.search(
            r"PartitionFilters: \[(.*?)\], Pushed", get_physical_plan(hourly_df)
        )[1]
    )
    assert_same_table(hourly_df, clean_energy(raw_df, january))


def test_range_slices_are_balanced_with_skewed_keys_and_sparse_ids(spark):
    skewed_df = spark.range(9000).select(
        F.when(F.col("id") < 6000, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("key"),
        F.xxhash64("id").alias("row_id"),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sliced_df = with_range_slice(skewed_df, "key", "row_id")
    assert (
        max(n for _, n in collect_tuples(sliced_df.groupBy("slice").count()))
        < 2 * 9000 / 8
    )
    slice_ids = [row["slice"] for row in records(sliced_df, "key", "row_id")]
    assert slice_ids == sorted(slice_ids)


def test_materialize_checkpoints_to_shared_dir_and_truncates_lineage(spark, tmp_path):
    write_sources(tmp_path, place_files=[{"area": "AA"}])
    df = materialize(
        spark.read.parquet(f"{tmp_path}/place_files.parquet").select("area")
    )
    write_sources(tmp_path, place_files=[{"area": "changed"}])
    assert collect_tuples(df) == [("AA",)]
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
