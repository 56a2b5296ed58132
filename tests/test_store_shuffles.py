"""Tests for publishing the measurement store with a single shuffle of the weather data."""

import re

import pytest

from loadloom import DEFAULT_PERIOD
from loadloom.operators.cleaning import keep_first_sorted
from loadloom.plans import store, store_sql
from loadloom.series import weather
from loadloom.workspace import scratch_table
from tests.support import (
    NAN,
    assert_same_table,
    get_physical_plan,
    run_sql,
    make_source_table,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_store_publish_shuffles_weather_once(spark, awkward_dir, monkeypatch):
    plans = []

    def scratch_table_spy(df, name):
        plans.append(get_physical_plan(df))
        return scratch_table(df, name)

    monkeypatch.setattr(weather, "_TASK_READINGS", 200)
    monkeypatch.setattr(store, "scratch_table", scratch_table_spy)
    points_df = store.store_publish(spark, awkward_dir)
    assert not re.search("Exchange .*city", plans[0])
    assert len(re.findall(r"Exchange \w+\(area#\d+, timestamp#", plans[0])) == 2
    assert_same_table(points_df, run_sql(store_sql.STORE_PUBLISH, awkward_dir))


def test_skewed_hours_are_deduplicated_first_and_partitions_scale_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr(weather, "_TASK_READINGS", 40)
    monkeypatch.setattr(weather, "_JOINED_READINGS", 10)
    skewed_hour = "2018-01-05 00:00:00"
    normal_hour = "2018-01-05 01:00:00"
    # Synthetic data: one skewed hour, exact duplicates, and null ids, keys and timestamps.
    readings = [(n, "AA", "a", skewed_hour, float(n)) for n in range(194)] + [
        (200, "AA", None, skewed_hour, 1.0),
        (201, None, "a", normal_hour, 2.0),
        (202, "AA", "a", normal_hour, NAN),
        (202, "AA", "a", normal_hour, NAN),
        (None, "AA", "A", normal_hour, 3.0),
        (None, "AA", "b", normal_hour, 4.0),
        (203, "AA", "a", None, 5.0),
    ]
    columns = ("row_id", "area", "city", "time", "temp")
    rows = [dict(zip(columns, row, strict=True)) for row in readings]
    raw_df = spark.createDataFrame(make_source_table("weather_raw", rows))
    with weather.one_shuffle_by_hour(raw_df, DEFAULT_PERIOD) as deduplicate:
        stations_df = weather.clean_stations(raw_df, DEFAULT_PERIOD, deduplicate)
        plan = get_physical_plan(stations_df)
        assert_same_table(
            stations_df,
            weather.clean_stations(raw_df, DEFAULT_PERIOD, keep_first_sorted),
        )
    assert re.search(r"Exchange .*city.*\n.*WindowGroupLimit .*Partial", plan)
    assert re.search(r"Exchange \w+\(area#\d+, timestamp#\d+, 20\)", plan)
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None),
    ) == ("8", None)
