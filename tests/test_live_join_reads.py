"""Test scan counts and incremental updates of the streaming energy and weather joins."""

import pytest
from pyspark.sql import functions as F

from loadloom import DEFAULT_PERIOD
from loadloom.jobs import JOBS
from loadloom.plans.features import RAW_SOURCES
from loadloom.sources import stored_table
from loadloom.sources.tables import read_tables
from loadloom.streaming.joined import LiveFeatures, LiveLoadWeather, union_sources
from loadloom.streaming.live import DEFAULT_SIZING
from tests.support import (
    NAN,
    get_physical_plan,
    make_source_table,
    collect_tuples,
    utc,
    write_sources,
)

HOUR = "2018-01-05 00:00:00"
NEXT_HOUR = "2018-01-05 01:00:00"

# Synthetic rows with null ids, keys and timestamps, duplicates, and one malformed timestamp.
EDGE_CASE_ENERGY_ROWS = [
    dict(zip(("row_id", "area", "utc_timestamp", "load_actual"), row, strict=True))
    for row in [
        (1, "AA", HOUR, 10.0),
        (1, "AA", HOUR, 10.0),
        (2, None, HOUR, 20.0),
        (3, "AA", None, 30.0),
        (4, "AA", NEXT_HOUR, NAN),
        (5, "AA", HOUR, 50.0),
        (None, "AA", HOUR, 60.0),
    ]
]
EDGE_CASE_WEATHER_ROWS = [
    dict(zip(("row_id", "area", "city", "time", "temp"), row, strict=True))
    for row in [
        (1, "AA", "a", HOUR, 1.0),
        (1, "AA", "a", HOUR, 1.0),
        (2, None, "a", HOUR, 9.0),
        (3, "AA", None, HOUR, 3.0),
        (4, "AA", "A", HOUR, 9.0),
        (5, "AA", "b", "soon", 9.0),
    ]
]


def write_edge_case_sources(source_dir, energy_rows, weather_rows) -> str:
    return write_sources(
        source_dir,
        energy_raw=energy_rows,
        weather_raw=weather_rows,
        sun_daily=[],
        holidays_raw=[],
    )


def test_deliveries_do_not_rescan_batch(spark, tmp_path):
    source_dir = write_edge_case_sources(
        tmp_path / "in", EDGE_CASE_ENERGY_ROWS, EDGE_CASE_WEATHER_ROWS
    )
    energy, weather, sun, holidays = read_tables(spark, source_dir, *RAW_SOURCES)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_row():
        rows_scanned.add(1)
        return True

    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    live = LiveFeatures(
        spark, f"{tmp_path}/out", sun, holidays, DEFAULT_PERIOD, 3, DEFAULT_SIZING
    )
    live.apply(union_sources(energy, weather).filter(count_row_udf()), 0)
    assert live.result.progress() == {
        "batch": 2,
        "arrival": 0,
        "energy": 5,
        "weather": 5,
    }
    # One scan to split each of the two sources, plus one to copy the batch.
    assert rows_scanned.value == 3 * (
        len(EDGE_CASE_ENERGY_ROWS) + len(EDGE_CASE_WEATHER_ROWS)
    )


@pytest.mark.parametrize(
    ("weather", "temp_c"), [(EDGE_CASE_WEATHER_ROWS, 2.0), ([], None)]
)
def test_feature_table_handles_invalid_rows_and_empty_source(
    spark, tmp_path, weather, temp_c
):
    features_df = JOBS["features_incremental_refresh"](
        spark, write_edge_case_sources(tmp_path, EDGE_CASE_ENERGY_ROWS, weather)
    )
    assert collect_tuples(
        features_df.select("area", "timestamp", "load_mw", "temp_c"), "timestamp"
    ) == [
        ("AA", utc(HOUR), 10.0, temp_c),
        ("AA", utc(NEXT_HOUR), None, None),
    ]


def create_batch_df(spark, energy_rows, weather_rows):
    return union_sources(
        spark.createDataFrame(make_source_table("energy_raw", energy_rows)),
        spark.createDataFrame(make_source_table("weather_raw", weather_rows)),
    )


def test_first_batch_scans_each_layer_once(spark, tmp_path, monkeypatch):
    live = LiveLoadWeather(spark, str(tmp_path), DEFAULT_PERIOD, DEFAULT_SIZING)
    plans = []
    original_within_bounds = stored_table._within_bounds_of

    def capture_plan(keys):
        plans.append(get_physical_plan(keys))
        return original_within_bounds(keys)

    monkeypatch.setattr(stored_table, "_within_bounds_of", capture_plan)
    monkeypatch.setattr(
        live.result, "merge_unique", lambda df, **_: plans.append(get_physical_plan(df))
    )
    live.apply(create_batch_df(spark, EDGE_CASE_ENERGY_ROWS, EDGE_CASE_WEATHER_ROWS), 0)
    assert [plan.count("FileScan") for plan in plans] == [0, 2]


@pytest.mark.parametrize("task_rows", [100, 1], ids=["even", "crowded"])
def test_late_rows_rewrite_only_affected_hours(spark, tmp_path, monkeypatch, task_rows):
    monkeypatch.setattr(stored_table, "TASK_ROWS", task_rows)
    live = LiveLoadWeather(spark, str(tmp_path), DEFAULT_PERIOD, DEFAULT_SIZING)
    live.apply(create_batch_df(spark, EDGE_CASE_ENERGY_ROWS, EDGE_CASE_WEATHER_ROWS), 0)
    # The stored NEXT_HOUR row falls between these two timestamps and must not be rewritten.
    late_rows = [
        {"row_id": 0, "area": "AA", "city": "a", "time": HOUR, "temp": 5.0},
        {
            "row_id": 9,
            "area": "AA",
            "city": "a",
            "time": "2018-01-05 02:00:00",
            "temp": 9.0,
        },
    ]
    live.apply(create_batch_df(spark, [], late_rows), 1)
    result_df = live.result.read().select(
        "area", "timestamp", "n_stations", "temp_c", "batch"
    )
    assert collect_tuples(result_df, "timestamp") == [
        ("AA", utc(HOUR), 2, 4.0, 1),
        ("AA", utc(NEXT_HOUR), 0, None, 0),
    ]
