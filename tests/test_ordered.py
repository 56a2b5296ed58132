"""Test block-wise operators against Python loops, with blocks much shorter than lags and gaps."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from loadloom.functions.times import HOUR_MICROS, time_block
from loadloom.operators import ordered
from tests.support import collect_tuples, utc

LAGS = {"one": 1, "many": 30}
BLOCK_DURATIONS = [timedelta(hours=1), timedelta(hours=100), ordered.BLOCK_DURATION]


@pytest.fixture(scope="module")
def series():
    rng = random.Random(1)
    hours = [
        n / 2 for n in (*range(-300, 400), *range(9000, 9030), *range(50_000, 50_300))
    ]
    return {
        key: [
            (utc("1970-01-01", hour), rng.choice((None, rng.random(), rng.random())))
            for hour in sorted(rng.sample(hours, size))
        ]
        for key, size in (("dense", 950), ("single", 1), ("sparse", 60))
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    data = [(key, *point) for key, points in series.items() for point in points]
    random.Random(2).shuffle(data)
    return spark.createDataFrame(data, "key string, timestamp timestamp, x double")


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_row_lags(rows, series, block):
    expected = [
        (key, *point, *(points[i - n][1] if i >= n else None for n in LAGS.values()))
        for key, points in series.items()
        for i, point in enumerate(points)
    ]
    lagged_df = ordered.with_row_lags(rows, ["key"], "x", LAGS, block)
    assert collect_tuples(lagged_df, "key", "timestamp") == expected


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_time_lags(rows, series, block):
    expected = [
        (
            key,
            time,
            x,
            *(dict(points).get(time - timedelta(hours=n)) for n in LAGS.values()),
        )
        for key, points in series.items()
        for time, x in points
    ]
    lagged_df = ordered.with_time_lags(rows, ["key"], "x", LAGS, block)
    assert collect_tuples(lagged_df, "key", "timestamp") == expected


def test_row_lags_without_keys_treat_input_as_one_series(rows, series):
    lagged_df = ordered.with_row_lags(
        rows.filter("key = 'dense'"), [], "x", {"one": 1}, BLOCK_DURATIONS[1]
    )
    values = [x for _, x in series["dense"]]
    assert [row[-1] for row in collect_tuples(lagged_df, "timestamp")] == [
        None,
        *values[:-1],
    ]


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_positions_and_totals(rows, series, block):
    expected = [
        (key, *point, position, len(points))
        for key, points in series.items()
        for position, point in enumerate(points, start=1)
    ]
    numbered_df = ordered.with_position(
        rows,
        ["key"],
        "timestamp",
        time_block("timestamp", block),
        {"n": (F.sum, F.lit(1))},
    )
    assert collect_tuples(numbered_df, "key", "timestamp") == expected


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_running_max(rows, series, block):
    expected = [
        max((x for _, x in points[: i + 1] if x is not None), default=None)
        for points in series.values()
        for i in range(len(points))
    ]
    block_col = time_block("timestamp", block)
    running_max_df = ordered.with_running_max(
        rows, ["key"], "timestamp", block_col, "x", "highest"
    )
    assert [
        row[-1] for row in collect_tuples(running_max_df, "key", "timestamp")
    ] == expected


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_merge_spans_builds_consecutive_runs(rows, series, block):
    expected = []
    for key, points in series.items():
        for time, _ in points:
            if (
                expected
                and expected[-1][0] == key
                and time - expected[-1][2] <= timedelta(hours=1)
            ):
                expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
            else:
                expected.append((key, time, time, 1))
    spans_df = rows.selectExpr(
        "key", "timestamp first_time", "timestamp last_time", "1 n"
    )
    runs_df = ordered.merge_spans(
        spans_df, ["key"], lambda gap: gap <= HOUR_MICROS, block
    )
    assert collect_tuples(runs_df, "key", "first_time") == expected


def test_merge_spans_merges_nested_spans(spark):
    hour_ranges = [(0, 500), (3, 4), (300, 301), (400, 401), (501, 502), (504, 505)]
    spans_df = spark.createDataFrame(
        [
            ("a", utc("2019-01-01", first), utc("2019-01-01", last), 1)
            for first, last in hour_ranges
        ],
        "key string, first_time timestamp, last_time timestamp, n int",
    )
    runs_df = ordered.merge_spans(
        spans_df, ["key"], lambda gap: gap <= HOUR_MICROS, BLOCK_DURATIONS[1]
    )
    assert [run[-1] for run in collect_tuples(runs_df, "first_time")] == [5, 1]


def test_top_n_per_key(rows, series):
    top_rows = collect_tuples(
        ordered.top_n_per_key(rows, ["key"], [F.desc("timestamp")], 3), "key", "rank"
    )
    actual = {
        key: [row[1:3] for row in group]
        for key, group in groupby(top_rows, lambda row: row[0])
    }
    assert actual == {key: points[::-1][:3] for key, points in series.items()}


def test_fill_gaps_is_per_key_and_idempotent(spark):
    values = [("a", None), ("a", 5), ("a", None), ("a", 7), ("a", None), ("b", None)]
    numbered_rows = [(n, *value) for n, value in enumerate(values)]
    input_df = spark.createDataFrame(numbered_rows, "n int, key string, x int")

    def apply_fills(*fill_funcs):
        filled_df = input_df
        for fill_func in fill_funcs:
            filled_df = fill_func(filled_df, ["key"], "n", ["x"])
        return [row[-1] for row in collect_tuples(filled_df, "n")]

    assert apply_fills(ordered.fill_gaps) == [5, 5, 5, 7, 7, None]
    assert apply_fills(ordered.fill_gaps, ordered.fill_gaps) == apply_fills(
        ordered.fill_gaps
    )
