"""Test timestamp bitmask operations against Python sets."""

import random
from itertools import groupby

import pytest

from loadloom.operators.instants import (
    build_time_bitmasks,
    masks_to_runs,
    subtract_masks,
    union_masks,
)
from tests.support import collect_tuples, utc

EPOCH = "1970-01-01"

# Hours since the epoch. Masks start at multiples of 64, so these cover their first and last bits.
SETS = {
    "full": set(range(-64, 128)),
    "all but the first": set(range(1, 64)),
    "all but the last": set(range(63)),
    "ends": {0, 63, 64},
    "off the hour": {0.5, 1, 1.5, 2.5, 63.5, 64.5},
    "scattered": set(random.Random(3).sample(range(-200, 200), 250)),
}


@pytest.fixture(scope="module")
def masks_of(spark):
    def build_masks(hours_by_key):
        rows = [
            (key, utc(EPOCH, hour))
            for key, hours in hours_by_key.items()
            for hour in [*hours] * 2
        ]
        df = spark.createDataFrame(rows, "key string, timestamp timestamp")
        return build_time_bitmasks(df, ["key"])

    return build_masks


def expected_runs_within_masks(hours_by_key):
    expected = []
    for key, hours in hours_by_key.items():
        indexed_hours = enumerate(sorted(hours, key=lambda hour: (hour % 1, hour)))
        for _, run in groupby(
            indexed_hours, lambda entry: (entry[1] - entry[0], entry[1] // 64)
        ):
            run_hours = [hour for _, hour in run]
            expected.append(
                (
                    key,
                    utc(EPOCH, run_hours[0]),
                    utc(EPOCH, run_hours[-1]),
                    len(run_hours),
                )
            )
    return sorted(expected)


def test_runs_cover_each_timestamp_exactly_once(masks_of):
    assert sorted(
        collect_tuples(masks_to_runs(masks_of(SETS), ["key"]))
    ) == expected_runs_within_masks(SETS)


def test_union_and_difference(masks_of):
    other = {*range(-10, 70, 3), 1.5}
    left = masks_of(SETS)
    right = masks_of(dict.fromkeys(SETS, other))
    for masks, expected in (
        (
            union_masks(left.union(right), ["key"]),
            {key: hours | other for key, hours in SETS.items()},
        ),
        (
            subtract_masks(left, right, ["key"]),
            {key: hours - other for key, hours in SETS.items()},
        ),
    ):
        assert sorted(
            collect_tuples(masks_to_runs(masks, ["key"]))
        ) == expected_runs_within_masks(expected)
