"""Validate sunrise and sunset times against a numerical search for horizon crossings."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from loadloom import LOCAL_ZONE, Period
from loadloom.plans.almanac import area_sun_times, place_sun_times
from loadloom.series.sun_times import mean_sun_times, sun_times
from tests.support import read_csv_files, records, collect_tuples

PLACES = {
    "middle": (48.2082, 16.3738),
    "north": (60.0, 5.0),
    "south": (-60.0, -20.0),
    "equator": (0.0, 0.0),
    "east": (35.0, 100.0),
    "west": (55.0, -75.0),
    "antipodes": (-45.0, 180.0),
}
YEAR = Period(date(2019, 1, 1), date(2019, 12, 31))


def compute_solar_altitude(
    epoch_seconds: np.ndarray, latitude: float, longitude: float
) -> np.ndarray:
    """Return altitude in degrees from the Astronomical Almanac approximation and sidereal time."""
    j2000_days = epoch_seconds / 86400 - 10957.5
    anomaly = np.radians(357.528 + 0.9856003 * j2000_days)
    ecliptic_lon = np.radians(
        280.46
        + 0.9856474 * j2000_days
        + 1.915 * np.sin(anomaly)
        + 0.02 * np.sin(2 * anomaly)
    )
    obliquity = np.radians(23.439 - 4e-7 * j2000_days)
    lat_rad = np.radians(latitude)
    sidereal_time = np.radians(280.46061837 + 360.98564736629 * j2000_days + longitude)
    sun = (
        np.cos(ecliptic_lon),
        np.cos(obliquity) * np.sin(ecliptic_lon),
        np.sin(obliquity) * np.sin(ecliptic_lon),
    )
    zenith = (
        np.cos(lat_rad) * np.cos(sidereal_time),
        np.cos(lat_rad) * np.sin(sidereal_time),
        np.sin(lat_rad),
    )
    return np.degrees(np.arcsin(sum(a * b for a, b in zip(sun, zenith, strict=True))))


def find_horizon_crossings(
    day: date, latitude: float, longitude: float
) -> list[list[int]]:
    """Return [sunrises, sunsets] for the local date, in wall-clock seconds since midnight."""
    zone = ZoneInfo(LOCAL_ZONE)
    start, stop = (
        datetime.combine(day + timedelta(n), time(), zone).timestamp() for n in (0, 1)
    )
    timestamps = np.arange(start, stop + 1, 10)
    transitions = np.diff(
        (compute_solar_altitude(timestamps, latitude, longitude) > -0.833).astype(int)
    )
    events = (timestamps[:-1][transitions == direction] for direction in (1, -1))
    local_times = [
        [datetime.fromtimestamp(ts + 5, zone) for ts in event] for event in events
    ]
    return [
        [t.hour * 3600 + t.minute * 60 + t.second for t in event]
        for event in local_times
    ]


def test_sun_times_are_accurate_to_30_seconds_at_any_longitude(spark):
    places = spark.createDataFrame(
        [("AA", name, *coordinates) for name, coordinates in PLACES.items()],
        "area string, place string, latitude double, longitude double",
    )
    rows = collect_tuples(sun_times(places, YEAR, LOCAL_ZONE))
    assert len(rows) == 365 * len(PLACES)
    for _, place, day, sunrise, sunset, day_length in rows:
        for actual, expected in zip(
            (sunrise, sunset), find_horizon_crossings(day, *PLACES[place]), strict=True
        ):
            local_seconds = [t for t in (*expected, actual) if t is not None]
            if any(min(t, 86400 - t) < 30 for t in local_seconds):
                continue
            assert (actual is None) == (not expected), (place, day)
            assert not expected or min(abs(actual - t) for t in expected) <= 30, (
                place,
                day,
            )
        assert day_length == (None if None in (sunrise, sunset) else sunset - sunrise)


def test_means_round_half_to_even_and_skip_places_without_both_events(spark):
    day = date(2019, 1, 1)
    times = spark.createDataFrame(
        [
            ("AA", day, 2, 3),
            ("AA", day, 3, 4),
            ("AA", day, 900, None),
            ("BB", day, None, None),
        ],
        "area string, date date, sunrise_seconds int, sunset_seconds int",
    )
    assert collect_tuples(mean_sun_times(times)) == [
        ("AA", day, "00:00:02", "00:00:04", 2, 4)
    ]


def test_pole_has_a_row_with_null_sun_times_for_every_date(spark, awkward_dir):
    pole_rows = records(place_sun_times(spark, awkward_dir).filter("area = 'B_2'"))
    assert len(pole_rows) == 1826
    assert {(row["sunrise_seconds"], row["sunset_seconds"]) for row in pole_rows} == {
        (None, None)
    }


def test_area_sun_times_shift_at_dst_transitions(spark, awkward_dir, tmp_path):
    days = records(area_sun_times(spark, awkward_dir, tmp_path, YEAR), "date")
    for column in ("sunrise_avg_seconds", "sunset_avg_seconds"):
        deltas = zip(days[1:], np.diff([day[column] for day in days]), strict=True)
        jumps = {day["date"]: delta for day, delta in deltas if abs(delta) > 300}
        assert jumps == pytest.approx(
            {date(2019, 3, 31): 3600, date(2019, 10, 27): -3600}, abs=300
        )
    csv_rows = [row for rows in read_csv_files(tmp_path).values() for row in rows]
    assert sorted(row["date"] for row in csv_rows) == [
        day["date"].isoformat() for day in days
    ]
