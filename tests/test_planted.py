"""Test jobs on synthetic series, each with one injected effect and hand-computed results."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from loadloom import Period
from loadloom.jobs import JOBS
from tests.support import read_csv_files, records, collect_tuples, utc, write_sources

START = "2019-01-01"


def hourly(time_column: str, first_id: int = 0, **columns) -> list[dict]:
    """Build consecutive hourly rows for area AA. Each column is a list of values or a constant."""
    n_rows = max(len(values) for values in columns.values() if isinstance(values, list))
    return [
        {"row_id": first_id + n, "area": "AA", time_column: f"{utc(START, n):%F %T}"}
        | {
            name: value[n] if isinstance(value, list) else value
            for name, value in columns.items()
        }
        for n in range(n_rows)
    ]


def energy(**columns) -> list[dict]:
    return hourly("utc_timestamp", **columns)


def weather(city: str = "ort", **columns) -> list[dict]:
    return hourly("time", city=city, **columns)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on sources given as lists of rows."""

    def run_job(name: str, sources: dict, **options):
        return JOBS[name](spark, write_sources(tmp_path / "in", **sources), **options)

    return run_job


def test_detects_spikes_dips_and_dropouts_but_ignores_ramps(run):
    loads = [1000.0 + 20 * n for n in range(40)]
    loads[10], loads[20], loads[30] = 3000.0, 500.0, 0.0
    assert collect_tuples(
        run("load_spikes", {"energy_raw": energy(load_actual=loads)}), "timestamp"
    ) == [
        ("AA", utc(START, 10), 3000, 1200, "spike"),
        ("AA", utc(START, 20), 500, 1400, "dip"),
        ("AA", utc(START, 30), 0, 1600, "dropout"),
    ]


def test_detects_stuck_sensor_but_ignores_short_or_interrupted_runs(run):
    temps = [1, 7, 7, 7, 7, 7, 2, 3, 3, 3, 4, 5, 5, None, 5, 5]
    result_df = run("stuck_sensor_runs", {"weather_raw": weather(temp=temps, prcp=0.0)})
    assert collect_tuples(result_df) == [
        ("AA", "ort", "temp_c", 7, utc(START, 1), utc(START, 5), 5)
    ]


def test_adjusted_temperature_is_stable_during_station_outage(run):
    weather_rows = weather("tal", temp=[10, 10, 10]) + weather(
        "berg", first_id=9, temp=[0, -99.9, 0]
    )
    result_df = run("outage_adjusted_temperature", {"weather_raw": weather_rows})
    assert [row[2:] for row in collect_tuples(result_df, "timestamp")] == [
        (2, 5, 5),
        (1, 10, 5),
        (2, 5, 5),
    ]


def test_heating_energy_estimates_mwh_per_degree_day(run):
    temps = [daily_temp for daily_temp in (20.0, 10.0, 5.0) for _ in range(24)]
    loads = [1000 + 50 * max(15 - temp, 0) for temp in temps]
    sources = {
        "energy_raw": energy(load_actual=[*loads, 9e9]),
        "weather_raw": weather(temp=temps),
    }
    (month,) = records(run("heating_energy", sources))
    assert (month["n_days"], month["degree_days"]) == (3, 15)
    assert (month["mwh_per_degree_day"], month["heating_mwh"]) == pytest.approx(
        (1200, 18_000)
    )


def test_load_sensitivity_identifies_correlated_station(run):
    weather_rows = weather("nah", temp=[0, 1, 2, 3]) + weather(
        "fern", first_id=9, temp=[1, 0, 0, 1]
    )
    sources = {
        "energy_raw": energy(load_actual=[900, 870, 840, 810]),
        "weather_raw": weather_rows,
    }
    far, near = collect_tuples(run("station_load_sensitivity", sources), "city")
    assert (far[2:], near[2:]) == (
        pytest.approx((4, 0, 0)),
        pytest.approx((4, -1, -30)),
    )


def test_forecast_intervals_use_previous_month_errors(run):
    january = [990.0, 1030.0] * 372
    february = [1000.0, 1100.0]
    rows = energy(load_actual=1000.0, load_forecast=january + february)
    result_df = run("forecast_intervals", {"energy_raw": rows})
    intervals = collect_tuples(
        result_df.select("lower_mw", "upper_mw", "covered"), "lower_mw"
    )
    assert intervals == [(970, 1010, True), (1070, 1110, False)]


def test_capture_price_is_below_base_price_for_generation_in_cheap_hours(run):
    rows = energy(
        price_day_ahead=[10, 50],
        load_actual=[100, 300],
        solar_generation_actual=[30, 0],
        wind_onshore_generation_actual=[5, 5],
    )
    (month,) = collect_tuples(run("capture_prices", {"energy_raw": rows}))
    assert month[2:] == (2, 30, 40, 10, 30)


def test_revisions_include_only_hours_whose_latest_value_differs(run):
    rows = energy(load_actual=[100, 200, 300]) + energy(
        first_id=9, load_actual=[100, 250]
    )
    (revision,) = records(run("load_revisions", {"energy_raw": rows}))
    assert revision["timestamp"] == utc(START, 1) and {200, 250} <= set(
        revision.values()
    )


def test_reports_stations_with_no_rows_or_an_all_null_measure(run, tmp_path):
    measures = dict.fromkeys(["temp", "rhum", "prcp", "wspd"], [1, 1])
    weather_rows = weather("voll", pres=[None, 990], **measures) + weather(
        first_id=9, **measures
    )
    run("weather_gap_fill", {"weather_raw": weather_rows}, output_dir=tmp_path)
    (incomplete_station,) = pq.read_table(
        tmp_path / "weather_gap_fill/incomplete_stations"
    ).to_pylist()
    nonzero_fields = {
        name: value for name, value in incomplete_station.items() if value
    }
    assert nonzero_fields == {"area": "AA", "city": "ort", "missing_pressure_hpa": 2}

    requests = [
        {"request_id": n, "area": "AA", "city": c}
        for n, c in enumerate(["Voll", "Stumm"])
    ]
    run("missing_station_months", {"fetch_requests": requests}, output_dir=tmp_path)
    missing_stations = pq.read_table(
        tmp_path / "missing_station_months/silent_stations"
    ).to_pylist()
    assert missing_stations == [{"area": "AA", "city": "stumm"}]


@pytest.mark.parametrize("name", ["daylight_hourly", "daylight_local_hourly"])
def test_daylight_jobs_write_daily_csv(run, tmp_path, name):
    sun_times = {"sunrise_avg_seconds": 28_800, "sunset_avg_seconds": 59_400}
    sun_rows = [{"row_id": 1, "area": "AA", "date": START} | sun_times]
    period = Period(date(2019, 1, 1), date(2019, 1, 2))
    run(name, {"sun_daily": sun_rows}, output_dir=tmp_path, period=period)
    (day,) = sum(read_csv_files(tmp_path / name / "daily_csv").values(), [])
    assert (day["area"], day["date"], day["daylight_hours"]) == ("AA", START, "8.5")


def test_file_audit_counts_files_per_station(spark, awkward_dir, tmp_path):
    JOBS["weather_file_audit"](spark, awkward_dir, tmp_path)
    stations_df = spark.read.parquet(f"{tmp_path}/weather_file_audit/stations")
    expected = [("AA", "a+b c", 1, 1), ("AA", "st_öd", 3, 3), ("B_2", "berg", 7, 2)]
    assert collect_tuples(stations_df, "area", "city") == expected


def test_training_table_reports_split_sizes(spark, awkward_dir, tmp_path):
    sizes = collect_tuples(
        JOBS["training_table"](spark, awkward_dir, tmp_path).groupBy("split").count()
    )
    (metrics_path,) = tmp_path.glob("training_table/figures/*.json")
    assert json.loads(metrics_path.read_text()) == {
        f"n_{split}": n for split, n in sizes
    }


def test_dashboard_series_filters_by_time_range_and_day_type(spark, awkward_dir):
    all_rows = records(
        JOBS["load_weather_series"](spark, awkward_dir), "area", "timestamp"
    )
    start = utc("2018-12-22T05:00")
    stop = utc("2018-12-29T07:00")
    result_df = JOBS["load_weather_series"](spark, awkward_dir, start, stop, "weekend")
    expected = [
        row
        for row in all_rows
        if start <= row["timestamp"] < stop and row["day_type"] == "weekend"
    ]
    assert records(result_df, "area", "timestamp") == expected != []
