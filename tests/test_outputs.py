"""Test job output files and error handling."""

import json
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from loadloom import Period, cli
from loadloom.jobs import JOBS
from loadloom.operators.cleaning import BadRowsError
from loadloom.operators.columns import MissingColumnsError
from loadloom.plans import almanac, collection, features, hourly
from loadloom.plans.hourly_sql import ENERGY_HOURLY, WEATHER_CITY_HOURLY
from loadloom.sources.sinks import write_parquet
from loadloom.workspace import get_job_dir, get_shared_dir
from tests.support import (
    assert_same_table,
    read_csv_files,
    run_sql,
    make_source_table,
    collect_tuples,
    write_sources,
)

YEAR_BOUNDARY_PERIOD = Period(date(2018, 12, 24), date(2019, 1, 2))


def test_csv_is_sorted_by_time_and_overwritten_on_rerun(spark, awkward_dir, tmp_path):
    hourly.energy_hourly(spark, awkward_dir, tmp_path)
    hourly_rows = collect_tuples(
        hourly.energy_hourly(spark, awkward_dir, tmp_path, YEAR_BOUNDARY_PERIOD)
    )
    rows_per_file = read_csv_files(tmp_path).values()
    keys_per_file = [
        [(row["area"], row["timestamp"]) for row in rows] for rows in rows_per_file
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sorted(key for keys in keys_per_file for key in keys) == sorted(
        (area, f"{time:%Y-%m-%dT%H:%M:%SZ}") for area, time, *_ in hourly_rows
    )


def test_strict_mode_fails_on_invalid_time_and_keeps_previous_output(
    spark, awkward_dir, tmp_path
):
    previous_df = hourly.energy_hourly(spark, awkward_dir, tmp_path)
    with pytest.raises(Exception, match="invalid time"):
        hourly.energy_hourly(spark, awkward_dir, tmp_path, strict=True)
    assert_same_table(previous_df, run_sql(ENERGY_HOURLY, awkward_dir))


def test_writes_one_sorted_file_and_report_row_per_station(
    spark, awkward_dir, tmp_path
):
    hourly.weather_city_hourly(spark, awkward_dir, tmp_path)
    times_per_file = [
        [row["timestamp"] for row in rows] for rows in read_csv_files(tmp_path).values()
    ]
    assert all(times == sorted(times) for times in times_per_file)
    report = pq.read_table(tmp_path / "weather_city_hourly/stations")
    assert sorted(map(len, times_per_file)) == sorted(report["n_rows"].to_pylist())


def test_feature_table_is_written_with_completeness_report(
    spark, awkward_dir, tmp_path
):
    features.features_hourly(spark, awkward_dir, tmp_path)
    table = pq.read_table(tmp_path / "features_hourly/parquet")
    assert str(table.schema.field("timestamp").type) == "timestamp[us, tz=UTC]"
    assert sum(map(len, read_csv_files(tmp_path).values())) == len(table)
    report = pq.read_table(tmp_path / "features_hourly/completeness").to_pylist()
    assert {
        row["column_name"]: (row["n_rows"], row["n_missing"]) for row in report
    } == {name: (len(table), table[name].null_count) for name in table.column_names[1:]}


@pytest.mark.parametrize(
    ("job", "series"),
    [
        (features.features_hourly, features.PROCESSED_SERIES),
        (features.features_hourly_v2, features.processed_detailed_series()),
    ],
)
def test_processed_csv_and_raw_sources_yield_same_table(
    spark, awkward_dir, tmp_path, job, series
):
    with pytest.raises(FileNotFoundError, match="energy_hourly.*calendar_hourly"):
        job(spark, tmp_path, processed=True)
    for name in series:
        JOBS[name](spark, awkward_dir, tmp_path, YEAR_BOUNDARY_PERIOD)
    # Inject bad rows: a duplicate hour with conflicting values, and an invalid timestamp.
    (tmp_path / "calendar_hourly/csv/z.csv").write_text(
        "timestamp,area,weekday\n2019-01-01T00:00:00Z,AA,9\nsoon,AA,9\n"
    )
    merged_df = job(spark, tmp_path, period=YEAR_BOUNDARY_PERIOD, processed=True)
    assert_same_table(merged_df, job(spark, awkward_dir, period=YEAR_BOUNDARY_PERIOD))


def test_detailed_features_support_per_city_temperature_columns(spark, awkward_dir):
    features_df = features.features_hourly_v2(spark, awkward_dir, cities=["ÖD", "fern"])
    expected_sql = f"""
        SELECT * FROM (SELECT area, timestamp FROM ({ENERGY_HOURLY})) LEFT JOIN (
            SELECT area, timestamp, max(temp_c) FILTER (city = 'öd') AS temp_c_öd,
                   max(temp_c) FILTER (city = 'fern') AS temp_c_fern,
                   avg(temp_c) AS temp_c_mean, stddev_pop(temp_c) AS temp_c_std
            FROM ({WEATHER_CITY_HOURLY}) WHERE city IN ('öd', 'fern') GROUP BY ALL
        ) USING (area, timestamp)"""
    temperatures_df = features_df.select(
        "area", "timestamp", features_df.colRegex("`temp_c_.*`")
    )
    assert_same_table(temperatures_df, run_sql(expected_sql, awkward_dir))


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_detailed_calendar_uses_utc_date_in_any_time_zone(spark, awkward_dir, zone):
    calendar_columns = ["area", "timestamp", "weekday", "is_weekend", "is_holiday"]
    expected = (
        features.build_features(spark, awkward_dir, YEAR_BOUNDARY_PERIOD)
        .select(calendar_columns)
        .toArrow()
    )
    detailed_df = features.build_detailed_features(
        spark, awkward_dir, YEAR_BOUNDARY_PERIOD, zone
    )
    assert 1 in expected["is_holiday"].to_pylist()
    assert_same_table(detailed_df.select(calendar_columns), expected)


def test_calendar_reports_holiday_count(spark, awkward_dir, tmp_path):
    almanac.calendar_hourly(spark, awkward_dir, tmp_path, YEAR_BOUNDARY_PERIOD)
    (metrics_path,) = tmp_path.glob("calendar_hourly/figures/*.json")
    assert json.loads(metrics_path.read_text())["holiday_dates"] == 3


def test_area_without_sunsets_is_rejected(spark, awkward_dir, tmp_path, caplog):
    almanac.daylight_local_hourly(spark, awkward_dir, tmp_path, YEAR_BOUNDARY_PERIOD)
    rejected = pq.read_table(
        tmp_path / "daylight_local_hourly/rejected_areas"
    ).to_pylist()
    assert rejected == [{"area": "007", "reason": "no_sunset"}]
    assert caplog.text.count("'007'") == 5
    with pytest.raises(BadRowsError, match="007"):
        almanac.daylight_local_hourly(
            spark, awkward_dir, period=YEAR_BOUNDARY_PERIOD, strict=True
        )


def test_collection_rerun_overwrites_only_incoming_months(
    spark, awkward, awkward_dir, tmp_path
):
    collection.weather_collect_monthly(spark, awkward_dir, tmp_path / "out")
    job_dir = tmp_path / "out/weather_collect_monthly"
    reasons = pq.read_table(job_dir / "rejected_responses")["reason"].to_pylist()
    assert len(reasons) == 12
    assert set(reasons) == {"bad_status", "no_json_object", "no_data_array"}
    rejected_records = (
        pq.read_table(job_dir / "rejected_records")["record"].drop_null().to_pylist()
    )
    assert {"time": 7} in map(json.loads, rejected_records)
    before = {path.parent.name: rows for path, rows in read_csv_files(job_dir).items()}

    body = '{"data": [{"time": "2019-01-02 03:00:00", "temp": 4}]}'
    response = awkward["weather_responses"][0] | {"body": body}
    rerun_source_dir = write_sources(tmp_path, weather_responses=[response])
    collection.weather_collect_monthly(spark, rerun_source_dir, tmp_path / "out")
    after = {path.parent.name: rows for path, rows in read_csv_files(job_dir).items()}
    assert after["month=12"] == before["month=12"]
    (january_row,) = after["month=1"]
    assert (january_row["time"], january_row["temp"]) == ("2019-01-02T03:00:00Z", "4.0")


def test_errors_list_missing_columns_and_tables(spark, tmp_path):
    raw_table = make_source_table("energy_raw", []).drop_columns(
        ["load_actual", "utc_timestamp"]
    )
    pq.write_table(raw_table, tmp_path / "energy_raw.parquet")
    with pytest.raises(
        MissingColumnsError, match="energy_raw.*utc_timestamp.*load_actual"
    ):
        hourly.energy_hourly(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="weather_raw.*sun_daily.*holidays_raw"):
        features.features_hourly(spark, tmp_path)


@pytest.mark.parametrize("name", ["notes.txt", "_notes", ".notes"])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError, match=name):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def test_job_dir_defaults_to_unique_path_in_shared_dir(spark):
    first, second = (get_job_dir(spark, None, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_must_be_configured_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path):
    options = [
        "--period",
        "2018-12-24/2019-01-02",
        "--n-rows",
        "2",
        "--result",
        f"{tmp_path}/out",
    ]
    cli.main(["series_preview", awkward_dir, *options])
    expected = hourly.series_preview(spark, awkward_dir, YEAR_BOUNDARY_PERIOD, 2)
    assert_same_table(pq.read_table(tmp_path / "out"), expected)


def test_cli_result_does_not_overwrite_existing_table(spark, awkward_dir, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    with pytest.raises(FileExistsError, match="new folder"):
        cli.main(["series_preview", awkward_dir, "--result", f"{tmp_path}/table"])
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3


def test_cli_parses_model_settings():
    arguments = "load_forecast in --boosting trees=7,step=0.5 --test-start 2018-06-01"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.boosting.trees, options.boosting.depth, options.boosting.step) == (
        7,
        6,
        0.5,
    )
    assert options.test_start.isoformat() == "2018-06-01T00:00:00+00:00"
