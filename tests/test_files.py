"""Tests for ingesting source directories and resuming the file-based pipeline."""

from datetime import date
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadloom import Period
from loadloom.operators.cleaning import BadRowsError
from loadloom.operators.columns import MissingColumnsError
from loadloom.plans import (
    almanac,
    collection,
    features,
    from_files,
    hourly,
    ingest,
    ingest_sql,
)
from loadloom.plans.hourly_sql import ENERGY_HOURLY
from loadloom.series.weather import WEATHER_MEASURES
from loadloom.sources.csv_files import CsvFolder, read_csv
from loadloom.sources.feature_files import read_feature_files
from loadloom.sources.stages import StageStore
from tests.support import (
    assert_same_table,
    run_sql,
    settings,
    collect_tuples,
    utc,
    write_files,
    write_sources,
)


@pytest.fixture(scope="module")
def folders(tmp_path_factory, awkward):
    root = tmp_path_factory.mktemp("delivered files")
    for name in ("energy_files", "weather_files"):
        write_files(
            root / name, {file["path"]: file["content"] for file in awkward[name]}
        )
    for page in awkward["holiday_pages"]:
        path = "holiday_pages/{area}/{year}_{page_id}.html".format(**page)
        write_files(root, {path: page["html"]})
    for file in awkward["place_files"]:
        write_files(root, {f"place_files/{file['area']}.json": file["body"]})
    return write_sources(root, station_register=awkward["station_register"])


@pytest.mark.parametrize(
    "job", ["energy_export_ingest", "weather_file_audit", "weather_tree_ingest"]
)
def test_directory_source_matches_table_source_with_split_files(
    spark, folders, awkward_dir, job
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = getattr(ingest, job)(spark, folders).toArrow()
    assert_same_table(actual, run_sql(getattr(ingest_sql, job.upper()), awkward_dir))


def test_export_ingest_reports_rejected_files_and_skipped_areas(
    spark, awkward_dir, tmp_path
):
    ingest.energy_export_ingest(spark, awkward_dir, tmp_path)
    job_dir = f"{tmp_path}/energy_export_ingest"
    assert dict(collect_tuples(spark.read.parquet(f"{job_dir}/rejected_files"))) == {
        "A/overlong.csv": "line_too_long",
        "A/untimed.csv": "no_time_column",
        "A/empty.csv": "empty",
        "A/null.csv": "empty",
    }
    missing_columns = [
        "HALF_solar_generation_actual",
        "HALF_wind_onshore_generation_actual",
    ]
    assert collect_tuples(spark.read.parquet(f"{job_dir}/skipped_areas"), "path") == [
        (path, "HALF", missing_columns)
        for path in ("B/second.csv", "b/first.csv", "ä/third.csv")
    ]


def test_export_ingest_accepts_custom_measure_mapping(spark, tmp_path):
    content = 'utc_timestamp,"A_B_load (grid)",A_B_price\n2019-01-01T00:00:00Z,"7",1\n'
    write_files(tmp_path / "energy_files", {"export.csv": content})
    hourly_df = ingest.energy_export_ingest(
        spark, tmp_path, measures={"load (grid)": "load_mw"}
    )
    assert collect_tuples(hourly_df) == [("A_B", utc("2019-01-01"), 7)]


def test_expected_stations_must_have_a_usable_file(spark, awkward_dir):
    ingest.weather_tree_ingest(
        spark, awkward_dir, expected_stations=["AA/St_Öd", "B_2/berg"]
    )
    with pytest.raises(BadRowsError, match="no usable file.*\n.*'B_2'.*'tal'"):
        ingest.weather_tree_ingest(
            spark, awkward_dir, expected_stations=["AA/st_öd", "B_2/Tal"]
        )


def test_monthly_collection_output_is_valid_weather_ingest_input(
    spark, awkward_dir, tmp_path
):
    collected_df = collection.weather_collect_monthly(spark, awkward_dir, tmp_path)
    collected_dir = tmp_path / "weather_collect_monthly"
    audit_df = ingest.weather_file_audit(spark, collected_dir).where("status = 'ok'")
    group_keys = ["area", "city", "year", "month"]
    counts = collect_tuples(collected_df.groupBy(*group_keys).count(), *group_keys)
    assert collect_tuples(audit_df.select(*group_keys, "n_rows"), *group_keys) == counts
    hourly_df = ingest.weather_tree_ingest(spark, collected_dir)
    assert (
        hourly_df.count()
        == collected_df.select("area", "city", "timestamp").distinct().count()
    )


def test_csv_columns_are_matched_by_name_and_rows_numbered_in_file_order(
    spark, tmp_path
):
    files = {
        "b.csv": "n,text\n3.0,c\nx,\n",
        "a.csv": 'other,text,n\n0,"a,1",1\n0,b,2\n',
    }
    write_files(tmp_path, files)
    df = read_csv(
        spark, str(tmp_path), "row_id bigint, text string, n int, absent double"
    )
    assert collect_tuples(df, "row_id") == [
        (1, "a,1", 1),
        (2, "b", 2),
        (3, "c", 3),
        (4, None, None),
    ]


def test_csv_line_numbers_are_independent_of_input_partitioning(spark, tmp_path):
    content = "\n\nn\n" + "".join(f"{n}\n\n" for n in range(1, 51))
    write_files(tmp_path, {f"{name}.csv": content for name in range(12)})
    csv_folder = CsvFolder(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "61"}):
        lines = collect_tuples(
            csv_folder.lines(csv_folder.files).select("origin.number", "cells")
        )
    assert sorted(lines) == sorted([(n, [str(n)]) for n in range(1, 51)] * 12)


def test_reads_raw_source_from_single_csv_file(spark, awkward, awkward_dir, tmp_path):
    raw_pdf = (
        pd.DataFrame(awkward["energy_raw"]).sort_values("row_id").drop(columns="row_id")
    )
    raw_pdf.replace("\n", "?", regex=True).to_csv(
        tmp_path / "energy_raw.csv", index=False
    )
    assert_same_table(
        hourly.energy_hourly(spark, tmp_path), run_sql(ENERGY_HOURLY, awkward_dir)
    )


@pytest.mark.parametrize(
    ("name", "kind", "stored"),
    [
        ("_time", pa.timestamp("ns", "UTC"), [-1, 123_456_789]),
        ("timestamp", pa.timestamp("ns"), [-1, 123_456_789]),
        ("_time", pa.timestamp("us"), [-1, 123_456]),
    ],
)
def test_feature_file_timestamps_are_truncated_to_microseconds(
    spark, tmp_path, name, kind, stored
):
    table = pa.table({name: pa.array(stored, kind), "load_mw": [1.0, None]})
    pq.write_table(table, tmp_path / "features.parquet")
    assert collect_tuples(read_feature_files(spark, str(tmp_path)), "timestamp") == [
        (utc("1969-12-31T23:59:59.999999"), 1),
        (utc("1970-01-01T00:00:00.123456"), None),
    ]
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


@pytest.mark.parametrize(
    ("column", "message"), [("load_mw", "no time.*load_mw"), ("_time", "load_mw")]
)
def test_feature_files_require_timestamp_and_load_columns(
    spark, tmp_path, column, message
):
    pq.write_table(pa.table({column: [1]}), tmp_path / "features.parquet")
    with pytest.raises(MissingColumnsError, match=message):
        read_feature_files(spark, str(tmp_path))


def test_features_from_files_joins_processed_sources(spark, awkward_dir):
    features_df = from_files.features_from_files(spark, awkward_dir)
    avg_exprs = ", ".join(f"avg({name}) AS {name}" for name in WEATHER_MEASURES)
    expected_sql = f"""
        SELECT *, (isodow(timestamp) - 1)::INT AS weekday,
               (isodow(timestamp) > 5)::INT AS is_weekend,
               (area = 'AA' AND timestamp::DATE IN ('2018-12-31', '2019-01-01'))::INT AS is_holiday
        FROM ({ingest_sql.ENERGY_EXPORT_INGEST})
        LEFT JOIN (SELECT area, timestamp, {avg_exprs} FROM ({ingest_sql.WEATHER_TREE_INGEST})
                   GROUP BY ALL) USING (area, timestamp)"""
    without_daylight_df = features_df.drop("daylight_hours", "daylight_seconds")
    assert_same_table(without_daylight_df, run_sql(expected_sql, awkward_dir))

    sun_times = collect_tuples(almanac.area_sun_times(spark, awkward_dir))
    day_lengths = {
        (area, day): sunset - sunrise for area, day, _, _, sunrise, sunset in sun_times
    }
    daylight_rows = collect_tuples(
        features_df.select("area", "timestamp", "daylight_seconds", "daylight_hours")
    )
    for area, timestamp, seconds, hours in daylight_rows:
        assert seconds == day_lengths.get((area, timestamp.date()))
        assert hours == (seconds / 3600 if area == "AA" else None)


def test_interrupted_run_resumes_without_recomputing_completed_stages(
    spark, folders, awkward_dir, tmp_path, monkeypatch
):
    def fail_after_partial_write(df, output_dir):
        df.limit(1).write.parquet(f"{output_dir}/parquet")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(from_files, "publish_features", fail_after_partial_write)
        from_files.features_from_files(spark, folders, tmp_path)
    job_dir = tmp_path / "features_from_files"
    assert not (job_dir / "features").exists()
    completed_files = set(job_dir.glob("[a-z]*/parquet/part-*"))
    assert len({path.parent for path in completed_files}) == 4

    resumed_df = from_files.features_from_files(spark, folders, tmp_path)
    assert completed_files < set(job_dir.glob("[a-z]*/parquet/part-*"))
    assert_same_table(resumed_df, from_files.features_from_files(spark, awkward_dir))
    with pytest.raises(ValueError, match="belongs to a run"):
        from_files.features_from_files(
            spark, folders, tmp_path, Period(date.min, date.max)
        )


@pytest.mark.parametrize("delivery", [{"in/a/2.csv": "new"}, {"in/a/1.csv": "revised"}])
def test_stage_store_rejects_stale_stages_when_sources_change(
    spark, tmp_path, delivery
):
    write_files(tmp_path, {"in/a/1.csv": "first"})
    open_store = partial(
        StageStore, spark, f"{tmp_path}/run", [f"{tmp_path}/in"], zone="UTC"
    )
    assert [
        open_store().value("answer", compute) for compute in (lambda: 1, lambda: 2)
    ] == [1, 1]
    write_files(tmp_path, delivery)
    with pytest.raises(ValueError, match="the sources have changed"):
        open_store()


def test_reports_all_missing_sources_before_writing_output(spark, tmp_path):
    (tmp_path / "energy_files").mkdir()
    with pytest.raises(
        FileNotFoundError, match="weather_files.*holiday_pages.*place_files"
    ):
        from_files.features_from_files(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("form", ["folders", "awkward_dir"])
def test_series_from_raw_tables_match_direct_ingest(
    spark, awkward_dir, tmp_path, request, form
):
    source_dir = request.getfixturevalue(form)
    coverage_df = from_files.raw_tables_from_files(spark, source_dir, tmp_path)
    assert collect_tuples(coverage_df.where("ready").select("area")) == [("AA",)]

    raw_dir = tmp_path / "raw_tables_from_files"
    for job, expected_sql in (
        (hourly.energy_hourly, ingest_sql.ENERGY_EXPORT_INGEST),
        (hourly.weather_city_hourly, ingest_sql.WEATHER_TREE_INGEST),
    ):
        assert_same_table(job(spark, raw_dir), run_sql(expected_sql, awkward_dir))
    direct_df = from_files.features_from_files(spark, awkward_dir)
    assert_same_table(features.features_hourly(spark, raw_dir), direct_df)

    audit_total = run_sql(
        f"SELECT sum(n_rows) AS n FROM ({ingest_sql.WEATHER_FILE_AUDIT})", awkward_dir
    )
    row_ids = pq.read_table(raw_dir / "weather_raw.parquet")["row_id"]
    assert len(row_ids) == len(row_ids.unique()) == audit_total["n"][0].as_py()
    stations_df = spark.read.parquet(f"{raw_dir}/weather_raw.parquet").select(
        "city", "province"
    )
    assert dict(collect_tuples(stations_df)) == {
        "st_öd": 2,
        "a+b c": None,
        "berg": None,
    }
    assert len(pq.read_table(raw_dir / "rejected/energy_files")) == 4
    assert set(
        pq.read_table(raw_dir / "rejected/energy_areas")["area"].to_pylist()
    ) == {"HALF"}


def test_raw_energy_keeps_invalid_timestamps_and_allows_missing_forecast_and_price(
    spark, tmp_path
):
    header = "utc_timestamp,A_load,A_solar,A_wind,A_ahead,B_wind,B_solar,B_load,C_load"
    write_files(
        tmp_path, {"energy_files/export.csv": f"{header}\nsoon,1,2,3,4,5,6,7,8\n"}
    )
    for name in from_files.FILE_SOURCES:
        (tmp_path / name).mkdir(exist_ok=True)
    measures = dict(
        zip(("load", "solar", "wind", "ahead"), from_files.EXPORTED_MEASURES)
    )
    from_files.raw_tables_from_files(spark, tmp_path, tmp_path, measures=measures)
    raw_df = spark.read.parquet(f"{tmp_path}/raw_tables_from_files/energy_raw.parquet")
    assert [row[1:] for row in collect_tuples(raw_df, "row_id")] == [
        ("A", "soon", None, 1, 4, None, 2, 3),
        ("B", "soon", None, 7, None, None, 6, 5),
    ]
