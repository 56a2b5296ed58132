"""Streaming results must match batch results regardless of arrival order or interruptions."""

import os
import random
from functools import partial
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadloom import DEFAULT_PERIOD
from loadloom.forecasting.model import BoostingParams, LoadModel, predictions
from loadloom.forecasting.rows import TEST_START
from loadloom.forecasting.training import read_usable_rows
from loadloom.jobs import JOBS
from loadloom.operators.cleaning import BadRowsError
from loadloom.operators.columns import MissingColumnsError
from loadloom.series.features import FEATURE_FIELDS, MEASUREMENT
from loadloom.sources.stored_table import StoredTable
from loadloom.streaming import live, results_sql
from loadloom.streaming.lags import LiveLags, select_load_points
from loadloom.streaming.retraining import LiveModel
from tests.support import (
    assert_same_table,
    get_physical_plan,
    records,
    run_sql,
    make_source_table,
    stopping_at_commit,
    utc,
    write_files,
    write_sources,
)

FAST_BOOSTING = BoostingParams(trees=4, depth=4)


def write_source_batch(source_dir, name, batch_id, rows):
    folder = source_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_source_table(name, rows), folder / f"{batch_id}.parquet")


@pytest.mark.parametrize(
    ("name", "sources", "stop_at"),
    [
        ("stream_energy_hourly", ["energy_raw"], 1),
        ("stream_forecast_error", ["energy_raw"], 2),
        ("stream_weather_files", ["weather_files"], 2),
        ("stream_weather_quality", ["weather_raw"], 1),
        ("stream_station_uptime", ["weather_raw"], 2),
        ("stream_lag_features", ["measurements"], 2),
        ("stream_load_weather_join", ["weather_raw", "energy_raw"], 3),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, awkward, tmp_path, monkeypatch, name, sources, stop_at
):
    monkeypatch.setattr(live, "MAX_LAYERS", 2)
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for batch_id in range(3):
        for source in sources:
            rows = random.Random(5).sample(awkward[source], len(awkward[source]))
            write_source_batch(source_dir, source, batch_id, rows[batch_id::3])
        if batch_id == 1:
            with stopping_at_commit(stop_at):
                JOBS[name](spark, source_dir, output_dir)
        else:
            expected = run_sql(getattr(results_sql, name.upper()), source_dir)
            assert_same_table(JOBS[name](spark, source_dir, output_dir), expected)


@pytest.mark.parametrize("name", ["stream_weather_quality", "stream_station_uptime"])
def test_batch_replay_is_idempotent(spark, awkward_dir, monkeypatch, name):
    def apply_twice(table, stream, every):
        for _ in range(2):
            table.apply(spark.read.parquet(f"{awkward_dir}/weather_raw.parquet"), 0)
        return table.read()

    monkeypatch.setattr(live.LiveTable, "follow", apply_twice)
    expected = run_sql(getattr(results_sql, name.upper()), awkward_dir)
    assert_same_table(JOBS[name](spark, awkward_dir), expected)


def test_single_file_is_replayed_in_batches_and_bad_timestamps_are_quarantined(
    spark, awkward_dir, tmp_path
):
    JOBS["stream_energy_hourly"](spark, awkward_dir, tmp_path)
    rejected = spark.read.parquet(f"{tmp_path}/stream_energy_hourly/rejected_rows")
    assert rejected.select("batch").distinct().count() == 3
    expected = JOBS["timestamp_alignment"](spark, awkward_dir).filter(
        "status = 'bad_utc'"
    )
    assert_same_table(rejected.select("row_id"), expected.select("row_id"))


def test_discovers_new_monthly_files_in_nested_directories(
    spark, awkward, awkward_dir, tmp_path
):
    files = [(file["path"], file["content"]) for file in awkward["weather_files"]]
    for batch in (files[::2], files[1::2]):
        write_files(tmp_path / "weather_files", dict(batch))
        means = JOBS["stream_weather_files"](spark, tmp_path, tmp_path / "out")
    assert_same_table(means, run_sql(results_sql.STREAM_WEATHER_FILES, awkward_dir))
    rejected = spark.read.parquet(f"{tmp_path}/out/stream_weather_files/rejected_files")
    statuses = {row["status"] for row in records(rejected)}
    assert statuses == {"bad_name", "empty", "missing_columns", "unreadable"}


def test_incremental_feature_refresh_writes_only_the_affected_partition(
    spark, awkward, tmp_path
):
    source_dir = tmp_path / "in"
    refresh = JOBS["features_incremental_refresh"]
    for name in ("energy_raw", "weather_raw", "sun_daily", "holidays_raw"):
        write_source_batch(source_dir, name, 0, awkward[name])
    with stopping_at_commit(6):
        refresh(spark, source_dir, tmp_path)
    resumed = refresh(spark, source_dir, tmp_path, batches=1)
    files_before = set(resumed.inputFiles())

    feature_row = records(
        resumed.filter("area = 'AA' AND to_date(timestamp) = '2018-12-20'")
    )[0]
    time = feature_row["timestamp"].isoformat()
    late_row = {
        "row_id": 2**30,
        "area": "AA",
        "city": "neu",
        "time": time,
        "temp": 99.0,
    }
    write_source_batch(source_dir, "weather_raw", 1, [late_row])
    refreshed = refresh(spark, source_dir, tmp_path)
    assert_same_table(
        refreshed, run_sql(results_sql.FEATURES_INCREMENTAL_REFRESH, source_dir)
    )
    (changed_file,) = files_before ^ set(refreshed.inputFiles())
    assert changed_file.split("/")[-2].startswith("part=2018-12-")


SOURCES_BY_JOB = {
    "stream_energy_hourly": ["energy_raw"],
    "stream_forecast_error": ["energy_raw"],
    "stream_weather_quality": ["weather_raw"],
    "stream_station_uptime": ["weather_raw"],
    "stream_lag_features": ["measurements"],
    "store_upsert": ["measurements"],
    "stream_load_weather_join": ["weather_raw", "energy_raw"],
    "features_incremental_refresh": ["weather_raw", "energy_raw"],
}


def write_static_sources(folder, awkward) -> str:
    return write_sources(
        folder, **{name: awkward[name] for name in ("sun_daily", "holidays_raw")}
    )


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("partitioned")
    for name in ("energy_raw", "weather_raw", "measurements"):
        df = spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        df.write.partitionBy("area").parquet(f"{folder}/{name}.parquet")
    return write_static_sources(folder, awkward)


@pytest.mark.parametrize("name", SOURCES_BY_JOB)
def test_supports_sources_partitioned_by_area(
    spark, awkward_dir, partitioned_dir, name
):
    expected = run_sql(getattr(results_sql, name.upper()), awkward_dir)
    assert_same_table(JOBS[name](spark, partitioned_dir), expected)


def test_published_store_can_be_streamed(spark, awkward_dir, tmp_path):
    JOBS["store_publish"](spark, awkward_dir, tmp_path)
    store_dir = tmp_path / "store_publish"
    points = records(
        spark.read.parquet(f"{store_dir}/measurements.parquet").drop("month")
    )
    log_dir = write_sources(tmp_path / "log", measurements=points)
    expected_lags = run_sql(results_sql.STREAM_LAG_FEATURES, log_dir)
    assert_same_table(JOBS["stream_lag_features"](spark, store_dir), expected_lags)
    scored = JOBS["stream_model_scoring"](
        spark, store_dir, tmp_path, boosting=FAST_BOOSTING
    )
    assert scored.count() > 100 and expected_lags.num_rows > 1000
    assert_same_table(scored, compute_batch_predictions(spark, store_dir, tmp_path))
    assert (
        JOBS["continuous_retraining"](spark, store_dir, boosting=FAST_BOOSTING).count()
        == 1
    )


def test_stream_started_before_first_partition_fails_and_recovers_on_restart(
    spark, awkward_dir, tmp_path
):
    folder = tmp_path / "measurements.parquet"
    folder.mkdir()
    table = LiveLags(spark, f"{tmp_path}/stream_lag_features", live.DEFAULT_SIZING)
    stream = select_load_points(table.arrivals(tmp_path, "measurements"))
    points = spark.read.parquet(f"{awkward_dir}/measurements.parquet")
    points.write.parquet(str(folder), mode="append", partitionBy="_measurement")
    with pytest.raises(Exception, match="is partitioned; start again"):
        table.follow(stream)
    expected = run_sql(results_sql.STREAM_LAG_FEATURES, awkward_dir)
    assert_same_table(JOBS["stream_lag_features"](spark, tmp_path, tmp_path), expected)


def test_rejects_source_with_missing_key_column(spark, awkward_dir, tmp_path):
    df = spark.read.parquet(f"{awkward_dir}/weather_raw.parquet")
    df.drop("city").write.parquet(f"{tmp_path}/weather_raw.parquet")
    with pytest.raises(
        MissingColumnsError, match="weather_raw lacks the columns .'city'"
    ):
        JOBS["stream_weather_quality"](spark, tmp_path)


@pytest.mark.parametrize(
    "name", ["stream_weather_quality", "store_upsert", "features_incremental_refresh"]
)
def test_single_file_source_ingests_new_rows_with_lower_ids(
    spark, awkward, awkward_dir, tmp_path, name
):
    source_dir = write_static_sources(tmp_path / "in", awkward)
    for min_id in (0, -(2**40)):
        for source in SOURCES_BY_JOB[name]:
            rows = [
                r
                for r in awkward[source]
                if r.get("row_id", r.get("write_id")) >= min_id
            ]
            write_sources(tmp_path / "in", **{source: rows})
        actual = JOBS[name](spark, source_dir, tmp_path)
    assert_same_table(actual, run_sql(getattr(results_sql, name.upper()), awkward_dir))


def test_rejects_single_file_source_with_deleted_rows(spark, awkward, tmp_path):
    run_job = partial(JOBS["stream_weather_quality"], spark, tmp_path / "in", tmp_path)
    write_sources(tmp_path / "in", weather_raw=awkward["weather_raw"][:9])
    run_job()
    write_sources(tmp_path / "in", weather_raw=awkward["weather_raw"][1:20])
    with pytest.raises(BadRowsError, match="changed or gone"):
        run_job()


def test_batches_are_bounded_by_bytes_and_include_files_of_any_age(
    spark, awkward, tmp_path
):
    source_dir = tmp_path / "in"
    rows = awkward["weather_raw"]
    sizing = live.BatchSizeConfig(batch_bytes=1)
    for batch_ids in ([0, 1], [2, 3]):
        for batch_id in batch_ids:
            write_source_batch(source_dir, "weather_raw", batch_id, rows[batch_id::4])
            mtime = 2e9 - batch_id * 3e7
            os.utime(source_dir / f"weather_raw.parquet/{batch_id}.parquet", (0, mtime))
        counts = JOBS["stream_weather_quality"](
            spark, source_dir, tmp_path, sizing=sizing
        )
    assert sum(row["n_rows"] for row in records(counts)) == len(rows)
    assert len(list(tmp_path.glob("stream_weather_quality/days/commits/*.json"))) == 4
    with pytest.raises(ValueError, match="4 area buckets"):
        JOBS["stream_weather_quality"](
            spark, source_dir, tmp_path, sizing=live.BatchSizeConfig(1, 5)
        )


def test_late_row_prunes_reads_to_its_month_and_bucket(spark, tmp_path, monkeypatch):
    area_hours = product(range(20), ("2018-01-05 00:00:00", "2018-02-05 00:00:00"))
    rows = [
        {"row_id": n, "area": f"A{area}", "utc_timestamp": time}
        for n, (area, time) in enumerate(area_hours)
    ]
    write_source_batch(tmp_path, "energy_raw", 0, rows)
    JOBS["stream_forecast_error"](spark, tmp_path, tmp_path)
    assert len(list(tmp_path.glob("stream_forecast_error/hours/data/*/part=*"))) == 8

    reads, read = [], StoredTable.read
    monkeypatch.setattr(
        StoredTable, "read", lambda *args: reads.append(read(*args)) or reads[-1]
    )
    write_source_batch(tmp_path, "energy_raw", 1, [rows[0] | {"row_id": 99}])
    JOBS["stream_forecast_error"](spark, tmp_path, tmp_path)
    (partition,) = {file.split("/")[-2] for file in reads[0].inputFiles()}
    assert partition.startswith("part=2018-01-")
    assert "GreaterThanOrEqual(date,2018-01-05)" in get_physical_plan(reads[0])


def points(start, hours, first_id, load_fn=lambda hour: 1000.0 + hour % 24 * 10):
    return [
        {
            "write_id": first_id + hour * len(FEATURE_FIELDS) + index,
            "area": "AA",
            "_time": utc(start, hour),
            "_measurement": MEASUREMENT,
            "_field": field,
            "_value": load_fn(hour) if field == "load_mw" else 1.0,
        }
        for hour in range(hours)
        for index, field in enumerate(FEATURE_FIELDS)
    ]


def compute_batch_predictions(spark, source_dir, output_dir):
    model = LoadModel.load(spark, f"{output_dir}/stream_model_scoring/model")
    df = read_usable_rows(spark, source_dir, DEFAULT_PERIOD, TEST_START).filter(
        "split = 'test'"
    )
    return predictions(model, df).drop("residual")


def test_streaming_predictions_match_batch_predictions(spark, awkward_dir, tmp_path):
    streamed = JOBS["stream_model_scoring"](
        spark, awkward_dir, tmp_path, boosting=FAST_BOOSTING
    )
    assert streamed.count() > 100
    assert_same_table(streamed, compute_batch_predictions(spark, awkward_dir, tmp_path))


def test_late_points_update_and_retract_predictions_across_long_gaps(spark, tmp_path):
    def sawtooth_load(hour):
        return 1000.0 + hour * 7 % 500

    batches = [
        points("2018-03-01", 400, 0, sawtooth_load)
        + points("2019-09-01", 200, 10_000, sawtooth_load),
        points("2018-07-01", 3, 20_000)
        + points("2019-09-02", 1, 30_000, lambda hour: None),
    ]
    counts = []
    for batch_id, rows in enumerate(batches):
        write_source_batch(tmp_path / "in", "measurements", batch_id, rows)
        streamed = JOBS["stream_model_scoring"](
            spark, tmp_path / "in", tmp_path, boosting=FAST_BOOSTING
        )
        assert_same_table(
            streamed, compute_batch_predictions(spark, tmp_path / "in", tmp_path)
        )
        counts.append(streamed.count())
    assert counts == [200, 196]


def test_challenger_is_promoted_only_if_it_outperforms_serving_model(spark, tmp_path):
    rng = random.Random(6)
    batches = [
        points("2018-01-01", 400, 0),
        points("2018-02-01", 10, 10_000),
        # Synthetic noise to degrade the next fit, followed by the regular load pattern.
        points("2018-03-01", 300, 20_000, lambda hour: rng.uniform(1000, 1230))
        + points("2018-04-01", 150, 30_000),
        # A level shift outside the first model's training range.
        points("2018-05-01", 900, 40_000, lambda hour: 5000.0 + hour % 24),
    ]
    model = LiveModel(spark, str(tmp_path), FAST_BOOSTING, min_new_hours=100)
    assert model.serving_model() is None
    for batch_id in (0, 1, 2, 2, 3):
        model.apply(
            spark.createDataFrame(make_source_table("measurements", batches[batch_id])),
            batch_id,
        )

    evaluations = records(model.read(), "batch")
    outcomes = [
        (row["batch"], row["promoted"], row["serving_version"]) for row in evaluations
    ]
    assert outcomes == [(0, True, 1), (2, False, 1), (3, True, 2)]
    for row in evaluations[1:]:
        assert row["promoted"] == (row["challenger_rmse"] < row["serving_rmse"])
    assert all(
        a["trained_until"] <= b["trained_until"] for a, b in pairwise(evaluations)
    )
    serving = model.serving_model()
    features = spark.range(1).select(
        *(F.lit(5000.0).alias(name) for name in serving.features)
    )
    assert serving.predict(features).first()["prediction"] > 4000


def test_retraining_streams_from_store_and_resumes_without_reevaluating(
    spark, tmp_path
):
    history = points("2018-01-01", 600, 0) + points(
        "2018-03-01", 600, 10_000, lambda hour: 5000.0
    )
    source_dir = write_sources(tmp_path / "in", measurements=history)
    retrain = partial(
        JOBS["continuous_retraining"],
        spark,
        source_dir,
        tmp_path,
        boosting=FAST_BOOSTING,
    )
    first, second = records(retrain(), "batch")
    assert (first["serving_rmse"], first["promoted"], first["serving_version"]) == (
        None,
        True,
        1,
    )
    assert second["challenger_rmse"] < second["serving_rmse"]
    assert (second["promoted"], second["serving_version"]) == (True, 2)
    assert records(retrain(), "batch") == [first, second]
