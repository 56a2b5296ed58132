"""Test histogram-based boosting for large datasets against MLlib on synthetic data."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from loadloom.forecasting import histogram_trees, model
from loadloom.forecasting.model import BoostingParams, LoadModel
from loadloom.forecasting.rows import HoldOut
from loadloom.jobs import JOBS
from tests.support import assert_same_table

INPUT_COLUMNS = ["smooth", "noisy", "hour", "often_zero", "constant"]


def make_synthetic_holdout(spark, n_rows: int, partitions: int = 4) -> HoldOut:
    df = spark.range(n_rows, numPartitions=partitions).selectExpr(
        "'AA' AS area",
        "timestamp_seconds(id) AS timestamp",
        "sin(id) AS smooth",
        "pmod(hash(id), 1000) / 10 AS noisy",
        "int(id % 24) AS hour",
        "greatest(cos(id / 7), 0) AS often_zero",
        "1.0D AS constant",
        "900 + 90 * smooth + noisy * often_zero + 4 * hour + pmod(hash(-id), 50) AS load_mw",
    )
    return HoldOut(df, df, n_rows, n_rows)


def test_distributed_histogram_trees_match_mllib(spark, monkeypatch, tmp_path):
    holdout = make_synthetic_holdout(spark, 6000)
    boosting = BoostingParams(trees=4, depth=4)
    expected = LoadModel.fit(holdout, INPUT_COLUMNS, boosting)
    monkeypatch.setattr(model, "_MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(histogram_trees, "_MIN_TASK_CELLS", 2000)
    monkeypatch.setattr(histogram_trees, "_TREES_PER_CHECKPOINT", 2)
    LoadModel.fit(holdout, INPUT_COLUMNS, boosting).save(spark, str(tmp_path))
    actual = LoadModel.load(spark, str(tmp_path), INPUT_COLUMNS)

    test_df = make_synthetic_holdout(spark, 9000).test
    assert_same_table(actual.predict(test_df), expected.predict(test_df))
    assert actual.rmse_by_trees(test_df) == pytest.approx(
        expected.rmse_by_trees(test_df), rel=1e-9
    )
    assert actual.importances() == [
        pytest.approx(row) for row in expected.importances()
    ]


def test_large_dataset_histogram_fit_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(GBTRegressor, "fit", None)
    first, second = (
        make_synthetic_holdout(spark, 60_000, partitions) for partitions in (2, 7)
    )
    curves = [
        LoadModel.fit(
            holdout, INPUT_COLUMNS, BoostingParams(trees=3, depth=3)
        ).rmse_by_trees(first.train)
        for holdout in (first, second)
    ]
    assert curves[0] == pytest.approx(curves[1], rel=1e-9)
    assert len(curves[0]) == 3 and np.all(np.diff(curves[0]) < 0)


def test_predicts_mean_when_no_split_is_possible(spark, monkeypatch):
    monkeypatch.setattr(GBTRegressor, "fit", None)
    holdout = make_synthetic_holdout(spark, 60_000)
    fitted_model = LoadModel.fit(holdout, ["constant"], BoostingParams(trees=2))
    load_stddev = holdout.train.selectExpr("stddev_pop(load_mw)").first()[0]
    assert fitted_model.rmse(holdout.train) == pytest.approx(load_stddev, rel=1e-9)
    assert fitted_model.importances() == [("constant", 0, 1)]


def test_deep_tree_uses_one_stage_per_level_and_releases_cache(spark):
    sc = spark.sparkContext
    holdout = make_synthetic_holdout(spark, 60_000)
    tracker = sc.statusTracker()
    cached_before = set(sc._jsc.getPersistentRDDs())

    def count_fit_stages(trees: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"{trees} deep trees")
        LoadModel.fit(holdout, INPUT_COLUMNS, BoostingParams(trees=trees, depth=8))
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_ids = tracker.getJobIdsForGroup(f"{trees} deep trees")
        return sum(len(tracker.getJobInfo(job_id).stageIds) for job_id in job_ids)

    assert count_fit_stages(4) - count_fit_stages(1) < 1.5 * 3 * 8
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(
    "name",
    [
        "next_day_forecast",
        "model_vs_provider",
        "rolling_backtest",
        "lag_ablation",
        "load_scenarios",
        "temperature_detail_ablation",
        "foresight_ablation",
        "stream_model_scoring",
        "continuous_retraining",
        "recursive_day_ahead",
        "load_forecast",
        "province_temperature_model",
        "boosting_curve",
    ],
)
def test_jobs_fit_large_train_sets_from_histograms(
    spark, awkward_dir, monkeypatch, name
):
    fit_calls, original_fit = [], histogram_trees.fit
    monkeypatch.setattr(model, "_MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(GBTRegressor, "fit", None)
    monkeypatch.setattr(
        histogram_trees,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    assert (
        JOBS[name](
            spark, awkward_dir, boosting=BoostingParams(trees=2, depth=2)
        ).count()
        > 0
    )
    assert fit_calls
