"""Test boosting in a single barrier stage on synthetic data."""

import pytest
from pyspark import RDD, TaskContext

from loadloom.forecasting import histogram_trees, model, shared_sums
from loadloom.forecasting.model import BoostingParams, LoadModel
from loadloom.jobs import JOBS
from tests.support import assert_same_table
from tests.test_histogram_trees import INPUT_COLUMNS, make_synthetic_holdout

FAST_BOOSTING = BoostingParams(trees=2, depth=2)


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr(model, "_MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(histogram_trees, "_MIN_TASK_CELLS", 1500)


@pytest.mark.parametrize(
    "boosting", [BoostingParams(3, depth=10), BoostingParams(2, depth=2, bins=300)]
)
def test_barrier_fit_matches_job_per_level_fit(spark, monkeypatch, boosting):
    holdout = make_synthetic_holdout(spark, 6000)
    with monkeypatch.context() as patch:
        patch.setattr(shared_sums, "_FAN_IN", 2)
        patch.setattr(RDD, "treeReduce", None)
        barrier_model = LoadModel.fit(holdout, INPUT_COLUMNS, boosting)
    monkeypatch.setattr(histogram_trees, "_MAX_HELD_BINS", 0)
    monkeypatch.setattr(histogram_trees, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(RDD, "barrier", None)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    per_level_model = LoadModel.fit(holdout, INPUT_COLUMNS, boosting)
    assert_same_table(
        barrier_model.predict(holdout.test), per_level_model.predict(holdout.test)
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_fit_recovers_from_task_failure(spark, monkeypatch, tmp_path):
    holdout = make_synthetic_holdout(spark, 3000)
    original_blocks = histogram_trees._blocks
    failure_marker = tmp_path / "failed"
    expected = LoadModel.fit(holdout, INPUT_COLUMNS, FAST_BOOSTING)

    def fail_once(block):
        if TaskContext.get().partitionId() == 0 and not failure_marker.exists():
            failure_marker.touch()
            raise InterruptedError("stopped by the test")
        return block

    monkeypatch.setattr(
        histogram_trees, "_blocks", lambda *args: original_blocks(*args).map(fail_once)
    )
    actual = LoadModel.fit(holdout, INPUT_COLUMNS, FAST_BOOSTING)
    assert failure_marker.exists()
    assert_same_table(actual.predict(holdout.test), expected.predict(holdout.test))


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("model_grid_search", {"depths": (1, 2), "tree_counts": (1, 2)}),
        ("foresight_ablation", {"boosting": FAST_BOOSTING}),
        ("recursive_day_ahead", {"boosting": FAST_BOOSTING}),
        ("load_forecast", {"boosting": FAST_BOOSTING}),
        ("boosting_curve", {"boosting": FAST_BOOSTING}),
        ("lag_ablation", {"boosting": FAST_BOOSTING}),
    ],
)
def test_jobs_fit_without_a_spark_job_per_level(
    spark, awkward_dir, monkeypatch, name, options
):
    monkeypatch.setattr(RDD, "treeReduce", None)
    assert JOBS[name](spark, awkward_dir, **options).count() > 0


@pytest.fixture
def task_counts(monkeypatch):
    """Record the number of tasks each fit requests when six cores are available."""
    counts = []
    original_blocks = histogram_trees._blocks
    monkeypatch.setattr(histogram_trees, "_MIN_TASK_CELLS", 1)
    monkeypatch.setattr(histogram_trees, "_barrier_slots", lambda spark: 6)
    monkeypatch.setattr(
        histogram_trees,
        "_blocks",
        lambda *args: counts.append(args[2]) or original_blocks(*args[:2], 1),
    )
    return counts


@pytest.mark.parametrize(
    ("name", "expected"), [("lag_ablation", [2, 2, 2]), ("foresight_ablation", [3, 3])]
)
def test_ablation_models_share_cores(spark, awkward_dir, task_counts, name, expected):
    assert JOBS[name](spark, awkward_dir, boosting=FAST_BOOSTING).count() == len(
        expected
    )
    assert task_counts == expected


def test_fit_uses_all_cores_when_too_large_for_its_share(
    spark, task_counts, monkeypatch
):
    monkeypatch.setattr(histogram_trees, "_MAX_HELD_BINS", 5)
    LoadModel.fit(make_synthetic_holdout(spark, 240), ["hour"], FAST_BOOSTING, fits=3)
    assert task_counts == [6]
