"""Tests for models fitted from a shared binned dataset, using synthetic data."""

import pytest

from loadloom.forecasting import histogram_trees, model
from loadloom.forecasting.model import BoostingParams, LoadModel
from loadloom.jobs import JOBS
from tests.support import assert_same_table
from tests.test_histogram_trees import INPUT_COLUMNS, make_synthetic_holdout


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr(model, "_MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(histogram_trees, "_MIN_TASK_CELLS", 1500)


@pytest.mark.parametrize(
    ("name", "n_models"),
    [("lag_ablation", 3), ("feature_importance", 3), ("foresight_ablation", 2)],
)
def test_model_comparison_jobs_bin_data_once(
    spark, awkward_dir, monkeypatch, name, n_models
):
    calls, original_cells = [], histogram_trees._cells
    monkeypatch.setattr(
        histogram_trees,
        "_cells",
        lambda *args: calls.append(1) or original_cells(*args),
    )
    result_df = JOBS[name](
        spark, awkward_dir, boosting=BoostingParams(trees=2, depth=2)
    )
    assert result_df.select("model").distinct().count() == n_models
    assert len(calls) == 1


@pytest.mark.parametrize(("bins", "slots"), [(32, 0), (300, 2)])
def test_shared_and_independent_binning_produce_same_model(
    spark, monkeypatch, bins, slots
):
    monkeypatch.setattr(histogram_trees, "_barrier_slots", lambda spark: slots)
    holdout = make_synthetic_holdout(spark, 3000)
    boosting = BoostingParams(trees=2, depth=3, bins=bins)
    features = ["often_zero", "hour"]
    binned = model.bin_if_large(holdout, [INPUT_COLUMNS, features], boosting)
    shared_model = LoadModel.fit(holdout, features, boosting, binned=binned)
    standalone_model = LoadModel.fit(holdout, features, boosting)
    assert_same_table(
        shared_model.predict(holdout.test), standalone_model.predict(holdout.test)
    )
    assert shared_model.importances() == [
        pytest.approx(row) for row in standalone_model.importances()
    ]
