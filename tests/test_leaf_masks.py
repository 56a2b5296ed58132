"""Test batch scoring against MLlib scoring on synthetic data."""

import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from loadloom.forecasting.forecasts import load_forecast, predict_recursively
from loadloom.forecasting.model import BoostingParams, LoadModel, with_prediction
from loadloom.forecasting.rows import HoldOut
from tests.support import assert_same_table, settings, collect_tuples

INPUT_COLUMNS = ["load_lag_1", "noisy", "hour", "constant"]
BOOSTING = BoostingParams(trees=9)
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def make_synthetic_hourly_data(spark, n_rows: int, value_step: float = 1):
    """Generate hourly rows. A ``value_step`` of 0.5 hits split thresholds fitted on integers."""
    return spark.range(n_rows, numPartitions=3).selectExpr(
        "string(id % 2) AS area",
        "timestamp_seconds(id DIV 2 * 3600) AS timestamp",
        f"double(pmod(hash(id), 1000) * {value_step}) AS load_lag_1",
        f"double(pmod(hash(-id), 200) * {value_step} - 50) AS noisy",
        "hour(timestamp) AS hour",
        "1.0D AS constant",
        "0.8 * load_lag_1 + noisy + 4 * hour AS load_mw",
    )


@pytest.fixture(scope="module")
def many(spark):
    return HoldOut(
        make_synthetic_hourly_data(spark, 60_000),
        make_synthetic_hourly_data(spark, 3000, 0.5),
        60_000,
        3000,
    )


@pytest.fixture(scope="module")
def fitted(many):
    return LoadModel.fit(many, INPUT_COLUMNS, BOOSTING)


def test_batch_predictions_match_mllib(many, fitted, monkeypatch):
    expected = fitted.predict(many.test).toArrow()
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    assert_same_table(with_prediction(fitted, many.test).drop("residual"), expected)


def test_predictions_are_independent_of_batching(spark, many, fitted):
    expected = sorted(collect_tuples(with_prediction(fitted, many.test)))
    with settings(spark, SMALL_BATCH_CONF):
        assert (
            sorted(collect_tuples(with_prediction(fitted, many.test.repartition(5))))
            == expected
        )


@pytest.mark.parametrize(("features", "depth"), [(["constant"], 6), (INPUT_COLUMNS, 7)])
def test_scores_single_leaf_trees_and_trees_exceeding_mask_width(many, features, depth):
    model = LoadModel.fit(many, features, BoostingParams(trees=2, depth=depth))
    assert_same_table(
        with_prediction(model, many.test).drop("residual"), model.predict(many.test)
    )


def test_recursive_forecast_handles_gaps_across_batches(
    spark, many, fitted, monkeypatch
):
    half_hour_df = many.test.filter("pmod(hash(area, timestamp), 90) = 1").withColumn(
        "timestamp", F.expr("timestamp + INTERVAL 30 MINUTES")
    )
    input_df = many.test.filter("pmod(hash(area, timestamp), 30) > 0").union(
        half_hour_df
    )
    expected = predict_recursively(
        LoadModel(fitted.trees, fitted.features, BOOSTING), input_df
    ).toArrow()
    assert set(expected["step"].to_pylist()) == set(range(1, 25))
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    assert_same_table(predict_recursively(fitted, input_df), expected)
    with settings(spark, SMALL_BATCH_CONF):
        assert_same_table(predict_recursively(fitted, input_df), expected)


def test_saved_model_scores_large_dataset_in_batches(
    spark, awkward_dir, monkeypatch, tmp_path
):
    fast_boosting = BoostingParams(trees=2, depth=3)
    expected = load_forecast(
        spark, awkward_dir, tmp_path, boosting=fast_boosting
    ).toArrow()
    assert len(expected) > 0
    monkeypatch.setattr("loadloom.forecasting.model._MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    model_dir = f"{tmp_path}/load_forecast/model"
    assert_same_table(load_forecast(spark, awkward_dir, model_dir=model_dir), expected)


def test_batch_rmse_curve_matches_mllib(many, fitted, monkeypatch):
    expected = LoadModel(fitted.trees, fitted.features, BOOSTING).rmse_by_trees(
        many.test
    )
    monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", None)
    df_with_empty_partitions = many.test.repartition(6, "area")
    assert fitted.rmse_by_trees(df_with_empty_partitions) == pytest.approx(
        expected, rel=1e-12
    )
