"""Tests for the forecasting jobs on synthetic seasonal data, using few trees for fast training."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors

from loadloom import DEFAULT_PERIOD
from loadloom.forecasting import (
    area_trees,
    experiments,
    forecasts,
    next_day,
    per_area,
    scenarios,
)
from loadloom.forecasting.model import BoostingParams, LoadModel, predictions
from loadloom.forecasting.next_day_sql import NEXT_DAY_FEATURES
from loadloom.forecasting.rows import (
    PREVIOUS_DAY_COLUMNS,
    FEATURES,
    TEST_START,
    HoldOut,
    day_ahead_rows,
)
from loadloom.forecasting.training import read_usable_rows
from loadloom.forecasting.training_sql import FEATURE_VECTORS, TRAINING_TABLE_V2
from loadloom.plans import provider
from loadloom.plans.common_sql import FIELDS, SPLIT, expand_template
from loadloom.plans.store import read_stored_features
from loadloom.plans.store_sql import FINITE_HOURS
from loadloom.series.features import MEASUREMENT
from tests.support import (
    assert_same_table,
    get_dataset_dir,
    records,
    run_sql,
    collect_tuples,
    utc,
    write_sources,
)

FAST_BOOSTING = BoostingParams(trees=6, depth=4)
KEY_COLUMNS = ["area", "timestamp"]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def sort_by_key(pdf) -> pd.DataFrame:
    return pdf.sort_values(KEY_COLUMNS, ignore_index=True)


def write_store(source_dir, **rows_by_area: list[dict]) -> str:
    """Write hourly rows per area from 600 hours before the test period; fields default to 1."""
    points = []
    for area, rows in rows_by_area.items():
        for hour, values in enumerate(rows, start=-600):
            key = {
                "area": area,
                "_measurement": MEASUREMENT,
                "_time": utc("2019-01-01", hour),
            }
            for field, value in (dict.fromkeys(FIELDS, 1.0) | values).items():
                points.append(
                    key | {"write_id": len(points), "_field": field, "_value": value}
                )
    return write_sources(source_dir, measurements=points)


@pytest.fixture(scope="module")
def vectors(awkward_dir):
    return sort_by_key(run_sql(FEATURE_VECTORS, awkward_dir).to_pandas())


@pytest.fixture(scope="module")
def train(vectors):
    return vectors.query("split == 'train'")


@pytest.fixture(scope="module")
def held_out(vectors):
    return sort_by_key(vectors.query("split == 'test'"))


@pytest.fixture(scope="module")
def later_rows(spark, awkward_dir):
    df = read_usable_rows(spark, awkward_dir, DEFAULT_PERIOD, TEST_START)
    return df.where("split = 'test'")


@pytest.fixture(scope="module")
def forecast_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("forecast")
    forecasts.load_forecast(spark, awkward_dir, output_dir, boosting=FAST_BOOSTING)
    return output_dir / "load_forecast"


def test_default_boosting_params():
    assert (BoostingParams().trees, BoostingParams().depth, BoostingParams().step) == (
        200,
        6,
        0.1,
    )


def test_forecast_covers_test_set_and_beats_mean_baseline(
    spark, forecast_dir, train, held_out
):
    saved_df = spark.read.parquet(f"{forecast_dir}/predictions")
    actual = sort_by_key(saved_df.toPandas())
    assert actual["load_mw"].tolist() == held_out["label"].tolist()
    assert actual["residual"].equals(actual["prediction"] - actual["load_mw"])
    assert (
        rmse(actual["residual"]) < rmse(held_out["label"] - train["label"].mean()) / 2
    )

    metrics = json.loads(next(forecast_dir.glob("figures/*.json")).read_text())
    expected = {"n_train": len(train), "n_test": len(held_out)} | {
        name: RegressionEvaluator(labelCol="load_mw", metricName=name).evaluate(
            saved_df
        )
        for name in ("rmse", "mae")
    }
    assert metrics == pytest.approx(expected)
    assert pd.read_parquet(forecast_dir / "importances")[
        "importance"
    ].is_monotonic_decreasing


def test_saved_model_reproduces_predictions_and_validates_features(
    spark, later_rows, forecast_dir
):
    model = LoadModel.load(spark, f"{forecast_dir}/model", FEATURES)
    assert model.boosting == FAST_BOOSTING
    saved_df = spark.read.parquet(f"{forecast_dir}/predictions")
    assert_same_table(predictions(model, later_rows), saved_df)
    with pytest.raises(ValueError, match="the model reads"):
        LoadModel.load(spark, f"{forecast_dir}/model", FEATURES[::-1])


def test_jobs_reuse_saved_model_without_retraining(
    spark, awkward_dir, forecast_dir, monkeypatch
):
    monkeypatch.delattr(LoadModel, "fit")
    job_kwargs = {"model_dir": f"{forecast_dir}/model"}
    saved_df = spark.read.parquet(f"{forecast_dir}/predictions")
    assert_same_table(
        forecasts.load_forecast(spark, awkward_dir, **job_kwargs), saved_df
    )
    recursive_df = forecasts.recursive_day_ahead(spark, awkward_dir, **job_kwargs)
    one_step_df = recursive_df.selectExpr(*KEY_COLUMNS, "one_step AS prediction")
    assert_same_table(one_step_df, saved_df.select(*KEY_COLUMNS, "prediction"))
    assert (
        experiments.boosting_curve(spark, awkward_dir, **job_kwargs).count()
        == FAST_BOOSTING.trees
    )


def test_provider_error_reports_accept_saved_predictions(
    spark, awkward_dir, forecast_dir
):
    job_kwargs = {"predictions": f"{forecast_dir}/predictions"}
    saved_pdf = sort_by_key(pd.read_parquet(job_kwargs["predictions"]))
    residuals_pdf = sort_by_key(
        provider.forecast_residuals(spark, awkward_dir, **job_kwargs).toPandas()
    )
    assert residuals_pdf["residual"].tolist() == saved_pdf["residual"].tolist()

    errors = saved_pdf.groupby("area")["residual"]
    breakdown_df = provider.forecast_error_breakdown(spark, awkward_dir, **job_kwargs)
    overall_rmse = collect_tuples(
        breakdown_df.where("dimension = 'all'").select("area", "rmse")
    )
    assert dict(overall_rmse) == pytest.approx(errors.agg(rmse).to_dict())
    worst_hours_df = provider.worst_forecast_hours(
        spark, awkward_dir, n_hours=1, **job_kwargs
    )
    largest_errors = errors.agg(lambda residuals: max(residuals, key=abs)).to_dict()
    assert (
        dict(collect_tuples(worst_hours_df.select("area", "residual")))
        == largest_errors
    )


def test_held_out_rows_do_not_leak_into_training(
    spark, awkward, forecast_dir, tmp_path
):
    train_points = [
        point for point in awkward["measurements"] if point["_time"] < TEST_START
    ]
    source_dir = write_sources(tmp_path, measurements=train_points[::-1])
    assert (
        forecasts.load_forecast(
            spark, source_dir, tmp_path, boosting=FAST_BOOSTING
        ).count()
        == 0
    )
    importance_paths = (
        f"{job_dir}/importances"
        for job_dir in (forecast_dir, tmp_path / "load_forecast")
    )
    assert_same_table(*map(spark.read.parquet, importance_paths))


def test_empty_training_set_yields_no_predictions(spark, awkward, tmp_path):
    test_points = [
        point for point in awkward["measurements"] if point["_time"] >= TEST_START
    ]
    source_dir = write_sources(tmp_path, measurements=test_points)
    for job in (
        forecasts.load_forecast,
        forecasts.recursive_day_ahead,
        experiments.boosting_curve,
    ):
        assert job(spark, source_dir).count() == 0
    scores = records(experiments.lag_ablation(spark, source_dir))
    actual = [(row["n_train"], row["n_test"] > 0, row["rmse"]) for row in scores]
    assert actual == [(0, True, None)] * 3


def test_lags_reduce_rmse_and_scores_match_predictions(
    spark, awkward_dir, tmp_path, train
):
    scores = experiments.lag_ablation(
        spark, awkward_dir, tmp_path, boosting=FAST_BOOSTING
    )
    scores = scores.toPandas().set_index("model")
    assert scores["n_features"].to_dict() == {
        "all_lags": 17,
        "lags_24_168": 16,
        "no_lags": 14,
    }
    assert set(scores["n_train"]) == {len(train)}
    assert scores["rmse"]["all_lags"] < scores["rmse"]["no_lags"]
    for name, score in scores.iterrows():
        errors = pd.read_parquet(tmp_path / f"lag_ablation/predictions/model={name}")[
            "residual"
        ]
        expected = len(errors), rmse(errors), errors.abs().mean()
        assert (score["n_test"], score["rmse"], score["mae"]) == pytest.approx(expected)


def test_previous_day_features_are_lagged_by_exactly_one_day(spark, awkward_dir):
    expected = run_sql(
        f"""WITH hours AS ({FINITE_HOURS})
            SELECT *, {SPLIT} AS split FROM (
                SELECT h.area, h.timestamp, {expand_template("h.@", FIELDS)}, h.hour, h.month,
                       d.load_mw AS load_lag_24, w.load_mw AS load_lag_168,
                       {expand_template("d.@ AS @_day_before", PREVIOUS_DAY_COLUMNS)}
                FROM hours h
                JOIN hours d ON d.area = h.area AND d.timestamp + INTERVAL 1 DAY = h.timestamp
                JOIN hours w ON w.area = h.area AND w.timestamp + INTERVAL 7 DAY = h.timestamp)""",
        awkward_dir,
    ).drop_null()
    hourly_df = read_stored_features(spark, awkward_dir, DEFAULT_PERIOD)
    assert_same_table(day_ahead_rows(hourly_df, TEST_START), expected)


def test_observed_features_beat_lagged_when_load_follows_random_weather(
    spark, tmp_path
):
    temperatures = np.random.default_rng(9).uniform(-10, 10, 800).tolist()
    rows = [{"temp_c": temp, "load_mw": 5000 - 100 * temp} for temp in temperatures]
    scores = experiments.foresight_ablation(
        spark, write_store(tmp_path, AA=rows), boosting=FAST_BOOSTING
    )
    day_before, observed = collect_tuples(scores, "model")
    assert day_before[:4] == ("day_before", 16, 600 - 168, 200)
    assert observed[:4] == ("observed", 16, 600 - 168, 200)
    assert 10 * observed[4] < day_before[4]


def test_scenarios_recover_known_effects_regardless_of_load_scale(spark, tmp_path):
    feature_values = [
        (5.0 * (hour % 3), float(hour % 4 == 0)) for hour in range(600 + 120)
    ]
    base_rows = [
        {
            "temp_c": temp,
            "is_holiday": is_holiday,
            "load_mw": 5000 - 30 * temp - 800 * is_holiday,
        }
        for temp, is_holiday in feature_values
    ]
    large_rows = [row | {"load_mw": 8 * row["load_mw"]} for row in base_rows]
    zero_load_rows = [row | {"load_mw": 0.0} for row in base_rows]
    small_rows = [*base_rows, {"temp_c": None}]
    source_dir = write_store(
        tmp_path,
        small=small_rows,
        large=large_rows,
        early=base_rows[:480],
        idle=zero_load_rows,
    )
    actual = records(
        scenarios.load_scenarios(spark, source_dir, tmp_path, boosting=FAST_BOOSTING)
    )
    assert pd.read_parquet(tmp_path / "load_scenarios/skipped_areas")[
        "area"
    ].tolist() == ["idle"]
    # Trees do not extrapolate, so a temperature shift leaves a third of the predictions unchanged.
    effects = {"colder": 100, "warmer": -100, "holiday": -800}
    effects |= dict.fromkeys(["sunday", "shorter_day", "longer_day"], 0)
    usable_hours = {("early", 12): 480 - 168}
    for area in ("small", "large"):
        usable_hours |= {(area, 12): 600 - 168, (area, 1): 120}
    assert {(row["area"], row["month"]) for row in actual} == usable_hours.keys()
    for (area, month), n_hours in usable_hours.items():
        scale = 8 if area == "large" else 1
        counts = dict.fromkeys(effects, n_hours) | {"holiday": n_hours * 0.75}
        group_rows = [
            row for row in actual if (row["area"], row["month"]) == (area, month)
        ]
        changes = {row["scenario"]: row["change_mw"] / scale for row in group_rows}
        assert changes == pytest.approx(effects, abs=1e-6)
        assert {row["scenario"]: row["n"] for row in group_rows} == counts


def test_importances_sum_to_one_and_one_hour_lag_ranks_first(
    spark, awkward_dir, tmp_path
):
    ranking = experiments.feature_importance(
        spark, awkward_dir, tmp_path, boosting=FAST_BOOSTING
    )
    top_features_df = spark.read.parquet(f"{tmp_path}/feature_importance/top_features")
    assert_same_table(top_features_df, ranking.where("rank <= 15"))
    ranking = ranking.toPandas()
    assert len(ranking) == 47
    for _, model_pdf in ranking.groupby("model"):
        assert model_pdf["importance"].sum() == pytest.approx(1)
        sorted_pdf = model_pdf.sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert sorted_pdf["rank"].tolist() == list(range(1, len(model_pdf) + 1))
    assert (
        ranking.query("model == 'all_lags' and rank == 1")["feature"].item()
        == "load_lag_1"
    )


def test_boosting_curve_decreases_and_ends_at_full_model(
    spark, awkward_dir, forecast_dir, train
):
    curve = experiments.boosting_curve(
        spark, awkward_dir, boosting=FAST_BOOSTING
    ).toPandas()
    assert curve["n_trees"].tolist() == list(range(1, FAST_BOOSTING.trees + 1))
    assert curve["train_rmse"].is_monotonic_decreasing
    assert curve["train_rmse"].max() <= train["label"].std(ddof=0)
    errors = pd.read_parquet(forecast_dir / "predictions")["residual"]
    assert curve["test_rmse"].iloc[-1] == pytest.approx(rmse(errors))


def test_backtest_trains_on_earlier_years_only(spark, awkward_dir, train, held_out):
    (fold,) = records(
        experiments.rolling_backtest(spark, awkward_dir, boosting=FAST_BOOSTING)
    )
    assert (fold["test_year"], fold["n_train"], fold["n_test"]) == (
        2019,
        len(train),
        len(held_out),
    )
    weekly_baseline = held_out["features"].str[-1]
    assert fold["weekly_rmse"] == pytest.approx(
        rmse(held_out["label"] - weekly_baseline)
    )
    assert fold["mean_rmse"] == pytest.approx(
        rmse(held_out["label"] - train["label"].mean())
    )
    assert fold["mae"] <= fold["rmse"] < fold["mean_rmse"]


def test_grid_search_refits_best_model_and_reuses_saved_scores(
    spark, awkward_dir, tmp_path, train, monkeypatch
):
    def run_grid_search():
        grid = {"depths": (1, 4), "tree_counts": (2, 5)}
        scores = experiments.model_grid_search(spark, awkward_dir, tmp_path, **grid)
        return records(scores, "valid_rmse")

    first_run = run_grid_search()
    n_valid = (train.groupby("area").size() // 5).sum()
    assert {(row["n_fit"], row["n_valid"]) for row in first_run} == {
        (len(train) - n_valid, n_valid)
    }
    assert [row["is_best"] for row in first_run] == [True, False, False, False]
    assert [row["test_rmse"] is None for row in first_run] == [False, True, True, True]
    best_params = BoostingParams(
        trees=first_run[0]["n_trees"], depth=first_run[0]["max_depth"]
    )
    assert (
        LoadModel.load(spark, f"{tmp_path}/model_grid_search/model").boosting
        == best_params
    )

    fitted_params, original_fit = [], LoadModel.fit
    monkeypatch.setattr(
        LoadModel,
        "fit",
        lambda *args: fitted_params.append(args[-1]) or original_fit(*args),
    )
    second_run = run_grid_search()
    assert fitted_params == [best_params]
    assert second_run == [pytest.approx(row) for row in first_run]


def test_recursive_predictions_match_reference_loop(
    spark, later_rows, forecast_dir, held_out
):
    model = LoadModel.load(spark, f"{forecast_dir}/model")
    expected, next_key = [], None
    for row in held_out.itertuples():
        features = row.features.copy()
        step = 1
        one_step = model.trees.predict(Vectors.dense(features))
        if (row.area, row.timestamp) == next_key and row.timestamp.hour > 0:
            step, features[FEATURES.index("load_lag_1")] = (
                expected[-1][0] + 1,
                expected[-1][-1],
            )
        expected.append(
            (step, row.label, one_step, model.trees.predict(Vectors.dense(features)))
        )
        next_key = row.area, row.timestamp + pd.Timedelta(hours=1)
    assert max(expected)[0] > 10
    assert [
        row[2:]
        for row in collect_tuples(
            forecasts.predict_recursively(model, later_rows), *KEY_COLUMNS
        )
    ] == expected


def test_recursive_forecast_writes_errors_by_step(
    spark, awkward_dir, forecast_dir, tmp_path
):
    model_dir = f"{forecast_dir}/model"
    recursive_pdf = forecasts.recursive_day_ahead(
        spark, awkward_dir, tmp_path, model_dir=model_dir
    ).toPandas()
    errors = (
        (recursive_pdf["prediction"] - recursive_pdf["load_mw"])
        .abs()
        .groupby(recursive_pdf["step"])
    )
    step_metrics = pd.read_parquet(
        tmp_path / "recursive_day_ahead/errors_by_step"
    ).set_index("step")
    np.testing.assert_allclose(
        step_metrics.sort_index(), errors.agg(["size", rmse, "mean"])
    )


def test_model_is_independent_of_default_parallelism(spark, monkeypatch):
    df = spark.range(40_000).selectExpr(
        "'AA' AS area",
        "timestamp_seconds(id) AS timestamp",
        "sin(id) AS x",
        "x * x AS load_mw",
    )
    errors = []
    for parallelism in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = LoadModel.fit(
            HoldOut(df, df, 40_000, 0), ["x"], BoostingParams(trees=1, depth=3)
        )
        errors.append(model.rmse(df))
    assert errors[0] == pytest.approx(errors[1], rel=1e-9)


def test_province_temperature_models_beat_mean_baseline_given_enough_rows(spark):
    source_dir = get_dataset_dir("sf0.01")
    pdf = sort_by_key(run_sql(TRAINING_TABLE_V2, source_dir).to_pandas())
    train_labels, test_labels = (
        pdf["load_mw"][pdf["split"] == name] for name in ("train", "test")
    )
    assert len(train_labels) >= 1000
    baseline_rmse = rmse(test_labels - train_labels.mean())
    actual = forecasts.province_temperature_model(
        spark, source_dir, boosting=FAST_BOOSTING
    ).toPandas()
    assert sort_by_key(actual)["load_mw"].tolist() == test_labels.tolist()
    scores = experiments.temperature_detail_ablation(
        spark, source_dir, boosting=FAST_BOOSTING
    )
    mean_temp_scores, province_scores = collect_tuples(scores, "model")
    assert mean_temp_scores[:4] == (
        "mean_temp",
        12,
        len(train_labels),
        len(test_labels),
    )
    assert province_scores[:4] == (
        "province_temps",
        22,
        len(train_labels),
        len(test_labels),
    )
    assert province_scores[4] == pytest.approx(rmse(actual["residual"]))
    assert max(mean_temp_scores[4], province_scores[4]) < baseline_rmse


def test_model_and_provider_are_scored_on_the_same_hours(spark, awkward_dir, tmp_path):
    scores = records(
        forecasts.model_vs_provider(
            spark, awkward_dir, tmp_path, boosting=FAST_BOOSTING
        )
    )
    saved_pdf = pd.read_parquet(tmp_path / "model_vs_provider/predictions")
    assert saved_pdf.notna().all(axis=None)
    assert saved_pdf["timestamp"].min() >= TEST_START
    assert {row["area"] for row in scores} == set(saved_pdf["area"]) == {"AA", "B_2"}
    for row in scores:
        area_pdf = saved_pdf[saved_pdf["area"] == row["area"]]
        for source, column in (("provider", "forecast_mw"), ("model", "prediction")):
            errors = (area_pdf[column] - area_pdf["load_mw"]).abs()
            expected = (
                errors.mean(),
                rmse(errors),
                errors.mean() / area_pdf["load_mw"].mean(),
            )
            actual = [row[f"{source}_{name}"] for name in ("mae", "rmse", "rmae")]
            assert actual == pytest.approx(expected)


def test_each_area_is_trained_and_scored_separately(
    spark, awkward_dir, tmp_path, train, held_out
):
    boosting = BoostingParams(trees=20, depth=3)
    actual = per_area.per_area_forecast(
        spark, awkward_dir, tmp_path, boosting=boosting
    ).toPandas()
    assert sort_by_key(actual)["load_mw"].tolist() == held_out["label"].tolist()
    area_metrics = pd.read_parquet(tmp_path / "per_area_forecast/errors").set_index(
        "area"
    )
    for area, area_pdf in actual.groupby("area"):
        labels = train["label"][train["area"] == area]
        errors = area_pdf["prediction"] - area_pdf["load_mw"]
        assert set(area_pdf["n_train"]) == {len(labels)}
        assert rmse(errors) < 0.7 * rmse(labels.mean() - area_pdf["load_mw"])
        assert area_metrics.loc[area].tolist() == pytest.approx(
            [rmse(errors), errors.abs().mean()]
        )


def test_large_and_small_areas_use_the_same_training_algorithm(spark):
    def make_area_df(name: str, repeats: int):
        return spark.range(-100 * repeats, 100).selectExpr(
            f"'{name}' AS area",
            "timestamp_seconds(id) AS timestamp",
            "if(id < 0, 'train', 'test') AS split",
            "array(double(pmod(id, 4)), double(pmod(id, 25))) AS inputs",
            "inputs[0] * inputs[1] AS load_mw",
        )

    df = make_area_df("small", 1).union(make_area_df("large", 2100))
    actual = (
        per_area.fit_per_area(df, df.inputs, FAST_BOOSTING)
        .where("NOT is_train")
        .toPandas()
    )
    large_pdf, small_pdf = (
        area_pdf for _, area_pdf in sort_by_key(actual).groupby("area")
    )
    assert set(large_pdf["n_train"]) == {210_000}
    assert large_pdf["prediction"].tolist() == pytest.approx(
        small_pdf["prediction"].tolist()
    )


def test_areas_are_independent_and_skipped_without_test_rows(
    spark, awkward, awkward_dir, tmp_path
):
    filtered_points = [
        p
        for p in awkward["measurements"]
        if p["area"] == "AA" or p["_time"] < TEST_START
    ]
    source_dir = write_sources(tmp_path, measurements=filtered_points)
    single_area_df = per_area.per_area_forecast(
        spark, source_dir, tmp_path, boosting=FAST_BOOSTING
    )
    all_areas_df = per_area.per_area_forecast(
        spark, awkward_dir, boosting=FAST_BOOSTING
    )
    assert_same_table(single_area_df, all_areas_df.where("area = 'AA'"))
    skipped_pdf = pd.read_parquet(tmp_path / "per_area_forecast/skipped_areas")
    assert set(skipped_pdf["area"]) == {"aa", "B_2"}


def test_executor_side_tree_matches_exhaustive_split_search():
    rng = np.random.default_rng(8)
    features = rng.integers(0, 6, (300, 3)).astype(float)
    labels = features[:, 0] * features[:, 1] + rng.normal(size=300)

    def fit_reference_tree(mask, depth):
        left_masks = [
            mask & (column <= threshold)
            for column in features.T
            for threshold in range(5)
        ]
        splits = [
            (left, mask & ~left) for left in left_masks if 0 < left.sum() < mask.sum()
        ]
        if depth == 0 or not splits:
            return mask * labels[mask].mean()
        best_split = min(
            splits,
            key=lambda split: sum(labels[child].var() * child.sum() for child in split),
        )
        return sum(fit_reference_tree(child, depth - 1) for child in best_split)

    actual, importances = area_trees.fit_boosted_trees(
        np.vstack([features] * 2), labels, 1, 3, 1.0, 32
    )
    assert actual == pytest.approx(
        np.tile(fit_reference_tree(np.ones(300, dtype=bool), 3), 2)
    )
    assert (
        importances.sum() == pytest.approx(1)
        and min(importances[:2]) > 0.3
        and importances[2] < 0.01
    )


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_next_day_forecast_starts_after_latest_load_per_area(
    spark, awkward_dir, tmp_path, tables
):
    source_dir = awkward_dir if tables == "awkward" else get_dataset_dir(tables)
    actual = next_day.next_day_forecast(
        spark, source_dir, tmp_path, boosting=FAST_BOOSTING
    ).toArrow()
    assert_same_table(
        actual.drop_columns("prediction"), run_sql(NEXT_DAY_FEATURES, source_dir)
    )

    job_dir = tmp_path / "next_day_forecast"
    forecast_pdf = actual.to_pandas().set_index(["area", "horizon"])
    is_missing = forecast_pdf[list(next_day.KNOWN_FUTURE_FEATURES)].isna()
    # Every series in the "awkward" dataset ends after a long gap, so the one-week load lag is null.
    assert is_missing.any(axis=None) and forecast_pdf["prediction"].notna().any() == (
        tables == "sf0.01"
    )
    assert forecast_pdf["prediction"].isna().equals(is_missing.any(axis=1))
    unpredicted_pdf = pd.read_parquet(job_dir / "unpredicted_hours").set_index(
        ["area", "horizon"]
    )
    assert unpredicted_pdf["missing_features"].map(list).to_dict() == {
        key: list(row.index[row]) for key, row in is_missing.iterrows() if row.any()
    }
    rerun_df = next_day.next_day_forecast(
        spark, source_dir, tmp_path, model_dir=f"{job_dir}/model"
    )
    assert_same_table(rerun_df, actual)
