"""Model comparison and tuning jobs. Each computes its input once and fits models concurrently."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.model import (
    DEFAULT_BOOSTING,
    IMPORTANCES_SCHEMA,
    BoostingParams,
    LoadModel,
    bin_if_large,
    fit_if_possible,
    predictions,
    load_or_fit_model,
)
from loadloom.forecasting.rows import (
    PREVIOUS_DAY_COLUMNS,
    FEATURES,
    LABEL,
    LAG_VARIANTS,
    TEST_START,
    HoldOut,
    day_ahead_rows,
    detailed_rows,
)
from loadloom.forecasting.training import read_usable_rows
from loadloom.functions.aggregates import error_metrics
from loadloom.functions.times import time_block
from loadloom.operators.ordered import BLOCK_DURATION, with_position
from loadloom.period import DEFAULT_PERIOD, LOCAL_ZONE, Period
from loadloom.plans.features import build_detailed_features
from loadloom.plans.store import read_stored_features
from loadloom.series.weather import keep_first_by_hour
from loadloom.sources.sinks import write_parquet
from loadloom.sources.stages import StageStore
from loadloom.sources.tables import require_sources
from loadloom.workspace import (
    get_job_dir,
    run_concurrently,
    scratch_table,
    create_small_dataframe,
)

TOP_FEATURES = 15

# The most recent 1 / VALIDATION_PARTS of each area's training rows is held out for validation.
VALIDATION_PARTS = 5

_COUNTS_SCHEMA = "n_train bigint, n_test bigint"
_GRID_SCHEMA = (
    "max_depth int, n_trees int, n_fit bigint, n_valid bigint, valid_rmse double, "
    "is_best boolean, test_rmse double"
)


def lag_ablation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Compare load models trained with all lags, only daily and weekly lags, and no lags."""
    holdout = HoldOut.of(read_usable_rows(spark, source_dir, period, test_start))
    job_dir = get_job_dir(spark, output_dir, "lag_ablation")
    return compare_models(holdout, LAG_VARIANTS, boosting, job_dir)


def temperature_detail_ablation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    zone: str = LOCAL_ZONE,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Compare temperature features per province (or for ``cities``) against their mean alone."""
    hourly_df = build_detailed_features(
        spark, source_dir, period, zone, cities, keep_first_by_hour
    )
    df, features = detailed_rows(hourly_df, test_start)
    baseline_features = [
        f for f in features if f == "temp_c_mean" or not f.startswith("temp_c_")
    ]
    variants = {"province_temps": features, "mean_temp": baseline_features}
    job_dir = get_job_dir(spark, output_dir, "temperature_detail_ablation")
    return compare_models(HoldOut.of(df), variants, boosting, job_dir)


def foresight_ablation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Measure how much model accuracy depends on observed weather for the target hour.

    ``observed`` uses the target hour's weather and generation; ``day_before`` lags them by one day.
    A model that uses a weather forecast can be expected to have an error between the two.
    """
    holdout = HoldOut.of(
        day_ahead_rows(read_stored_features(spark, source_dir, period), test_start)
    )
    observed = LAG_VARIANTS["lags_24_168"]
    variants = {
        "observed": observed,
        "day_before": [PREVIOUS_DAY_COLUMNS.get(f, f) for f in observed],
    }
    job_dir = get_job_dir(spark, output_dir, "foresight_ablation")
    return compare_models(holdout, variants, boosting, job_dir)


def compare_models(
    holdout: HoldOut,
    variants: Mapping[str, Sequence[str]],
    boosting: BoostingParams,
    job_dir: str,
) -> DataFrame:
    """Fit one model per feature set on the same data, then write and evaluate its predictions."""
    binned = (
        bin_if_large(holdout, variants.values(), boosting) if holdout.n_test else None
    )
    n_models = len(variants)

    def evaluate_variant(name: str, features: Sequence[str]) -> tuple:
        model = (
            fit_if_possible(holdout, features, boosting, n_models, binned)
            if holdout.n_test
            else None
        )
        scored_df = write_parquet(
            predictions(model, holdout.test), f"{job_dir}/predictions/model={name}"
        )
        metrics = scored_df.agg(
            *error_metrics(LABEL, "prediction", "rmse", "mae")
        ).first()
        return name, len(features), holdout.n_train, holdout.n_test, *metrics

    spark = holdout.train.sparkSession
    scores = run_concurrently(
        spark, *(partial(evaluate_variant, *variant) for variant in variants.items())
    )
    schema = f"model string, n_features int, {_COUNTS_SCHEMA}, rmse double, mae double"
    return create_small_dataframe(spark, scores, schema)


def feature_importance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Rank features by importance for each `lag_ablation` model and write ``top_features``."""
    holdout = HoldOut.of(read_usable_rows(spark, source_dir, period, test_start))
    variants = LAG_VARIANTS.values()
    binned = bin_if_large(holdout, variants, boosting)
    tasks = (
        partial(fit_if_possible, holdout, cols, boosting, binned=binned)
        for cols in variants
    )
    models = zip(LAG_VARIANTS, run_concurrently(spark, *tasks), strict=True)
    rows = [
        (name, *row) for name, model in models if model for row in model.importances()
    ]
    ranking_df = create_small_dataframe(
        spark, rows, f"model string, {IMPORTANCES_SCHEMA}"
    )
    job_dir = get_job_dir(spark, output_dir, "feature_importance")
    write_parquet(
        ranking_df.filter(F.col("rank") <= TOP_FEATURES), f"{job_dir}/top_features"
    )
    return ranking_df


def boosting_curve(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute training and test RMSE per boosting iteration to help choose the number of trees.

    If ``model_dir`` is set, evaluate the model saved there by `load_forecast` without fitting one.
    """
    holdout = HoldOut.of(read_usable_rows(spark, source_dir, period, test_start))
    curve = []
    if model := load_or_fit_model(holdout, FEATURES, boosting, model_dir):
        train_rmse = model.rmse_by_trees(holdout.train)
        test_rmse = (
            model.rmse_by_trees(holdout.test)
            if holdout.n_test
            else [None] * len(train_rmse)
        )
        curve = [
            (n, holdout.n_train, holdout.n_test, *rmse)
            for n, *rmse in zip(count(1), train_rmse, test_rmse)
        ]
    schema = f"n_trees int, {_COUNTS_SCHEMA}, train_rmse double, test_rmse double"
    return create_small_dataframe(spark, curve, schema)


def rolling_backtest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Run a yearly expanding-window backtest against previous-week and mean-load baselines."""
    job_dir = get_job_dir(spark, output_dir, "rolling_backtest")
    df = scratch_table(
        read_usable_rows(spark, source_dir, period, period.stop), "hours"
    )
    year = F.year("timestamp")
    totals = df.groupBy(year).agg(F.count("*"), F.sum(LABEL)).collect()

    def evaluate_fold(test_year: int, n_test: int) -> tuple:
        n_train = sum(n for yr, n, _ in totals if yr < test_year)
        mean_load = sum(load for yr, _, load in totals if yr < test_year) / n_train
        fold = HoldOut(
            df.filter(year < test_year), df.filter(year == test_year), n_train, n_test
        )
        scored_df = predictions(
            LoadModel.fit(fold, FEATURES, boosting), fold.test, "load_lag_168"
        )
        metrics_df = write_parquet(
            scored_df, f"{job_dir}/predictions/test_year={test_year}"
        ).agg(
            *error_metrics(LABEL, "prediction", "rmse", "mae"),
            *error_metrics(LABEL, "load_lag_168", "rmse", prefix="weekly_"),
            *error_metrics(LABEL, F.lit(mean_load), "rmse", prefix="mean_"),
        )
        return test_year, n_train, n_test, *metrics_df.first()

    tasks = [partial(evaluate_fold, yr, n_test) for yr, n_test, _ in sorted(totals)[1:]]
    metrics_schema = "rmse double, mae double, weekly_rmse double, mean_rmse double"
    schema = f"test_year int, {_COUNTS_SCHEMA}, {metrics_schema}"
    return create_small_dataframe(spark, run_concurrently(spark, *tasks), schema)


def model_grid_search(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    test_start: datetime = TEST_START,
    depths: Sequence[int] = (4, 6, 8),
    tree_counts: Sequence[int] = (100, 200),
) -> DataFrame:
    """Tune depth and tree count on a validation set, then refit, save and test the best model.

    Validation uses the most recent training rows. A smaller ensemble is a prefix of a larger one,
    so each depth needs only one fit. Rerunning with the same ``output_dir`` skips completed depths.
    """
    sources = require_sources(spark, source_dir, ["measurements"])
    job_dir = get_job_dir(spark, output_dir, "model_grid_search")
    base_params = BoostingParams(trees=max(tree_counts))
    stages = StageStore(
        spark, job_dir, sources, period=period, test_start=test_start, fit=base_params
    )
    holdout = HoldOut.of(read_usable_rows(spark, source_dir, period, test_start))
    tuning_split = HoldOut.of(with_validation_split(holdout.train))
    if not tuning_split.n_test:
        return create_small_dataframe(spark, [], _GRID_SCHEMA)

    counts = tuning_split.n_train, tuning_split.n_test

    def evaluate_depth(depth: int) -> list[float]:
        params = replace(base_params, depth=depth)
        return stages.value(
            f"depth_{depth}",
            lambda: LoadModel.fit(tuning_split, FEATURES, params).rmse_by_trees(
                tuning_split.test
            ),
        )

    curves = run_concurrently(
        spark, *(partial(evaluate_depth, depth) for depth in depths)
    )
    ranked = sorted(
        (curve[n_trees - 1], n_trees, depth)
        for depth, curve in zip(depths, curves, strict=True)
        for n_trees in tree_counts
    )
    (best_rmse, best_n_trees, best_depth), *others = ranked
    model = LoadModel.fit(
        holdout, FEATURES, BoostingParams(trees=best_n_trees, depth=best_depth)
    )
    model.save(spark, f"{job_dir}/model")
    rows = [
        (best_depth, best_n_trees, *counts, best_rmse, True, model.rmse(holdout.test))
    ]
    rows += [
        (depth, n_trees, *counts, rmse, False, None) for rmse, n_trees, depth in others
    ]
    return create_small_dataframe(spark, rows, _GRID_SCHEMA)


def with_validation_split(train_df: DataFrame) -> DataFrame:
    """Hold out the most recent 20% (rounded down) of each area's training rows as ``test``."""
    block = time_block("timestamp", BLOCK_DURATION)
    count_agg = {"n_rows": (F.sum, F.lit(1))}
    is_train = F.col("position") <= F.col("n_rows") - F.floor(
        F.col("n_rows") / VALIDATION_PARTS
    )
    numbered_df = with_position(train_df, ["area"], "timestamp", block, count_agg)
    return numbered_df.withColumn("split", F.when(is_train, "train").otherwise("test"))
