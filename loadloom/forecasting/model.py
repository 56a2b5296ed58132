"""The load model: a wrapper around MLlib gradient-boosted trees and their feature names."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting import histogram_trees, leaf_masks
from loadloom.forecasting.histogram_trees import Binned
from loadloom.forecasting.leaf_masks import LeafMasks
from loadloom.forecasting.rows import LABEL, HoldOut
from loadloom.functions import quoted
from loadloom.functions.aggregates import error_metrics
from loadloom.series.energy import AREA_HOUR_KEYS
from loadloom.sources.filesystem import Location
from loadloom.workspace import materialize

IMPORTANCES_SCHEMA = "feature string, importance double, rank int"

# MLlib runs a Spark job per tree level and is many times slower per row than
# `histogram_trees` and `leaf_masks`, which are used above this row count.
_MAX_MLLIB_ROWS = 50_000
# Below the minimum, launch overhead dominates MLlib's tasks. Above the maximum, a partition no
# longer fits comfortably in an executor's cache.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 8_000, 2_000_000
# At this task count, partitions grow from the minimum size to the maximum. The count is independent
# of the available cores, because MLlib's split points would otherwise differ between clusters.
_USUAL_TASKS = 64
_TREES_PER_CHECKPOINT = 10

# Pickle the task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(leaf_masks)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for squared-loss boosting. ``bins`` limits the split points per feature."""

    trees: int = 200
    depth: int = 6
    step: float = 0.1
    bins: int = 32
    seed: int = 0


DEFAULT_BOOSTING = BoostingParams()


def feature_array(
    features: Sequence[str], overrides: Mapping[str, Column] | None = None
) -> Column:
    """Assemble ``features`` in order into a double array, with ``overrides`` replacing columns."""
    overrides = overrides or {}
    return F.array(
        *(overrides.get(name, F.col(quoted(name))).cast("double") for name in features)
    )


@dataclass(frozen=True)
class LoadModel:
    """A fitted model that resolves its features by column name."""

    trees: GBTRegressionModel
    features: tuple[str, ...]
    boosting: BoostingParams
    masks: LeafMasks | None = field(default=None, compare=False, repr=False)

    @classmethod
    def fit(
        cls,
        rows: HoldOut,
        features: Sequence[str],
        boosting: BoostingParams,
        fits: int = 1,
        binned: Binned | None = None,
    ) -> "LoadModel":
        """Run distributed training on the training set, which must not be empty.

        Sampled split points don't depend on input partitioning or row order; for MLlib, this
        requires repartitioning and sorting by key. The training data is materialized in the shared
        directory, which truncates lineage and limits recomputation after executor loss to trees.
        ``fits`` is the number of concurrent fits, including this one. Fits on the same rows
        can share the result of `bin_if_large` through ``binned``.
        """
        regressor = GBTRegressor(
            labelCol=LABEL,
            maxIter=boosting.trees,
            maxDepth=boosting.depth,
            stepSize=boosting.step,
            maxBins=boosting.bins,
            seed=boosting.seed,
            checkpointInterval=_TREES_PER_CHECKPOINT,
        )
        if binned := binned or bin_if_large(rows, [features], boosting):
            gbt_model = histogram_trees.fit(regressor, binned, features, fits)
        else:
            n_partitions = max(
                min(math.ceil(rows.n_train / _MIN_TASK_ROWS), _USUAL_TASKS),
                math.ceil(rows.n_train / _MAX_TASK_ROWS),
            )
            train_df = rows.train.repartition(
                n_partitions, *AREA_HOUR_KEYS
            ).sortWithinPartitions(*AREA_HOUR_KEYS)
            gbt_model = regressor.fit(
                materialize(_assemble_training_data(train_df, features))
            )
        return cls(gbt_model, tuple(features), boosting).ready_for(rows)

    def ready_for(self, rows: HoldOut) -> "LoadModel":
        """Return the model, adding `masks` to batch-score large datasets if tree depth allows."""
        is_large = rows.n_train + rows.n_test > _MAX_MLLIB_ROWS
        if not is_large or self.boosting.depth > leaf_masks.MAX_DEPTH:
            return self
        masks = LeafMasks.of(
            self.trees.toDebugString, self.trees.treeWeights, len(self.features)
        )
        return replace(self, masks=masks)

    def predict(
        self,
        rows: DataFrame,
        output: str = "prediction",
        overrides: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add predictions as column ``output``; ``overrides`` replaces feature columns by name."""
        assembled_df = rows.withColumn(
            "features", array_to_vector(feature_array(self.features, overrides))
        )
        scored_df = self.trees.transform(assembled_df).drop("features")
        return scored_df.withColumnRenamed("prediction", output)

    def rmse(self, rows: DataFrame) -> float | None:
        """Return the root mean squared error on ``rows``, or None if it is empty."""
        return (
            self.predict(rows)
            .agg(*error_metrics(LABEL, "prediction", "rmse"))
            .first()[0]
        )

    def rmse_by_trees(self, rows: DataFrame) -> list[float]:
        """Return the RMSE after each boosting iteration, computed in a single pass."""
        if self.masks is None:
            mse_values = self.trees.evaluateEachIteration(
                _assemble_training_data(rows, self.features), "squared"
            )
        else:
            evaluate_partition = partial(leaf_masks.squared_errors, model=self.masks)
            mse_df = (
                rows.select(F.col(LABEL).cast("double"), feature_array(self.features))
                .toDF("label", "features")
                .mapInArrow(evaluate_partition, "tree bigint, n bigint, squares double")
                .groupBy("tree")
                .agg(F.sum("squares") / F.sum("n"))
            )
            mse_values = [mse for _, mse in sorted(mse_df.collect())]
        return [math.sqrt(mse) for mse in mse_values]

    def importances(self) -> list[tuple[str, float, int]]:
        """Return (feature, normalized importance, rank) tuples, most important first."""
        importances = zip(
            self.features, self.trees.featureImportances.toArray().tolist(), strict=True
        )
        ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
        return [
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, start=1)
        ]

    def save(self, spark: SparkSession, folder: str) -> int:
        """Save a new model version in ``folder`` and return its number. Older versions are kept."""
        version = max(Location(spark, folder).numbered_entries(), default=0) + 1
        self.trees.save(f"{folder}/{version}/trees")
        metadata = {"features": self.features, "boosting": asdict(self.boosting)}
        Location(spark, f"{folder}/{version}/model.json").create_text(
            json.dumps(metadata)
        )
        return version

    @staticmethod
    def versions(spark: SparkSession, folder: str) -> list[int]:
        """List the fully written versions in ``folder``, oldest first."""
        all_versions = Location(spark, folder).numbered_entries()
        return [
            n
            for n in all_versions
            if Location(spark, f"{folder}/{n}/model.json").exists()
        ]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        features: Sequence[str] | None = None,
        version: int | None = None,
    ) -> "LoadModel":
        """Load a version (default: latest). If given, ``features`` must match it exactly."""
        version = version or max(cls.versions(spark, folder), default=None)
        if version is None:
            raise FileNotFoundError(f"{folder} holds no saved model")
        metadata = json.loads(
            Location(spark, f"{folder}/{version}/model.json").read_text()
        )
        if features is not None and list(features) != metadata["features"]:
            raise ValueError(
                f"the model reads {metadata['features']}, not {list(features)}"
            )
        gbt_model = GBTRegressionModel.load(f"{folder}/{version}/trees")
        return cls(
            gbt_model,
            tuple(metadata["features"]),
            BoostingParams(**metadata["boosting"]),
        )


def _assemble_training_data(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return rows.select(
        LABEL, array_to_vector(feature_array(features)).alias("features")
    )


def _predict_in_batches(masks: LeafMasks, features: Sequence[str]) -> Column:
    @F.arrow_udf("double")
    def predict_batch(feature_arrays: pa.Array) -> pa.Array:
        return pa.array(masks.estimates(masks.ranges(feature_arrays)))

    return predict_batch(feature_array(features))


def bin_if_large(
    rows: HoldOut, feature_lists: Iterable[Sequence[str]], boosting: BoostingParams
) -> Binned | None:
    """Bin the training set once for all feature lists, or return None if MLlib should fit it."""
    if rows.n_train <= _MAX_MLLIB_ROWS or boosting.depth > histogram_trees.MAX_DEPTH:
        return None
    feature_names = list(
        dict.fromkeys(name for features in feature_lists for name in features)
    )
    columns = (
        F.struct(*AREA_HOUR_KEYS),
        F.col(LABEL).cast("double"),
        feature_array(feature_names),
    )
    train_df = rows.train.select(*columns).toDF("key", "label", "features")
    return Binned.of(
        train_df, rows.n_train, feature_names, boosting.bins, boosting.seed
    )


def fit_if_possible(
    rows: HoldOut,
    features: Sequence[str],
    boosting: BoostingParams,
    fits: int = 1,
    binned: Binned | None = None,
) -> LoadModel | None:
    """Fit a model with `LoadModel.fit`, or return None if the training set is empty."""
    return (
        LoadModel.fit(rows, features, boosting, fits, binned) if rows.n_train else None
    )


def load_or_fit_model(
    rows: HoldOut,
    features: Sequence[str],
    boosting: BoostingParams,
    model_dir: str | None,
) -> LoadModel | None:
    """Load the latest model in ``model_dir``, validating ``features``; fit one if it is None."""
    if model_dir is None:
        return fit_if_possible(rows, features, boosting)
    return LoadModel.load(rows.train.sparkSession, model_dir, features).ready_for(rows)


def with_prediction(model: LoadModel | None, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``residual`` (prediction minus load), both null without a model."""
    if model is None:
        scored_df = rows.withColumn("prediction", F.lit(None).cast("double"))
    elif model.masks is None:
        scored_df = model.predict(rows)
    else:
        scored_df = rows.withColumn(
            "prediction", _predict_in_batches(model.masks, model.features)
        )
    return scored_df.withColumn("residual", F.col("prediction") - F.col(LABEL))


def predictions(
    model: LoadModel | None, rows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return hourly loads, predictions, residuals and ``extra_cols``; empty without a model."""
    scored_df = with_prediction(model, rows).filter(F.lit(model is not None))
    return scored_df.select(
        *AREA_HOUR_KEYS, LABEL, "prediction", "residual", *extra_cols
    )
