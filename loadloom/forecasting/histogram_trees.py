"""Histogram-based gradient boosting at scale, following MLlib and producing an MLlib model.

Splits are computed without subsampling. Training rows are binned once, rows with identical bins are
aggregated into a cell, and the cells stay on the executors as byte columns. For each tree level,
tasks sum the residuals by bin for the smaller child of every split. The sibling's histogram is
derived by subtraction from the parent's. Tasks only exchange these histograms.

Launching a task and loading its cells costs several times as much as aggregating them, so all trees
are trained in one barrier stage. This requires statically allocated executors that can hold the
cells and mount the shared directory. The fallback builds the same trees with a Spark job per level.
"""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting import binned_rows, shared_sums, tree_growth
from loadloom.forecasting.tree_growth import Factors, Tree
from loadloom.sources.filesystem import Location
from loadloom.workspace import get_job_dir, scratch_table, create_small_dataframe

# The number of histograms doubles with each level, and a whole level is held in memory at once.
MAX_DEPTH = 10

# As in MLlib, bin edges are quantiles of a sample of about this many rows.
_EDGE_ROWS = 10_000
# Below the minimum, task launch overhead dominates. Above the maximum, a partition no longer
# fits comfortably in an executor's cache.
_MIN_TASK_CELLS = 50_000
_MAX_TASK_CELLS = 6_000_000
# Maximum bin indices (cells * features) a task holds for an entire fit, at about three bytes each.
_MAX_HELD_BINS = 250_000_000
# Above this many tasks, histograms are pre-aggregated on the executors.
_MAX_COLLECTED = 64
_TREES_PER_CHECKPOINT = 25

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)

# Pickle the task code by value so that executors don't need the package installed.
for _module in (binned_rows, shared_sums, tree_growth):
    cloudpickle.register_pickle_by_value(_module)


@dataclass(frozen=True)
class Binned:
    """Training data materialized as cells, with each feature's bin edges in cell layout order.

    Features are binned independently, so the cells can be reused to train on any feature subset.
    """

    cells: DataFrame
    n_cells: int
    edges: dict[str, np.ndarray]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_rows: int,
        feature_names: Sequence[str],
        bins: int,
        seed: int,
    ) -> "Binned":
        """Bin ``n_rows`` rows. The input is scanned twice, so pass a materialized table.

        Each row needs a unique ``key``, a ``label`` and a ``features`` array, all finite, with one
        value for each of the distinct ``feature_names``.
        """
        edges = _compute_bin_edges(rows, n_rows, bins, seed)
        cells_df = _cells(rows, edges)
        return cls(
            cells_df, cells_df.count(), dict(zip(feature_names, edges, strict=True))
        )


def fit(
    regressor: GBTRegressor, rows: Binned, features: Sequence[str], fits: int = 1
) -> GBTRegressionModel:
    """Fit on ``features`` with squared loss and ``regressor``'s tree count, depth and step size.

    ``fits`` is the number of equally sized fits running concurrently. Each gets an equal share of
    the cores, since fewer tasks spend less time synchronizing at every level.
    """
    spark = rows.cells.sparkSession
    depth = regressor.getMaxDepth()
    edges = [rows.edges[name] for name in features]
    sizes = [len(feature_edges) + 1 for feature_edges in edges]
    # The first tree fits the labels; later trees fit the negative gradient (twice the residuals).
    factors = [
        (1.0, 1.0),
        *[(2.0, regressor.getStepSize())] * (regressor.getMaxIter() - 1),
    ]
    n_cells = rows.n_cells
    shared_dir = _new_mounted_path(spark)
    slots = _barrier_slots(spark)
    max_tasks = math.ceil(n_cells / _MIN_TASK_CELLS)
    if shared_dir and n_cells * len(edges) <= slots * _MAX_HELD_BINS:
        slots_per_fit = slots // math.gcd(slots, fits)
        n_tasks = (
            slots_per_fit
            if n_cells * len(edges) <= slots_per_fit * _MAX_HELD_BINS
            else slots
        )
        blocks_rdd = _blocks(rows, features, min(max_tasks, n_tasks))
        trees = _boost_in_one_stage(blocks_rdd, sizes, depth, factors, shared_dir)
    else:
        n_cores = spark.sparkContext.defaultParallelism
        n_waves = math.ceil(n_cells / (_MAX_TASK_CELLS * n_cores))
        blocks_rdd = _blocks(rows, features, min(max_tasks, n_waves * n_cores))
        trees = _boost_by_level(blocks_rdd, sizes, depth, factors)
    return _to_mllib_model(spark, regressor, trees, edges)


def _compute_bin_edges(
    rows: DataFrame, n_rows: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Compute bin edges, sampling by key hash so they don't depend on partitioning or row order."""
    sample_modulus = max(n_rows // max(bins * bins, _EDGE_ROWS), 1)
    sample_df = rows.filter(
        F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(sample_modulus)) == 0
    )
    features = sample_df.select("features").toArrow()["features"].combine_chunks()
    values = features.flatten().to_numpy().reshape(len(features), -1)
    return [_quantile_edges(column, bins) for column in values.T]


def _quantile_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent values that form at most ``bins`` equal-frequency bins."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= bins:
        return midpoints
    stride = target = len(column) / bins
    edge_indices = []
    cumulative_counts = counts.cumsum().tolist()
    for index in range(len(midpoints)):
        if abs(cumulative_counts[index] - target) < abs(
            cumulative_counts[index + 1] - target
        ):
            edge_indices.append(index)
            target += stride
    return midpoints[edge_indices]


def _cells(rows: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Bin the rows and aggregate them by ``cell`` into a count ``n`` and a label sum ``total``."""
    return scratch_table(
        rows.select("label", "features")
        .mapInArrow(
            partial(binned_rows.binned, edges=edges), "label double, cell binary"
        )
        .groupBy("cell")
        .agg(F.count("*").alias("n"), F.sum("label").alias("total")),
        "cells",
    )


def _blocks(rows: Binned, features: Sequence[str], tasks: int) -> RDD:
    """Convert the cells to an evenly partitioned RDD of `binned_rows.Block` for ``features``."""
    dtype = binned_rows.bin_dtype(list(rows.edges.values()))
    feature_indices = [list(rows.edges).index(name) for name in features]
    return (
        rows.cells.repartition(tasks, "cell")
        .mapInArrow(binned_rows.packed, "cell binary, n binary, total binary")
        .rdd.map(partial(binned_rows.unpacked, kind=dtype, features=feature_indices))
    )


def _new_mounted_path(spark: SparkSession) -> str | None:
    """Return a new path in the shared directory, or None if tasks can't open it as a local path."""
    location = Location(spark, get_job_dir(spark, None, "histograms"))
    return location.absolute_path() if location.uri().startswith("file:") else None


def _barrier_slots(spark: SparkSession) -> int:
    """Return the number of concurrent tasks Spark can guarantee (0 with dynamic allocation)."""
    sc = spark.sparkContext
    if sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    jvm_sc = sc._jsc.sc()
    return jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )


def _boost_in_one_stage(
    blocks_rdd: RDD,
    sizes: Sequence[int],
    depth: int,
    factors: Sequence[Factors],
    shared_dir: str,
) -> list[Tree]:
    """Train all trees in one barrier stage, with each task keeping its cells in memory."""

    def train_partition(
        blocks: Iterable[binned_rows.Block],
    ) -> Iterable[tuple[int, dict]]:
        return enumerate(
            map(
                vars,
                tree_growth.grow_trees_in_barrier_task(
                    blocks, sizes, depth, factors, shared_dir
                ),
            )
        )

    # Spark only retries a failed barrier stage if it is followed by a shuffle.
    trees_by_id = (
        blocks_rdd.barrier()
        .mapPartitions(train_partition)
        .partitionBy(1)
        .collectAsMap()
    )
    return [Tree(**trees_by_id[tree_id]) for tree_id in range(len(factors))]


def _boost_by_level(
    blocks_rdd: RDD, sizes: Sequence[int], depth: int, factors: Sequence[Factors]
) -> list[Tree]:
    """Train with one Spark job per tree level, which scales to any number of cached cells.

    Residuals are checkpointed periodically so that training survives executor loss.
    """

    def aggregate_histograms(
        levels: list[binned_rows.Splits], sides: binned_rows.Sides
    ) -> np.ndarray:
        build_histograms = partial(
            binned_rows.streamed_histograms, levels=levels, sides=sides, sizes=sizes
        )
        return blocks_rdd.mapPartitions(build_histograms).treeReduce(
            np.add, reduce_depth
        )

    reduce_depth = 1 if blocks_rdd.getNumPartitions() <= _MAX_COLLECTED else 2
    trees, cached_rdds = [], []
    try:
        for tree_id, tree_factors in enumerate(factors):
            cached_rdds.append(blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_id % _TREES_PER_CHECKPOINT == 0:
                blocks_rdd.checkpoint()
            tree = tree_growth.grow_tree(aggregate_histograms, depth, tree_factors)
            trees.append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks_rdd = blocks_rdd.map(
                partial(
                    binned_rows.less_tree,
                    levels=tree.levels,
                    estimates=tree.estimates(),
                )
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _to_mllib_model(
    spark: SparkSession,
    regressor: GBTRegressor,
    trees: list[Tree],
    edges: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Save the trees to the shared directory and load them, as MLlib only imports saved models."""
    model_dir = get_job_dir(spark, None, "trees")

    def build_metadata(
        class_name: str, *extra_params: str, **extra_metadata: int
    ) -> str:
        param_names = (
            "labelCol",
            "impurity",
            "maxDepth",
            "maxBins",
            "seed",
            *extra_params,
        )
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": f"{class_name}_{uuid.uuid4().hex}",
                "timestamp": 0,
                "sparkVersion": spark_version,
                "paramMap": {
                    name: regressor.getOrDefault(name) for name in param_names
                },
                "defaultParamMap": {},
                **extra_metadata,
            }
        )

    spark_version = spark.version
    node_records = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _serialize_nodes(tree, edges)
    ]
    tree_records = [
        (i, build_metadata("DecisionTreeRegressionModel"), t.weight)
        for i, t in enumerate(trees)
    ]
    for name, records, schema in (
        ("data", node_records, _NODES_SCHEMA),
        ("treesMetadata", tree_records, "treeID int, metadata string, weights double"),
    ):
        create_small_dataframe(spark, records, schema).coalesce(1).write.parquet(
            f"{model_dir}/{name}"
        )
    extra_metadata = {"numFeatures": len(edges), "numTrees": len(trees)}
    metadata = build_metadata(
        "GBTRegressionModel", "maxIter", "stepSize", **extra_metadata
    )
    Location(spark, f"{model_dir}/metadata/part-00000").create_bytes(metadata.encode())
    return GBTRegressionModel.load(model_dir)


def _serialize_nodes(tree: Tree, edges: Sequence[np.ndarray]) -> list[tuple]:
    """Serialize the tree's nodes for `_NODES_SCHEMA`, assigning IDs in preorder.

    Splitting doesn't need within-leaf variance, so a node's impurity is its between-leaf variance.
    """
    splits = [{node: split for node, *split in level} for level in [*tree.levels, []]]
    counts = tree.counts.tolist()
    totals = (tree.scale * tree.totals).tolist()
    nodes = []

    def add_subtree(level: int, node: int) -> tuple[int, float, float, float]:
        node_id = len(nodes)
        nodes.append(None)
        if node in splits[level]:
            feature, last_left_bin = splits[level][node]
            child_ids, child_counts, child_sums, child_sses = zip(
                add_subtree(level + 1, 2 * node),
                add_subtree(level + 1, 2 * node + 1),
                strict=True,
            )
            n, total = sum(child_counts), sum(child_sums)
            gain = (
                child_counts[0]
                * child_counts[1]
                * (
                    (child_sums[0] / child_counts[0] - child_sums[1] / child_counts[1])
                    / n
                )
                ** 2
            )
            sse = sum(child_sses) + n * gain
            split_fields = (
                gain,
                *child_ids,
                (feature, [edges[feature][last_left_bin]], -1),
            )
        else:
            leaf = node << (len(tree.levels) - level)
            n, total, sse = counts[leaf], totals[leaf], 0.0
            split_fields = -1.0, -1, -1, (-1, [], -1)
        impurity_stats = [n, total, sse + total * total / n]
        nodes[node_id] = (
            node_id,
            total / n,
            sse / n,
            impurity_stats,
            int(n),
            *split_fields,
        )
        return node_id, n, total, sse

    add_subtree(0, 0)
    return nodes
