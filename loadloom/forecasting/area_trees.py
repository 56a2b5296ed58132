"""Executor-side code for `per_area`: histogram-based gradient boosting for a single area."""

import numpy as np
import pyarrow as pa


def _bin_features(features: np.ndarray, n_train: int, bins: int) -> np.ndarray:
    """Discretize features into quantile bins computed from the first ``n_train`` rows."""
    edges = np.quantile(
        features[:n_train], np.arange(1, bins) / bins, axis=0, method="lower"
    )
    pairs = zip(edges.T, features.T, strict=True)
    return np.column_stack(
        [np.searchsorted(np.unique(col_edges), col) for col_edges, col in pairs]
    )


def _find_best_splits(sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each node's best split feature, threshold bin and gain (squared error reduction).

    Histograms are indexed by node, feature and bin. Bins up to and including the threshold go
    left. A node with no valid split uses the last bin, which routes every row left.
    """
    left_sum = sums.cumsum(axis=2)
    left_n = counts.cumsum(axis=2)
    right_sum = left_sum[..., -1:] - left_sum
    right_n = left_n[..., -1:] - left_n
    score = left_sum**2 / np.maximum(left_n, 1) + right_sum**2 / np.maximum(right_n, 1)
    score[(left_n == 0) | (right_n == 0)] = -2
    score[..., -1] = -1
    node_scores = score.reshape(len(score), -1)
    parent_score = left_sum[:, 0, -1] ** 2 / np.maximum(left_n[:, 0, -1], 1)
    gain = np.maximum(node_scores.max(axis=1) - parent_score, 0)
    return *np.divmod(node_scores.argmax(axis=1), score.shape[2]), gain


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, depth: int, bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a regression tree to the residuals of the training rows, which come first in ``binned``.

    Returns predictions for all rows and the total split gain per feature.
    """
    (n_rows, n_features), n_train = binned.shape, len(residuals)
    bin_offsets = binned[:n_train] + bins * np.arange(n_features)
    weights = residuals.repeat(n_features)
    row_idx, node = np.arange(n_rows), np.zeros(n_rows, dtype=np.intp)
    gains = np.zeros(n_features)
    for level in range(depth):
        hist_idx = (
            bin_offsets + (node[:n_train] * (n_features * bins))[:, None]
        ).ravel()
        sums, counts = (
            np.bincount(hist_idx, w, 2**level * n_features * bins).reshape(
                -1, n_features, bins
            )
            for w in (weights, None)
        )
        feature, threshold, gain = _find_best_splits(sums, counts)
        gains += np.bincount(feature, gain, n_features)
        node = 2 * node + (binned[row_idx, feature[node]] > threshold[node])
    sums, counts = (np.bincount(node[:n_train], w, 2**depth) for w in (residuals, None))
    return (sums / np.maximum(counts, 1))[node], gains


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    step: float,
    bins: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit gradient-boosted trees on the first ``len(labels)`` rows of ``features``.

    Returns predictions for all rows and normalized gain-based feature importances.
    """
    n_train = len(labels)
    binned = _bin_features(features, n_train, bins)
    predictions = np.full(len(features), labels.mean())
    gains = np.zeros(features.shape[1])
    for _ in range(trees):
        tree_predictions, gain = _grow_tree(
            binned, labels - predictions[:n_train], depth, bins
        )
        predictions += step * tree_predictions
        gains += gain
    return predictions, gains / (gains.sum() or 1)


def forecast_area(table: pa.Table, params: dict) -> pa.Table:
    """Fit a model on one area's training rows and return predictions for all of its rows.

    The result is empty if there are no training rows. Only the first row has ``importances`` set.
    """
    table = table.sort_by([("is_train", "descending"), ("timestamp", "ascending")])
    n_train = table["is_train"].combine_chunks().true_count
    predictions, importances = [], []
    if n_train:
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        predictions, gains = fit_boosted_trees(
            features, table["load_mw"].to_numpy()[:n_train], **params
        )
        importances = [gains] + [None] * (len(table) - 1)
    return (
        table.slice(0, len(predictions))
        .drop_columns("features")
        .append_column("prediction", pa.array(predictions, pa.float64()))
        .append_column("n_train", pa.array([n_train] * len(predictions), pa.int64()))
        .append_column("importances", pa.array(importances, pa.list_(pa.float64())))
    )
