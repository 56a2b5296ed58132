"""Vectorized batch scoring of tree ensembles with leaf bitmasks, run inside Spark tasks.

Each leaf of a tree maps to a bit. A feature's split thresholds divide it into bins, and each bin
has a bitmask of the leaves its values can reach. ANDing the masks of a row's features leaves one
bit set per tree, so scoring takes one lookup per feature instead of a traversal of every tree.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A tree's leaves must fit in a 64-bit mask.
MAX_DEPTH = 6

_MAX_LEAVES = 2**MAX_DEPTH
# Rows per chunk, sized so that their masks fit in the CPU cache.
_CHUNK_ROWS = 128
_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class LeafMasks:
    """Per-feature thresholds and masks indexed by (bin, tree), and leaf values by (tree, leaf)."""

    thresholds: list[np.ndarray]
    masks: list[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(
        cls, description: str, tree_weights: list[float], n_features: int
    ) -> "LeafMasks":
        """Parse an MLlib model's debug string, which lists every node in full, in preorder."""
        nodes = iter(_NODE.findall(description))
        leaf_values = np.zeros((len(tree_weights), _MAX_LEAVES))
        splits = [[] for _ in range(n_features)]

        def parse_subtree(tree: int, first_leaf: int) -> int:
            """Index the next subtree's leaves from ``first_leaf``; return the next free index."""
            feature, threshold, value = next(nodes)
            if value:
                leaf_values[tree, first_leaf] = tree_weights[tree] * float(value)
                return first_leaf + 1
            left_end = parse_subtree(tree, first_leaf)
            right_end = parse_subtree(tree, left_end)
            left_mask = 2**left_end - 2**first_leaf
            right_mask = 2**right_end - 2**left_end
            splits[int(feature)].append((float(threshold), tree, left_mask, right_mask))
            return right_end

        full_masks = np.array(
            [2 ** parse_subtree(tree, 0) - 1 for tree in range(len(tree_weights))],
            np.uint64,
        )
        thresholds = [
            np.unique([split[0] for split in feature_splits])
            for feature_splits in splits
        ]
        masks = [np.tile(full_masks, (len(edges) + 1, 1)) for edges in thresholds]
        for feature_splits, edges, feature_masks in zip(
            splits, thresholds, masks, strict=True
        ):
            for threshold, tree, left_mask, right_mask in feature_splits:
                first_right_bin = edges.searchsorted(threshold) + 1
                feature_masks[:first_right_bin, tree] &= ~np.uint64(right_mask)
                feature_masks[first_right_bin:, tree] &= ~np.uint64(left_mask)
        return cls(thresholds, masks, leaf_values)

    def ranges(self, features: pa.Array) -> np.ndarray:
        """Convert per-row feature arrays to bin indices of shape (n_features, n_rows)."""
        columns = features.flatten().to_numpy().reshape(-1, len(self.thresholds)).T
        return np.stack([*map(np.searchsorted, self.thresholds, columns)])

    def terms(self, bin_indices: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and per-tree contributions of shape (n_rows, n_trees)."""
        tree_offsets = np.arange(len(self.values)) * _MAX_LEAVES
        for start in range(0, bin_indices.shape[1], _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            leaf_bits = self.masks[0].take(bin_indices[0, chunk], axis=0)
            for feature_masks, feature_bins in zip(
                self.masks[1:], bin_indices[1:, chunk], strict=True
            ):
                leaf_bits &= feature_masks.take(feature_bins, axis=0)
            leaf_bits -= 1
            yield chunk, self.values.take(tree_offsets + np.bitwise_count(leaf_bits))

    def estimates(self, bin_indices: np.ndarray) -> np.ndarray:
        """Return each row's prediction, which is independent of the other rows in the batch."""
        predictions = np.empty(bin_indices.shape[1])
        for chunk, contributions in self.terms(bin_indices):
            predictions[chunk] = contributions.sum(axis=1)
        return predictions


def fed_back(
    batches: Iterable[pa.RecordBatch], model: LeafMasks, feature: int
) -> Iterator[pa.RecordBatch]:
    """Score ``step``-ordered sequences, replacing ``features`` with ``one_step`` and ``prediction``.

    ``prediction`` is recursive: after step 1, the previous row's prediction replaces ``feature``.
    """
    last_prediction = np.nan
    for batch in batches:
        bin_indices = model.ranges(batch["features"])
        steps = batch["step"].to_numpy()
        one_step = model.estimates(bin_indices)
        # A sequence can span batches, so prepend the previous batch's last prediction.
        predictions = np.append(last_prediction, one_step)
        for step in range(2, steps.max(initial=1) + 1):
            row_indices = np.flatnonzero(steps == step)
            bin_indices[feature, row_indices] = model.thresholds[feature].searchsorted(
                predictions[row_indices]
            )
            predictions[row_indices + 1] = model.estimates(
                bin_indices.take(row_indices, axis=1)
            )
        last_prediction = predictions[-1]
        scored_batch = batch.drop_columns("features").append_column(
            "one_step", pa.array(one_step)
        )
        yield scored_batch.append_column("prediction", pa.array(predictions[1:]))


def squared_errors(
    batches: Iterable[pa.RecordBatch], model: LeafMasks
) -> Iterator[pa.RecordBatch]:
    """Count (``label``, ``features``) rows and sum their squared errors per boosting iteration."""
    n_rows, sse = 0, np.zeros(len(model.values))
    for batch in batches:
        labels = batch["label"].to_numpy()
        n_rows += len(labels)
        for chunk, contributions in model.terms(model.ranges(batch["features"])):
            contributions[:, 0] -= labels[chunk]
            errors = contributions.cumsum(axis=1)
            sse += np.einsum("ij,ij->j", errors, errors)
    tree_ids = np.arange(len(sse))
    yield pa.record_batch(
        {"tree": tree_ids, "n": np.full_like(tree_ids, n_rows), "squares": sse}
    )
