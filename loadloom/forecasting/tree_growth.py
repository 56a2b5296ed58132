"""Split finding from global histograms, used by `histogram_trees`."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import BarrierTaskContext

from loadloom.forecasting.binned_rows import (
    Block,
    BinnedBlock,
    Sides,
    Splits,
    histograms,
)
from loadloom.forecasting.shared_sums import FileAllReduce

# The ``scale`` and ``weight`` of a `Tree`.
Factors = tuple[float, float]

# Relative tolerance, so that floating-point summation order cannot change the chosen split.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class Tree:
    """A regression tree: splits per level, plus the row count and residual sum of each leaf.

    A leaf's value is ``scale`` times its mean residual. The model adds ``weight`` times that value.
    """

    levels: list[Splits]
    counts: np.ndarray
    totals: np.ndarray
    scale: float
    weight: float

    def estimates(self) -> np.ndarray:
        return self.weight * self.scale * self.totals / np.maximum(self.counts, 1)


def grow_tree(
    aggregate_histograms: Callable[[list[Splits], Sides], np.ndarray],
    depth: int,
    factors: Factors,
) -> Tree:
    """Fit a tree to the residuals. ``aggregate_histograms`` sums their `histograms` across tasks."""
    levels, hist = [], aggregate_histograms([], [0])
    leaf_stats = hist[:, :, 0].sum(axis=-1)
    for level in range(depth):
        if level:
            smaller_sides = leaf_stats[0].reshape(-1, 2).argmin(axis=1)
            smaller_child_hist = aggregate_histograms(levels, smaller_sides.tolist())
            hist = (hist - smaller_child_hist).repeat(2, axis=1)
            hist[:, 2 * np.arange(len(smaller_sides)) + smaller_sides] = (
                smaller_child_hist
            )
        splits, child_stats = _find_best_splits(hist)
        if not splits:
            break
        levels = [*levels, splits]
        leaf_stats = child_stats
    return Tree(levels, *leaf_stats, *factors)


def grow_trees_in_barrier_task(
    blocks: Iterable[Block],
    sizes: Sequence[int],
    depth: int,
    factors: Sequence[Factors],
    shared_dir: str,
) -> Iterator[Tree]:
    """Grow one tree per entry in ``factors``, running as one task of a barrier stage.

    Binned rows stay local to each task; only histograms are exchanged, through ``shared_dir``.
    All tasks choose the same splits from the global histograms, and partition 0 yields the trees.
    """
    context = BarrierTaskContext.get()
    binned_blocks = [BinnedBlock(block, sizes) for block in blocks]
    all_reduce = FileAllReduce(context, shared_dir)

    def aggregate_histograms(levels: list[Splits], sides: Sides) -> np.ndarray:
        return all_reduce.total(histograms(binned_blocks, levels, sides, sizes))

    for tree_factors in factors:
        tree = grow_tree(aggregate_histograms, depth, tree_factors)
        for binned_block in binned_blocks:
            binned_block.subtract(tree.levels, tree.estimates())
        if context.partitionId() == 0:
            yield tree


def _find_best_splits(hist: np.ndarray) -> tuple[Splits, np.ndarray]:
    """Return the splits that minimize squared error, and each child's row count and residual sum.

    Ties are broken by the lowest feature index, then the lowest bin index.
    """
    n_nodes, _, n_bins = hist[0].shape
    cumulative = hist.cumsum(axis=-1)
    child_stats = np.stack(
        [cumulative, cumulative[..., -1:] - cumulative], axis=-1
    ).reshape(2, n_nodes, -1, 2)
    left_n, right_n = np.moveaxis(child_stats[0], -1, 0)
    left_mean, right_mean = np.moveaxis(
        child_stats[1] / np.maximum(child_stats[0], 1), -1, 0
    )
    mean_diff = np.abs(left_mean - right_mean)
    gains = (
        left_n
        * right_n
        * np.where(mean_diff > _ROUNDING * np.abs(left_mean), mean_diff, 0) ** 2
    )
    max_gains = gains.max(axis=1)
    best_indices = (gains >= max_gains[:, None] * (1 - _ROUNDING)).argmax(axis=1)
    splits = [
        (node, *divmod(int(best_indices[node]), n_bins))
        for node in np.flatnonzero(max_gains).tolist()
    ]
    # For unsplit nodes, a threshold after the last bin sends all rows to the left child.
    split_indices = np.where(max_gains, best_indices, n_bins - 1)
    return splits, child_stats[:, np.arange(n_nodes), split_indices].reshape(2, -1)
