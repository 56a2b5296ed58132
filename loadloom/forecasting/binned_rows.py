"""Executor-side code for `histogram_trees`: feature binning and residual histogram aggregation."""

import gc
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# (bins indexed by feature and cell, row count per cell, residual sum per cell). A cell aggregates
# all rows with identical bins in every feature, since no tree can separate them.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Splits for one tree level as (node, feature, threshold). Bins <= threshold go left.
Splits = Sequence[tuple[int, int, int]]
# The selected child of each node in a level: 0 for left, 1 for right.
Sides = Sequence[int]

# Large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_BLOCK_CELLS = 65_536
# Up to this joint histogram size per node, aggregating several features costs the same as one.
_MAX_GROUP_SLOTS = 2_048


def bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    """Return the smallest dtype that can hold any feature's bin index."""
    return np.min_scalar_type(max(map(len, edges)))


def binned(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin each row's ``features`` and encode them as a binary ``cell`` key, keeping ``label``."""
    for batch in batches:
        values = batch["features"].flatten().to_numpy().reshape(-1, len(edges))
        bins = np.column_stack([*map(np.searchsorted, edges, values.T)]).astype(
            bin_dtype(edges)
        )
        cell_type = pa.binary(bins.itemsize * len(edges))
        cells = pa.Array.from_buffers(
            cell_type, len(bins), [None, pa.py_buffer(bins.tobytes())]
        )
        yield pa.record_batch(
            {"label": batch["label"], "cell": cells.cast(pa.binary())}
        )


def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize the ``cell``, ``n`` and ``total`` columns into one binary row per block."""

    def serialize_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffered)
        numeric_cols = {
            name: [table[name].to_numpy().tobytes()] for name in ("n", "total")
        }
        return pa.record_batch(
            {"cell": [b"".join(table["cell"].to_numpy())]} | numeric_cols
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _BLOCK_CELLS:
            yield serialize_block(buffered)
            buffered = []
    if buffered:
        yield serialize_block(buffered)


def unpacked(
    row: tuple[bytes, bytes, bytes], kind: np.dtype, features: Sequence[int]
) -> Block:
    """Deserialize a `packed` row into a block of ``features``. Residuals start as the labels."""
    bins, counts, sums = map(np.frombuffer, row, (kind, np.int64, np.float64))
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    return bins.reshape(len(counts), -1).T.take(features, axis=0), downcast_counts, sums


def feature_groups(sizes: Sequence[int]) -> list[list[int]]:
    """Group features for single-pass aggregation, given each feature's bin count."""

    def count_joint_bins(group: list[int]) -> int:
        return math.prod(sizes[feature] for feature in group)

    groups = []
    for feature in sorted(range(len(sizes)), key=lambda feature: -sizes[feature]):
        smallest = min(groups, key=count_joint_bins, default=None)
        if (
            smallest
            and sizes[feature] > 1
            and count_joint_bins([feature, *smallest]) <= _MAX_GROUP_SLOTS
        ):
            smallest.insert(0, feature)
        else:
            groups.append([feature])
    return groups


class BinnedBlock:
    """A block that tracks each cell's node assignment and residuals during training."""

    def __init__(self, block: Block, sizes: Sequence[int]):
        self._bins, counts, sums = block
        # Store count and sum as one complex number to accumulate both in a single operation.
        self._weights = counts + 1j * sums
        self._slots = []
        for first, *rest in feature_groups(sizes):
            joint_bins = self._bins[first]
            for feature in rest:
                joint_bins = (
                    joint_bins * np.uint16(sizes[feature]) + self._bins[feature]
                )
            self._slots.append(joint_bins)
        self._start_tree()

    def add_to(
        self, tables: Sequence[np.ndarray], levels: Sequence[Splits], sides: Sides
    ) -> None:
        """Add the cells selected by `histograms` to each feature group's per-node histogram."""
        nodes, weights, joint_bins = (
            self._nodes_below(levels),
            self._weights,
            self._slots,
        )
        if levels:
            is_selected = np.equal.outer(sides, (0, 1)).ravel()
            selected_idx = np.flatnonzero(is_selected.take(nodes))
            nodes = nodes.take(selected_idx) // 2
            weights = weights.take(selected_idx)
            joint_bins = (group_bins.take(selected_idx) for group_bins in joint_bins)
        offsets = nodes * np.intp(tables[0].shape[1])
        for table, group_bins in zip(tables, joint_bins, strict=True):
            np.add.at(table.reshape(-1), offsets + group_bins, weights)

    def subtract(self, levels: Sequence[Splits], estimates: np.ndarray) -> None:
        """Update residuals in place (see `less_tree`) and reset the nodes for the next tree."""
        self._weights.imag -= self._weights.real * estimates.take(
            self._nodes_below(levels)
        )
        self._start_tree()

    def _start_tree(self) -> None:
        self._nodes, self._depth = np.zeros(len(self._weights), np.uint8), 0

    def _nodes_below(self, levels: Sequence[Splits]) -> np.ndarray:
        self._nodes = _route_to_nodes(self._bins, self._nodes, levels, self._depth)
        self._depth = len(levels)
        return self._nodes


def _route_to_nodes(
    bins: np.ndarray, nodes: np.ndarray, levels: Sequence[Splits], start_depth: int = 0
) -> np.ndarray:
    """Route each cell from its node at ``start_depth`` through the remaining ``levels``.

    Node k has children 2k and 2k + 1, or only 2k if it is not split. A vectorized comparison of
    byte columns per node is faster than a lookup per cell.
    """
    nodes = nodes.astype(np.min_scalar_type(2 ** len(levels) - 1))
    for splits in levels[start_depth:]:
        goes_right = np.zeros(len(nodes), bool)
        for node, feature, threshold in splits:
            goes_right |= (nodes == node) & (bins[feature] > threshold)
        nodes += nodes + goes_right.view(np.uint8)
    return nodes


def less_tree(block: Block, levels: Sequence[Splits], estimates: np.ndarray) -> Block:
    """Return the block with a tree's leaf values (``estimates``) subtracted from its residuals."""
    bins, counts, sums = block
    leaves = _route_to_nodes(bins, np.zeros(len(counts), np.uint8), levels)
    return bins, counts, sums - counts * estimates.take(leaves)


def histograms(
    blocks: Iterable[BinnedBlock],
    levels: Sequence[Splits],
    sides: Sides,
    sizes: Sequence[int],
) -> np.ndarray:
    """Aggregate row counts and residual sums across blocks by node, feature and bin.

    If ``levels`` is empty, only the root is aggregated. Otherwise, the entry for each node in the
    last level holds the histogram of the child selected by ``sides``.
    """
    groups = feature_groups(sizes)
    shapes = [[sizes[feature] for feature in group] for group in groups]
    tables = np.zeros((len(groups), len(sides), max(map(math.prod, shapes))), complex)
    for block in blocks:
        block.add_to(tables, levels, sides)
    sums = np.zeros((len(sides), len(sizes), max(sizes)), complex)
    for group, shape, table in zip(groups, shapes, tables, strict=True):
        remaining_hist = table[:, : math.prod(shape)]
        for feature, size in zip(group, shape, strict=True):
            joint_hist = remaining_hist.reshape(len(sides), size, -1)
            sums[:, feature, :size], remaining_hist = joint_hist.sum(
                axis=2
            ), joint_hist.sum(axis=1)
    return np.stack([sums.real, sums.imag])


def streamed_histograms(
    blocks: Iterable[Block],
    levels: Sequence[Splits],
    sides: Sides,
    sizes: Sequence[int],
) -> Iterator[np.ndarray]:
    """Compute `histograms` as a standalone task, holding one block in memory at a time."""
    # Workers run GC after each task, and scanning imported modules takes longer than this task.
    if not gc.get_freeze_count():
        gc.freeze()
    yield histograms(
        (BinnedBlock(block, sizes) for block in blocks), levels, sides, sizes
    )
