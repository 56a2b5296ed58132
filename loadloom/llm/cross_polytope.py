"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

import numpy as np

from loadloom.llm.arrays import mix64

ROTATION_PASSES = 3
# Below this dimension, sign flips and Hadamard transforms yield too few distinct rotations.
MIN_WIDTH = 16


class CrossPolytopeHash:
    """Hash non-zero vectors into ``tables`` independent tables of ``2 ** bits`` buckets each.

    Each hash function applies a random rotation and selects the nearest signed axis. A table
    concatenates enough hashes to fill ``bits``; the last may use only a subset of the axes. Bucket
    ids are unique across tables.
    """

    def __init__(self, dimensions: int, bits: int, tables: int):
        self.width = max(1 << (dimensions - 1).bit_length(), MIN_WIDTH)
        self.tables = tables
        self.buckets_per_table = 1 << bits
        full_hashes, extra_bits = divmod(bits, self.width.bit_length())
        self._axes = [self.width] * full_hashes + (
            [1 << extra_bits - 1] if extra_bits else []
        )
        shape = (tables, len(self._axes), ROTATION_PASSES, self.width, 1)
        random_bits = mix64(np.arange(1, np.prod(shape) + 1, dtype=np.uint64))
        self._signs = (
            np.where(random_bits >> 63, 1, -1).astype(np.float32).reshape(shape)
        )

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets to search for neighbours, per vector and table.

        Buckets are ordered by likelihood, starting with the vector's own. ``vectors`` has shape
        ``(n, width)``.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T.astype(np.float32, "C")
        return np.stack(
            [self._probes_in(t, unit_vectors, num_probes) for t in range(self.tables)],
            axis=1,
        )

    def _probes_in(
        self, table: int, unit_vectors: np.ndarray, num_probes: int
    ) -> np.ndarray:
        costs = np.zeros((unit_vectors.shape[1], 1), np.float32)
        buckets = np.full(costs.shape, table, np.int64)
        for signs, num_axes in zip(self._signs[table], self._axes, strict=True):
            rotated = unit_vectors
            for flips in signs:
                rotated = hadamard(rotated * flips)
            similarity = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            # The cost of a vertex is its squared similarity gap to the nearest vertex.
            vertex_costs, vertices = _smallest_k(
                (similarity.max(axis=1, keepdims=True) - similarity) ** 2, num_probes
            )
            combined_costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                len(costs), -1
            )
            costs, best_idx = _smallest_k(combined_costs, num_probes)
            prefix_idx, vertex_idx = np.divmod(best_idx, vertex_costs.shape[1])
            buckets = np.take_along_axis(buckets, prefix_idx, axis=1) * 2 * num_axes
            buckets += np.take_along_axis(vertices, vertex_idx, axis=1)
        return buckets


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Hadamard transform to columns of power-of-two length."""
    width, num_columns = columns.shape
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(width, num_columns) / width**0.5


def _smallest_k(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` smallest costs, sorted, and their indices. Break ties by index."""
    if k == 1:
        indices = costs.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(costs, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(costs, indices, axis=1), indices
