"""Hilbert curve ordering that tends to cluster documents with similar tokens."""

import numpy as np

from loadloom.llm.arrays import mix64

HASH_BUCKETS = 1024
DIMENSIONS = 6
BITS_PER_DIMENSION = 10


class CurveOrder:
    """Hilbert sort keys for token sequences. Each key depends only on its document's tokens."""

    def __init__(self, vocabulary_size: int):
        hashes = mix64(np.arange(1, vocabulary_size + 1, dtype=np.uint64))
        self._bucket_of_id = (hashes % HASH_BUCKETS).astype(np.int16)
        random_bits = mix64(
            np.arange(1, HASH_BUCKETS * DIMENSIONS + 1, dtype=np.uint64) << 32
        )
        signs = np.where(random_bits >> 63, 1.0, -1.0).reshape(DIMENSIONS, HASH_BUCKETS)
        # Long texts fill all buckets evenly. Zero-mean directions cancel that shared component.
        self._directions = signs - signs.mean(axis=1, keepdims=True)

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each document's tokens to a unit vector, project it, and return its Hilbert key."""
        lengths = np.diff(offsets)
        flat_indices = np.repeat(np.arange(len(lengths)) * HASH_BUCKETS, lengths)
        flat_indices += self._bucket_of_id[token_ids]
        counts = np.bincount(flat_indices, minlength=len(lengths) * HASH_BUCKETS)
        # Square roots of relative frequencies have unit L2 norm and downweight frequent tokens.
        vectors = np.sqrt(
            counts.reshape(-1, HASH_BUCKETS) / np.maximum(lengths, 1)[:, None]
        )
        projected = np.einsum("db,nb->dn", self._directions, vectors)
        # Projections are roughly standard normal; this sigmoid approximates their CDF.
        uniform = 1 / (1 + np.exp(-1.7 * projected))
        grid_size = 1 << BITS_PER_DIMENSION
        return hilbert_keys(
            np.minimum(uniform * grid_size, grid_size - 1).astype(np.int64),
            BITS_PER_DIMENSION,
        )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one row of coordinates per axis.

    Follows Skilling (2004): undo each level's rotations and reflections, interleave the bits, and
    decode them as a Gray code. The total number of bits across all axes must be less than 64.
    """
    axes = coordinates.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((axis >> level ^ keys) & 1)
    return keys
