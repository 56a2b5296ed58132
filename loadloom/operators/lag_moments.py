"""Executor-side code for `autocorrelation`: moments of lagged pairs in one block of a series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

MOMENTS_SCHEMA = (
    "lag_hours int, n long, products double, "
    "mean_x double, squares_x double, min_x double, max_x double, "
    "mean_y double, squares_y double, min_y double, max_y double"
)


def compute_block_moments(
    slots: np.ndarray, values: np.ndarray, max_lag: int
) -> dict[str, np.ndarray]:
    """Compute the pair count and each side's mean, centred sum of squares, min and max per lag.

    ``slots`` are hour offsets from the start of the block. Negative slots overlap the previous
    block and are only used as the lagged side ``x`` of a pair. Missing values are NaN.
    """
    first_slot = max(slots.min(), 0)
    series = np.full(max(slots.max(), 0) - first_slot + max_lag + 1, np.nan)
    series[slots - first_slot + max_lag] = values
    windows = sliding_window_view(series, max_lag + 1)[~np.isnan(series[max_lag:])]
    lagged = windows[:, -2::-1]
    current = windows[:, -1:]

    is_paired = ~np.isnan(lagged)
    n = is_paired.sum(axis=0)
    moments, centred = {}, {}
    for side, matrix in (("x", lagged), ("y", np.broadcast_to(current, lagged.shape))):
        mean = matrix.sum(axis=0, where=is_paired) / np.maximum(n, 1)
        centred[side] = np.where(is_paired, matrix - mean, 0.0)
        moments[f"mean_{side}"] = mean
        moments[f"squares_{side}"] = np.einsum("ij,ij->j", centred[side], centred[side])
        moments[f"min_{side}"] = matrix.min(axis=0, where=is_paired, initial=np.inf)
        moments[f"max_{side}"] = matrix.max(axis=0, where=is_paired, initial=-np.inf)
    return {
        "lag_hours": np.arange(1, max_lag + 1, dtype=np.int32),
        "n": n,
        "products": np.einsum("ij,ij->j", centred["x"], centred["y"]),
        **moments,
    }


def moments_of_blocks(
    batches: Iterator[pa.RecordBatch], keys: list[str], max_lag: int
) -> Iterator[pa.RecordBatch]:
    """Apply `compute_block_moments` to each row of keys, ``slots`` and ``values``."""
    for batch in batches:
        for i, (slots, values) in enumerate(
            zip(batch["slots"], batch["values"], strict=True)
        ):
            moments = compute_block_moments(
                np.asarray(slots.values), np.asarray(values.values), max_lag
            )
            row_indices = np.full(max_lag, i)
            yield pa.record_batch(
                {key: batch[key].take(row_indices) for key in keys} | moments
            )
