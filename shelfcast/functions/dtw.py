"""Banded dynamic time warping (Sakoe and Chiba, 1978) between time series within a task."""

from functools import reduce

import numpy as np

# Compare series in chunks of this many pairs so each chunk fits in the CPU cache.
_PAIRS_PER_CHUNK = 8192


def dtw_distances(left: np.ndarray, right: np.ndarray, band: int) -> np.ndarray:
    """Compute DTW distances between series along the first axis, broadcasting the other axes.

    The distance is the square root of the minimum sum of squared differences over all end-to-end
    warping paths that align points at most ``band`` steps apart.
    """
    length = len(left)
    prev_row = {-1: 0.0}
    for i in range(length):
        curr_row = {}
        for j in range(max(0, i - band), min(length, i + band + 1)):
            predecessors = (prev_row.get(j - 1), prev_row.get(j), curr_row.get(j - 1))
            cost = left[i] - right[j]
            cost *= cost
            cost += reduce(
                np.minimum, [cell for cell in predecessors if cell is not None]
            )
            curr_row[j] = cost
        prev_row = curr_row
    return np.sqrt(prev_row[length - 1])


def distance_matrix(left: np.ndarray, right: np.ndarray, band: int) -> np.ndarray:
    """Compute pairwise DTW distances between the rows of ``left`` and ``right``."""
    columns = np.ascontiguousarray(right.T)[:, None, :]
    step = max(1, _PAIRS_PER_CHUNK // len(right))
    chunks = [
        left[start : start + step].T[:, :, None] for start in range(0, len(left), step)
    ]
    return np.concatenate([dtw_distances(chunk, columns, band) for chunk in chunks])
