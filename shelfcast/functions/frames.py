"""Lags, exponentially weighted means and rolling statistics for time series within a task.

The series are concatenated in a single ``values`` array, and ``sizes`` holds their lengths. NaN
marks a missing value. If a window frame contains NaN, all of its statistics are NaN.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

QUANTILES = {"quantile_25": 0.25, "median": 0.5, "quantile_75": 0.75}

# Merges the partial aggregates of two adjacent ranges, given the length of each.
Merge = Callable[[np.ndarray, np.ndarray, int, int], np.ndarray]


class _FrameSummaries(NamedTuple):
    """Intermediate aggregates used to derive frame statistics. ``values`` has one row per frame."""

    values: np.ndarray
    sums_and_tilts: np.ndarray
    product: np.ndarray
    covariances: Sequence[np.ndarray]
    lagged_variances: Sequence[np.ndarray]


def lag_values(values: np.ndarray, sizes: np.ndarray, offset: int) -> np.ndarray:
    """Lag values by ``offset`` rows within each series."""
    return _shifted(values, _positions_in_series(sizes), offset)


def decayed_sums(values: np.ndarray, sizes: np.ndarray, decay: float) -> np.ndarray:
    """Compute cumulative sums per series, weighting the value j rows back by ``decay^j``.

    Each pass doubles the range covered, so the number of passes is logarithmic in series length.
    """
    positions = _positions_in_series(sizes)
    sums = values.astype(float)
    for step in 2 ** np.arange(int(positions.max()).bit_length()):
        sums[step:] += np.where(
            positions[step:] >= step, decay**step * sums[:-step], 0.0
        )
    return sums


def exponential_mean(values: np.ndarray, sizes: np.ndarray, decay: float) -> np.ndarray:
    """Compute the mean with ``decayed_sums`` weights, giving missing values zero weight."""
    is_present = ~np.isnan(values)
    weights = decayed_sums(is_present, sizes, decay)
    weights[weights == 0] = np.nan
    return decayed_sums(np.where(is_present, values, 0.0), sizes, decay) / weights


def frame_statistics(
    values: np.ndarray,
    sizes: np.ndarray,
    rows: np.ndarray,
    n: int,
    gap: int,
    lags: Sequence[int],
) -> dict[str, np.ndarray]:
    """Return named statistics for the ``n``-row frame ending ``gap`` before each of ``rows``."""
    # After lagging by the gap, each series starts with NaN, so no complete frame spans two series.
    positions = _positions_in_series(sizes)
    variables = [_shifted(values, positions, gap + lag) for lag in (0, *lags)]
    padded = np.pad(variables, ((0, 0), (n - 1, 0)), constant_values=np.nan)
    nan_counts = np.r_[0, np.cumsum(np.isnan(padded[0]))]
    complete_idx = np.flatnonzero((nan_counts[n:] == nan_counts[:-n])[rows])
    with np.errstate(all="ignore"):
        if len(complete_idx) * n > len(values):
            columns = _compute_statistics(
                _sliding_summaries(padded, rows, n, lags), lags
            )
        else:
            # With few complete frames, computing them directly is cheaper than a full sliding pass.
            starts = np.arange(len(values))[rows]
            stats = _compute_statistics(
                _per_frame_summaries(padded, starts[complete_idx], n), lags
            )
            stats_matrix = np.full((len(stats), len(starts)), np.nan)
            stats_matrix[:, complete_idx] = list(stats.values())
            columns = dict(zip(stats, stats_matrix))
    return {f"{name}_{n}": column for name, column in columns.items()}


def _positions_in_series(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _shifted(values: np.ndarray, positions: np.ndarray, offset: int) -> np.ndarray:
    return np.where(positions >= offset, np.roll(values, offset), np.nan)


def _sliding_summaries(
    variables: np.ndarray, starts: np.ndarray, n: int, lags: Sequence[int]
) -> _FrameSummaries:
    """Aggregate all sliding frames and return the summaries of those at ``starts``.

    ``variables`` holds the values followed by their lagged copies.
    """
    covariances = _over_frames(_stack_with_zeros(variables), n, _merge_moments)[1] / (
        n - 1
    )
    return _FrameSummaries(
        sliding_window_view(variables[0], n)[starts],
        _over_frames(_stack_with_zeros(variables[0]), n, _merge_trend_sums)[:, starts],
        _over_frames(variables[0], n, _merge_products)[starts],
        [covariance[starts] for covariance in covariances],
        [np.roll(covariances[0], lag)[starts] for lag in lags],
    )


def _per_frame_summaries(
    variables: np.ndarray, starts: np.ndarray, n: int
) -> _FrameSummaries:
    """Aggregate only the frames at ``starts``. Results match ``_sliding_summaries`` exactly."""
    frames = variables.take(np.add.outer(np.arange(n), starts), axis=1)

    def compute_covariances(frame_values: np.ndarray) -> np.ndarray:
        return _reduce_frames(_stack_with_zeros(frame_values), _merge_moments)[1] / (
            n - 1
        )

    return _FrameSummaries(
        frames[0].T.copy(),
        _reduce_frames(_stack_with_zeros(frames[0]), _merge_trend_sums),
        _reduce_frames(frames[0], _merge_products),
        compute_covariances(frames),
        compute_covariances(frames[None, 1:])[0],
    )


def _compute_statistics(
    summaries: _FrameSummaries, lags: Sequence[int]
) -> dict[str, np.ndarray]:
    sorted_values, (total, trend_sum), product, (variance, *lag_covs), lag_variances = (
        summaries
    )
    sorted_values.sort(axis=1)
    sorted_values[np.isnan(total)] = np.nan

    n = sorted_values.shape[1]
    mean = total / n
    columns = {
        **dict.fromkeys(("sum", "cumsum"), total),
        **dict.fromkeys(("mean", "ma"), mean),
        # Weights increase linearly from 1 to 2: 1.5 + (offset from the frame midpoint) / (n - 1).
        "weighted_ma": mean + trend_sum / (1.5 * n * (n - 1)),
        "trend": np.where(variance == 0, 0.0, trend_sum / (n * (n * n - 1) / 12)),
        "min": sorted_values[:, 0],
        "max": sorted_values[:, -1],
        "range": sorted_values[:, -1] - sorted_values[:, 0],
        "variance": variance,
        "std": np.sqrt(variance),
        "cv": np.where(mean == 0, np.nan, np.sqrt(variance) / mean),
        # In a complete frame, NaN comes from inf * 0 after overflow. Adding 0 normalizes -0 to 0.
        "cumprod": np.where(np.isnan(product) & ~np.isnan(total), 0.0, product) + 0.0,
    }
    for name, quantile in QUANTILES.items():
        lower_idx, fraction = divmod(quantile * (n - 1), 1)
        low = sorted_values[:, int(lower_idx)]
        high = sorted_values[:, int(lower_idx) + 1]
        columns[name] = low + (high - low) * fraction
    for lag, covariance, lag_variance in zip(lags, lag_covs, lag_variances):
        std_product = np.sqrt(variance * lag_variance)
        columns[f"cov_orders_lag{lag}"] = covariance
        columns[f"corr_orders_lag{lag}"] = np.clip(covariance / std_product, -1, 1)
    return columns


def _over_frames(partials: np.ndarray, n: int, merge: Merge) -> np.ndarray:
    """Merge per-value partial aggregates over every sliding frame of ``n`` values.

    Each frame is merged recursively from its halves. Nothing is subtracted from a running total,
    so an outlier causes no residual floating-point error after it leaves the frame.
    """
    if n == 1:
        return partials
    half = n // 2
    halves = _over_frames(partials, half, merge)
    merged = merge(halves[..., :-half], halves[..., half:], half, half)
    return (
        merge(merged[..., :-1], partials[..., n - 1 :], n - 1, 1) if n % 2 else merged
    )


def _reduce_frames(partials: np.ndarray, merge: Merge) -> np.ndarray:
    """Reduce frames along the second-to-last axis, in the same merge order as ``_over_frames``."""
    *outer_dims, n, n_frames = partials.shape
    if n == 1:
        return partials[..., 0, :]
    half = n // 2
    halves = _reduce_frames(
        partials[..., : 2 * half, :].reshape(*outer_dims, 2, half, n_frames), merge
    )
    merged = merge(halves[..., 0, :], halves[..., 1, :], half, half)
    return merge(merged, partials[..., -1, :], n - 1, 1) if n % 2 else merged


def _stack_with_zeros(values: np.ndarray) -> np.ndarray:
    return np.stack([values, np.zeros_like(values)])


def _merge_products(left: np.ndarray, right: np.ndarray, *_: int) -> np.ndarray:
    return left * right


def _merge_trend_sums(
    left: np.ndarray, right: np.ndarray, left_size: int, right_size: int
) -> np.ndarray:
    """Merge sums and trend sums, which weight each value by its offset from the frame midpoint."""
    merged = left + right
    merged[1] += right[0] * (left_size / 2) - left[0] * (right_size / 2)
    return merged


def _merge_moments(
    left: np.ndarray, right: np.ndarray, left_size: int, right_size: int
) -> np.ndarray:
    """Merge the means of all variables and their co-moments with the first variable.

    The pairwise update (Chan, Golub and LeVeque, 1979) avoids catastrophic cancellation and gives
    a co-moment of exactly 0 for a constant variable.
    """
    merged = np.empty_like(left)
    delta = right[0] - left[0]
    mean_shift = delta * (right_size / (left_size + right_size))
    np.add(left[0], mean_shift, out=merged[0])
    np.multiply(mean_shift, left_size * delta[0], out=merged[1])
    merged[1] += left[1]
    merged[1] += right[1]
    return merged
