"""SimHash fingerprints (Charikar 2002) and multi-index Hamming search (Norouzi et al. 2012)."""

import numpy as np

from shelfcast.llm.words import concat_ranges

_BLOCKS, _BLOCK_VALUES = 8, 256


def compute_fingerprints(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a 64-bit fingerprint for the window of ``window_size`` features at each start.

    ``starts`` must be ascending. Overlapping windows share prefix sums, so the cost is
    proportional to the number of features covered.
    """
    strides = np.minimum(np.diff(starts, append=starts[-1] + window_size), window_size)
    feature_indices = concat_ranges(starts, strides)
    bits = np.unpackbits(features[feature_indices].view(np.uint8)).reshape(-1, 64)
    sums = np.zeros((len(feature_indices) + 1, 64), np.int64)
    np.cumsum(
        (2 * bits.view(np.int8) - 1) * weights[feature_indices, None],
        axis=0,
        out=sums[1:],
    )
    offsets = np.cumsum(strides) - strides
    return np.packbits(sums[offsets + window_size] > sums[offsets]).view(np.uint64)


class HammingIndex:
    """Finds all stored fingerprints within Hamming distance ``radius`` of a query.

    A fingerprint has eight one-byte blocks. Two fingerprints within ``radius`` bits differ in at
    most ``radius // 8`` bits of some block, so each block is indexed under every value within
    that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._stored, self._radius = fingerprints, radius
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, :, None] ^ masks).ravel()
        self._owners = (np.argsort(keys) // (_BLOCKS * len(masks))).astype(np.int32)
        self._sizes = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES).astype(
            np.int32
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all pairs within the radius."""
        keys = _block_keys(queries).ravel()
        sizes = self._sizes[keys]
        offsets = (np.cumsum(self._sizes) - self._sizes)[keys]
        query_ids = np.repeat(np.arange(len(keys)) // _BLOCKS, sizes)
        candidates = self._owners[concat_ranges(offsets, sizes)]
        is_match = (
            np.bitwise_count(queries[query_ids] ^ self._stored[candidates])
            <= self._radius
        )
        pairs = np.unique(
            query_ids[is_match] * len(self._stored) + candidates[is_match]
        )
        return np.divmod(pairs, len(self._stored))


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint8).reshape(-1, _BLOCKS) + _BLOCK_VALUES * np.arange(
        _BLOCKS
    )
