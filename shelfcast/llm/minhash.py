"""Shingling, circulant MinHash signatures (Li and Li 2022) and exact Jaccard verification."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.words import (
    mix64,
    shingle_hashes,
    iter_text_slices,
    split_on_whitespace,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"

_UNIVERSE_SIZE = 2**21
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinHash:
    """When two texts are near duplicates, and how such pairs are looked for.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``similarity_percent``. With the default bands, a pair at exactly 80% shares no bucket
    about three times in a million, and a pair at 85% less than once in a hundred million.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    bands: int = 32
    band_width: int = 5
    seed: int = 1

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words forms one shingle, unless it has no words.
        """
        for batch in iter_text_slices(texts):
            words = split_on_whitespace(batch)
            hashes = shingle_hashes(words.hashes, self.shingle_words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.shingle_words:
                    yield shingle_hashes(words.hashes[start:end], max(end - start, 1))
                else:
                    shingles = np.sort(hashes[start : end - self.shingle_words + 1])
                    yield shingles[
                        np.concatenate([[True], shingles[1:] != shingles[:-1]])
                    ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Element ``k`` is the set's minimum under the second permutation shifted by ``k`` positions.
        """
        first_perm, shifted_perms = self._permutations
        positions = first_perm[shingles % np.uint64(_UNIVERSE_SIZE)]
        min_hashes = np.full(self.bands * self.band_width, _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            values = shifted_perms[positions[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest and one LSH bucket per band."""
        sets = list(self.shingle_sets(texts))
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        bands = signatures.reshape(len(sets), self.bands, self.band_width)
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64)
        for offset in range(self.band_width):
            buckets = mix64(buckets) + bands[:, :, offset]
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def groups(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Label each set with the lowest index in its connected component of verified matches.

        Sets must be non-empty and bounded in number, since all pairs are compared exactly.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _intersection_sizes(sets, sizes)
        adjacency = 100 * overlaps >= self.similarity_percent * (
            sizes[:, None] + sizes - overlaps
        )
        labels = np.full(len(sets), -1)
        for root in range(len(sets)):
            frontier = [root] if labels[root] < 0 else []
            while len(frontier):
                labels[frontier] = root
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & (labels < 0)
                )
        return labels

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and a view of the second with one column per circular shift."""
        rng = np.random.RandomState(self.seed)
        first, second = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        num_hashes = self.bands * self.band_width
        return first, sliding_window_view(
            np.append(second, second[:num_hashes]), num_hashes
        )


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only off-diagonal entries are valid, since shingles unique to one set are skipped.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for col_offset in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
        start, end = np.searchsorted(
            columns, [col_offset, col_offset + _SHINGLES_PER_BATCH]
        )
        incidence = np.zeros((len(sets), columns[end - 1] - col_offset + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - col_offset] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
