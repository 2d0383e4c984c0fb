"""Detect documents contaminated with benchmark data.

Each text is scanned with a sliding window the size of a benchmark item; a shorter text forms a
single window. The window's SimHash is looked up in an index of the items, and each candidate is
verified with the exact weighted Jaccard similarity of the shingles. Shingles are weighted by the
byte length of their words, so sequences of short, common words count less. Windows with too little
weight in common with the benchmark to pass verification are pruned before fingerprinting.

The search does not shuffle document text: the index is sent to the tasks in size-based partitions.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_count,
    split,
    xxhash64,
)

from shelfcast.llm.documents import (
    deduplicate_by_id,
    limit_arrow_batch_size,
    exclude_ids,
)
from shelfcast.llm.simhash import HammingIndex, compute_fingerprints
from shelfcast.llm.words import (
    normalised_words,
    shingle_hashes,
    iter_text_slices,
    make_text_udf,
)
from shelfcast.workspace import checkpoint_df

_LEAKS_DDL = (
    "array<struct<item_id: long, word_start: long, word_end: long, similarity: double>>"
)
_LEAK_TYPE = pa.struct(
    dict(
        item_id=pa.int64(),
        word_start=pa.int64(),
        word_end=pa.int64(),
        similarity=pa.float64(),
    )
)
_FILTER_SLOTS_PER_SHINGLE = 32
_COMPARISONS_PER_BATCH = 2**16


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for leak detection. Matching ignores case, punctuation and whitespace.

    A passage is either a whole item or a line of at least ``min_line_words`` words that is unique
    to one item, since boilerplate removal often drops lines from leaked text. Passages shorter than
    one shingle never match. All windows within Hamming distance ``radius`` are verified, which
    covers every exact copy, 99.9% of windows with similarity 0.9 and 97% of those with 0.8. If the
    passages exceed ``max_index_bytes``, they are partitioned and the corpus is scanned once per
    partition.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    min_line_words: int = 8
    max_index_bytes: int = 8 * 2**20


class Shingles(NamedTuple):
    """The shingles starting at each word in a batch of texts, with the texts' word offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        words = normalised_words(texts)
        cumulative_lengths = np.concatenate([[0], np.cumsum(words.lengths)])
        weights = cumulative_lengths[width:] - cumulative_lengths[:-width]
        return cls(shingle_hashes(words.hashes, width), weights, words.bounds)


class Passage(NamedTuple):
    item_id: int | None
    hashes: np.ndarray
    weights: np.ndarray

    def fingerprint(self) -> np.ndarray:
        return compute_fingerprints(
            self.hashes, self.weights, np.array([0]), len(self.hashes)
        )

    def similarity(self, hashes: np.ndarray, weights: np.ndarray) -> float:
        """Return the weighted Jaccard similarity of the two shingle multisets."""
        weight_by_hash = dict(zip(self.hashes.tolist(), self.weights.tolist()))
        intersection = Counter(self.hashes.tolist()) & Counter(hashes.tolist())
        shared_weight = sum(
            weight_by_hash[shingle] * count for shingle, count in intersection.items()
        )
        return shared_weight / int(self.weights.sum() + weights.sum() - shared_weight)


class ShingleWindows(NamedTuple):
    """Windows of ``width`` shingles to compare against passages of ``size`` shingles."""

    size: int
    width: int
    starts: np.ndarray


class PassageIndex:
    """An index over one partition of benchmark passages, with a Hamming index per passage size."""

    def __init__(self, passages: pa.Table, search: LeakSearchConfig):
        self._search = search
        self._passages = defaultdict(list)
        item_ids = iter(passages["item_id"].to_pylist())
        for texts in iter_text_slices(passages["text"].combine_chunks()):
            hashes, weights, bounds = Shingles.of(texts, search.shingle_words)
            for (start, end), item_id in zip(pairwise(bounds.tolist()), item_ids):
                if (size := end - start - search.shingle_words + 1) > 0:
                    span = slice(start, start + size)
                    self._passages[size].append(
                        Passage(item_id, hashes[span], weights[span])
                    )

        shingle_count = sum(size * len(group) for size, group in self._passages.items())
        self._may_occur = np.zeros(_FILTER_SLOTS_PER_SHINGLE * shingle_count + 1, bool)
        self._indexes, self._least_weights = {}, {}
        for size, group in self._passages.items():
            hashes = np.concatenate([passage.hashes for passage in group])
            self._may_occur[self._slots(hashes)] = True
            fingerprints = np.concatenate([passage.fingerprint() for passage in group])
            self._indexes[size] = HammingIndex(fingerprints, search.radius)
            self._least_weights[size] = min(passage.weights.sum() for passage in group)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the most similar window per text and item; ties go to longest, then earliest."""
        shingles = Shingles.of(texts, self._search.shingle_words)
        best_matches = [{} for _ in range(len(texts))]
        for similarity, width, start, item_id in sorted(
            self._matches(shingles), key=_match_sort_key
        ):
            text_idx = np.searchsorted(shingles.bounds, start, "right") - 1
            word_start = start - shingles.bounds[text_idx]
            word_end = word_start + width + self._search.shingle_words - 1
            best_matches[text_idx].setdefault(
                item_id, (item_id, word_start, word_end, similarity)
            )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(_LEAK_TYPE)
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._may_occur))).view(np.int64)

    def _matches(
        self, shingles: Shingles
    ) -> Iterator[tuple[float, int, int, int | None]]:
        for size, width, starts in self._possible_windows(shingles):
            passages = self._passages[size]
            batch_size = _COMPARISONS_PER_BATCH // max(width, len(passages)) + 1
            for batch_starts in np.split(
                starts, range(batch_size, len(starts), batch_size)
            ):
                fingerprints = compute_fingerprints(
                    shingles.hashes, shingles.weights, batch_starts, width
                )
                for window_idx, passage_idx in zip(
                    *self._indexes[size].search(fingerprints)
                ):
                    span = slice(
                        batch_starts[window_idx], batch_starts[window_idx] + width
                    )
                    similarity = passages[passage_idx].similarity(
                        shingles.hashes[span], shingles.weights[span]
                    )
                    if similarity >= self._search.min_similarity:
                        yield similarity, width, span.start, passages[
                            passage_idx
                        ].item_id

    def _possible_windows(self, shingles: Shingles) -> Iterator[ShingleWindows]:
        """Yield candidate windows that may share enough weight with the benchmark to match.

        A window qualifies if its total surplus (weight passing the shingle filter minus the weight
        required by ``min_similarity``) is non-negative.
        """
        min_percent = int(100 * self._search.min_similarity)
        surplus = shingles.weights * (
            100 * self._may_occur[self._slots(shingles.hashes)] - min_percent
        )
        surplus = np.concatenate([[0], np.cumsum(surplus)])
        yield from self._windows_within_texts(shingles, surplus)
        yield from self._short_texts(shingles, surplus)

    def _windows_within_texts(
        self, shingles: Shingles, surplus: np.ndarray
    ) -> Iterator[ShingleWindows]:
        # A window can only start where the cumulative surplus is matched or exceeded later.
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
        candidate_starts = np.flatnonzero(suffix_max[1:] >= surplus[:-1])
        text_ends = shingles.bounds[
            np.searchsorted(shingles.bounds, candidate_starts, "right")
        ]
        max_widths = text_ends - candidate_starts - self._search.shingle_words + 1
        for size in self._passages:
            starts = candidate_starts[max_widths >= size]
            starts = starts[surplus[starts + size] >= surplus[starts]]
            if len(starts):
                yield ShingleWindows(size, size, starts)

    def _short_texts(
        self, shingles: Shingles, surplus: np.ndarray
    ) -> Iterator[ShingleWindows]:
        """Yield whole-text windows for texts that may be partial copies of longer passages."""
        widths = np.diff(shingles.bounds) - self._search.shingle_words + 1
        text_starts = shingles.bounds[:-1][widths > 0]
        widths = widths[widths > 0]
        is_candidate = surplus[text_starts + widths] >= surplus[text_starts]
        for width in np.unique(widths[is_candidate]).tolist():
            starts = text_starts[is_candidate & (widths == width)]
            max_text_weight = (
                shingles.weights[starts[:, None] + np.arange(width)].sum(axis=1).max()
            )
            for size, min_passage_weight in self._least_weights.items():
                if (
                    size > width
                    and max_text_weight / min_passage_weight
                    >= self._search.min_similarity
                ):
                    yield ShingleWindows(size, width, starts)


def _match_sort_key(match: tuple) -> tuple:
    similarity, width, start, _ = match
    return -similarity, -width, start


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, word_start, word_end, similarity`` per item found in a document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Documents are deduplicated with
    ``deduplicate_by_id``. Null and empty texts on either side never match. Duplicate items count
    once, and all items with a null id are treated as one item.
    """
    return _scan_for_leaks(
        deduplicate_by_id(docs.select("doc_id", "text")), benchmark, search
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, _scan_for_leaks(docs, benchmark, search).select("doc_id").distinct()
    )


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    # Checkpoint each result before building the next index, so only one is in memory at a time.
    results = []
    for index in _indexes(benchmark, search):
        leaks = make_text_udf(index.leaks, _LEAKS_DDL)("text")
        with limit_arrow_batch_size(docs):
            results.append(checkpoint_df(docs.select("doc_id", inline(leaks))))
    return reduce(DataFrame.unionByName, results)


def _indexes(benchmark: DataFrame, search: LeakSearchConfig) -> Iterator[PassageIndex]:
    items = benchmark.select(col("item_id").cast("long"), "text").filter("text != ''")
    lines = (
        items.select("item_id", explode(split("text", "\n")).alias("text"))
        .filter(regexp_count("text", lit(r"\S+")) >= search.min_line_words)
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"), F.max("item_id").alias("last_id"))
        .filter("item_id <=> last_id")
    )
    passages = checkpoint_df(items.unionByName(lines.drop("last_id")).distinct())
    total_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = total_bytes // search.max_index_bytes + 1
    for partition_id in range(num_partitions):
        partition = passages.filter(
            pmod(xxhash64("item_id"), lit(num_partitions)) == partition_id
        )
        yield PassageIndex(partition.toArrow(), search)
