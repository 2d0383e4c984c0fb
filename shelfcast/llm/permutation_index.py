"""Approximate nearest neighbour search by cosine, using a permutation index (Amato and Savino 2008).

Each vector is represented by its pivot order (its nearest pivots, closest first) and is added to
the posting lists of the first few. A query probes the posting lists of its own nearest pivots,
ranks their entries by the footrule distance between pivot orders, and reranks the top fraction by
exact cosine similarity. Long posting lists and large query groups are split into blocks, so task
memory stays bounded regardless of pivot skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil, isqrt
from operator import add
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.batches import as_lists, as_matrix
from shelfcast.llm.documents import find_duplicate_ids
from shelfcast.llm.spans import prefix_scan
from shelfcast.operators.lookup import Lookup
from shelfcast.session import task_count
from shelfcast.workspace import checkpoint_df

BLOCK_ENTRIES, BLOCK_QUERIES = 4096, 512

_SCORED_SCHEMA = pa.schema(
    dict(query_id=pa.int64(), vec_id=pa.int64(), score=pa.float64())
)
_DEFAULT_PIVOTS = (256, 4096)
_SAMPLE_ROWS_PER_PIVOT = 32
_K_MEANS_STEPS = 5
_COSINES_PER_BATCH = 2**20
_TUNING_QUERIES = 256
_MIN_RERANKED_PER_NEIGHBOUR = 4


class _SearchParams(NamedTuple):
    """The number of posting lists to probe and the fraction of their entries to rerank."""

    probes: int
    rerank_share: float


@dataclass(frozen=True)
class PermutationIndex:
    """A vector index whose ``entries`` hold ``vec_id``, ``vector`` and ``order`` (nearest pivot ids).

    Input DataFrames need ``vec_id`` and ``embedding`` columns. Both indexing and search ignore rows
    with a null id, and vectors that are null, zero, not of the most common dimension or contain a
    null or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
    """

    entries: DataFrame
    pivots: np.ndarray
    order_length: int
    postings: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int | None = None,
        order_length: int = 64,
        postings: int = 4,
        max_sample_rows: int = 32_768,
    ) -> Self:
        """Index all valid vectors, fitting pivots on a sample of at most ``max_sample_rows``.

        ``pivots`` defaults to the square root of the vector count, clipped to between 256 and 4,096.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_counts_df = valid_df.groupBy(size("vector").alias("length")).count()
        mode_row = dim_counts_df.orderBy(desc("count"), "length").first()
        valid_df = _deduplicate_by_id(valid_df, mode_row["length"] if mode_row else 0)
        pivot_vectors = np.zeros((0, 0))
        if mode_row:
            pivot_count = pivots or int(
                np.clip(isqrt(mode_row["count"]), *_DEFAULT_PIVOTS)
            )
            sample_df = _sample(
                valid_df, min(max_sample_rows, _SAMPLE_ROWS_PER_PIVOT * pivot_count)
            )
            pivot_vectors = _fit_pivots(
                _l2_normalise(_column_to_matrix(sample_df.toArrow(), "vector")),
                pivot_count,
            )
        entries = checkpoint_df(_add_pivot_order(valid_df, pivot_vectors, order_length))
        return cls(entries, pivot_vectors, order_length, postings)

    def search(self, queries: DataFrame, k: int, reach: float = 0.99) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's top ``k``, excluding its own id.

        Search parameters are tuned on a sample of the queries. ``reach`` is the target recall of
        each stage: it sets the number of posting lists to probe, then the fraction of each block to
        rerank. Ties are broken by the smaller id, so only the first ``k + 1`` duplicates of a vector
        can appear in any result, and the rest are skipped.
        """
        queries_df = _add_pivot_order(
            self._as_queries(queries), self.pivots, len(self.pivots)
        )
        queries_df = checkpoint_df(queries_df)
        pruned_index = replace(
            self, entries=_limit_duplicate_vectors(self.entries, k + 1)
        )
        params = pruned_index._effort_for(
            _sample(queries_df, _TUNING_QUERIES).toArrow(), k, reach
        )
        return pruned_index._search(queries_df, k, params)

    def exact_search(
        self, queries: DataFrame, k: int, max_queries: int = 1024
    ) -> DataFrame:
        """Return the exact top ``k`` by brute force, for a sample of ``max_queries`` queries."""
        sample_df = _sample(self._as_queries(queries), max_queries)
        return self._brute_force(sample_df.toArrow(), k)

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Return the recall of ``results`` against ``exact_search``, or 1 if no neighbours exist."""
        exact_df = self.exact_search(queries, k).select("query_id", "vec_id")
        hit = col("rank").isNotNull().cast("double")
        hit_rate = (
            exact_df.join(results, exact_df.columns, "left").agg(avg(hit)).first()[0]
        )
        return 1.0 if hit_rate is None else hit_rate

    @property
    def _posted(self) -> DataFrame:
        return self.entries.withColumn(
            "pivot", explode(F.slice("order", 1, self.postings))
        )

    @cached_property
    def _file_sizes(self) -> list[int]:
        sizes = dict(self._posted.groupBy("pivot").count().collect())
        return [sizes.get(pivot, 0) for pivot in range(len(self.pivots))]

    def _search(self, queries: DataFrame, k: int, params: _SearchParams) -> DataFrame:
        probes, rerank_share = params

        def search_block(block_queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _search_block(block_queries, entries, k, rerank_share)

        # In sparse regions, probe extra posting lists to guarantee enough distinct candidates.
        min_entries = (k + 1) * self.postings
        list_sizes = lit(self._file_sizes).cast("array<long>")
        capped_sizes = transform(
            "order", lambda pivot: least(list_sizes[pivot], lit(min_entries))
        )
        running_totals = prefix_scan(capped_sizes, add)
        probe_count = greatest(
            size(F.filter(running_totals, lambda total: total < min_entries)) + 1,
            lit(probes),
        )
        query_side = queries.withColumn(
            "pivot", explode(F.slice("order", 1, probe_count))
        )
        query_side = query_side.withColumn(
            "order", F.slice("order", 1, self.order_length)
        )
        query_side, entry_side = _group_block_pairs(
            query_side, self._posted, list_sizes
        )
        scored_df = query_side.cogroup(entry_side).applyInArrow(
            search_block, from_arrow_schema(_SCORED_SCHEMA)
        )
        return _select_top_k(scored_df, k)

    def _as_queries(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_by_id(_filter_valid_vectors(queries), self.pivots.shape[1])

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in _iter_blocks(batches):
                yield from _search_block(queries, entries, k, None).to_batches()

        scored_df = self.entries.drop("order").mapInArrow(
            search_partition, from_arrow_schema(_SCORED_SCHEMA)
        )
        return _select_top_k(scored_df, k)

    def _effort_for(self, queries: pa.Table, k: int, reach: float) -> _SearchParams:
        """Tune search parameters on a query sample, sent to each task to avoid shuffling the index."""
        exact_df = broadcast(self._brute_force(queries, k))
        neighbours = (
            self.entries.join(exact_df, "vec_id").select("query_id", "order").toArrow()
        )
        if not len(neighbours):
            return _SearchParams(self.postings, 1.0)
        query_orders = _column_to_matrix(queries, "order")
        orders = _column_to_matrix(neighbours, "order")
        query_indices = pc.index_in(
            neighbours["query_id"], queries["vec_id"]
        ).to_numpy()

        # The number of probes a query needs to reach each posting list of each true neighbour.
        probe_ranks = (
            np.argsort(query_orders)[query_indices[:, None], orders[:, : self.postings]]
            + 1
        )
        probes = max(ceil(np.quantile(probe_ranks.min(axis=1), reach)), self.postings)
        depths = self._depths(
            query_orders[:, : self.order_length], query_indices, orders
        )
        min_depths = depths.min(axis=1, where=probe_ranks <= probes, initial=np.inf)
        return _SearchParams(
            probes, float(np.quantile(min_depths[np.isfinite(min_depths)], reach))
        )

    def _depths(
        self, query_orders: np.ndarray, query_indices: np.ndarray, orders: np.ndarray
    ) -> np.ndarray:
        """Return, per neighbour and posting list, the fraction its query ranks at least as high."""
        postings = self.postings
        pivot_count = len(self.pivots)
        list_ids = orders[:, :postings]
        thresholds = footrule_distances(query_orders, orders)[
            query_indices, np.arange(len(orders)), None
        ]

        def count_ranked_ahead(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(list_ids.shape, np.int64)
            for entries in _iter_blocks(batches):
                entry_orders = _column_to_matrix(entries, "order")
                is_ahead = (
                    footrule_distances(query_orders, entry_orders)[query_indices]
                    <= thresholds
                )
                is_in_list = np.zeros((pivot_count, len(entry_orders)), bool)
                np.put_along_axis(
                    is_in_list.T, entry_orders[:, :postings], True, axis=1
                )
                counts += np.transpose(
                    [(is_ahead & is_in_list[ids]).sum(axis=1) for ids in list_ids.T]
                )
            yield pa.record_batch(
                [np.arange(counts.size), counts.ravel()], ["place", "ahead"]
            )

        counts_df = self.entries.select("order").mapInArrow(
            count_ranked_ahead, "place long, ahead long"
        )
        totals = counts_df.groupBy("place").agg(F.sum("ahead").alias("ahead")).toArrow()
        ranks = totals.sort_by("place")["ahead"].to_numpy().reshape(list_ids.shape)
        return ranks / np.take(self._file_sizes, list_ids)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Keep single-precision vectors as floats in transit; upcast them only within a task.
    dtype = (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"cast(embedding AS {dtype}) AS vector"
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.where(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _deduplicate_by_id(df: DataFrame, dim: int) -> DataFrame:
    """Keep the greatest vector of dimension ``dim`` per id, shuffling only those of duplicate ids."""
    valid_df = checkpoint_df(df.where(size("vector") == dim))
    duplicate_ids = find_duplicate_ids(valid_df, "vec_id")
    if not duplicate_ids.size_bytes:
        return valid_df
    duplicate_groups = duplicate_ids.attach(valid_df, "semi").groupBy("vec_id")
    deduplicated_df = duplicate_groups.agg(F.max("vector").alias("vector"))
    return duplicate_ids.attach(valid_df, "anti").unionByName(deduplicated_df)


def _limit_duplicate_vectors(entries: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest ids per distinct vector, comparing vectors by 128-bit digest.

    The window shuffles digests rather than vectors. Spark also applies the limit before the
    shuffle, so a heavily duplicated vector does not overload a task.
    """
    digest_cols = {f"digest_{seed}": xxhash64(lit(seed), "vector") for seed in range(2)}
    hashed_df = entries.withColumns(digest_cols)
    row_num = row_number().over(Window.partitionBy(*digest_cols).orderBy("vec_id"))
    ranked_df = hashed_df.select(
        *digest_cols, col("vec_id").alias("surplus_from"), row_num.alias("copy")
    )
    cutoffs = Lookup.computed(
        ranked_df.where(col("copy") == count + 1).drop("copy"), [*digest_cols]
    )
    if not cutoffs.size_bytes:
        return entries
    pruned_df = cutoffs.attach(hashed_df).where(
        "surplus_from IS NULL OR vec_id < surplus_from"
    )
    pruned_df = pruned_df.select(*entries.columns)
    return pruned_df if cutoffs.is_small else checkpoint_df(pruned_df)


def _sample(df: DataFrame, count: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id")).limit(count)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and keeps the squares from overflowing.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots by spherical k-means, using farthest-first initialisation to avoid duplicates."""
    centroids = []
    max_similarity = np.full(len(sample), -np.inf)
    while len(centroids) < count and max_similarity.min() < 1 - 1e-9:
        centroids.append(sample[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, sample @ centroids[-1])
    pivots = np.array(centroids)
    for _ in range(_K_MEANS_STEPS):
        sums = 1e-6 * pivots
        np.add.at(sums, _nearest_pivots(sample, pivots, 1)[:, 0], sample)
        pivots = _l2_normalise(sums)
    return pivots


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    batches = np.array_split(
        vectors, len(vectors) * len(pivots) // _COSINES_PER_BATCH + 1
    )
    return np.vstack(
        [
            np.argsort(-batch @ pivots.T)[:, :length].astype(np.int32)
            for batch in batches
        ]
    )


def _add_pivot_order(df: DataFrame, pivots: np.ndarray, length: int) -> DataFrame:
    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        return as_lists(
            _nearest_pivots(_l2_normalise(as_matrix(vectors)), pivots, length)
        )

    return df.withColumn("order", arrow_udf(nearest_pivots, "array<int>")("vector"))


def _group_block_pairs(
    probes_df: DataFrame, postings_df: DataFrame, list_sizes: Column
) -> list[GroupedData]:
    """Salt and group both sides so that each pivot's query blocks pair with all its entry blocks."""

    def assign_block(block_count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), col(block_count_col))

    def explode_blocks(block_count_col: str) -> Column:
        return explode(sequence(lit(0), col(block_count_col) - 1))

    # One row per pivot.
    block_counts_df = checkpoint_df(
        probes_df.groupBy("pivot")
        .agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks"))
        .withColumn("entry_blocks", F.ceil(list_sizes[col("pivot")] / BLOCK_ENTRIES))
        .where("entry_blocks > 0")
    )
    sides = [
        (probes_df, assign_block, explode_blocks),
        (postings_df, explode_blocks, assign_block),
    ]
    keys = ["pivot", "query_block", "entry_block"]
    return [
        df.join(broadcast(block_counts_df), "pivot")
        .select(
            "vec_id",
            "vector",
            "order",
            "pivot",
            query_salt("query_blocks"),
            entry_salt("entry_blocks"),
        )
        .toDF("vec_id", "vector", "order", *keys)
        .repartition(task_count(df.sparkSession), *keys)
        .groupBy(*keys)
        for df, query_salt, entry_salt in sides
    ]


def footrule_distances(query_orders: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Return pairwise Spearman footrule distances between ``query_orders`` and ``orders``.

    All orders must be truncated to the same length. A missing pivot ranks just after the last one.
    """
    length = orders.shape[1]
    dtype = np.min_scalar_type(length * (length + 1))
    reverse_ranks = np.zeros(
        (max(query_orders.max(), orders.max()) + 1, len(query_orders)), dtype
    )
    np.put_along_axis(reverse_ranks.T, query_orders, np.arange(length, 0, -1), axis=1)
    agreement = np.zeros((len(orders), len(query_orders)), dtype)
    for position in range(length):
        agreement += np.minimum(reverse_ranks, length - position).take(
            orders[:, position], axis=0
        )
    return length * (length + 1) - 2 * agreement.T


def _search_block(
    queries: pa.Table, entries: pa.Table, k: int, rerank_share: float | None
) -> pa.Table:
    """Return each query's top ``k + 1`` entries in a block, since one may be a self-match.

    If ``rerank_share`` is None, skip the footrule ranking and score every entry.
    """
    if not (len(queries) and len(entries)):
        return _SCORED_SCHEMA.empty_table()
    entries = entries.sort_by("vec_id")
    ids = entries["vec_id"].to_numpy()
    vectors = _l2_normalise(_column_to_matrix(entries, "vector"))
    shortlists = [np.arange(len(entries))] * len(queries)
    if rerank_share is not None:
        distances = footrule_distances(
            _column_to_matrix(queries, "order"), _column_to_matrix(entries, "order")
        )
        rerank_count = max(
            ceil(rerank_share * len(entries)), _MIN_RERANKED_PER_NEIGHBOUR * k
        )
        shortlists = np.argsort(distances, kind="stable")[:, :rerank_count]

    results = []
    for query, shortlist in zip(
        _l2_normalise(_column_to_matrix(queries, "vector")), shortlists
    ):
        # Unlike a matrix product, einsum sums every row the same way, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(shortlist, axis=0), query)
        top_indices = np.lexsort([shortlist, -scores])[: k + 1]
        results.append([ids[shortlist[top_indices]], scores[top_indices]])
    query_ids = queries["vec_id"].to_numpy().repeat(len(top_indices))
    return pa.table(
        [query_ids, *map(np.concatenate, zip(*results))], schema=_SCORED_SCHEMA
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for offset in range(0, len(batch), BLOCK_ENTRIES):
            yield pa.table(batch[offset : offset + BLOCK_ENTRIES])


def _column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    return as_matrix(table[name].combine_chunks())


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    # Deduplicate pairs found through several posting lists; their scores are identical.
    pair_groups = scored_df.where("query_id != vec_id").groupBy("query_id", "vec_id")
    deduplicated_df = pair_groups.agg(F.min("score").alias("score"))
    ranked_df = deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(col("rank") <= k)
