"""Best-fit bin packing of documents into training sequences, keeping related documents apart.

Only documents longer than a sequence are split (Ding et al. 2024). Documents are hash-partitioned
by id into shards of bounded size, which spreads any hot source or cluster evenly. Each shard is
packed independently, longest chunk first. Chunks from its largest source and cluster take priority:
they each need a separate bin anyway, and no existing bin would have room if they were placed last.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.documents import deduplicate_by_id, limit_arrow_batch_size
from shelfcast.llm.tokens import Tokenizer
from shelfcast.operators.lookup import Lookup
from shelfcast.session import task_count
from shelfcast.workspace import checkpoint_df

_PLACEMENT_COLUMNS = ["token_start", "n_tokens", "bin_id", "bin_offset"]
_BINS_PER_SHARD = 2**32


@dataclass(slots=True)
class _Bin:
    sources: int = 0
    clusters: int = 0


class BestFitPacker:
    """Keeps open bins sorted by free space, each with bitmaps of its sources and clusters."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._bin_count = 0
        self._open: list[tuple[int, int, _Bin]] = []
        self._source_bits: dict[Hashable, int] = {None: 0}
        self._cluster_bits: dict[Hashable, int] = {None: 0}

    def place(self, size: int, source: Hashable, cluster: Hashable) -> tuple[int, int]:
        """Place a chunk in the best-fitting conflict-free bin (oldest on ties), or open a new bin.

        Returns the bin index and the chunk's offset within the bin. ``None`` never conflicts.
        """
        source_bit = self._source_bits.setdefault(source, 1 << len(self._source_bits))
        cluster_bit = self._cluster_bits.setdefault(
            cluster, 1 << len(self._cluster_bits)
        )
        for i in range(bisect_left(self._open, (size,)), len(self._open)):
            free_space, bin_index, target_bin = self._open[i]
            if not (
                target_bin.sources & source_bit or target_bin.clusters & cluster_bit
            ):
                del self._open[i]
                break
        else:
            free_space = self._capacity
            bin_index = self._bin_count
            target_bin = _Bin()
            self._bin_count += 1
        target_bin.sources |= source_bit
        target_bin.clusters |= cluster_bit
        if free_space > size:
            insort(self._open, (free_space - size, bin_index, target_bin))
        return bin_index, self._capacity - free_space


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    source: str | None = "source",
    cluster: str = "text",
    shard_documents: int = 4096,
) -> DataFrame:
    """Deduplicate documents (see ``deduplicate_by_id``) and assign each token one bin position.

    No two chunks in a bin share a value in the ``source`` column or in the ``cluster`` column.
    By default a cluster is a set of exact duplicates; pass the ``component_id`` column from
    ``near_duplicate_groups`` to separate near-duplicates too. Nulls never conflict, and
    ``source=None`` disables the source constraint.

    Returns one row per chunk: ``doc_id, source, cluster_id, token_start, n_tokens, bin_id,
    bin_offset, capacity``. Each document ends with one end-of-text token, which is the only token
    of a null or empty text. Chunks of equal size are placed in document id order.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    lengths_df = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"),
        (col(source) if source else lit(None)).cast("string").alias("source"),
        when(col(cluster).isNotNull(), xxhash64(cluster)).alias("cluster_id"),
        (tokenizer.count("text") + 1).alias("length"),
    )
    with limit_arrow_batch_size(docs):
        lengths_df = checkpoint_df(lengths_df)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard.sort_by("doc_id"), capacity)

    num_shards = lengths_df.count() // shard_documents + 1
    placement_schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    return (
        lengths_df.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))
        .repartition(task_count(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            pack, f"doc_id long, source string, cluster_id long, {placement_schema}"
        )
        .withColumn("capacity", lit(capacity).cast("long"))
    )


def build_packed_sequences(
    chunks: DataFrame, docs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return each bin's ``bin_id`` and ``tokens``, with its chunks' ``doc_ids`` and ``offsets``."""
    tokens = array_append(tokenizer.encode("text"), tokenizer.end_of_text)
    placements_df = chunks.groupBy("doc_id").agg(
        collect_list(struct(*_PLACEMENT_COLUMNS)).alias("pieces")
    )
    texts_df = deduplicate_by_id(docs.select("doc_id", "text"))
    chunk_tokens_df = (
        Lookup.computed(placements_df, ["doc_id"])
        .attach(texts_df, "inner")
        .select("doc_id", "pieces", tokens.alias("tokens"))
        .select("doc_id", "tokens", inline("pieces"))
        .withColumn(
            "tokens", expr("slice(tokens, int(token_start) + 1, int(n_tokens))")
        )
    )
    sorted_chunks = sort_array(collect_list(struct("bin_offset", "doc_id", "tokens")))
    return (
        chunk_tokens_df.groupBy("bin_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "bin_id",
            flatten("pieces.tokens").alias("tokens"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.bin_offset").alias("offsets"),
        )
    )


def _largest_group(keys: list[Hashable]) -> set[int]:
    """Return the row indices of the most frequent non-null key, or an empty set if none repeats."""
    counts = Counter(key for key in keys if key is not None)
    hot_keys = {key for key, count in counts.most_common(1) if count > 1}
    return {row for row, key in enumerate(keys) if key in hot_keys}


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    sources = shard["source"].to_pylist()
    clusters = shard["cluster_id"].to_pylist()
    chunks = [
        (row, start, min(capacity, length - start))
        for row, length in enumerate(shard["length"].to_pylist())
        for start in range(0, length, capacity)
    ]
    priority_rows = _largest_group(sources) | _largest_group(clusters)
    chunks.sort(key=lambda chunk: (chunk[0] not in priority_rows, -chunk[2]))
    packer = BestFitPacker(capacity)
    base_bin_id = shard["shard"][0].as_py() * _BINS_PER_SHARD
    placements = []
    for row, start, size in chunks:
        bin_index, offset = packer.place(size, sources[row], clusters[row])
        placements.append((start, size, base_bin_id + bin_index, offset))

    packed = shard.select(["doc_id", "source", "cluster_id"]).take(
        [row for row, _, _ in chunks]
    )
    for name, values in zip(_PLACEMENT_COLUMNS, zip(*placements)):
        packed = packed.append_column(name, pa.array(values, pa.int64()))
    return packed
