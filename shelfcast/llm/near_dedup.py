"""Group near-duplicate documents using circulant MinHash LSH and exact verification.

Candidate pairs are never materialised per bucket, and no task holds more than two blocks of texts:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each bucket's best-connected member becomes its centre. Buckets with the same centre are merged
   into a neighbourhood, so two texts that share many buckets are still compared only about once.
3. Each neighbourhood is partitioned into blocks, with the centre replicated to each. A task
   verifies a block on the full shingle sets and emits one edge per member. This resolves
   single-block neighbourhoods, and larger ones whose members all connect to the centre, as near
   duplicates do.
4. Members not connected to the centre are compared against all other blocks, unless they have too
   many unique shingles to match any other member. This resolves every pair that shares a bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.documents import (
    deduplicate_by_id,
    limit_arrow_batch_size,
    text_size,
    exclude_ids,
)
from shelfcast.llm.minhash import SKETCH_SCHEMA, MinHash
from shelfcast.llm.words import find_sorted_indices, make_text_udf
from shelfcast.operators.lookup import Lookup
from shelfcast.session import task_count
from shelfcast.workspace import checkpoint_df

BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 4 * 2**20
# The first pass replicates only the centre, so small blocks are cheap and spread out skewed groups.
_FIRST_PASS_LOAD = 0.25
_VERIFIED_SCHEMA = (
    "centre long, doc_id long, load double, linked_id long, reaches_centre boolean,"
    " n_shingles long, beyond_centre array<long>"
)


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per document (see ``deduplicate_by_id``).

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    for the document with that id. Null texts and texts without words have no shingles and never
    match.
    """
    return _compute_groups(deduplicate_by_id(docs.select("doc_id", "text")), minhash)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents marked ``kept`` by ``near_duplicate_groups``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _compute_groups(docs, minhash).filter("NOT kept"))


def _compute_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch = make_text_udf(minhash.sketches, SKETCH_SCHEMA)("text").alias("sketch")
    sketches = texts.select("doc_id", text_size(), sketch).select(
        "doc_id", "size", "sketch.*"
    )
    with limit_arrow_batch_size(texts):
        sketches = checkpoint_df(sketches)
    distinct_sketches = checkpoint_df(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "buckets")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("size", "doc_id").alias("size"),
            count("*").alias("copies"),
        )
    )
    edges = _find_verified_links(
        _build_neighbourhoods(distinct_sketches), texts, minhash
    )
    components = connected_components(edges).toDF("doc_id", "component")
    component = coalesce("component", "doc_id")
    duplicate_groups = (
        distinct_sketches.join(components, "doc_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select("digest", component.alias("component"))
    )
    labelled = Lookup.computed(duplicate_groups, ["digest"]).attach(
        sketches.drop("buckets")
    )
    is_canonical = component == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return ``centre, doc_id, load`` for documents that share an LSH bucket.

    ``load`` is the fraction of a block's capacity that the document uses.
    """
    load = greatest(col("size"), lit(BLOCK_BYTES // BLOCK_DOCUMENTS)) / BLOCK_BYTES
    postings = sketches.select(
        "doc_id", load.alias("load"), explode("buckets").alias("bucket")
    )
    shared_buckets = Lookup.computed(
        postings.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    candidates = checkpoint_df(
        shared_buckets.attach(postings, "inner").withColumn(
            "company", total_bucket_size
        )
    )
    centre = min_by("doc_id", struct(-col("company"), "doc_id")).alias("centre")
    centres = Lookup.computed(candidates.groupBy("bucket").agg(centre), ["bucket"])
    return checkpoint_df(
        centres.attach(candidates).select("centre", "doc_id", "load").distinct()
    )


def _find_verified_links(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    block_count = ceil(F.sum("load") / _FIRST_PASS_LOAD).alias("blocks")
    neighbourhoods = members.groupBy("centre").agg(block_count)
    multi_block = Lookup.computed(neighbourhoods.filter("blocks > 1"), ["centre"])
    num_blocks = coalesce("blocks", lit(1))
    is_centre = col("doc_id") == col("centre")
    tiles = when(is_centre, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_block(num_blocks))
    )
    assigned = multi_block.attach(members).withColumns(
        {"tiles": tiles, "is_open": num_blocks > 1}
    )
    verified = _verify_candidates(assigned, texts, minhash)

    unmatched = multi_block.attach(verified, "semi").filter("NOT reaches_centre")
    unresolved_centres = Lookup.computed(
        unmatched.select("centre").distinct(), ["centre"]
    )
    if unresolved_centres.size_bytes:
        remaining = unresolved_centres.attach(verified, "semi").filter(~is_centre)
        remaining = _assign_unmatched_tiles(
            _prune_unmatchable_members(remaining, minhash)
        )
        verified = verified.unionByName(
            _verify_candidates(
                remaining.withColumn("is_open", lit(False)), texts, minhash
            )
        )
    return verified.select("doc_id", "linked_id")


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _assign_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each block of unmatched members with every block in its neighbourhood.

    Members already connected to the centre do not need to be compared with each other again.
    """
    block_counts = members.groupBy("centre").agg(
        expr("ceil(sum(if(reaches_centre, 0, load))) AS stray_blocks"),
        expr("ceil(sum(if(reaches_centre, load, 0))) AS settled_blocks"),
    )
    block_counts = Lookup.computed(block_counts.filter("stray_blocks > 0"), ["centre"])
    unmatched_blocks, matched_blocks, is_matched = map(
        col, ["stray_blocks", "settled_blocks", "reaches_centre"]
    )
    block_id = when(is_matched, unmatched_blocks + _block(matched_blocks)).otherwise(
        _block(unmatched_blocks)
    )
    other_blocks = sequence(
        lit(0),
        when(is_matched, unmatched_blocks).otherwise(unmatched_blocks + matched_blocks)
        - 1,
    )
    tiles = transform(
        other_blocks,
        lambda other: greatest(block_id, other) * unmatched_blocks
        + least(block_id, other),
    )
    return block_counts.attach(members, "inner").withColumn("tiles", tiles)


def _prune_unmatchable_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity is below the threshold.

    The bound assumes a best-case match that contains every shingle the member shares within its
    neighbourhood and is as small as the smallest member. It never drops a true match and takes
    linear time. This prunes buckets caused by a common passage, as well as heavily edited copies.
    """
    unique_counts = (
        members.select("centre", "doc_id", explode("beyond_centre").alias("shingle"))
        .groupBy("centre", "shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("centre", "doc_id")
        .agg(count("*").alias("unshared"))
    )
    min_sizes = members.groupBy("centre").agg(F.min("n_shingles").alias("smallest"))
    with_min_size = Lookup.computed(min_sizes, ["centre"]).attach(
        members.drop("beyond_centre")
    )
    max_overlap = col("n_shingles") - zeroifnull("unshared")
    min_union = greatest(max_overlap, "smallest") + zeroifnull("unshared")
    can_match = 100 * max_overlap >= minhash.similarity_percent * min_union
    return checkpoint_df(
        with_min_size.join(unique_counts, ["centre", "doc_id"], "left").filter(
            can_match
        )
    )


def _verify_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the texts within each tile and link each member to the smallest id in its component.

    If the neighbourhood may need another pass (``is_open``), ``beyond_centre`` lists each member's
    shingles that are absent from the centre. This list is short for near duplicates.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        sets = list(minhash.shingle_sets(tile["text"].combine_chunks()))
        linked_ids = ids[minhash.groups(sets)]
        is_centre = ids == tile["centre"][0].as_py()
        extra_shingles = [None] * len(sets)
        if tile["is_open"][0].as_py():
            centre_shingles = sets[is_centre.argmax()]
            extra_shingles = [
                shingles[find_sorted_indices(centre_shingles, shingles) < 0].view(
                    np.int64
                )
                for shingles in sets
            ]
        columns = {
            "linked_id": linked_ids,
            "reaches_centre": np.isin(linked_ids, linked_ids[is_centre]),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "beyond_centre": pa.array(extra_shingles, pa.list_(pa.int64())),
        }
        return pa.table(
            {name: tile[name] for name in ["centre", "doc_id", "load"]} | columns
        )

    # The collected list is bounded: a document has at most one assignment per band.
    assignments = collect_list(struct("centre", "load", "is_open", "tiles")).alias(
        "seats"
    )
    assignment_lookup = Lookup.computed(
        members.groupBy("doc_id").agg(assignments), ["doc_id"]
    )
    tiles = (
        assignment_lookup.attach(texts, "inner")
        .select("doc_id", "text", inline("seats"))
        .select(
            "centre",
            explode("tiles").alias("tile"),
            "doc_id",
            "load",
            "is_open",
            "text",
        )
        .repartition(task_count(texts.sparkSession), "centre", "tile")
    )
    return checkpoint_df(
        tiles.groupBy("centre", "tile").applyInArrow(verify_tile, _VERIFIED_SCHEMA)
    )
