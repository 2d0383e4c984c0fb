"""Shared helpers for document DataFrames."""

from collections import defaultdict
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    map_from_arrays,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfcast.functions.text import quoted
from shelfcast.operators.lookup import Lookup
from shelfcast.session import temporary_defaults

# Per-row overhead added to each text's size, so that a byte limit also bounds the row count.
_ROW_BYTES = 64
_LEVELS_PER_HALVING = 16


def limit_arrow_batch_size(docs: DataFrame) -> AbstractContextManager:
    """Temporarily use small Arrow batches, since each batch has several copies off-heap."""
    return temporary_defaults(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
    )


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", struct(*map(quoted, docs.columns)).alias("row"))


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    excluded_ids = Lookup.computed(ids.select("doc_id"), ["doc_id"])
    return excluded_ids.attach(wrap_rows_in_struct(docs), "anti").select("row.*")


def find_duplicate_ids(df: DataFrame, key: str) -> Lookup:
    """Return a lookup of the ``key`` values that occur in more than one row."""
    return Lookup.computed(
        df.groupBy(key).count().filter("count > 1").select(key), [key]
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, shuffling text only for duplicate ids.

    For each id, keeps the row whose text sorts last. Rows with a null id are dropped.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = find_duplicate_ids(docs, "doc_id")
    if not duplicate_ids.size_bytes:
        return docs
    rows = wrap_rows_in_struct(docs)
    max_row = max_by("row", struct("row.text", col("row").cast("string")))
    deduplicated = (
        duplicate_ids.attach(rows, "semi").groupBy("doc_id").agg(max_row.alias("row"))
    )
    return duplicate_ids.attach(rows, "anti").unionByName(deduplicated).select("row.*")


def text_size() -> Column:
    """Return the ``size`` column for ``bounded_sample``: text bytes plus per-row overhead.

    Select it before a join to avoid shuffling the text.
    """
    return (coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES).alias(
        "size"
    )


def bounded_sample(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Take a stratified sample of whole texts, splitting ``max_bytes`` equally across labels.

    Expects ``(doc_id, text, size, label)``. Each row is assigned a level from a hash of its id,
    with each level slightly rarer than the one below. Each label keeps as many of its highest
    levels as fit its byte budget, and always at least one. Returns distinct ``(label, text)`` rows.
    """
    uniform_hash = (shiftrightunsigned(xxhash64("doc_id"), 11) + 1) / 2.0**53
    with_levels = docs.filter(col("label").isNotNull()).withColumn(
        "level", floor(-_LEVELS_PER_HALVING * log2(uniform_hash))
    )
    sizes = defaultdict(dict)
    for label, level, size in (
        with_levels.groupBy("label", "level").agg(F.sum("size")).collect()
    ):
        sizes[label][level] = size
    min_levels = {
        label: _min_level_within_budget(sizes[label], max_bytes / len(sizes))
        for label in sizes
    }

    threshold = lit(0)
    if min_levels:
        threshold = map_from_arrays(lit([*min_levels]), lit([*min_levels.values()]))[
            col("label")
        ]
    return (
        with_levels.filter(col("level") >= threshold).select("label", "text").distinct()
    )


def _min_level_within_budget(size_by_level: dict[int, int], budget: float) -> int:
    min_level, total = max(size_by_level), 0
    for level in sorted(size_by_level, reverse=True):
        total += size_by_level[level]
        if total > budget:
            return min_level
        min_level = level
    return 0
