"""Remove boilerplate lines that occur in many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from shelfcast.llm.documents import wrap_rows_in_struct, deduplicate_by_id
from shelfcast.operators.lookup import Lookup
from shelfcast.workspace import checkpoint_df


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove lines whose normalised key occurs in at least ``min_documents`` documents.

    The key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Lines with keys
    shorter than ``min_chars`` code points are always kept. Returns ``doc_id``, the cleaned
    ``text``, ``n_lines`` (before removal), ``n_dropped`` and the original ``row`` as a struct.

    A null or empty text counts as one empty line and is returned unchanged. A text becomes empty if
    all its lines are removed. Duplicate lines within a document count once, as do duplicate rows
    (see ``deduplicate_by_id``). Lines are shuffled only as 128-bit hashes and positions.
    """
    docs = deduplicate_by_id(docs)
    lines = docs.select(
        "doc_id", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    keys = lines.select(
        "doc_id", "position", btrim("line", lit(string.whitespace)).alias("key")
    )
    hashed = checkpoint_df(
        keys.select("doc_id", "position", _key_hash(min_chars).alias("hash"))
    )
    hashed = hashed.filter(col("hash").isNotNull())

    doc_counts = hashed.groupBy("hash").agg(count_distinct("doc_id").alias("documents"))
    common_hashes = doc_counts.filter(col("documents") >= min_documents).select("hash")
    dropped = (
        Lookup.computed(common_hashes, ["hash"])
        .attach(hashed, "semi")
        .groupBy("doc_id")
        .agg(collect_list("position").alias("dropped"))
    )
    return _reassemble_text(
        Lookup.computed(dropped, ["doc_id"]).attach(wrap_rows_in_struct(docs))
    )


def strip_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Apply ``drop_common_lines`` and return the original columns with the cleaned ``text``."""
    cleaned = col("row").withField("text", col("text")).alias("row")
    return (
        drop_common_lines(docs, min_documents, min_chars)
        .select(cleaned)
        .select("row.*")
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _key_hash(min_chars: int) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    lowercased = when(length("key") == octet_length("key"), lower("key")).otherwise(
        translate("key", string.ascii_uppercase, string.ascii_lowercase)
    )
    return when(length("key") >= min_chars, unhex(md5(lowercased)))


def _reassemble_text(docs: DataFrame) -> DataFrame:
    lines = col("lines")
    dropped = col("dropped")
    text = col("row.text")
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped)
    cleaned_text = array_join(
        transform(kept_positions, lambda position: lines[position]), "\n"
    )
    return docs.withColumn("lines", _split_lines(text)).select(
        "doc_id",
        when(dropped.isNull(), text).otherwise(cleaned_text).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
        "row",
    )
