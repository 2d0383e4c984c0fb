"""Queries that run each corpus operator on a data directory and return a compact report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.language_id import LanguageModel
from shelfcast.llm.line_dedup import drop_common_lines
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_dedup import near_duplicate_groups
from shelfcast.llm.permutation_index import PermutationIndex
from shelfcast.llm.pii import find_personal_data
from shelfcast.llm.pii_labelers import PII_PATTERNS
from shelfcast.llm.secret_scan import BASE_RULES, SecretLedger
from shelfcast.llm.sequence_packing import pack_documents
from shelfcast.llm.tokens import Tokenizer
from shelfcast.llm.toxicity import REJECTION_SCORE, ToxicityModel
from shelfcast.sources.datasets import read_dataset
from shelfcast.workspace import create_scratch_folder


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; report line counts and a hash of what remains."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    text_hash = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", text_hash)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (80% bigram overlap) and whether it is kept."""
    docs = read_dataset(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=2))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, from a full scan into a new ledger."""
    ledger = SecretLedger(spark, f"{create_scratch_folder(spark, 'secrets')}/ledger")
    spans_df = ledger.scan(read_dataset(spark, data_dir, "documents"))
    return _span_report(spans_df, [rule.kind for rule in BASE_RULES])


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk when packed into 2,048-token sequences."""
    return pack_documents(read_dataset(spark, data_dir, "documents"), Tokenizer())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of each embedding whose id is divisible by 50."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = _is_held_out(modulus=3, remainder=1)
    prediction = LanguageModel.fit(docs.filter(~held_out)).predict(col("text"))
    return docs.select("doc_id", held_out, prediction.alias("p")).selectExpr(
        "doc_id", "held_out", "p.lang AS lang_pred", "p.score", "p.accepted"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = _is_held_out(modulus=4, remainder=2)
    model = ToxicityModel.fit(
        docs, read_dataset(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = docs.select("doc_id", held_out, model.score("text").alias("score"))
    return scored_df.withColumn(
        "predicted", (col("score") >= REJECTION_SCORE).cast("int")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document: addresses, numbers or names that identify a person."""
    spans_df = find_personal_data(read_dataset(spark, data_dir, "documents")).spans
    return _span_report(
        spans_df,
        [pii_pattern.kind for pii_pattern in PII_PATTERNS if pii_pattern.is_base],
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and highest similarity."""
    docs = read_dataset(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_dataset(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.max("similarity").alias("similarity"),
        sort_array(collect_list("item_id")).alias("items"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(similarity, 0) AS similarity",
            "coalesce(items, array()) AS benchmark_items",
        )
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    checksum = crc32(col("doc_id").cast("string"))
    return (checksum % modulus).eqNullSafe(remainder).alias("held_out")


def _span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a hash of those spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
