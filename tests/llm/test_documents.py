import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, btrim, lit

from shelfcast.llm import words
from shelfcast.llm.documents import bounded_sample, deduplicate_by_id, text_size
from shelfcast.llm.tokens import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    create_documents_df,
)
from tests.support import collect_sorted_tuples


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (3, None), (None, "d")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = deduplicate_by_id(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (1, "b"),
        (2, "c"),
        (3, None),
    ]


def test_bounded_sample_respects_size_limit_and_keeps_all_rare_label_rows(spark):
    label_expr = "CASE WHEN id < 20 THEN 'rare' WHEN id > 30 THEN 'common' END AS label"
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "lpad(string(id), 36, 'x') AS text", label_expr
    )
    sample_df = bounded_sample(docs_df.select("*", text_size()), max_bytes=200_000)
    mean_id = avg(btrim("text", lit("x")).cast("long"))
    common, rare = collect_sorted_tuples(
        sample_df.groupBy("label").agg(F.count("*"), mean_id)
    )
    assert rare == ("rare", 20, 9.5)
    assert 900 < common[1] <= 1000 and common[2] == pytest.approx(10_000, rel=0.1)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c \0😀", max_size=40), max_size=8)
)
def test_word_hashes_match_iff_words_match(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    chunks = [
        words.split_on_whitespace(chunk)
        for chunk in words.iter_text_slices(pa.array(texts, pa.string()), 50)
    ]
    assert [count for chunk in chunks for count in chunk.counts] == list(
        map(len, expected)
    )
    hashes = [value for chunk in chunks for value in chunk.hashes]
    all_words = [word for doc_words in expected for word in doc_words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_normalised_words_ignore_case_and_punctuation():
    punctuated_hashes, plain_hashes = (
        words.normalised_words(pa.array([text])).hashes.tolist()
        for text in ["«ÉTÉ»—l’hiver, (Straße)。", "été l hiver straße"]
    )
    assert punctuated_hashes == plain_hashes


def test_token_counts_match_full_encoding_lengths(spark):
    tokenizer_cases = [
        "a  b \n c",
        "it 's it's",
        " lead",
        "trail  ",
        "a   b  c 　",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, *tokenizer_cases, generate_text(1, 3000)]
    tokenizer = Tokenizer()
    counts_df = documents(spark, texts).withColumn("tokens", tokenizer.count("text"))
    expected = [len(tokenizer.encoding.encode_ordinary(text or "")) for text in texts]
    assert collect_by_id(counts_df, "tokens") == dict(enumerate(expected))
