from shelfcast.llm.line_dedup import drop_common_lines, strip_common_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
    create_documents_df,
)
from tests.support import collect_sorted_tuples


def report(docs_df, **options):
    return collect_sorted_tuples(drop_common_lines(docs_df, **options).drop("row"))


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_ascii_whitespace(spark):
    texts = ["one\n Café\r\ntwo", "\x0bCAFé\t", "three\n\ncafé\n", "CAFÉ\ncafé "]
    assert report(documents(spark, texts), min_documents=3) == [
        (0, "one\ntwo", 3, 1),
        (1, "", 1, 1),
        (2, "three\n\n", 4, 1),
        (3, texts[3], 2, 0),
    ]


def test_document_frequency_counts_duplicate_lines_and_rows_once(spark):
    docs_df = create_documents_df(
        spark, [(1, "a\na\na\nb"), (1, "a\na\na\nb"), (None, "a"), (2, "b\nb")]
    )
    assert report(docs_df, min_documents=2) == [(1, "a\na\na", 4, 1), (2, "", 2, 2)]


def test_preserves_blank_and_short_lines(spark):
    texts = [None, None, "", "", " \nab\nabc", "\t\nab\nabc"]
    actual = collect_by_id(
        drop_common_lines(documents(spark, texts), min_documents=2, min_chars=3), "text"
    )
    assert actual == dict(enumerate([None, None, "", "", " \nab", "\t\nab"]))


def test_handles_long_document_and_hot_key_without_broadcast(spark, no_broadcast):
    unique_lines = [f"line {i}" for i in range(60_000)]
    texts = ["\nmenu\n".join(unique_lines), *(f"menu\nnote {i}" for i in range(30))]
    actual = collect_by_id(drop_common_lines(documents(spark, texts)), "text")
    assert actual == dict(
        enumerate(["\n".join(unique_lines), *(f"note {i}" for i in range(30))])
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    assert collect_sorted_tuples(strip_common_lines(docs_df)) == collect_sorted_tuples(
        docs_df
    )
