import re

from pyspark.sql.functions import col

from shelfcast.llm.spans import find_matches, redact
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents


def test_match_offsets_agree_with_re_finditer(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "1",
        "1 22",
        "😀1é22😀333x",
        *("ab1" * n for n in (3, 4, 5, 8, 9, 30_000)),
    ]
    matches_df = documents(spark, texts).withColumn(
        "found", find_matches(col("text"), "[0-9]+")
    )
    for doc_id, matches in collect_by_id(matches_df, "found").items():
        expected = [
            (*match.span(), match[0])
            for match in re.finditer("[0-9]+", texts[doc_id] or "")
        ]
        assert [(match.start, match.end, match.value) for match in matches] == expected


def test_redaction_merges_overlapping_spans(spark):
    spans = [("a", 1, 4), ("b", 2, 3), ("c", 3, 6), ("d", 6, 7), ("e", 8, 9)]
    df = spark.createDataFrame(
        [("😀123456789", spans), ("clean", []), (None, [])],
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    redacted = df.select(redact(col("text"), col("spans"))).collect()
    assert [row[0] for row in redacted] == ["😀[a][d]7[e]9", "clean", None]
