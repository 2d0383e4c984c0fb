"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "?!",
    "12 34",
    "é😀  ß",
    "\x00",
    "a" * 50_000,
]

# Column names that the operators use internally, and names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    """row key hash line lines position dropped n_lines n_dropped size label level
score kept count digest sketch spans blob due candidates length shard _salt _shares _lookup_doc_id
a.b `odd`""".split()
)


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "ba de ki lo mu na po ri su te"
) -> str:
    rng = random.Random(seed)
    vocab = syllables.split()
    return " ".join(
        "".join(rng.choices(vocab, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and at most three partitions."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    records = [
        (doc_id, text, "xx", f"s{i % 7}", len(text or ""))
        for i, (doc_id, text) in enumerate(rows)
    ]
    return create_small_df(spark, records, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_cols = [
        "'extra' AS `{}`".format(name.replace("`", "``"))
        for name in CONFLICTING_COLUMN_NAMES
    ]
    return docs_df.selectExpr("*", *extra_cols)


def collect_by_id(df: DataFrame, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in df.collect()}
