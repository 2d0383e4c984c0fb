"""Selection of expressions that indicate toxicity, and encoding of texts as symbol sequences.

Word pairs, words and stems that are significantly more frequent in toxic text each get a symbol. A
rare inflection backs off to its stem. All other words share one out-of-vocabulary symbol, which
keeps topic, language and noise from affecting the comparison between the classes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, when

from shelfcast.llm.words import (
    Words,
    mix64,
    find_sorted_indices,
    iter_text_slices,
    stemmed_words,
)
from shelfcast.workspace import checkpoint_df

FOLDS = 3

_STEM_LETTERS = 5
_CONTEXT_WORDS = 5
_OCCURRENCES_PER_TEXT = 3
# Number of buckets for history symbols, which keeps the bigram count linear in the vocabulary size.
_HISTORIES = 31
# Minimum ratio of toxic to non-toxic frequency for an expression to get a symbol.
_MIN_RATE_RATIO = 4
# Count column per (label, held-out fold). Fold ``FOLDS`` is empty, so its columns cover all texts.
_COUNT_COLUMNS = {
    (label, fold): f"n_{label}_{fold}" for label in (0, 1) for fold in range(FOLDS + 1)
}


class ExpressionHashes(NamedTuple):
    """Per-word hashes of the stem, the word itself and the word pair ending at that word."""

    words: Words
    stems: np.ndarray
    singles: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words, stems = stemmed_words(texts, _STEM_LETTERS)
        pairs = mix64(words.previous(words.hashes) + np.uint64(1)) + words.hashes
        return cls(
            words, *(hashes.view(np.int64) for hashes in [~stems, words.hashes, pairs])
        )

    @classmethod
    def of_rows(
        cls, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[Self, pa.RecordBatch]]:
        """Yield the expression hashes and source rows for each size-bounded slice of ``text``."""
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                yield cls.of(texts), batch[: len(texts)]
                batch = batch[len(texts) :]


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the expressions that have a symbol. Symbol 0 is out-of-vocabulary."""

    expressions: np.ndarray

    @property
    def size(self) -> int:
        return len(self.expressions) + 1

    def bigrams(self, text_hashes: ExpressionHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's history and the symbol of the longest expression ending at it."""
        symbols = np.zeros(len(text_hashes.singles), np.int64)
        for hashes in [text_hashes.stems, text_hashes.singles, text_hashes.pairs]:
            indices = find_sorted_indices(self.expressions, hashes)
            symbols = np.where(indices >= 0, indices + 1, symbols)
        histories = np.where(symbols > 0, (symbols - 1) % _HISTORIES + 1, 0)
        return text_hashes.words.previous(histories), symbols


def build_vocabularies(examples: DataFrame, max_expressions: int) -> list[Vocabulary]:
    """From ``label, fold, text``, build one vocabulary per held-out fold, then one on all folds.

    An expression gets a symbol if its toxic count exceeds what a single text can contribute, and
    its G statistic reaches the BIC penalty, charged once per word of the expression.
    """
    counts_df = checkpoint_df(_count_expressions(examples))
    totals = counts_df.agg(*_sum_count_columns()).first()

    def build_excluding_fold(fold: int) -> Vocabulary:
        clean_total = totals[_COUNT_COLUMNS[0, fold]]
        toxic_total = totals[_COUNT_COLUMNS[1, fold]]
        if not (clean_total and toxic_total):
            return Vocabulary(np.empty(0, np.int64))
        clean = col(_COUNT_COLUMNS[0, fold])
        toxic = col(_COUNT_COLUMNS[1, fold])
        rate = (clean + toxic) / (clean_total + toxic_total)
        g_statistic = _deviance(clean, rate * clean_total) + _deviance(
            toxic, rate * toxic_total
        )
        meets_rate_ratio = toxic / toxic_total >= _MIN_RATE_RATIO * clean / clean_total
        top_df = (
            counts_df.filter(col("expression").isNotNull())
            .filter((toxic > _OCCURRENCES_PER_TEXT) & meets_rate_ratio)
            .filter(g_statistic >= col("width") * math.log(clean_total + toxic_total))
            .orderBy(g_statistic.desc(), "expression")
            .limit(max_expressions)
        )
        return Vocabulary(
            np.sort(top_df.select("expression").toArrow()["expression"].to_numpy())
        )

    return [build_excluding_fold(fold) for fold in range(FOLDS + 1)]


def _count_expressions(examples: DataFrame) -> DataFrame:
    """Compute ``_COUNT_COLUMNS`` per expression, pooling those too rare in toxic text under null.

    Occurrences are capped per text and deduplicated by context, so repeated words, duplicate texts
    and boilerplate cannot inflate an expression's frequency.
    """
    occurrences_df = examples.mapInArrow(
        _first_occurrences,
        "width byte, expression long, context short, label long, fold long",
    )
    counts_df = (
        occurrences_df.repartition("expression")
        .groupBy("width", "expression", "context", "label")
        .agg(F.min("fold").alias("fold"))
        .groupBy("width", "expression")
        .agg(
            *(
                count_if((col("label") == label) & (col("fold") != fold)).alias(name)
                for (label, fold), name in _COUNT_COLUMNS.items()
            )
        )
    )
    candidate = when(
        col(_COUNT_COLUMNS[1, FOLDS]) > _OCCURRENCES_PER_TEXT, col("expression")
    )
    return counts_df.groupBy("width", candidate.alias("expression")).agg(
        *_sum_count_columns()
    )


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for text_hashes, batch in ExpressionHashes.of_rows(batches):
        words = text_hashes.words
        text_indices = text_hashes.words.owners
        contexts = words.hashes
        for _ in range(_CONTEXT_WORDS - 1):
            contexts = mix64(words.previous(contexts)) + words.hashes
        for width, hashes in [
            (1, text_hashes.stems),
            (1, text_hashes.singles),
            (2, text_hashes.pairs),
        ]:
            indices = _first_occurrence_indices(
                hashes + text_indices, _OCCURRENCES_PER_TEXT
            )
            columns = {
                "width": np.full(len(indices), width, np.int8),
                "expression": hashes[indices],
                "context": contexts[indices].astype(np.int16),
                "label": batch["label"].take(text_indices[indices]),
                "fold": batch["fold"].take(text_indices[indices]),
            }
            yield pa.record_batch(columns)


def _first_occurrence_indices(values: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of the first ``limit`` occurrences of each value."""
    order = np.argsort(values, kind="stable")
    exceeds_limit = values[order[limit:]] == values[order[:-limit]]
    return np.concatenate([order[:limit], order[limit:][~exceeds_limit]])


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS.values()]


def _deviance(observed: Column, expected: Column) -> Column:
    return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)
