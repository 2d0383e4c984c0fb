"""Toxicity scoring by the likelihood ratio between a toxic and a non-toxic language model.

Both are Kneser-Ney bigram models over one ``Vocabulary``, fitted on all labelled documents, and
both back off to their pooled counts. The per-word log-likelihood ratio is calibrated into a
probability using cross-validated ratios.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from shelfcast.llm.documents import bounded_sample, limit_arrow_batch_size, text_size
from shelfcast.llm.kneser_ney import KneserNey
from shelfcast.llm.logistic import fit_logistic, sigmoid
from shelfcast.llm.toxic_vocabulary import (
    FOLDS,
    ExpressionHashes,
    Vocabulary,
    build_vocabularies,
)
from shelfcast.llm.words import make_text_udf
from shelfcast.operators.lookup import Lookup
from shelfcast.workspace import checkpoint_df

REJECTION_SCORE = 0.3

# Ratios beyond this many nats per word are compressed, so that very short texts do not dominate.
_RATIO_SCALE = 0.05


@dataclass(frozen=True)
class ClassModels:
    vocabulary: Vocabulary
    ordinary_and_toxic: KneserNey

    def ratios(self, text_hashes: ExpressionHashes) -> np.ndarray:
        """Return each text's toxic minus non-toxic log-likelihood per word, or 0 with no words."""
        words = text_hashes.words
        log_probs = self.ordinary_and_toxic.log_probabilities(
            *self.vocabulary.bigrams(text_hashes)
        )
        sums = np.bincount(
            words.owners, log_probs[:, 1] - log_probs[:, 0], len(words.counts)
        )
        return sums / np.maximum(words.counts, 1)

    def evidence(self, text_hashes: ExpressionHashes) -> np.ndarray:
        return np.arcsinh(self.ratios(text_hashes) / _RATIO_SCALE)


@dataclass(frozen=True)
class ToxicityModel:
    models: ClassModels
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_sample_bytes: int = 48 * 2**20,
        max_expressions: int = 20_000,
    ) -> Self:
        """Fit the model on the documents labelled 0 or 1 in ``labels(doc_id, toxic)``.

        Up to ``max_expressions`` vocabulary entries are selected from at most ``max_sample_bytes``
        of whole texts, half from each class. Counting and calibration use all labelled documents.
        Null labels are ignored, and conflicting labels resolve to toxic. If there are no toxic
        examples, every score is 0.
        """
        by_doc = labels.filter("toxic IN (0, 1)").groupBy("doc_id")
        by_doc = Lookup.computed(
            by_doc.agg(F.max("toxic").cast("long").alias("label")), ["doc_id"]
        )
        labelled = checkpoint_df(
            by_doc.attach(docs.select("doc_id", "text", text_size()), "inner")
        )
        sample = _assign_folds(bounded_sample(labelled, max_sample_bytes))
        with limit_arrow_batch_size(docs):
            vocabularies = build_vocabularies(sample, max_expressions)
            *fold_models, models = _fit_class_models(
                _assign_folds(labelled), vocabularies
            )
            return cls(models, *_fit_calibration(_assign_folds(labelled), fold_models))

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability. Null text or text with no words has zero evidence."""

        def score_batch(texts: pa.Array) -> pa.Array:
            evidence = self.models.evidence(ExpressionHashes.of(texts))
            return pa.array(sigmoid(self.intercept + self.slope * evidence))

        return make_text_udf(score_batch, "double")(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, min_score: float = REJECTION_SCORE
) -> DataFrame:
    """Keep the rows that score below ``min_score``, preserving all columns."""
    return docs.filter(model.score("text") < min_score)


def _assign_folds(labelled: DataFrame) -> DataFrame:
    """Assign ``fold`` by the text's ``digest``, so duplicates cannot leak across folds."""
    digest = xxhash64("text")
    return labelled.select(
        "label", "text", digest.alias("digest"), pmod(digest, lit(FOLDS)).alias("fold")
    )


def _fit_class_models(
    examples: DataFrame, vocabularies: list[Vocabulary]
) -> list[ClassModels]:
    """Fit symbol bigram models for each vocabulary, excluding that vocabulary's held-out fold."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_hashes, batch in ExpressionHashes.of_rows(batches):
            text_indices = text_hashes.words.owners
            labels, folds = (
                batch[name].to_numpy()[text_indices] for name in ["label", "fold"]
            )
            for held_out, vocabulary in enumerate(vocabularies):
                histories, symbols = vocabulary.bigrams(text_hashes)
                keys = 2 * (histories * vocabulary.size + symbols) + labels
                keys, counts = np.unique(keys[folds != held_out], return_counts=True)
                columns = [np.full(len(keys), held_out), keys // 2, keys % 2, counts]
                yield pa.record_batch(columns, ["left_out", "bigram", "label", "n"])

    bigram_counts = (
        examples.mapInArrow(
            count_bigrams, "left_out long, bigram long, label long, n long"
        )
        .groupBy("left_out", "bigram")
        .agg(expr("sum(n * (1 - label))"), expr("sum(n * label)"))
        .toArrow()
    )
    table = np.column_stack([column.to_numpy() for column in bigram_counts.columns])
    models = []
    for held_out, vocabulary in enumerate(vocabularies):
        rows = table[table[:, 0] == held_out]
        smoothed = KneserNey(
            vocabulary.size, *np.divmod(rows[:, 1], vocabulary.size), rows[:, 2:]
        )
        models.append(ClassModels(vocabulary, smoothed))
    return models


def _fit_calibration(
    examples: DataFrame, fold_models: list[ClassModels]
) -> tuple[float, float]:
    """Fit Platt scaling on the out-of-fold evidence of each distinct text."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_hashes, batch in ExpressionHashes.of_rows(batches):
            evidence_by_fold = [models.evidence(text_hashes) for models in fold_models]
            evidence = np.choose(batch["fold"].to_numpy(), evidence_by_fold).round(2)
            yield batch.select(["label", "digest"]).append_column(
                "evidence", pa.array(evidence)
            )

    scored_df = examples.mapInArrow(
        score_out_of_fold, "label long, digest long, evidence double"
    )
    histogram = sorted(
        scored_df.distinct().groupBy("label", "evidence").count().collect()
    )
    labels, evidence, counts = np.reshape(histogram, (-1, 3)).T
    if not labels.any():
        return -math.inf, 0.0
    features = np.column_stack([np.ones(len(labels)), evidence])
    intercept, slope = fit_logistic(features, labels, counts, ridge=0.01)
    if slope < 0:
        (intercept,), slope = (
            fit_logistic(features[:, :1], labels, counts, ridge=0.01),
            0,
        )
    return float(intercept), float(slope)
