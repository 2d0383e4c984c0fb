"""Language identification using averaged embeddings of hashed subwords (Joulin et al. 2017)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from shelfcast.llm.documents import bounded_sample, text_size
from shelfcast.llm.words import SPACE, normalised_bytes, iter_text_slices, make_text_udf

UNDETERMINED = "und"

_BUCKET_BITS, _DIMENSIONS = 16, 16
_MAX_SUBWORD_BYTES = 4
_BYTES_PER_CHUNK = 2**14
_SNIPPET_BYTES = (8, 512)
_CALIBRATION_SHARE = 0.1
_CALIBRATION_SNIPPETS = 4000


class Example(NamedTuple):
    language: int
    data: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a fixed-size embedding table and a calibrated linear softmax.

    The logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + doubt)``. Both
    parameters are tuned on held-out data to calibrate confidence on short texts.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_sample_bytes: int = 16 * 2**20,
        steps: int = 60_000,
        learning_rate: float = 0.5,
        seed: int = 1,
    ) -> Self:
        """Train on documents that have a non-null ``lang`` and at least one letter in ``text``.

        Samples whole texts, splitting ``max_sample_bytes`` equally across languages. SGD runs on
        ``steps`` snippets of varying length drawn from about 90% of the sample. The rest is held
        out to calibrate the scores.
        """
        labelled = docs.filter(_has_letter(col("text"))).select(
            "doc_id", "text", text_size(), col("lang").cast("string").alias("label")
        )
        sample = bounded_sample(labelled, max_sample_bytes).toArrow()
        sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
        languages, label_ids = np.unique(
            sample["label"].to_pylist(), return_inverse=True
        )
        examples = list(
            map(Example, label_ids, _normalise_texts(sample["text"].combine_chunks()))
        )

        rng = np.random.default_rng(seed)
        initial_embeddings = (
            rng.uniform(-1, 1, (2**_BUCKET_BITS, _DIMENSIONS)) / _DIMENSIONS
        )
        weights = np.zeros((_DIMENSIONS, len(languages)), np.float32)
        model = cls(languages.tolist(), initial_embeddings.astype(np.float32), weights)
        is_first_of_language = np.diff(label_ids, prepend=-1) != 0
        holdout_mask = (
            rng.random(len(examples)) < _CALIBRATION_SHARE
        ) & ~is_first_of_language
        training = [
            example
            for example, is_holdout in zip(examples, holdout_mask)
            if not is_holdout
        ]
        calibration = [
            example for example, is_holdout in zip(examples, holdout_mask) if is_holdout
        ]
        model._descend(
            _sample_snippets(training, steps, rng), np.linspace(learning_rate, 0, steps)
        )
        return model._calibrated(
            list(_sample_snippets(calibration, _CALIBRATION_SNIPPETS, rng))
        )

    def predict(self, text: Column, min_score: float = 0.9) -> Column:
        """Return a struct of ``lang``, its probability ``score``, and an ``accepted`` flag.

        A prediction is accepted if its score is at least ``min_score``. Returns ``und`` with score
        0 if the text is null or has no letters, or if the model has no languages. Ties are broken
        alphabetically.
        """
        return_type = "struct<lang: string, score: double, accepted: boolean>"
        fallback = struct(lit(UNDETERMINED), lit(0.0), lit(False)).cast(return_type)
        if not self.languages:
            return fallback
        predicted = make_text_udf(partial(self._predictions, min_score), return_type)(
            text
        )
        return when(_has_letter(text), predicted).otherwise(fallback)

    def _predictions(self, min_score: float, texts: pa.Array) -> pa.Array:
        probabilities = self._probabilities(*self._logits(_normalise_texts(texts)))
        scores = probabilities.max(axis=1)
        labels = pa.array(self.languages).take(probabilities.argmax(axis=1))
        columns = [labels, pa.array(scores), pa.array(scores >= min_score)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    def _logits(self, texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits, computed from its mean embedding, and its subword count."""
        texts = list(texts)
        sums = np.zeros((len(texts), _DIMENSIONS))
        counts = np.zeros((len(texts), 1))
        for row, data in enumerate(texts):
            for start in range(0, len(data), _BYTES_PER_CHUNK):
                buckets = _hash_subwords(data[start:], _BYTES_PER_CHUNK)
                vectors = self.embeddings.take(buckets, axis=0)
                sums[row] += np.ones(len(buckets), np.float32) @ vectors
                counts[row] += len(buckets)
        return sums / np.maximum(counts, 1) @ self.weights, counts

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.sharpness * counts / (counts + self.doubt))

    def _descend(self, snippets: Iterable[Example], learning_rates: np.ndarray) -> None:
        """Minimise cross-entropy with SGD, updating the model in place after each snippet."""
        for (language, data), rate in zip(snippets, learning_rates.tolist()):
            buckets, counts = np.unique(
                _hash_subwords(data, len(data)), return_counts=True
            )
            frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
            vectors = self.embeddings.take(buckets, axis=0)
            mean_embedding = frequencies @ vectors
            error = _softmax(mean_embedding @ self.weights)
            error[language] -= 1
            self.embeddings[buckets] = vectors - np.outer(
                rate * frequencies, self.weights @ error
            )
            self.weights[:] -= np.outer(rate * mean_embedding, error)

    def _calibrated(self, snippets: list[Example]) -> Self:
        if not snippets:
            return self
        labels = np.array([snippet.language for snippet in snippets])
        logits, counts = self._logits(snippet.data for snippet in snippets)

        def log_loss(model: Self) -> float:
            true_label_probs = model._probabilities(logits, counts)[
                np.arange(len(labels)), labels
            ]
            return -np.log(true_label_probs + 1e-12).sum()

        grid = product(
            np.geomspace(0.25, 16, 13).tolist(), np.geomspace(1, 512, 10).tolist()
        )
        return min((replace(self, sharpness=a, doubt=b) for a, b in grid), key=log_loss)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _normalise_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch in iter_text_slices(texts):
        data, offsets = normalised_bytes(batch)
        yield from (data[start:end] for start, end in pairwise(offsets.tolist()))


def _hash_subwords(data: np.ndarray, max_positions: int) -> np.ndarray:
    """Return hash buckets for the 2- to 4-byte n-grams starting before offset ``max_positions``.

    An n-gram may include the spaces around a word but never spans two words.
    """
    count = min(max_positions, len(data))
    padded = np.full(count + _MAX_SUBWORD_BYTES, SPACE, np.uint8)
    padded[: len(data)] = data[: len(padded)]
    four_grams = np.ndarray(count, "<u4", padded, strides=(1,)).copy()
    first, second, third = (
        padded[offset : offset + count] != SPACE for offset in range(3)
    )
    ngrams = [
        four_grams[first | second] & 0xFFFF,
        four_grams[second] & 0xFFFFFF,
        four_grams[second & third],
    ]
    return (np.concatenate(ngrams) * np.uint32(2654435761)) >> np.uint32(
        32 - _BUCKET_BITS
    )


def _sample_snippets(
    examples: list[Example], count: int, rng: np.random.Generator
) -> Iterator[Example]:
    """Yield random snippets with log-uniform lengths, sampling languages with equal probability."""
    if not examples:
        return
    languages = np.array([example.language for example in examples])
    weights = 1 / np.bincount(languages)[languages]
    indices = rng.choice(len(examples), count, p=weights / weights.sum())
    lengths = np.exp(rng.uniform(*np.log(_SNIPPET_BYTES), count)).astype(int)
    for idx, length, start_fraction in zip(
        indices, lengths.tolist(), rng.random(count).tolist()
    ):
        language, data = examples[idx]
        start = int(start_fraction * max(len(data) - length, 0))
        yield Example(language, data[start : start + length])
