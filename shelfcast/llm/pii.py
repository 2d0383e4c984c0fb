"""PII detection by weak supervision, without labelled examples.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
candidates per combination of votes and features, which has bounded cardinality. From these counts,
expectation-maximisation estimates each labeler's reliability (Dawid and Skene 1979), and its soft
labels train a logistic span classifier. Text is processed only with built-in column functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    exp,
    flatten,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.llm.logistic import fit_logistic, sigmoid
from shelfcast.llm.pii_labelers import LABELERS, PII_PATTERNS, PiiPattern
from shelfcast.llm.spans import bind, running_max_end, find_matches
from shelfcast.workspace import checkpoint_df

# Priors: each labeler is correct in 17 of 20 votes, and each kind is PII with probability 0.5.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 20, 0.85
_EM_STEPS = 200

# Classifier features in addition to a candidate's kind and votes.
_SPAN_FEATURES = (
    lambda match: match["before"].rlike(r"[:=] *$"),
    lambda match: match["before"].rlike(r"[\w/]$"),
    lambda match: length(match["value"]) >= 12,
)


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic span classifier, with the estimated labeler reliabilities used to train it."""

    reliabilities: dict[str, float]
    kind_weights: list[float]
    signal_weights: list[float]

    @classmethod
    def fit(cls, candidates: DataFrame, kind_count: int) -> Self:
        """Fit on the candidates' ``shape`` (pattern index) and ``signals`` (votes, then features)."""
        count_rows = sorted(candidates.groupBy("shape", "signals").count().collect())
        kinds = np.eye(kind_count)[[row["shape"] for row in count_rows]]
        signals = np.reshape(
            [row["signals"] for row in count_rows],
            (-1, len(LABELERS) + len(_SPAN_FEATURES)),
        )
        counts = np.array([row["count"] for row in count_rows], float)
        reliabilities, labels = estimate_reliabilities(
            signals[:, : len(LABELERS)], kinds, counts
        )
        weights = fit_logistic(
            np.hstack([kinds, signals]), labels, counts, ridge=0.05
        ).tolist()
        reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist()))
        return cls(reliability_by_labeler, weights[:kind_count], weights[kind_count:])

    def probability(self, candidate: Column) -> Column:
        terms = (
            weight * candidate["signals"][i]
            for i, weight in enumerate(self.signal_weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.kind_weights)[candidate["shape"]])))


class PersonalDataResult(NamedTuple):
    spans: DataFrame
    classifier: SpanClassifier


def find_personal_data(
    docs: DataFrame,
    min_probability: float = 0.7,
    pii_patterns: Sequence[PiiPattern] = PII_PATTERNS,
) -> PersonalDataResult:
    """Detect PII, giving ``doc_id`` and ``spans`` of ``(kind, start, end, probability)`` per row.

    Valid matches of base patterns are always reported. The classifier adds other candidates with at
    least one positive vote, unless an earlier span contains them; an invalid match of a base pattern
    is then reported as ``suspected_<kind>``. Spans are sorted by start, then by ``pii_patterns``
    order. Null or empty text has no spans, and duplicate rows are reported and counted separately.
    """
    prefilters = sorted({pii_pattern.needs for pii_pattern in pii_patterns})
    prefilter_flags = array(*(col("text").rlike(regex) for regex in prefilters))

    def find_all_candidates(flags: Column) -> Column:
        candidate_arrays = [
            when(
                flags[prefilters.index(pii_pattern.needs)],
                _find_candidates(pii_pattern, i),
            )
            for i, pii_pattern in enumerate(pii_patterns)
        ]
        return sort_array(flatten(array_compact(array(*candidate_arrays))))

    candidates_df = checkpoint_df(
        docs.select(
            "doc_id", bind(prefilter_flags, find_all_candidates).alias("candidates")
        )
    )
    classifier = SpanClassifier.fit(
        candidates_df.select(inline("candidates")), len(pii_patterns)
    )
    spans = _select_accepted_spans(
        col("candidates"), classifier, min_probability, pii_patterns
    )
    return PersonalDataResult(
        candidates_df.select("doc_id", spans.alias("spans")), classifier
    )


def estimate_reliabilities(
    votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being PII.

    A row represents ``counts`` candidates with the same ``votes`` and the same one-hot kind.
    Accuracy is floored at chance level, which rules out the label-flipped solution.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    pii_rates = np.full(kinds.shape[1], 0.5)
    for _ in range(_EM_STEPS):
        labels = sigmoid(kinds @ _logit(pii_rates) + votes @ _logit(reliabilities))
        positives = counts * labels
        negatives = counts * (1 - labels)
        correct_votes = (
            positives @ (votes > 0)
            + negatives @ (votes < 0)
            + _PRIOR_VOTES * _PRIOR_RELIABILITY
        )
        reliabilities = np.maximum(
            correct_votes / (counts @ (votes != 0) + _PRIOR_VOTES), 0.5
        )
        pii_rates = (positives @ kinds + _PRIOR_VOTES / 2) / (
            counts @ kinds + _PRIOR_VOTES
        )
    return reliabilities, labels


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _find_candidates(pii_pattern: PiiPattern, pattern_index: int) -> Column:
    def build_candidate(match: Column) -> Column:
        votes = [labeler(pii_pattern, match) for labeler in LABELERS.values()]
        is_certain = (
            pii_pattern.is_valid(match["value"]) if pii_pattern.is_base else lit(False)
        )
        return struct(
            match["start"].alias("start"),
            lit(pattern_index).alias("shape"),
            match["end"].alias("end"),
            is_certain.alias("is_certain"),
            array(
                *votes, *(feature(match).cast("int") for feature in _SPAN_FEATURES)
            ).alias("signals"),
        )

    return transform(find_matches(col("text"), pii_pattern.pattern), build_candidate)


def _select_accepted_spans(
    candidates: Column,
    classifier: SpanClassifier,
    min_probability: float,
    pii_patterns: Sequence[PiiPattern],
) -> Column:
    certain_kinds = lit([pii_pattern.kind for pii_pattern in pii_patterns])
    predicted_kinds = lit(
        [f"suspected_{p.kind}" if p.is_base else p.kind for p in pii_patterns]
    )

    def is_pii(span: Column) -> Column:
        has_positive_vote = array_contains(
            F.slice(span["signals"], 1, len(LABELERS)), 1
        )
        return span["is_certain"] | has_positive_vote & (
            classifier.probability(span) >= min_probability
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["is_certain"] | (span["end"] > max_ends[i])
            )

        return bind(running_max_end(spans), filter_by_max_end)

    def build_output_span(span: Column) -> Column:
        kinds = when(span["is_certain"], certain_kinds).otherwise(predicted_kinds)
        return struct(
            kinds[span["shape"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            classifier.probability(span).alias("probability"),
        )

    return transform(
        bind(F.filter(candidates, is_pii), drop_nested_spans), build_output_span
    )
