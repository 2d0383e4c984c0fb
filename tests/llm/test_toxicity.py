"""Tests for toxicity scoring and filtering. All toxic terms are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm.kneser_ney import DISCOUNT, KneserNey
from shelfcast.llm.toxicity import ToxicityModel, drop_toxic
from shelfcast.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    create_documents_df,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_phrases(seed: int, *phrases: str) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def text_of(number: int) -> str:
    """Generate a text. Every fifth one has toxic words or a toxic bigram of benign words."""
    toxic_phrases = ["Grobnik!", "snarfle"] if number % 10 else ["go away", "go away"]
    return generate_text_with_phrases(
        number, *(["go", "away"] * 2 if number % 5 else toxic_phrases)
    )


def score_texts(spark, model, texts) -> list[float]:
    scores_by_id = collect_by_id(
        documents(spark, texts).withColumn("score", model.score("text")), "score"
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    mislabelled_ids = {3, 77, 158}
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id in mislabelled_ids))
        for doc_id in range(500)
    ]
    labels += [(1, None), (None, 1), (0, 0), (9999, 1)]
    docs_df = with_conflicting_columns(documents(spark, map(text_of, range(500))))
    return ToxicityModel.fit(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))


def test_kneser_ney_probabilities_match_formula_and_sum_to_one():
    counts_by_class = [
        Counter({(0, 0): 5, (0, 1): 1, (1, 0): 2}),
        Counter({(0, 2): 3, (2, 0): 1}),
        Counter(),
    ]
    bigrams = sorted(set().union(*counts_by_class))
    counts = np.array(
        [
            [class_counts[bigram] for class_counts in counts_by_class]
            for bigram in bigrams
        ]
    )
    log_probs = KneserNey(4, *np.array(bigrams).T, counts).log_probabilities(
        *np.divmod(np.arange(16), 4)
    )
    probs = np.exp(log_probs).reshape(4, 4, 3)

    def interpolate(word_counts: Counter, word: int, backoff_prob: float) -> float:
        smoothed_count = (
            max(word_counts[word] - DISCOUNT, 0)
            + DISCOUNT * len(word_counts) * backoff_prob
        )
        return smoothed_count / word_counts.total() if word_counts else backoff_prob

    for (prev_word, word, class_idx), prob in np.ndenumerate(probs):
        class_counts = counts_by_class[class_idx]
        pooled_prob = (sum(b == word for _, b in bigrams) + 1) / (len(bigrams) + 4)
        continuation_prob = interpolate(
            Counter(b for _, b in class_counts), word, pooled_prob
        )
        next_word_counts = Counter(
            {b: count for (a, b), count in class_counts.items() if a == prev_word}
        )
        assert prob == pytest.approx(
            interpolate(next_word_counts, word, continuation_prob)
        )
    assert probs.sum(axis=1) == pytest.approx(1)


def test_classifies_held_out_texts(spark, model):
    seeds = range(1000, 1200)
    scores = score_texts(spark, model, list(map(text_of, seeds)))
    assert (
        np.mean([(score >= 0.3) == (n % 5 == 0) for n, score in zip(seeds, scores)])
        >= 0.97
    )
    assert min(scores[::5]) >= 0.3


def test_unseen_inflection_backs_off_to_stem(spark):
    texts = [
        generate_text_with_phrases(n, *[f"Гробн{n}", f"гробник{n}"] * (n % 5 == 0))
        for n in range(200)
    ]
    labels_df = create_small_df(
        spark, [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    unseen_texts = [
        generate_text_with_phrases(900, "гробнами", "гробнях"),
        generate_text_with_phrases(900, "гробовой", "громко"),
    ]
    same_stem_score, other_stem_score = score_texts(spark, model, unseen_texts)
    assert other_stem_score < 0.3 < same_stem_score


def test_counts_include_documents_outside_sample(spark):
    # Only the number of toxic terms depends on the ID, so any sample yields the same vocabulary.
    texts = [f"w{n} " + " ".join(["grob"] * (n % 2) * (1 + n % 7)) for n in range(600)]
    labels_df = create_small_df(spark, [(n, n % 2) for n in range(600)], LABELS_SCHEMA)
    sampled_model, full_model = (
        ToxicityModel.fit(documents(spark, texts), labels_df, max_sample_bytes=size)
        for size in (20_000, 2**20)
    )
    assert score_texts(spark, sampled_model, texts[:20]) == pytest.approx(
        score_texts(spark, full_model, texts[:20])
    )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = " ".join(
        [generate_text(1, 20_000), *(text_of(5 + 10 * n) for n in range(1500))]
    )
    *edge_case_scores, long_text_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, long_text]
    )
    assert (
        0 <= min(edge_case_scores) <= max(edge_case_scores) < 0.3 < long_text_score <= 1
    )


def test_drop_toxic_filters_per_row_and_preserves_columns(spark, model):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, None),
        (2, text_of(1005)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    model = ToxicityModel.fit(
        documents(spark, [None, "a b"]), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert score_texts(spark, model, [None, "grobnik"]) == [0, 0]
