"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from shelfcast.llm.pii import estimate_reliabilities, find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    create_documents_df,
)
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    "ann",
    "@",
    "b.org",
    ".",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    ")",
    "\n",
    "😀",
    "1",
    "0025",
    "256",
]
FRAGMENTS += ["4111 1111 1111 1111", "1.2.3.4", "+49 30 ", "555-0199", "x@y.z"]


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def reference_scan(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, pattern, is_valid) in enumerate(REFERENCE_PII_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def detect_pii_values(spark, texts) -> list[list[tuple]]:
    spans = collect_by_id(find_personal_data(documents(spark, texts)).spans, "spans")
    return [
        [(s.kind, text[s.start : s.end]) for s in spans[i]]
        for i, text in enumerate(texts)
    ]


def test_rule_based_spans_match_reference_scan(spark):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=30)) for seed in range(600)
    ]
    texts += [*EDGE_CASE_TEXTS[:-1], "a@b.c_d@e.f", "1.2.3.256.4", "01.2.3.4.5.6.7.8"]
    kinds = [kind for kind, *_ in REFERENCE_PII_RULES]
    for doc_id, spans in collect_by_id(
        find_personal_data(documents(spark, texts)).spans, "spans"
    ).items():
        assert [span[:3] for span in spans if span.kind in kinds] == reference_scan(
            texts[doc_id]
        )


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    texts = [
        "a" * 10**6 + " @",
        "1 " * 10**5,
        "x@y" + ".z" * 10**5,
        "9" * 10**5 + ".1.1.1",
    ]
    detections = detect_pii_values(spark, [*texts, "call +1 (724) 555-0158; " * 10_000])
    assert list(map(len, detections)) == [0, 0, 1, 0, 10_000]


def test_weakly_supervised_classifier_detects_additional_pii(spark):
    expected = {
        "please call (724) 555-0158 today": [("local_phone", "(724) 555-0158")],
        "phone +1 (724) 555-0158": [("phone", "+1 (724) 555-0158")],
        "SSN: 219-09-9999": [("national_id", "219-09-9999")],
        "IBAN GB82 WEST 1234 5698 7654 32": [
            ("bank_account", "GB82 WEST 1234 5698 7654 32")
        ],
        "Dear Maria Beispiel,": [("name", "Maria Beispiel")],
        "my name is Quorin Vale": [("name", "Quorin Vale")],
        "order 219-09-9999 shipped": [],
        "form 000-00-0000": [],
        "the General Public License, Tekimu Tekimu and Lomu Nari": [],
        "in 2024 we sold 1500 units": [],
    }
    # These negative examples let the model learn the reliability of context words like "order".
    expected |= {f"{generate_text(n, 9)} invoice {1000 + n}": [] for n in range(20)}
    assert detect_pii_values(spark, [*expected] * 5)[: len(expected)] == [
        *expected.values()
    ]


def test_expectation_maximisation_recovers_true_reliabilities():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = 0
    reliabilities, soft_labels = estimate_reliabilities(
        votes, np.ones((20_000, 1)), np.ones(20_000)
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    majority_accuracy, em_accuracy = (
        np.mean((scores > 0) == (true_labels[:, 0] > 0))
        for scores in [votes.sum(1), soft_labels - 0.5]
    )
    assert em_accuracy > majority_accuracy


def test_reports_all_rows_with_duplicate_ids_nulls_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a@b.c"), (1, "a@b.c"), (None, None)])
    )
    span_counts_df = find_personal_data(docs_df).spans.selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_sorted_tuples(span_counts_df) == [(1, 1), (1, 1), (None, 0)]
