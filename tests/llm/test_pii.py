"""Tests for PII detection and masking. All names, numbers, addresses and keys are fictitious."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
)
from trailkeep.llm.label_model import estimate_accuracies, fit_logistic
from trailkeep.llm.pii import mask_spans, find_pii_spans, train_span_classifier
from trailkeep.llm.pii_labelers import BASE_KINDS

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

MASKING_CASES = {
    "😀 write to a.b@example.com or 192.0.2.7.": "😀 write to [EMAIL] or [IP].",
    "pay with 4111 1111 1111 1111 today": "pay with [CARD] today",
    "a typo in 4111111111111112 is private too": "a typo in [NUMBER] is private too",
    "+1 (202) 555-0100 or (202) 555-0101": "[PHONE] or [NUMBER]",
    "ssn 900-12-3456": "ssn [NUMBER]",
    f'token = "{"0a1b2c3d" * 5}"': 'token = "[SECRET]"',
    f'token = "1234567890{"a1" * 15}"': 'token = "[SECRET]"',
    "use password=0a1b2c3d4e.": "use password=[SECRET].",
    "DB_PASSWORD: 1234567890abc, api_key=k7-x9!q&page=2": (
        "DB_PASSWORD: [SECRET], api_key=[SECRET]&page=2"
    ),
    '{"password": "opensesame"}': '{"password": "[SECRET]"}',
    "to GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765432.": "to [ACCOUNT] or [ACCOUNT].",
    "from 2001:db8::8a2e:7334 on 00:00:5e:00:53:af": "from [DEVICE] on [DEVICE]",
    "Dear Jane Doe, ask Dr. Quill.": "Dear [PERSON], ask Dr. [PERSON].",
    "it is at 12 Old Mill Road now": "it is at [ADDRESS] now",
    "zoë [at] example [dot] org": "[MAILBOX]",
    "\ufeffx@192.0.2.7\ufeff!": "\ufeff[EMAIL]\ufeff!",
}
NON_PII_TEXTS = [
    "Released under the GNU General Public License, version 3.",
    "The The The The The The",
    "on 2024-01-15 10 people paid 1000000000",
    "order 123456789012345 and 300.1.1.1",
    f"commit {'9f8e7d6c' * 5}",
    "the key: patience, and the secret: practice",
    'password = read_password() or password="${PASSWORD_1}" or key="colour"',
    "part AB12 CDEF GHIJ at 12:30:45, see a::b",
    "pi is 3.14 and Kato Mira is a phrase",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def detect_spans(spark, texts):
    docs = documents(spark, enumerate(texts))
    spans = find_pii_spans("text", train_span_classifier(docs))
    result_df = docs.select(
        spans.alias("spans"), mask_spans("text", spans).alias("masked")
    )
    assert_no_python_udfs(result_df)
    return result_df.collect()


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"0011259..  -+@@a_()\n😀",
        "255.",
        "256.",
        "0007.",
        "10.2",
        "b.c",
        "+49 30",
        "4111",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(800)]
    texts += ["".join(rng.choices("0123456789 -+", k=40)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "+4111 1111 1117", f"{'9' * 30}.1.1.1", *MASKING_CASES]
    expected = [reference_spans(text) for text in texts]
    assert {kind for spans in expected for *_, kind in spans} == set(BASE_KINDS)
    actual = [
        [span for span in row.spans if span.kind in BASE_KINDS]
        for row in detect_spans(spark, texts)
    ]
    assert actual == expected


def test_masks_pii_and_preserves_other_text(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *NON_PII_TEXTS,
        generate_text(random.Random(2), 500),
    ]
    actual = detect_spans(spark, [*MASKING_CASES, *clean_texts] * 2)
    assert [row.masked for row in actual] == [*MASKING_CASES.values(), *clean_texts] * 2


def test_handles_long_repetitive_texts_and_many_spans(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "Aa " * 50_000,
        "a1" * 100_000,
    ]
    texts += ["key=" * 50_000, "pwd=1" + "." * 200_000, "a:" * 100_000, "AB12" * 50_000]
    *rows, long_domain, many_emails = detect_spans(
        spark, [*texts, "a@" + "b." * 50_000, "é a@b.de " * 20_000]
    )
    assert not any(span.kind in BASE_KINDS for row in rows for span in row.spans)
    assert long_domain.masked == "[EMAIL]."
    assert many_emails.masked == "é [EMAIL] " * 20_000


def test_downweights_labeler_contradicted_by_corpus(spark):
    conflicting_df = documents(spark, enumerate(["order 4111 1111 1111 1111"] * 200))
    prior = train_span_classifier(conflicting_df.filter("false"))
    fitted = train_span_classifier(conflicting_df)
    assert (
        prior.accuracies["impersonal_cue"]
        > 0.9
        > 0.6
        > fitted.accuracies["impersonal_cue"]
    )
    assert fitted.weights["card_layout"] > prior.weights["card_layout"]


def test_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    actual, _ = estimate_accuracies(
        patterns, counts, np.zeros(len(counts), bool), np.full(4, 0.7)
    )
    assert actual == pytest.approx(accuracies, abs=0.02)


def test_classifier_fits_soft_labels_and_preserves_unseen_feature_weights():
    features = np.array([[1.0, 0, 0], [1, 1, 0]])
    weights = fit_logistic(
        features, np.array([0.2, 0.9]), np.array([1e9, 1e4]), np.full(3, 5.0)
    )
    assert 1 / (1 + np.exp(-features @ weights)) == pytest.approx([0.2, 0.9], abs=1e-3)
    assert weights[2] == 5
