"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import array_join, expr, sha2

from daytally.llm.label_model import estimate_reliabilities, fit_classifier
from daytally.llm.pii import find_pii, redact_pii, train_span_classifiers
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, generate_random_texts

EXPECTED_REDACTIONS = {
    "\ufeffé\U0001f600 a@b.example\ufeff!": "\ufeffé\U0001f600 <EMAIL>\ufeff!",
    "+1 (202) 555-0143 or (202) 555-0199": "<PHONE> or <PHONE>",
    "write to ann [at] mail [dot] example": "write to <EMAIL>",
    "from 8.8.8.8@mail.example pay 4111 1111 1111 1111.": "from <EMAIL> pay <CARD>.",
    "SSN 219-09-9999, IBAN GB82 WEST 1234 5698 7654 32": "SSN <SSN>, IBAN <IBAN>",
    'token = "9f3a1c7be02d48e6a5b1c0de77f2a9b3"': 'token = "<SECRET>"',
    "Dr. Anna Quillby lives at 12 Larkspur Road now": "<NAME> lives at <ADDRESS> now",
}
NON_PII_TEXTS = [
    None,
    "",
    "commit 9f3a1c7be02d48e6a5b1c0de77f2a9b3",
    "order 4111111111111112 of 2015-03-10, version 1.2.3.400",
    "the Anna Hospital has 12 beds and card 42",
]


def test_redacts_extended_pii_types_without_false_positives(frame):
    docs = frame(
        DOC_SCHEMA,
        [(None, text) for text in [*EXPECTED_REDACTIONS, *NON_PII_TEXTS] * 2],
    )
    redacted = redact_pii(docs, train_span_classifiers(docs))
    assert [row.text for row in redacted.collect()] == [
        *EXPECTED_REDACTIONS.values(),
        *NON_PII_TEXTS,
    ] * 2


def test_redacts_long_secrets_and_preserves_checksums(frame):
    # Synthetic tokens, not real credentials.
    hex_strings = [
        ("9f3a1c7be02d48e6" * 20_000)[:length] for length in (200, 201, 5_000, 300_000)
    ]
    secrets = [
        f"{prefix} {value} end"
        for value in hex_strings
        for prefix in ("token =", "bearer")
    ]
    checksums = [f"checksum {value}" for value in hex_strings]
    docs = frame(DOC_SCHEMA, enumerate(secrets + checksums))
    redacted = redact_pii(docs, train_span_classifiers(docs))
    masked = ["token = <SECRET> end", "bearer <SECRET> end"] * len(hex_strings)
    assert [row.text for row in redacted.collect()] == masked + checksums


def test_baseline_spans_match_reference_regexes(frame):
    parts = ["@b.c", "+1", "255", "256", "1.2", *"a_@.- (0é\U0001f600"]
    rows = list(
        enumerate(
            generate_random_texts(1, [*parts, "4111 1111", "000000", ".3.4"], 3000, 16)
        )
    )
    docs = frame(DOC_SCHEMA, rows)
    spans_expr = "transform(filter(spans, s -> s.base), s -> concat_ws(':', s.kind, s.start, s.end))"
    result = find_pii(docs, train_span_classifiers(docs))
    result = result.select("doc_id", sha2(array_join(expr(spans_expr), ","), 256))
    assert_same_rows(
        result, [(row[0], row[-1]) for row in brute_force.detect_baseline_pii(rows)]
    )


def test_handles_very_long_tokens_and_many_spans(frame):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4," * 10_000,
    ]
    docs = frame(DOC_SCHEMA, enumerate(texts))
    redacted = redact_pii(docs, train_span_classifiers(frame(DOC_SCHEMA, [])))
    assert [row.text for row in redacted.collect()] == [
        *texts[:2],
        "<EMAIL>",
        "é <IP>," * 10_000,
    ]


def test_label_model_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.97, 0.85, 0.65, 0.6, 0.55])
    labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(rng.random((30_000, 5)) < reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.03
    )
    *weights, intercept = fit_classifier(
        patterns, np.ones((len(counts), 1)), counts
    ).weights
    model_correct, majority_correct = (
        np.sign(votes @ w + intercept) == labels.T for w in (weights, np.ones(5))
    )
    assert model_correct.mean() > majority_correct.mean() + 0.05
