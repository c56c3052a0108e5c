"""Tests for PII detection: strict spans against a Python regex reference, and weakly supervised spans.

All addresses, numbers, names and keys in this file are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tests.comparison import assert_rows
from tillhouse.llm.jobs import personal_data_spans
from tillhouse.llm.personal_data import (
    estimate_reliability,
    redact,
    train_span_classifiers,
    with_personal_data,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_strict_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifiers(spark, small_tables):
    return train_span_classifiers(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )


def test_job_reports_strict_spans(spark, corpus_dir, corpus_texts):
    rows = personal_data_spans(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    for row in rows:
        spans = reference_strict_spans(corpus_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in STRICT_RULES
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not row.spans or re.search("[0-9@]", corpus_texts[row.doc_id])


def test_strict_spans_match_reference_on_random_fragments(classifiers, documents_of):
    rng = random.Random(0)
    fragments = [
        "a@b.co",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "1.2.3.4",
        "256",
        "007",
        *"😀é._-+@ x0\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    for row in with_personal_data(
        documents_of([*texts, "a@b.c_d@e.f", "+4222222222222"]), classifiers
    ).collect():
        assert [
            span[:3] for span in row.spans if span.certain
        ] == reference_strict_spans(row.text), row.text


def test_classifier_detects_additional_spans_without_false_positives(
    classifiers, documents_of
):
    cases = {
        "😀 write to ann [at] example [dot] com today": "😀 write to [EMAIL] today",
        "Call me at (555) 010-0199.": "Call me at [PHONE].",
        "My SSN is 219-45-6780, ok": "My SSN is [SSN], ok",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "Dear John Smith, hello": "Dear [PERSON], hello",
        'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[SECRET]"',
        "host 2001:db8::8a2e:370:7334 is up": "host [IP] is up",
        "4012888888881881 4539578763621486 4916338506082832": "[CARD] [CARD] [CARD]",
        "\ufeffa@b.co\ufeff +4222222222222": "\ufeff[EMAIL]\ufeff [PHONE]",
    }
    non_pii_texts = [
        "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        "on 2024-11-05 at 12:30:45",
        "in New York",
        "The The",
    ]
    cases |= {
        text: text for text in [*non_pii_texts, "order 1234567890123456", "", None]
    }
    spans_df = with_personal_data(documents_of(cases), classifiers)
    assert_rows(
        spans_df.select("text", redact(col("text"), col("spans"))), cases.items()
    )


def test_handles_long_repetitive_text_and_many_spans(classifiers, documents_of):
    texts = [
        "1" * 100_000,
        "1 " * 50_000,
        "a" * 100_000 + "@",
        "x@" + "a." * 50_000 + "a",
        "é a@b.co " * 5000,
    ]
    spans_df = with_personal_data(documents_of(texts), classifiers)
    result_df = spans_df.select(
        "doc_id", size("spans"), redact(col("text"), col("spans"))
    )
    unredacted_rows = [(doc_id, 0, texts[doc_id]) for doc_id in range(3)]
    assert_rows(
        result_df, [*unredacted_rows, (3, 1, "[EMAIL]"), (4, 5000, "é [EMAIL] " * 5000)]
    )


def test_estimates_labeler_reliability_without_ground_truth():
    rng = np.random.default_rng(0)
    reliability = np.array([0.95, 0.6, 0.85, 0.7, 0.9])
    labels = rng.choice([-1, 1], (60_000, 1))
    votes = np.where(rng.random((60_000, 5)) < reliability, labels, -labels) * (
        rng.random((60_000, 5)) < 0.7
    )
    assert estimate_reliability(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(reliability, abs=0.02)


def test_conflicting_labeler_is_downweighted(classifiers, documents_of):
    phone_classifier = train_span_classifiers(
        documents_of(["phone +1 800 555 0199"] * 500)
    )["phone"]
    assert (
        phone_classifier.reliability["gazetteer"]
        < 0.6
        < 0.9
        < phone_classifier.reliability["cue"]
    )
    assert phone_classifier.weights != classifiers["phone"].weights


def test_handles_duplicates_column_collisions_and_empty_input(frame):
    input_df = frame([("a@b.co", 1, None)] * 2, "text string, spans int, kind int")
    untrained_classifiers = train_span_classifiers(input_df.limit(0))
    spans_df = with_personal_data(input_df, untrained_classifiers)
    assert_rows(spans_df.selectExpr("spans.end", "kind"), [([6], None)] * 2)
    assert_rows(with_personal_data(input_df.limit(0), untrained_classifiers), [])
