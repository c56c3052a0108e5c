"""Test the interpolated n-gram model against an in-memory reference implementation."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows
from tillhouse.llm import interpolation
from tillhouse.llm.interpolation import (
    FREQUENCY_STEPS,
    compute_interpolated_scores,
    mixture_weights,
)
from tillhouse.llm.jobs import language_model_scores


def tokenize(text):
    return [*text.encode().lower().split(), "end"]


def events(text, order):
    """Return the n-grams ending at each token, shortest first."""
    padded = ("start",) * (order - 1) + tuple(tokenize(text))
    return [
        [padded[end - n : end] for n in range(1, order + 1)]
        for end in range(order, len(padded) + 1)
    ]


def reference_estimates(train_texts, texts, order):
    """Return the bucket and probability estimates for each token, grouped by text."""
    ngram_counts = Counter(
        ngram
        for text in train_texts
        for ngrams in events(text, order)
        for ngram in ngrams
    )
    context_counts = Counter(
        ngram[:-1]
        for text in train_texts
        for ngrams in events(text, order)
        for ngram in ngrams
    )
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngram_counts) + 1)

    def estimate_token(ngrams):
        seen_counts = [
            context_counts[ngram[:-1]] for ngram in ngrams if context_counts[ngram[:-1]]
        ]
        bucket = len(seen_counts) * FREQUENCY_STEPS + (
            seen_counts[-1].bit_length() if len(seen_counts) > 1 else 0
        )
        return bucket, [
            uniform_prob,
            *(
                ngram_counts[ngram] / max(context_counts[ngram[:-1]], 1)
                for ngram in ngrams
            ),
        ]

    return [
        [estimate_token(ngrams) for ngrams in events(text, order)] for text in texts
    ]


def generate_markov_text(seed):
    """Generate synthetic text from a Markov chain in which each word strongly predicts the next."""
    rng = random.Random(seed)
    words = [rng.randrange(40)]
    for _ in range(rng.randrange(60)):
        words.append(
            (words[-1] * 7 + rng.choice([1, 1, 1, 2])) % 40
            if rng.random() < 0.9
            else rng.randrange(400)
        )
    return " ".join(f"w{word}" for word in words)


def test_job_computes_token_counts_and_baseline_score(spark, corpus_dir, corpus_texts):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus_texts
    }
    counts = Counter(
        token
        for doc_id, text in corpus_texts.items()
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    total = counts.total()

    def compute_metrics(tokens):
        base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, base_score

    expected = [
        (doc_id, held_out[doc_id], *compute_metrics(tokenize(text)))
        for doc_id, text in corpus_texts.items()
    ]
    assert_rows(
        language_model_scores(spark, corpus_dir).filter("score < 0").drop("score"),
        expected,
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_and_weights_match_reference_model(documents_of, monkeypatch, order):
    captured_weights = []

    def capture_weights(*args):
        captured_weights.append(mixture_weights(*args))
        return captured_weights[-1]

    monkeypatch.setattr(interpolation, "mixture_weights", capture_weights)
    texts = [generate_markov_text(seed) for seed in range(300)]
    docs = documents_of(texts).repartition(5)
    result = compute_interpolated_scores(docs, col("doc_id") >= 40, order=order)
    (weights,) = captured_weights
    expected = [
        sum(log10(weights[:, bucket] @ estimates) for bucket, estimates in tokens)
        for tokens in reference_estimates(texts[40:], texts, order)
    ]
    assert_rows(result.select("doc_id", "score"), enumerate(expected))

    split_rows = (
        docs.filter("doc_id >= 40")
        .selectExpr("text", "pmod(xxhash64(doc_id, text), 10) = 0")
        .collect()
    )
    train_texts, validation_texts = (
        [text for text, is_validation in split_rows if is_validation == split]
        for split in (False, True)
    )
    validation_tokens = [
        token
        for tokens in reference_estimates(train_texts, validation_texts, order)
        for token in tokens
    ]
    buckets, estimates = map(np.array, zip(*validation_tokens))
    assert (
        np.abs(
            weights - mixture_weights(buckets, estimates.T, np.ones(len(buckets)))
        ).max()
        < 0.05
    )
    if order == 3:
        assert (
            result.filter("held_out")
            .selectExpr("sum(score) / sum(base_score)")
            .first()[0]
            < 0.7
        )


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array([[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0.0, 0.0]])
    token_counts = 1e6 * np.array([0.4, 0.6]) @ estimates
    weights = mixture_weights(np.full(4, FREQUENCY_STEPS), estimates, token_counts)
    assert weights[:, FREQUENCY_STEPS] == pytest.approx([0.4, 0.6], abs=1e-4)
    assert weights.sum(axis=0) == pytest.approx(1) and weights[1, 0] == 0


def test_handles_null_ids_duplicate_rows_and_column_collisions(frame):
    rows = [
        ("k", "A b", True),
        ("k", "A b", True),
        (None, None, None),
        (None, "a c", False),
    ]
    result = compute_interpolated_scores(
        frame(rows, "doc_id string, text string, role boolean"), col("role")
    )
    expected = [("k", False, 3, 3, 6)] * 2 + [
        (None, True, 1, 1, 6),
        (None, True, 3, 2, 6),
    ]
    assert_rows(result.drop("base_score", "score"), expected)


def test_handles_empty_training_set_or_corpus(documents_of):
    assert_rows(
        compute_interpolated_scores(documents_of(["a b"]), lit(False)),
        [(0, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert_rows(compute_interpolated_scores(documents_of([]), lit(True)), [])
