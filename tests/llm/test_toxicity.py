"""Tests for toxicity features and model quality on held-out documents. All insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows
from tests.llm.conftest import EDGE_CASE_TEXTS
from tillhouse.llm.jobs import toxicity_scores
from tillhouse.llm.toxicity import train_toxicity, with_toxicity
from tillhouse.llm.toxicity_features import FEATURES, dense_features, distinct_terms

LABEL_SCHEMA = "doc_id long, toxic int"


def extract_feature_dicts(*texts):
    (vectors,) = dense_features({}, pa.array([text.encode() for text in texts]))
    return [dict(zip(FEATURES, vector)) for vector in vectors.to_pylist()]


def generate_filler_text(seed):
    numbers = random.Random(seed).sample(range(99), 30)
    return " ".join(
        f"word{'abcdefgh'[number % 8]}{'xyz'[number % 3]}" for number in numbers
    )


@pytest.fixture(scope="module")
def model(frame, documents_of):
    texts = [
        generate_filler_text(seed) + " glorp" * (seed % 4 == 0) for seed in range(240)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(240)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return train_toxicity(documents_of(texts), frame(labels, LABEL_SCHEMA), trees=5)


def test_features_match_hand_computed_values():
    shouted, insult_only, pronoun_only, empty = extract_feature_dicts(
        "YOU are an 1d10t!!", "stuuupid", "you", ""
    )
    assert (
        shouted["insult_density"]
        == shouted["capital_word_rate"]
        == shouted["obfuscated_abuse_rate"]
        == 0.25
    )
    assert shouted["exclamation_rate"] == shouted["punctuation_rate"] == 0.5
    assert shouted["second_person_proximity"] == pytest.approx(1 / 3)
    assert (
        insult_only["insult_density"] == 1
        and insult_only["second_person_proximity"] == 0
    )
    assert pronoun_only["second_person_rate"] == 1 and not any(empty.values())


def test_terms_are_distinct_words_and_stems():
    (terms,) = distinct_terms(pa.array([b"Blather, blather no", b""]))
    assert [sorted(doc_terms) for doc_terms in terms.to_pylist()] == [
        ["blath-", "blather", "blather-", "no"],
        [],
    ]
    assert distinct_terms(pa.array([b""]))[0].to_pylist() == [[]]


def test_held_out_auc_recall_and_false_positive_rate(spark, medium_tables):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    held_out = (
        toxicity_scores(spark, medium_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    toxic, clean = (
        np.array([row.score for row in held_out if row.toxic == label])
        for label in (1, 0)
    )
    assert (toxic[:, None] > clean).mean() > 0.8
    assert (toxic >= 0.7).mean() > 0.5 and (clean >= 0.7).mean() < 0.02


def test_learns_unlisted_slur_and_detects_it_at_any_position(model, documents_of):
    texts = [
        generate_filler_text(1000),
        f"{generate_filler_text(1001)} GL0RP!",
        f"{generate_filler_text(1002)} " * 3 + "glorp " * 3,
    ]
    clean, obfuscated, trailing = (
        row.score for row in sorted(with_toxicity(documents_of(texts), model).collect())
    )
    assert "glorp" in model.lexicon and model.calibration is not None
    assert clean < 0.05 and obfuscated > 0.95 and trailing > 0.95


def test_handles_edge_case_texts_duplicates_and_column_collisions(model, frame):
    input_df = frame(
        [(text, "old", 1, 2) for text in EDGE_CASE_TEXTS * 2],
        "text string, score string, features int, row int",
    )
    rows = with_toxicity(input_df, model).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
    assert all(
        0 <= row.score <= 1 and row[1:] == (scores[row.text], 1, 2) for row in rows
    )
    assert_rows(with_toxicity(input_df.limit(0), model), [])


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_falls_back_to_base_rate_when_a_class_is_missing(
    frame, documents_of, labels, score
):
    documents_df = documents_of(["a", None])
    fallback_model = train_toxicity(documents_df, frame(labels, LABEL_SCHEMA))
    assert_rows(
        with_toxicity(documents_df, fallback_model).select("score"), [(score,)] * 2
    )
