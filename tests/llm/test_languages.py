"""Tests for language identification, including accuracy on held-out documents."""

import random

import numpy as np
import pytest

from tests.comparison import assert_rows
from tillhouse.llm.jobs import language_predictions
from tillhouse.llm.languages import (
    LanguageCode,
    build_codewords,
    train_language_code,
    with_language,
)


def generate_language_text(language, seed, num_words=40):
    """Generate random text in a synthetic language with its own five-letter alphabet."""
    letters = random.Random(language).sample("abcdefghijklmnopqrstuvwxyzäéñ", 5)
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (generate_language_text(f"l{i}", seed), f"l{i}")
        for i in range(9)
        for seed in range(12)
    ]
    rows += [(None, "l0"), ("123", "digits"), ("zz", None)]
    return train_language_code(frame(rows, "text string, lang string"))


def test_held_out_accuracy(spark, medium_tables):
    labeled_df = spark.read.parquet(f"{medium_tables}/documents.parquet")
    held_out = (
        language_predictions(spark, medium_tables)
        .filter("held_out")
        .join(labeled_df, "doc_id")
        .collect()
    )
    assert 150 < len(held_out) < 250 and all(0 <= row.score <= 1 for row in held_out)
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.96


@pytest.mark.parametrize("languages", [4, 6, 9, 40])
def test_decoding_corrects_single_bit_errors(languages):
    codewords = build_codewords(languages)
    decoder = LanguageCode([], codewords, np.zeros(0), np.ones(codewords.shape))
    for bit in range(codewords.shape[1]):
        margins = 3.0 * codewords
        margins[:, bit] *= -1
        assert (decoder.shares(margins).argmax(axis=1) == np.arange(languages)).all()


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -2.5]])
    assert (
        LanguageCode([], codewords, np.zeros(0), np.ones((2, 2)))
        .shares(margins)
        .argmax()
        == 1
    )
    assert (
        LanguageCode([], codewords, np.zeros(0), np.array([[1.5, 0.5], [1, 1]]))
        .shares(margins)
        .argmax()
        == 0
    )


def test_predicts_each_language_using_full_text(model, documents_of):
    texts = [generate_language_text(f"l{i}", 99).upper() for i in range(9)]
    texts.append(
        f"{generate_language_text('l1', 0, 4000)} {generate_language_text('l2', 0, 60_000)}"
    )
    predictions_df = with_language(documents_of(texts), model).select(
        "doc_id", "lang_pred", "ambiguous"
    )
    assert_rows(
        predictions_df, [(i, f"l{i}", False) for i in range(9)] + [(9, "l2", False)]
    )


def test_unknown_script_is_ambiguous(model, documents_of):
    assert with_language(documents_of(["漢字かな"]), model).first().ambiguous


def test_handles_non_alphabetic_text_duplicates_and_column_collisions(model, frame):
    texts = [None, "", "12 ½ 😀 !", "12 ½ 😀 !"]
    input_df = frame([(text, "old") for text in texts], "text string, score string")
    assert_rows(
        with_language(input_df, model), [(text, 0.0, "und", False) for text in texts]
    )
    assert_rows(with_language(input_df.limit(0), model), [])
    assert "digits" not in model.languages


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), ([("only this", "en")], ("en", 1.0))]
)
def test_training_with_zero_or_one_language(frame, documents_of, examples, expected):
    trained_model = train_language_code(frame(examples, "text string, lang string"))
    assert_rows(
        with_language(documents_of(["words"]), trained_model).select(
            "lang_pred", "score"
        ),
        [expected],
    )


def test_raises_when_max_languages_exceeded(frame):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_code(
            frame([("a", "x"), ("b", "y")], "text string, lang string"), max_languages=1
        )
