"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each code bit has a binary classifier over hashed byte n-grams. Prediction uses
loss-weighted decoding: it selects the language whose codeword has the lowest loss given the classifier margins, with
each bit weighted by its held-out accuracy for that language (Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    count_if,
    posexplode,
)

from tillhouse.functions.numbers import deterministic_uniform
from tillhouse.llm.batches import to_utf8_bytes, with_computed_columns
from tillhouse.operators.columns import column
from tillhouse.sources.tables import literal_rows
from tillhouse.workspace import materialize

UNDETERMINED = "und"
BUCKET_BITS = 16
MAX_NGRAM_LENGTH = 4
CHUNK_BYTES = 1 << 14
BACKGROUND_SHARE = 0.02
VALIDATION_FRACTION = 0.2
MAX_EXHAUSTIVE_LANGUAGES = 6
CODE_TRIALS = 200

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_MASKS = np.array(
    [[(1 << 8 * length) - 1] for length in range(1, MAX_NGRAM_LENGTH + 1)], np.uint32
)
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def _iter_ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the text's byte n-grams in bounded chunks, or nothing if it has no letters."""
    lowered = text.decode(errors="replace").lower()
    if not any(map(str.isalpha, lowered)):
        return
    words = b" %s   " % b" ".join(lowered.encode().translate(_LETTERS_ONLY).split())
    windows = np.ndarray(len(words) - MAX_NGRAM_LENGTH + 1, "<u4", words, strides=1)
    for start in range(0, len(windows), CHUNK_BYTES):
        ngrams = windows[start : start + CHUNK_BYTES].copy() & _NGRAM_MASKS
        yield (ngrams * _HASH_MULTIPLIER >> 32 - BUCKET_BITS).ravel()


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a -1/+1 codeword per language: an exhaustive code for few languages, else the best-separated random one."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        int(np.ceil(10 * np.log2(num_languages))),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(CODE_TRIALS))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageCode:
    """An ECOC language classifier.

    ``code`` (the codewords) and ``trust`` (the decoding weights) have shape (languages, bits). ``weights`` has shape
    (n-gram buckets, bits).
    """

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_counts(
        cls, languages: Sequence[str], counts: np.ndarray
    ) -> "LanguageCode":
        """Fit a naive Bayes classifier per bit, weighting the languages within each class equally.

        The decision threshold is the midpoint between the two closest languages in opposite classes.
        """
        code = build_codewords(len(languages))
        weights = np.zeros((counts.shape[1], code.shape[1]), np.float32)
        profiles = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        background = BACKGROUND_SHARE * (
            profiles.sum(axis=0) / max(len(languages), 1) + 1 / counts.shape[1]
        )
        for bit, is_set in enumerate(code.T > 0):
            log_odds = np.log(
                (profiles[is_set].mean(axis=0) + background)
                / (profiles[~is_set].mean(axis=0) + background)
            )
            mean_scores = profiles @ log_odds
            weights[:, bit] = (
                log_odds - (mean_scores[is_set].min() + mean_scores[~is_set].max()) / 2
            ) * profiles.any(axis=0)
        return cls(languages, code, weights, np.ones(code.shape))

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-bit margins of each text and a mask of the texts that contain letters.

        N-grams overlap, so each sum is damped by the square root of the n-gram count.
        """
        sums = np.zeros((len(texts), self.code.shape[1]))
        ngram_counts = np.zeros(len(texts))
        for row, text in enumerate(texts.to_pylist()):
            for buckets in _iter_ngram_buckets(text):
                sums[row] += np.ones(len(buckets), np.float32) @ self.weights.take(
                    buckets, axis=0
                )
                ngram_counts[row] += len(buckets)
        return sums / np.sqrt(np.maximum(ngram_counts, 1))[:, None], ngram_counts > 0

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities: a softmax over the codewords' negated weighted logistic losses."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = (
            positive_loss @ (self.trust * (self.code > 0)).T
            + negative_loss @ (self.trust * (self.code < 0)).T
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _count_ngrams(examples: DataFrame, num_languages: int) -> np.ndarray:
    """Count n-grams by language and hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_languages, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for language, text in zip(
                batch["language"].to_pylist(), batch["text"].to_pylist()
            ):
                for buckets in _iter_ngram_buckets(text):
                    np.add.at(counts[language], buckets, 1)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
        )

    partial_counts = examples.select("language", "text").mapInArrow(
        count_partition, "cell long, count long"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros(num_languages << BUCKET_BITS)
    counts[flat_indices.to_numpy()] = totals.to_numpy()
    return counts.reshape(num_languages, 1 << BUCKET_BITS)


def _compute_bit_weights(model: LanguageCode, examples: DataFrame) -> np.ndarray:
    """Compute the smoothed accuracy of each bit for each language, normalized to a mean of 1 per language."""

    def evaluate_bits(texts: pa.Array, languages: pa.Array) -> list:
        return [
            (model.margins(texts)[0] * model.code[languages.to_numpy()] > 0).tolist()
        ]

    evaluated = with_computed_columns(
        examples, "bits array<boolean>", evaluate_bits, col("text"), col("language")
    )
    per_bit = evaluated.select(
        "language", posexplode("bits").alias("bit", "is_right")
    ).groupBy("language", "bit")
    accuracy = np.full(model.code.shape, 0.5)
    for language, bit, bit_accuracy in per_bit.agg(
        (count_if("is_right") + 1) / (count("*") + 2)
    ).collect():
        accuracy[language, bit] = bit_accuracy
    return accuracy * accuracy.shape[1] / accuracy.sum(axis=1, keepdims=True)


def train_language_code(
    documents: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    examples_per_language: int = 4_000,
    max_languages: int = 256,
) -> LanguageCode:
    """Train a language classifier on a sample of about ``examples_per_language`` full texts per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated within each language. If no
    examples remain, the model has no languages. Raises ``ValueError`` if there are more than ``max_languages``
    languages, since each needs half a megabyte of memory.
    """
    labelled = documents.select(
        column(language_col).cast("string").alias("name"),
        to_utf8_bytes(text_col).alias("text"),
    )
    labelled = labelled.filter(
        col("name").isNotNull() & col("text").cast("string").rlike(r"\p{L}")
    )
    sizes = (
        labelled.groupBy("name")
        .agg(approx_count_distinct("text"))
        .orderBy("name")
        .take(max_languages + 1)
    )
    if len(sizes) > max_languages:
        raise ValueError(
            f"{language_col} has over {max_languages} values; raise max_languages if they are all languages"
        )
    names = [name for name, _ in sizes]
    sample_rates = [
        (name, language_id, examples_per_language / size)
        for language_id, (name, size) in enumerate(sizes)
    ]
    sample_rates = literal_rows(
        documents.sparkSession, sample_rates, "name string, language int, rate double"
    )
    sampled = labelled.join(broadcast(sample_rates), "name").filter(
        deterministic_uniform(0, "text") < col("rate")
    )
    examples = materialize(sampled.select("language", "text").distinct(), "examples")

    is_validation = deterministic_uniform(1, "text") < VALIDATION_FRACTION
    counts = _count_ngrams(examples.filter(~is_validation), len(names))
    bit_weights = _compute_bit_weights(
        LanguageCode.from_counts(names, counts), examples.filter(is_validation)
    )
    counts += _count_ngrams(examples.filter(is_validation), len(names))
    return replace(LanguageCode.from_counts(names, counts), trust=bit_weights)


def with_language(
    documents: DataFrame,
    model: LanguageCode,
    text_col: str = "text",
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties go to the first
    language by name. Null texts and texts without letters get ``und`` with score 0 and are not ambiguous; the same
    applies to all texts if the model has no languages. Texts are not truncated. Rows are processed independently, so
    duplicates are preserved.
    """
    names = np.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> list:
        margins, has_letters = model.margins(texts)
        scores = np.pad(model.shares(margins) * has_letters[:, None], [(0, 0), (0, 2)])
        second_score, top_score = np.sort(scores, axis=1)[:, -2:].T
        predicted_ids = np.where(top_score > 0, scores.argmax(axis=1), len(names) - 1)
        return [
            names[predicted_ids].tolist(),
            top_score,
            (top_score > 0) & (top_score - second_score < min_score_gap),
        ]

    return with_computed_columns(
        documents,
        "lang_pred string, score double, ambiguous boolean",
        predict,
        to_utf8_bytes(text_col),
    )
