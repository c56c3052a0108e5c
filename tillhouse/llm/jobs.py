"""Ready-to-run corpus jobs. Each takes a SparkSession and an input directory, and returns per-document results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm.batches import to_utf8_bytes
from tillhouse.llm.byte_pairs import read_ranks, round_trip
from tillhouse.llm.decontamination import with_contamination
from tillhouse.llm.interpolation import compute_interpolated_scores
from tillhouse.llm.languages import train_language_code, with_language
from tillhouse.llm.personal_data import train_span_classifiers, with_personal_data
from tillhouse.llm.sharding import shuffle_into_shards
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.toxicity import train_toxicity, with_toxicity
from tillhouse.sources.tables import load_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the CRC32 of the id, so any tool can reproduce the held-out split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest covering only the strict pattern matches."""
    documents = load_table(spark, data_dir, "documents")
    strict_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return with_personal_data(documents, train_span_classifiers(documents)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash over three-word shingles, with a maximum Hamming distance of 2."""
    groups = find_near_duplicate_groups(
        load_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shuffle the documents into shards with equal row counts, and return each document's shard and slot.

    A document's size is its text length in bytes plus 16 bytes of framing. Null texts are treated as empty.
    """
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, shards).select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + 16).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity. One third of the labels is held out for evaluation."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, 3)
    model = train_toxicity(
        documents, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return with_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model and an add-one unigram baseline, trained on 6/7 of the corpus."""
    return compute_interpolated_scores(
        load_table(spark, data_dir, "documents"), is_training=~_in_fold(2, 7)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. One fifth of the documents is held out from training."""
    documents = load_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = with_language(
        documents, train_language_code(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the ids and the decoded bytes.

    The ranks are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    ranks = read_ranks(
        documents.sparkSession,
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}",
    )
    return round_trip(documents, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, with digests for verifying the token ids and the encode/decode round trip."""
    return tokenize_documents(
        load_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and the number of matching items."""
    overlaps = with_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )
