"""Turn raw documents into training tokens: language filtering, near-dedup, decontamination, redaction and encoding.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillhouse.llm.decontamination import with_contamination
from tillhouse.llm.jobs import tokenize_documents
from tillhouse.llm.languages import UNDETERMINED, train_language_code, with_language
from tillhouse.llm.personal_data import (
    redact,
    train_span_classifiers,
    with_personal_data,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import prepare_session
from tillhouse.sources.tables import load_table
from tillhouse.workspace import materialize


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified because the text is null, has no letters or is ambiguous.

    The model is trained on the input's ``lang`` labels, falling back to the ``documents`` table if there are none.
    Documents with a null ``lang`` are classified like any other. Duplicate rows are all kept or all dropped.
    """
    prepare_session(spark)
    model = train_language_code(docs)
    if not model.languages:
        model = train_language_code(load_table(spark, sf_dir, "documents"))
    classified_df = with_language(_wrap_rows(docs), model)
    return classified_df.filter(
        (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2, and keep the smallest id per cluster.

    Null ids sort last, duplicate rows are kept once, and all texts without words form a single cluster.
    """
    prepare_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Each row is checked on its own text, even if its id is null or duplicated.
    """
    flagged_df = with_contamination(
        _wrap_rows(docs),
        load_table(spark, sf_dir, "benchmark"),
        window_words=10,
        slop=0,
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]`` and recompute ``n_chars`` for the redacted rows.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    prepare_session(spark)
    pii_spans_df = with_personal_data(_wrap_rows(docs), train_span_classifiers(docs))
    redacted_df = pii_spans_df.withColumn("text", redact(col("text"), col("spans")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(size("spans") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids``, with digests of the ids and the decoded text. Null text yields no tokens."""
    prepare_session(spark)
    return tokenize_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("pii_redaction", redact_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
