"""Test that each stage handles its injected documents and preserves the rest. The email address is synthetic."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from tests.comparison import assert_rows
from tillhouse.workspace import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row int, spans int"


def test_each_stage_processes_injected_documents(spark, frame, small_tables):
    base_rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    benchmark_text = pq.read_table(f"{small_tables}/benchmark.parquet")["text"][
        0
    ].as_py()
    english_words = [
        word
        for row in base_rows
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    duplicate_text, contaminated_text, pii_text, null_id_text = (
        " ".join(english_words[start:8000:20]).lower() for start in range(4)
    )
    injected_docs = [
        (1001, None),
        (1002, "12 34 !!"),
        (1003, duplicate_text),
        (1003, duplicate_text),
        (1004, duplicate_text.upper()),
        (1005, f"{contaminated_text} {benchmark_text}"),
        (1006, f"{pii_text} ann@example.com"),
        (None, f"{null_id_text} " * 300),
    ]
    rows = [(*row.values(), "kept", 1, None) for row in base_rows]
    rows += [
        (doc_id, text, None, "planted", None, "kept", 1, None)
        for doc_id, text in injected_docs
    ]
    docs = frame(rows, DOCUMENT_SCHEMA)
    schema = docs.schema

    expected_ids_by_stage = [
        [None, 1003, 1003, 1004, 1005, 1006],
        [None, 1003, 1005, 1006],
        [None, 1003, 1006],
        [None, 1003, 1006],
    ]
    for (_, stage), expected_ids in zip(
        STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, small_tables))
        assert docs.schema == schema
        assert_rows(
            docs.filter("source = 'planted'").select("doc_id"),
            [(doc_id,) for doc_id in expected_ids],
        )
    assert_rows(docs.select("score", "row", "spans").distinct(), [("kept", 1, None)])
    assert_rows(
        docs.filter("doc_id = 1006").select("text", "n_chars"),
        [(f"{pii_text} [EMAIL]", len(pii_text) + 8)],
    )
    assert docs.count() > 0.8 * len(base_rows)

    digests = [
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in docs.collect()
    ]
    assert_rows(
        STAGES[-1][1](spark, docs, small_tables).select("doc_id", "decoded_sha256"),
        digests,
    )


def test_language_id_falls_back_to_documents_table_for_unlabelled_input(
    spark, small_tables
):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").filter(
        "n_chars > 200"
    )
    unlabelled_docs = docs.selectExpr("doc_id", "text", "string(NULL) AS lang")
    assert STAGES[0][1](spark, unlabelled_docs, small_tables).count() == docs.count()


def test_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents", "benchmark"):
        schema = pq.read_schema(f"{small_tables}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    assert_rows(run(spark, str(tmp_path)), [])
