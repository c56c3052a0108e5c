"""Small corpus fixtures for testing the text operators."""

import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Synthetic edge cases: empty text, no letters, unusual whitespace, non-BMP characters and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12345 !!! ---",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul straße",
    "no break\x0bvertical\x0cfeed\x1cseparator\x00null",
    "😀 astral 𝒳 letters 漢字 かな",
    "the " * 30_000,
    " ".join(
        random.Random(0).choices(
            ["alpha", "Beta,", "gamma.", "δέλτα", "omega\n"], k=70_000
        )
    ),
]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, small_tables):
    """Copy the smallest corpus tables to a temporary directory, appending the edge-case texts to ``documents``."""
    output_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(f"{small_tables}/documents.parquet")
    edge_cases = [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(edge_cases, docs.schema)]),
        output_dir / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_tables}/{name}.parquet", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    """Map each document id in ``corpus_dir`` to its text, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def documents_of(frame):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts: frame(enumerate(texts), "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
