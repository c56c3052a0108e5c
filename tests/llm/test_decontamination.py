"""Test inverted-index phrase search against a sliding-window reference implementation."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq

from tests.comparison import assert_rows
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    build_index,
    find_phrases,
    build_item_windows,
    with_contamination,
)
from tillhouse.llm.jobs import benchmark_overlap
from tillhouse.operators import distribution
from tillhouse.workspace import materialize

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(texts, items, window_words):
    """Yield the word count, matched word count and matching benchmark item ids for each text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
            item_ids_by_window[words[start : start + window_words]].add(item_id)
    for text in texts:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(matched_ids)


def test_job_matches_sliding_window_reference(spark, corpus_dir, corpus_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            corpus_texts, reference_overlap(corpus_texts.values(), items, 10)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, corpus_dir).drop("n_near_items"), expected)


def test_handles_frequent_words_and_short_items_without_broadcast(
    frame, documents_of, monkeypatch, set_options
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_BYTES", -1)
    set_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "A,", "b", "É", "é", "7"], k=rng.randrange(90)))
        for _ in range(60)
    ]
    items = [
        (i % 15, " ".join(rng.choices(["a", "B", "É", "7"], k=2 + i % 7)))
        for i in range(20)
    ]
    texts.append("a " * 5000)
    items += [(20, "7"), (21, None), (22, "..."), (23, "a a a a a a")]
    result = with_contamination(
        documents_of(texts), frame(items, BENCHMARK_SCHEMA), window_words=4
    )
    expected = [
        (doc_id, *overlap)
        for doc_id, overlap in enumerate(reference_overlap(texts, items, 4))
    ]
    assert_rows(result.select("doc_id", "n_words", "n_hit", "items"), expected)


def test_proximity_matches_report_term_shift(frame, documents_of):
    texts = [
        "rare b c",
        "x rare b x c",
        "x x rare x x b c",
        "x x x rare b x x x c",
        "b c b c",
    ]
    matches = find_phrases(
        build_index(documents_of(texts)),
        build_item_windows(frame([(1, "rare b c")], BENCHMARK_SCHEMA), 10),
        slop=2,
    )
    assert_rows(
        matches.select("start", "words", "shift"), [(0, 3, 0), (1, 3, 1), (2, 3, 2)]
    )


def test_handles_null_ids_duplicate_ids_and_column_collisions(frame):
    rows = [
        (1, "big cat", "x"),
        (1, "big cat", "x"),
        (1, "big red cat", "y"),
        (None, "dog", "z"),
        (None, None, None),
    ]
    docs = frame(
        [(*row, -1) for row in rows],
        "doc_id long, text string, document string, n_hit int",
    )
    result = with_contamination(
        docs,
        frame([(4, "Big, cat!"), (4, "Big, cat!"), (None, "dog")], BENCHMARK_SCHEMA),
    )
    expected = [("x", 2, [4], [])] * 2 + [
        ("y", 0, [], [4]),
        ("z", 1, [], []),
        (None, 0, [], []),
    ]
    assert_rows(result.select("document", "n_hit", "items", "near_items"), expected)


def test_handles_empty_benchmark_or_corpus(frame, documents_of):
    assert_rows(
        with_contamination(documents_of(["a b"]), frame([], BENCHMARK_SCHEMA)).select(
            "contaminated"
        ),
        [(False,)],
    )
    assert_rows(
        with_contamination(documents_of([]), frame([(1, "a")], BENCHMARK_SCHEMA)), []
    )


def test_prefilters_index_with_semi_join_when_phrases_exceed_broadcast_limit(
    frame, documents_of, monkeypatch, set_options, capsys
):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    monkeypatch.setattr(
        distribution, "MAX_BROADCAST_BYTES", 50 * distribution.HASH_ENTRY_BYTES
    )
    set_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    items = [
        (item_id, " ".join(rng.choices("abcdefghijklmnopqrst", k=30)))
        for item_id in range(20)
    ]
    texts = [
        f"before {text[:length]} after"
        for (_, text), length in zip(items, range(1, 60, 3))
    ]
    result = with_contamination(documents_of(texts), frame(items, BENCHMARK_SCHEMA))

    expected = [
        (doc_id, *overlap)
        for doc_id, overlap in enumerate(reference_overlap(texts, items, 10))
    ]
    assert_rows(result.select("doc_id", "n_words", "n_hit", "items"), expected)
    joins_on_term = set(
        re.findall(
            r"(\w+Join) \[term#\w+\], \[term#\w+\], (LeftSemi|Inner)",
            capsys.readouterr().out,
        )
    )
    assert joins_on_term == {
        ("BroadcastHashJoin", "LeftSemi"),
        ("SortMergeJoin", "Inner"),
    }
