"""Tests for quartile digests: agreement with a reference implementation and similarity after edits."""

import random

from pyspark.sql.functions import col, substring

from tests.comparison import assert_rows
from tests.llm.conftest import EDGE_CASE_TEXTS
from tillhouse.llm.quartile_digest import (
    HASH_MULTIPLIERS,
    TRIPLETS,
    digest_distance,
    digest_similarity,
    with_digest,
)


def reference_digest_body(text):
    data = bytes(4) + text.encode()
    counts = [0] * 256
    for end in range(4, len(data)):
        for (near_offset, far_offset), multiplier in zip(
            TRIPLETS, HASH_MULTIPLIERS.ravel().tolist()
        ):
            triplet = (
                (data[end] + 1) << 16
                | data[end - near_offset] << 8
                | data[end - far_offset]
            )
            counts[triplet * multiplier % 2**32 >> 24] += 1
    quartiles = sorted(counts)[63:192:64]
    return f"{int(''.join(str(sum(count > quartile for quartile in quartiles)) for count in counts), 4):0128x}"


def compute_similarities(frame, pairs):
    digests_df = with_digest(
        with_digest(frame(pairs, "a string, b string"), "a", "left"), "b", "right"
    )
    return (
        digests_df.select(digest_similarity(col("left"), col("right")))
        .toArrow()[0]
        .to_pylist()
    )


def test_digest_bodies_match_reference(documents_of):
    digests_df = with_digest(documents_of(EDGE_CASE_TEXTS)).select(
        "doc_id", substring("fingerprint", 9, 200)
    )
    assert_rows(
        digests_df,
        enumerate(reference_digest_body(text or "") for text in EDGE_CASE_TEXTS),
    )


def test_similarity_decreases_as_more_text_is_replaced(frame):
    text, replacement = (
        "".join(random.Random(seed).choices("abcdefghijklmnop  ", k=3000))
        for seed in (1, 2)
    )
    edits = [
        text[:prefix_length] + replacement[prefix_length:]
        for prefix_length in (3000, 2999, 2700, 2000, 0)
    ]
    without_common_triplets = replacement.upper().replace(" ", "_")
    scores = compute_similarities(
        frame, [(text, edited) for edited in [*edits, without_common_triplets]]
    )
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.9 and 0 <= scores[-1] < 0.2


def test_short_texts_are_similar_only_if_they_share_triplets(frame):
    pairs = [
        (None, ""),
        ("cat", "cat"),
        ("a grey cat", "a grey cap"),
        ("cat", "dog"),
        ("", "dog"),
    ]
    both_empty, identical, similar, different, one_empty = compute_similarities(
        frame, pairs
    )
    assert (
        both_empty == identical == 1 and similar > 0.4 and different == one_empty == 0
    )


def test_distance_is_null_for_null_or_malformed_digests(frame):
    input_df = frame(
        [(None, "00" * 68), ("zz", "00" * 68), ("ff" * 68, "00" * 68)],
        "a string, b string",
    )
    assert_rows(
        input_df.select(digest_distance(col("a"), col("b"))), [(None,), (None,), (416,)]
    )


def test_handles_duplicates_column_collisions_and_empty_input(frame):
    input_df = frame(
        [("same", 1, None)] * 2, "text string, fingerprint int, result int"
    )
    first, second = with_digest(input_df).collect()
    assert first == second and len(first.fingerprint) == 136 and len(first) == 3
    assert_rows(with_digest(input_df.limit(0)), [])
