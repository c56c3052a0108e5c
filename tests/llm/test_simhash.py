"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.comparison import assert_rows
from tillhouse.llm.components import connected_components
from tillhouse.llm.jobs import simhash_components
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_pairs,
)
from tillhouse.llm.vantage_tree import ShardTree, iter_close_pairs, hamming_distance


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints, radius):
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                node_hash = fingerprints[node]
                stack += [
                    other
                    for other, value in fingerprints.items()
                    if (node_hash ^ value).bit_count() <= radius
                ]
    return component_ids


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints with near duplicates, plus a dense cluster that few vantage points can split."""
    rng = random.Random(seed)
    points = [rng.getrandbits(64) for _ in range(700)]
    points += [
        point ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for point in points
    ]
    points += [points[0] ^ low_bits for low_bits in range(300)]
    return np.unique(np.array(points, np.uint64).view(np.int64))


def brute_force_pairs(points, radius):
    distances = hamming_distance(points[:, None], points)
    return [
        (points[i], points[j], distances[i, j])
        for i, j in np.argwhere(np.triu(distances <= radius, 1))
    ]


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in corpus_texts.items()
    }
    component_ids = reference_components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows(simhash_components(spark, corpus_dir), expected)


def test_groups_transitive_near_duplicates_across_shards(documents_of):
    rng = random.Random(1)
    words = [f"w{rng.random()}" for _ in range(600)]
    texts = [" ".join(words[start : start + 400]) for start in range(150)]
    component_ids = reference_components(
        dict(enumerate(map(plain_fingerprint, texts))), 2
    )
    assert 1 < len(set(component_ids.values())) < 75
    groups_df = find_near_duplicate_groups(documents_of(texts), max_shard_size=16)
    assert_rows(groups_df.drop("fingerprint"), component_ids.items())


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_vantage_tree_pairs_match_brute_force(radius):
    points = generate_clustered_fingerprints(radius)
    pairs = {
        (points[i], points[j])
        for left, right in iter_close_pairs(points, radius)
        for i, j in zip(left, right)
    }
    assert pairs == {
        (left, right) for left, right, _ in brute_force_pairs(points, radius)
    }


def test_sharding_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    shards = np.concatenate(
        [shard for shard, _ in ShardTree.fit(points[:5000], 50, 2).route(points)]
    )
    assert (np.bincount(shards) ** 2).sum() < len(points) ** 2 / 15


@pytest.mark.parametrize("max_sample_size", [10_000, 3])
def test_pairs_are_exact_regardless_of_sample_and_shard_size(frame, max_sample_size):
    points = generate_clustered_fingerprints(7)
    input_df = frame(
        [(value,) for value in [*points.tolist(), None, int(points[0])]],
        "fingerprint long",
    )
    assert_rows(
        find_near_pairs(input_df, max_shard_size=100, max_sample_size=max_sample_size),
        brute_force_pairs(points, 2),
    )


def test_connected_components_of_path_and_star_graphs(frame):
    edges = [(node, node + 1) for node in range(40)] + [
        (500, leaf) for leaf in range(100, 300)
    ]
    component_sizes_df = (
        connected_components(frame(edges, "left long, right long"))
        .groupBy("component")
        .count()
    )
    assert_rows(component_sizes_df.select("count"), [(41,), (201,)])


def test_handles_null_ids_duplicates_and_column_collisions(frame):
    rows = [
        (None, "a b c", 1),
        (5, "A b c", 2),
        (5, "A b c", 2),
        (7, None, 3),
        (8, "", 4),
        (None, "alone", 5),
    ]
    documents_df = frame(rows, "doc_id long, text string, identity int")
    groups_df = find_near_duplicate_groups(documents_df).drop("fingerprint")
    assert_rows(groups_df, [(None, 5), (5, 5), (5, 5), (7, 7), (8, 7), (None, None)])
    assert_rows(drop_near_duplicates(documents_df), [rows[1], rows[3], rows[5]])


def test_handles_empty_input(documents_of):
    assert_rows(find_near_duplicate_groups(documents_of([])), [])
