"""Near-duplicate detection using SimHash and an exact Hamming distance search over vantage-point trees.

Fingerprints are deduplicated before the search, so any number of exact duplicates is searched as a single point.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import to_utf8_bytes, with_computed_columns
from tillhouse.llm.components import connected_components
from tillhouse.llm.vantage_tree import (
    FINGERPRINT_BITS,
    ShardTree,
    iter_close_pairs,
    label_components,
)
from tillhouse.operators.columns import column
from tillhouse.operators.distribution import (
    HASH_ENTRY_BYTES,
    as_lookup,
    broadcast_if_small,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 65_535
MIN_SHARD_SIZE = 256
MAX_SHARD_SIZE = 1_000_000
SAMPLE_PER_SHARD = 64
MAX_SAMPLE_SIZE = 1_000_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def with_simhash(
    documents: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` column, the bitwise majority of the XXH64 hashes of a text's shingles.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    treated as a single shingle. Null texts and texts without words get a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [_compute_fingerprint(value, shingle_words) for value in texts.to_pylist()]
        ]

    return with_computed_columns(
        documents, "fingerprint long", compute_fingerprints, to_utf8_bytes(text)
    )


def _partition_fingerprints(
    points: DataFrame, radius: int, max_shard_size: int, max_sample_size: int
) -> GroupedData:
    """Partition materialized, distinct fingerprints so that every pair within ``radius`` shares a group.

    The tree is fitted on a sample, but every fingerprint is routed through it. An oversized shard, such as a dense
    cluster that no vantage point can split, is hashed into buckets, with one group for each pair of buckets.
    """
    num_points = max(points.count(), 1)
    # Shards overlap: if each holds a fraction s of the points, there are about s ** (-4 / 3). Target two per partition.
    shard_fraction = (2 * get_shuffle_partitions(points.sparkSession)) ** -0.75
    shard_size = min(
        max_shard_size, max(MIN_SHARD_SIZE, int(shard_fraction * num_points))
    )
    stride = max(1, shard_size // SAMPLE_PER_SHARD, -(-num_points // max_sample_size))
    sample_df = points.select("fingerprint").filter(
        pmod(xxhash64("fingerprint"), lit(stride)) == 0
    )
    tree = ShardTree.fit(
        np.sort(sample_df.toArrow()["fingerprint"].to_numpy()),
        shard_size / stride,
        radius,
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_ids, fingerprints in tree.route(batch["fingerprint"].to_numpy()):
                yield pa.record_batch({"shard": shard_ids, "fingerprint": fingerprints})

    sharded_df = points.select("fingerprint").mapInArrow(
        assign_shards, "shard long, fingerprint long"
    )
    skewed_df = (
        sharded_df.groupBy("shard")
        .agg(ceil(count("*") / max_shard_size).alias("parts"))
        .filter("parts > 1")
    )
    return (
        sharded_df.join(
            broadcast_if_small(skewed_df, len(tree.inner) * HASH_ENTRY_BYTES),
            "shard",
            "left",
        )
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), parts) AS own",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(
            "shard",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "fingerprint",
        )
        .groupBy("shard", "low", "high")
    )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    max_shard_size: int = MAX_SHARD_SIZE,
    max_sample_size: int = MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Return all ``fingerprint`` pairs within ``max_distance`` bits, as ``left < right`` with their ``distance``.

    Nulls and duplicates are ignored. Each task holds at most about twice ``max_shard_size`` fingerprints, and the
    shard tree is fitted on at most about ``max_sample_size``. Neither limit affects the result.
    """

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        left, right = map(np.concatenate, zip(*iter_close_pairs(points, max_distance)))
        return pa.table({"left": points[left], "right": points[right]})

    distinct_df = materialize(
        fingerprints.select("fingerprint").dropna().distinct(), "points"
    )
    shards = _partition_fingerprints(
        distinct_df, max_distance, max_shard_size, max_sample_size
    )
    pairs_df = shards.applyInArrow(find_shard_pairs, "left long, right long")
    return pairs_df.distinct().withColumn("distance", expr("bit_count(left ^ right)"))


def _document_identity(key: str, text: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate IDs and sorts by ID, nulls last."""
    text_hash = xxhash64(column(text))
    return struct(
        column(key).isNull().alias("no_id"),
        column(key).alias("id"),
        text_hash.alias("hash"),
    )


def _with_group_representative(
    documents: DataFrame,
    key: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    max_shard_size: int,
) -> DataFrame:
    """Return each document's ``identity``, ``fingerprint`` and the minimum identity in its component (``first``)."""

    def build_spanning_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = points[label_components(points, max_distance)]
        return pa.table(
            {"left": roots[roots != points], "right": points[roots != points]}
        )

    texts_df = documents.select(
        _document_identity(key, text).alias("identity"), column(text).alias("text")
    )
    hashed_df = materialize(
        with_simhash(texts_df, "text", shingle_words).drop("text"), "fingerprints"
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("identity").alias("own_first")),
        "points",
    )
    shards = _partition_fingerprints(
        distinct_df, max_distance, max_shard_size, MAX_SAMPLE_SIZE
    )
    edges_df = shards.applyInArrow(build_spanning_edges, "left long, right long")
    nodes_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    min_ids_df = (
        nodes_df.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("own_first").alias("first"))
    )
    groups_df = distinct_df.join(
        nodes_df.join(as_lookup(min_ids_df), "component"), "fingerprint", "left"
    )
    groups_df = materialize(
        groups_df.select("fingerprint", coalesce("first", "own_first").alias("first")),
        "groups",
    )
    return hashed_df.join(groups_df, "fingerprint")


def find_near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Group near-duplicates and return the ``key``, ``fingerprint`` and ``component_id`` of every input row.

    Documents are connected if their fingerprints differ by at most ``max_distance`` bits. Each connected component is
    labelled with its smallest ID. A shard emits at most one edge per fingerprint, enough to preserve connectivity.

    Null and empty texts share fingerprint zero and are matched like any other text. Duplicate rows are preserved.
    Documents with null IDs are matched too, but ``component_id`` is null only if every ID in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    grouped_df = _with_group_representative(
        documents, key, text, shingle_words, max_distance, max_shard_size
    )
    return grouped_df.select(
        col("identity.id").alias(key),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Deduplicate documents, keeping one full row per group found by ``find_near_duplicate_groups``.

    Keeps the row with the smallest ID (nulls last) and breaks ties by text hash. If that row is duplicated, one copy
    is kept. Texts are not shuffled as long as the list of documents to drop is small enough to broadcast.
    """
    grouped_df = _with_group_representative(
        documents, key, text, shingle_words, max_distance, max_shard_size
    )
    counts_df = grouped_df.groupBy(
        "identity", expr("identity = first").alias("stays")
    ).count()
    duplicates_df = materialize(counts_df.filter("NOT stays OR count > 1"), "surplus")
    entry_bytes = 2 * HASH_ENTRY_BYTES + octet_length(col("identity").cast("string"))
    size_bytes, num_duplicated_representatives = duplicates_df.agg(
        F.sum(entry_bytes), count_if("stays")
    ).first()

    def filter_by_identity(lookup_df: DataFrame, how: str) -> DataFrame:
        identities_df = broadcast_if_small(
            lookup_df.select("identity"), size_bytes or 0
        )
        return documents.join(
            identities_df,
            _document_identity(key, text) == identities_df["identity"],
            how,
        )

    unique_df = filter_by_identity(duplicates_df, "left_anti")
    if not num_duplicated_representatives:
        return unique_df
    return unique_df.union(
        filter_by_identity(duplicates_df.filter("stays"), "left_semi").dropDuplicates(
            [key, text]
        )
    )
