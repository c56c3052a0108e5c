"""Locality-sensitive text digests based on TLSH (Oliver, Cheng and Chen, 2013).

Byte triplets from a five-byte sliding window are hashed into buckets. The digest is a four-byte header followed by
the quartile of each bucket's count. The header holds a checksum, the log-scaled text length, and the quartile ratios
Q1/Q3 and Q2/Q3. A small edit changes the quartile of only a few buckets.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, when

from tillhouse.llm.batches import to_utf8_bytes, with_computed_columns

BUCKETS = 256
HEADER_BYTES = 4
DIGEST_BYTES = HEADER_BYTES + BUCKETS // 4
WINDOW_BYTES = 5
CHUNK_BYTES = 1 << 15
LENGTH_STEP = 1.5
RATIO_STEPS = 16

# Each triplet is the current byte plus two earlier bytes at these backward offsets, and has its own odd multiplier.
TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
HASH_MULTIPLIERS = np.array(
    [
        [0x9E3779B1],
        [0x85EBCA77],
        [0xC2B2AE3D],
        [0x27D4EB2F],
        [0x165667B1],
        [0xCC9E2D51],
    ],
    np.uint32,
)

# Distance penalties: per bucket, indexed by quartile difference, and per header byte, with a cap for each byte.
QUARTILE_PENALTIES = np.array([0, 1, 2, 6], np.uint8)
HEADER_STEP_PENALTIES = np.array([1, 12, 2, 2])
HEADER_PENALTY_LIMITS = np.array([1, 120, 16, 16])
# The expected distance between digests with independent quartiles is 416. Anything higher is equally unrelated.
MAX_DIGEST_DISTANCE = 416

_SHIFTS = np.array([6, 4, 2, 0], np.uint8)


def _count_buckets(text: bytes) -> np.ndarray:
    """Count byte triplets per hash bucket. The text is left-padded with zeros so that every byte ends a window."""
    padded = np.frombuffer(bytes(WINDOW_BYTES - 1) + text, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), CHUNK_BYTES):
        low_bytes = padded[start : start + CHUNK_BYTES + WINDOW_BYTES - 1].astype(
            np.uint32
        )
        middle_bytes = low_bytes << 8
        keys = np.empty((len(TRIPLETS), len(low_bytes) - WINDOW_BYTES + 1), np.uint32)
        for row, (near, far) in zip(keys, TRIPLETS):
            np.bitwise_or(
                middle_bytes[WINDOW_BYTES - 1 - near : -near],
                low_bytes[WINDOW_BYTES - 1 - far : -far],
                out=row,
            )
        keys |= (low_bytes[WINDOW_BYTES - 1 :] + 1) << 16
        keys *= HASH_MULTIPLIERS
        keys >>= 24
        counts += np.bincount(keys.ravel(), minlength=BUCKETS)
    return counts


def _compute_digests(texts: list[bytes]) -> list[str]:
    counts = np.array([_count_buckets(text) for text in texts]).reshape(-1, BUCKETS)
    quartiles = np.sort(counts, axis=1)[
        :, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]
    ]
    levels = sum(
        (counts > quartile[:, None]).astype(np.uint8) for quartile in quartiles.T
    )
    body = np.bitwise_or.reduce(levels.reshape(-1, BUCKETS // 4, 4) << _SHIFTS, axis=2)
    checksums = [zlib.crc32(text) & 0xFF for text in texts]
    log_lengths = np.log1p([len(text) for text in texts]) // np.log(LENGTH_STEP)
    ratios = RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return [
        digest.tobytes().hex()
        for digest in np.column_stack([checksums, log_lengths, ratios, body]).astype(
            np.uint8
        )
    ]


def _unpack_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw_bytes = bytes.fromhex(
        "".join(digests.fill_null("00" * DIGEST_BYTES).to_pylist())
    )
    packed = np.frombuffer(raw_bytes, np.uint8).reshape(-1, DIGEST_BYTES)
    levels = packed[:, HEADER_BYTES:, None] >> _SHIFTS & 3
    return packed[:, :HEADER_BYTES].astype(np.int32), levels.reshape(
        -1, BUCKETS
    ).astype(np.int8)


def _compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    (left_header, left_levels), (right_header, right_levels) = _unpack_digests(
        left
    ), _unpack_digests(right)
    header_penalties = np.minimum(
        np.abs(left_header - right_header) * HEADER_STEP_PENALTIES,
        HEADER_PENALTY_LIMITS,
    )
    body_distances = QUARTILE_PENALTIES[np.abs(left_levels - right_levels)].sum(
        axis=1, dtype=np.int64
    )
    # Short texts leave most buckets empty. Shared empty buckets carry no signal, so normalize by the nonzero count.
    expected_nonzero = 3 * BUCKETS // 4
    num_nonzero = np.clip(
        np.count_nonzero(left_levels | right_levels, axis=1), 1, expected_nonzero
    )
    distances = np.minimum(
        header_penalties.sum(axis=1) + body_distances * expected_nonzero // num_nonzero,
        MAX_DIGEST_DISTANCE,
    )
    return pa.array(
        distances, pa.int32(), mask=np.array(left.is_null()) | np.array(right.is_null())
    )


def with_digest(
    documents: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with the digest of each full text as a 136-character hex string.

    Identical texts have identical digests, and null is treated as an empty string. There is no minimum or maximum
    text length. Rows are processed independently, so duplicates are preserved and empty input produces empty output.
    """
    return with_computed_columns(
        documents,
        f"`{output_col}` string",
        lambda texts: [_compute_digests(texts.to_pylist())],
        to_utf8_bytes(text_col),
    )


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DIGEST_DISTANCE`` (unrelated).

    The result is null if either digest is null or malformed.
    """
    validated = (
        when(digest.rlike(rf"\A[0-9a-f]{{{2 * DIGEST_BYTES}}}\z"), digest)
        for digest in (left, right)
    )
    return arrow_udf(_compute_distances, "int")(*validated)


def digest_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical)."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE
