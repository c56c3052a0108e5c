"""Byte-level BPE encoding and decoding with a given rank table.

Each pre-tokenized piece has a segment tree over its byte positions. A leaf stores the rank of the pair starting at
that position, with the position in its low bits, so the root is the leftmost lowest-ranked pair. A merge updates three
leaves, each in logarithmic time. Short pieces of similar length are merged in vectorized batches, one row per piece.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.batches import to_list_array, to_utf8_bytes, with_computed_columns
from tillhouse.operators.columns import column
from tillhouse.sources.storage import Folder

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_RANK = (1 << 31) - 1
POSITION_BITS = 32
MAX_CACHED_PIECES = 250_000
LONG_PIECE_BYTES = 128
POSITIONS_PER_BATCH = 1 << 16


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file (one base64 token and its rank per line) from any filesystem Spark supports."""
    folder, separator, filename = str(path).rpartition("/")
    lines = Folder(spark, folder + separator or ".").read_text(filename).splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


class _MinSegmentTrees:
    """One min segment tree per row of ``ranks``, rooted at node 1. The row width must be a power of two."""

    def __init__(self, ranks: np.ndarray):
        num_rows, self.width = ranks.shape
        nodes = np.empty((num_rows, 2 * self.width), np.int64)
        nodes[:, self.width :] = ranks << POSITION_BITS | np.arange(self.width)
        size = self.width
        while size > 1:
            nodes[:, size // 2 : size] = np.minimum(
                nodes[:, size : 2 * size : 2], nodes[:, size + 1 : 2 * size : 2]
            )
            size //= 2
        self.nodes = nodes.ravel()
        self.levels = np.arange(self.width.bit_length())[:, None]

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank in each row and its leftmost position."""
        return np.divmod(self.nodes[rows * (2 * self.width) + 1], 1 << POSITION_BITS)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row, then recompute its ancestors as a running minimum over the leaf and path siblings."""
        path = rows * (2 * self.width) + ((self.width + positions) >> self.levels)
        values = np.empty_like(path)
        values[0] = ranks << POSITION_BITS | positions
        values[1:] = self.nodes[path[:-1] ^ 1]
        self.nodes[path] = np.minimum.accumulate(values)


class _Encoder:
    """Per-task BPE encoder with a bounded cache of encoded pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a rank for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << POSITION_BITS | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pairs, self.merged = np.array(
            [*merges, (np.iinfo(np.int64).max, NO_RANK)]
        ).T.copy()
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        pieces_per_text = [
            self.pattern.findall(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        if len(self.known) > MAX_CACHED_PIECES:
            self.known.clear()
        self._learn(set(chain.from_iterable(pieces_per_text)).difference(self.known))
        packed = [
            b"".join(map(self.known.__getitem__, pieces)) for pieces in pieces_per_text
        ]
        return [
            to_list_array(
                np.frombuffer(b"".join(packed), "<i4"),
                [len(ids) // 4 for ids in packed],
            )
        ]

    def _learn(self, pieces: set[str]) -> None:
        pieces_by_width = defaultdict(list)
        for piece in pieces:
            piece_bytes = piece.encode()
            if piece_bytes in self.ranks:
                self.known[piece] = self.ranks[piece_bytes].to_bytes(4, "little")
            elif len(piece_bytes) >= LONG_PIECE_BYTES:
                self.known[piece] = np.fromiter(
                    self._merge_alone(piece_bytes), "<i4"
                ).tobytes()
            else:
                pieces_by_width[max(2, 1 << len(piece_bytes).bit_length())].append(
                    piece
                )
        for width, bucket in pieces_by_width.items():
            for batch in batched(bucket, POSITIONS_PER_BATCH // width):
                tokens = self._merge([piece.encode() for piece in batch], width)
                is_token = tokens != NO_RANK
                packed = tokens[is_token].astype("<i4").tobytes()
                ends = (4 * is_token.sum(axis=1).cumsum()).tolist()
                self.known.update(
                    zip(
                        batch,
                        (packed[start:end] for start, end in zip([0, *ends], ends)),
                    )
                )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << POSITION_BITS | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], NO_RANK)

    def _merge(self, pieces: Sequence[bytes], width: int) -> np.ndarray:
        """Return one row per piece, with each token id at its starting byte offset and ``NO_RANK`` elsewhere.

        Pieces must be shorter than ``width``. The active positions in a row form a circular linked list, where
        padding prevents the last token from pairing with the first.
        """
        grid = np.full((len(pieces), width), NO_RANK)
        in_piece = (
            np.arange(width) < np.array([len(piece) for piece in pieces])[:, None]
        )
        grid[in_piece] = self.byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
        trees = _MinSegmentTrees(self._pair_ranks(grid, np.roll(grid, -1, axis=1)))
        indices = np.arange(grid.size).reshape(grid.shape)
        tokens = grid.ravel()
        next_pos = np.roll(indices, -1, 1).ravel()
        prev_pos = np.roll(indices, 1, 1).ravel()

        rows = np.arange(len(pieces))
        while len(rows):
            ranks, positions = trees.lowest(rows)
            mergeable = ranks != NO_RANK
            rows = rows[mergeable]
            ranks = ranks[mergeable]
            positions = positions[mergeable]
            row_starts = rows * width
            left = row_starts + positions
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            tokens[left], tokens[right] = ranks, NO_RANK
            next_pos[left], prev_pos[after] = after, left
            trees.update(rows, right - row_starts, NO_RANK)
            trees.update(rows, positions, self._pair_ranks(ranks, tokens[after]))
            trees.update(
                rows, before - row_starts, self._pair_ranks(tokens[before], ranks)
            )
        return grid

    def _merge_alone(self, piece: bytes) -> Iterator[int]:
        """Yield the token ids of one long piece. For a single row, Python lists are ten times as fast as arrays."""
        width = 1 << len(piece).bit_length()
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))

        def get_pair_rank(start: int) -> int:
            middle = next_pos[start]
            return (
                self.ranks.get(piece[start : next_pos[middle]], NO_RANK)
                if middle < len(piece)
                else NO_RANK
            )

        def update(position: int, rank: int) -> None:
            node = width + position
            tree[node] = rank << POSITION_BITS | position
            while node > 1 and tree[node >> 1] != (
                minimum := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = minimum

        tree = _MinSegmentTrees(
            np.array([list(map(get_pair_rank, range(width)))])
        ).nodes.tolist()
        while tree[1] >> POSITION_BITS != NO_RANK:
            left = tree[1] % (1 << POSITION_BITS)
            right = next_pos[left]
            after = next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            update(right, NO_RANK)
            update(left, get_pair_rank(left))
            if left:
                update(prev_pos[left], get_pair_rank(prev_pos[left]))
        start = 0
        while start < len(piece):
            yield self.ranks[piece[start : next_pos[start]]]
            start = next_pos[start]


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _decode_batch(table: pa.Array, lists: pa.Array) -> list[pa.Array]:
    ids = lists.flatten().fill_null(-1).to_numpy()
    tokens = table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(table))))
    decoded = pc.binary_join(
        to_list_array(tokens, lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return [pc.if_else(lists.is_valid(), decoded, None)]


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode each text in full into a ``token_ids`` column, replacing any existing column with that name.

    Each match of ``pattern`` is encoded independently: as a single token if it is in the vocabulary, otherwise by
    merging the lowest-ranked pair (leftmost on ties) until no merges remain. There are no special tokens. Null and
    empty texts produce empty arrays. Rows are independent, so duplicates are kept and empty input gives empty output.
    """
    return with_computed_columns(
        documents, "token_ids array<int>", _Encoder(ranks, pattern), to_utf8_bytes(text)
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a binary ``decoded`` column, replacing any existing column with that name.

    An empty array decodes to empty bytes. The result is null if the array is null or contains a null or unknown id.
    """
    ids = column(token_ids).cast("array<int>")
    return with_computed_columns(
        df, "decoded binary", partial(_decode_batch, _build_token_table(ranks)), ids
    )


def round_trip(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    encoder = _Encoder(ranks, pattern)
    table = _build_token_table(ranks)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        encoded = encoder(texts)
        return encoded + _decode_batch(table, *encoded)

    return with_computed_columns(
        documents,
        "token_ids array<int>, decoded binary",
        encode_and_decode,
        to_utf8_bytes(text),
    )
