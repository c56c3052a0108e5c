"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of each order. The
weights are bucketed by the longest context seen in training and its log2 frequency. They are fitted by
expectation-maximisation on a held-out (deleted) split of the training texts, using counts from the rest (kept).

Counts stay distributed. The corpus is split into blocks, and each block's distinct n-grams and local counts are
partitioned by hash range. Each range sums the counts and returns the totals to every block in request order. Even the
most frequent n-gram therefore costs one entry per block, and no n-gram is pruned. N-grams are 64-bit hashes, and
numeric arrays are packed into binary values, which Spark shuffles as opaque bytes.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillhouse.llm.batches import to_list_array, split_words, text_or_empty
from tillhouse.operators.columns import column
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import materialize, shuffles_released

KEPT, DELETED, UNSEEN = range(3)
MAX_ORDER = 3
FREQUENCY_STEPS = 48
BLOCK_BYTES = 6 << 20
NGRAMS_PER_RANGE = 1_000_000
TOKENS_AT_ONCE = 1 << 18
EM_ROUNDS = 100
PRIOR_TOKENS = 2.0
LARGE_COUNT = 255
# Rows can be several megabytes, so the Parquet writer must check the page size after every row.
PACKED_PARQUET = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

# Words never contain whitespace, so these sentinels are distinct from any real word.
START, END = (
    np.uint64(xxhash.xxh64_intdigest(marker)) for marker in (b" start", b" end")
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _CorpusStats(NamedTuple):
    """Text, token and distinct token counts for a training set."""

    texts: int
    tokens: int
    distinct_tokens: int


def _pack(values: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Pack an array into consecutive binary values, with ``sizes[i]`` elements in value ``i``."""
    offsets = (np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack counts as single bytes, since most are small. Large counts get a sentinel and are stored separately."""
    large = np.flatnonzero(counts >= LARGE_COUNT)
    large_sizes = np.diff(large.searchsorted(np.cumsum(sizes)), prepend=0)
    parts = _pack(np.minimum(counts, LARGE_COUNT).astype(np.uint8), sizes), _pack(
        counts[large], large_sizes
    )
    return pa.StructArray.from_arrays(parts, ["small", "large"])


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    small, large = packed.flatten()
    counts = _unpack(small, np.uint8).astype(np.int64)
    counts[counts == LARGE_COUNT] = _unpack(large, np.int64)
    return counts


def _encode_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Encode texts with the same role as one row, with tokens stored as ``codes`` indexing a hashed ``vocabulary``.

    Codes are byte-shuffled: all first bytes, then all second bytes, and so on. Most are small, so this compresses well.
    """
    words = split_words(pc.ascii_lower(texts["text"]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.vocabulary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    lengths = np.bincount(words.owners, minlength=len(texts))
    codes = np.insert(words.codes, np.cumsum(lengths), len(hashes))
    return pa.record_batch(
        {
            "role": texts["role"][:1],
            "keys": to_list_array(texts["key"], [len(texts)]),
            "lengths": to_list_array(lengths + 1, [len(texts)]),
            "vocabulary": pa.array([np.append(hashes, END).tobytes()]),
            "codes": pa.array(
                [codes.view(np.uint8).reshape(-1, codes.itemsize).T.tobytes()]
            ),
        }
    )


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer texts by role and encode them in blocks of about ``BLOCK_BYTES``."""
    buffers = defaultdict(list)
    for batch in batches:
        for role in pc.unique(batch["role"]).to_pylist():
            buffers[role].append(batch.filter(pc.equal(batch["role"], role)))
            if sum(part.nbytes for part in buffers[role]) >= BLOCK_BYTES:
                yield _encode_block(pa.concat_batches(buffers.pop(role)))
    for parts in buffers.values():
        yield _encode_block(pa.concat_batches(parts))


def _lag_tokens(values: np.ndarray, starts: np.ndarray, fill_value: int) -> np.ndarray:
    """Return the previous token's value, or ``fill_value`` for the first token of each text."""
    shifted = np.roll(values, 1)
    shifted[starts] = fill_value
    return shifted


class _Block:
    """Tokens decoded from a single block row."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.lengths = pc.list_flatten(row["lengths"]).to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        codes = (
            np.column_stack(_unpack(row["codes"], np.uint8).reshape(4, -1))
            .ravel()
            .view(np.int32)
        )
        self.tokens = _unpack(row["vocabulary"], np.uint64)[codes]

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        hashes = self.tokens
        for _ in range(1, order):
            context = _lag_tokens(hashes, self.starts, START) * _MULTIPLIER
            hashes = (context ^ context >> 32) * _MULTIPLIER + self.tokens
        return hashes

    def counts(self, responses: pa.Table, field: str) -> list[np.ndarray]:
        """Return, for each order, the corpus count of the n-gram ending at each token."""
        result = []
        for order in sorted(pc.unique(responses["order"]).to_pylist()):
            order_rows = (
                responses.select(["range", field])
                .filter(pc.equal(responses["order"], order))
                .sort_by("range")
            )
            result.append(
                _unpack_counts(order_rows[field])[
                    np.unique(self.ngrams(order), return_inverse=True)[1]
                ]
            )
        return result

    def estimates(
        self, counts: list[np.ndarray], stats: _CorpusStats
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each token's bucket and probability estimates (uniform first, then by increasing order), in chunks.

        The context count is the count of the (n-1)-gram ending at the previous token.
        """
        context_counts = [np.broadcast_to(stats.tokens, len(self.tokens))]
        context_counts += [
            _lag_tokens(lower_order, self.starts, stats.texts)
            for lower_order in counts[:-1]
        ]
        for start in range(0, len(self.tokens), TOKENS_AT_ONCE):
            chunk = slice(start, start + TOKENS_AT_ONCE)
            buckets = np.zeros(len(self.tokens[chunk]), np.int64)
            estimates = [np.full(len(buckets), 1 / (stats.distinct_tokens + 1))]
            for order, (count, context_count) in enumerate(
                zip(counts, context_counts), 1
            ):
                estimates.append(count[chunk] / np.maximum(context_count[chunk], 1))
                step = (
                    np.minimum(np.frexp(context_count[chunk])[1], FREQUENCY_STEPS - 1)
                    if order > 1
                    else 0
                )
                buckets = np.where(
                    context_count[chunk] > 0, order * FREQUENCY_STEPS + step, buckets
                )
            yield buckets, np.array(estimates)


def _build_count_requests(
    order: int, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request row per block and hash range, with its sorted distinct n-grams and their local counts."""
    for batch in batches:
        for row in range(len(batch)):
            ngrams, counts = np.unique(
                _Block(batch.slice(row, 1)).ngrams(order), return_counts=True
            )
            range_ids, sizes = np.unique(
                (ngrams >> 32) * np.uint64(ranges) >> 32, return_counts=True
            )
            metadata = {
                name: pa.repeat(batch[name][row], len(sizes))
                for name in ("block", "role")
            }
            payload = {
                "ngrams": _pack(ngrams, sizes),
                "counts": _pack_counts(counts, sizes),
            }
            yield pa.record_batch(
                {**metadata, "range": range_ids.view(np.int64), **payload}
            )


def _build_count_responses(asked: pa.Table) -> pa.Table:
    """Return each block's n-gram training counts for one hash range, plus kept-split counts for deleted blocks.

    The first response row also holds the number of distinct n-grams in the training set and in the kept split.
    """
    sizes = pc.binary_length(asked["ngrams"]).to_numpy() // END.itemsize
    roles = asked["role"].to_numpy()
    entry_roles = np.repeat(roles, sizes)
    counts = _unpack_counts(asked["counts"])
    ngram_indices = np.unique(_unpack(asked["ngrams"], np.uint64), return_inverse=True)[
        1
    ]
    training_counts = np.bincount(
        ngram_indices, counts * (entry_roles != UNSEEN)
    ).astype(np.int64)
    kept_counts = np.bincount(ngram_indices, counts * (entry_roles == KEPT)).astype(
        np.int64
    )
    is_first = np.arange(len(asked)) == 0
    responses = {
        "training": _pack_counts(training_counts[ngram_indices], sizes),
        "kept": _pack_counts(
            kept_counts[ngram_indices[entry_roles == DELETED]],
            sizes * (roles == DELETED),
        ),
        "distinct_training": is_first * np.count_nonzero(training_counts),
        "distinct_kept": is_first * np.count_nonzero(kept_counts),
    }
    return pa.table(
        {**{name: asked[name] for name in ("block", "role", "range")}, **responses}
    )


def _compute_corpus_counts(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    key_fields = "block long, role byte, range long"
    counts_type = "struct<small: binary, large: binary>"
    requests = blocks.drop("keys").mapInArrow(
        partial(_build_count_requests, order, ranges),
        f"{key_fields}, ngrams binary, counts {counts_type}",
    )
    responses = requests.groupBy("range").applyInArrow(
        _build_count_responses,
        f"{key_fields}, training {counts_type}, kept {counts_type}, distinct_training long, distinct_kept long",
    )
    with shuffles_released(blocks.sparkSession):
        return materialize(responses, "ngram_counts", PACKED_PARQUET).withColumn(
            "order", lit(order)
        )


def mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit the weights that maximise held-out likelihood, with one row per component and one column per bucket.

    Column ``i`` of ``estimates`` represents ``tokens[i]`` tokens in ``buckets[i]``. Orders whose context is unseen in
    a bucket get zero weight. The others share a pseudocount of ``PRIOR_TOKENS``, which keeps their weights positive.
    """
    num_components = len(estimates)
    usable = (
        np.arange(num_components)[:, None]
        <= np.arange(num_components * FREQUENCY_STEPS) // FREQUENCY_STEPS
    )
    weights = prior = usable / usable.sum(axis=0)
    for _ in range(EM_ROUNDS):
        weighted_probs = weights[:, buckets] * estimates
        soft_counts = weighted_probs * (tokens / weighted_probs.sum(axis=0))
        expected = (
            np.array([np.bincount(buckets, row, prior.shape[1]) for row in soft_counts])
            + PRIOR_TOKENS * prior
        )
        weights = expected / expected.sum(axis=0)
    return weights


def _learn_weights(
    blocks: DataFrame, responses: DataFrame, order: int, kept: _CorpusStats
) -> np.ndarray:
    """Fit the interpolation weights on all tokens in the deleted split.

    Tokens are grouped into cells by bucket and the log2 bin of each estimate, and each cell uses its mean estimates.
    The number of cells is bounded regardless of corpus size, so EM iterations need no further passes over the corpus.
    """
    cols = [f"estimate_{i}" for i in range(order + 1)]

    def sum_by_cell(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _Block(row)
        partial_sums = []
        for buckets, estimates in block.estimates(
            block.counts(block_responses, "kept"), kept
        ):
            exponents = np.where(estimates[1:] > 0, 2 - np.frexp(estimates[1:])[1], 0)
            cell_keys = reduce(
                lambda acc, exponent: acc << 8 | exponent, exponents, buckets
            )
            cells, cell_indices = np.unique(cell_keys, return_inverse=True)
            sums = {
                name: np.bincount(cell_indices, estimate)
                for name, estimate in zip(cols, estimates)
            }
            partial_sums.append(
                pa.table({"cell": cells, "tokens": np.bincount(cell_indices), **sums})
            )
        return pa.concat_tables(partial_sums)

    is_deleted = col("role") == DELETED
    grouped = (
        blocks.filter(is_deleted)
        .drop("keys")
        .groupBy("block")
        .cogroup(responses.filter(is_deleted).groupBy("block"))
    )
    cells = grouped.applyInArrow(
        sum_by_cell,
        ", ".join(["cell long, tokens long", *(f"{name} double" for name in cols)]),
    )
    cell_totals = cells.groupBy("cell").sum("tokens", *cols).toArrow().sort_by("cell")
    cell, tokens, *sums = (values.to_numpy() for values in cell_totals.columns)
    return mixture_weights(cell >> 8 * order, np.array(sums) / tokens, tokens)


def _compute_corpus_stats(
    sizes: Mapping[int, tuple[int, int]], roles: list[int], distinct_tokens: int | None
) -> _CorpusStats:
    texts, tokens = (
        sum(sizes.get(role, (0, 0))[field] for role in roles) for field in range(2)
    )
    return _CorpusStats(texts, tokens, distinct_tokens or 0)


def compute_interpolated_scores(
    documents: DataFrame,
    is_training: Column,
    key: str = "doc_id",
    text: str = "text",
    order: int = 3,
    deleted_one_in: int = 10,
) -> DataFrame:
    """Train a model on the rows where ``is_training`` is true, and use it to score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. One in ``deleted_one_in``
    training texts is held out to fit the weights; scoring then uses the counts from all training texts.

    Returns one row per input row with its ``key``; ``held_out``, whether it was excluded from training; ``n_tokens``;
    ``n_known``, the number of its tokens seen in training; ``train_tokens``; ``base_score``, its log10 probability
    under an add-one smoothed unigram model; and ``score``, its log10 probability under the interpolated model.

    A null text is treated as empty, so it has only the end token. A null ``is_training`` is treated as false. Duplicate
    rows are counted and returned once per occurrence, and ids may be null. With no training texts, every token maps to
    the unknown token and both scores are 0. Other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    is_deleted = pmod(xxhash64(column(key), column(text)), lit(deleted_one_in)) == 0
    role = (
        when(is_training, when(is_deleted, DELETED).otherwise(KEPT))
        .otherwise(UNSEEN)
        .cast("byte")
    )
    texts = documents.select(
        column(key).alias("key"), text_or_empty(text).alias("text"), role.alias("role")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    fields = f"role byte, keys array<{key_type}>, lengths array<long>, vocabulary binary, codes binary"
    blocks = texts.mapInArrow(_to_blocks, fields).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = materialize(blocks, "token_blocks", PACKED_PARQUET)

    lengths = blocks.select("role", explode("lengths").alias("length")).groupBy("role")
    sizes = {
        role: size
        for role, *size in lengths.agg(F.count("*"), F.sum("length")).collect()
    }
    total_tokens = sum(tokens for _, tokens in sizes.values())
    ranges = max(
        4 * get_shuffle_partitions(documents.sparkSession),
        total_tokens // NGRAMS_PER_RANGE,
    )
    responses = reduce(
        DataFrame.union,
        [_compute_corpus_counts(blocks, n, ranges) for n in range(order, 0, -1)],
    )
    vocab_sizes = (
        responses.filter(col("order") == 1)
        .agg(F.sum("distinct_kept"), F.sum("distinct_training"))
        .first()
    )
    train_stats = _compute_corpus_stats(sizes, [KEPT, DELETED], vocab_sizes[1])
    weights = _learn_weights(
        blocks,
        responses.drop("training"),
        order,
        _compute_corpus_stats(sizes, [KEPT], vocab_sizes[0]),
    )

    def score_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _Block(row)
        counts = block.counts(block_responses, "training")
        mixture = [
            (weights[:, buckets] * probs).sum(axis=0)
            for buckets, probs in block.estimates(counts, train_stats)
        ]
        baseline_probs = (counts[0] + 1) / (
            train_stats.tokens + train_stats.distinct_tokens + 1
        )
        return pa.table(
            {
                "key": pc.list_flatten(row["keys"]),
                "held_out": np.full(
                    len(block.starts), row["role"][0].as_py() == UNSEEN
                ),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(len(block.starts), train_stats.tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), block.starts),
                "score": np.add.reduceat(
                    np.log10(np.concatenate(mixture)), block.starts
                ),
            }
        )

    fields = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    grouped = blocks.groupBy("block").cogroup(
        responses.select("block", "order", "range", "training").groupBy("block")
    )
    return grouped.applyInArrow(
        score_block, f"key {key_type}, {fields}"
    ).withColumnRenamed("key", key)
