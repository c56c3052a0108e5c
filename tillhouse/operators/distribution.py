"""Helpers for data skew and join strategy: size-checked broadcasts, key filters and salted joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    rand,
    sequence,
    when,
    xxhash64,
)

from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import materialize

MAX_BROADCAST_BYTES = 256 << 20
# Memory per 64-bit key in a broadcast hash table: the row, its pointer, and slot overhead at a 50% load factor.
HASH_ENTRY_BYTES = 64
MAX_HOT_KEYS = 10_000
MAX_LISTED_KEYS = 5_000
KEY_HASH = "_key_hash"
# Number of rows of about 1 KB that a task can sort in memory.
ROWS_PER_TASK = 250_000
_SAMPLED_PER_TASK = 100

RowFilter = Callable[[DataFrame], DataFrame]


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(size_bytes) else df


def choose_join_hint(size_bytes: int, buckets: int) -> str:
    """Choose a hint for joining ``size_bytes`` of data to an optionally bucketed table without shuffling the table.

    Use a broadcast join if the data fits, a shuffle hash join if one bucket's share fits, and sort-merge otherwise.
    """
    if fits_broadcast(size_bytes):
        return "broadcast"
    return (
        "shuffle_hash" if buckets and fits_broadcast(size_bytes // buckets) else "merge"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def build_key_filter(
    keys_df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    among: DataFrame | None = None,
) -> RowFilter:
    """Build a semi-join filter that keeps rows whose key appears in ``keys_df``, which has ``row_count`` rows.

    The filter compares 64-bit hashes, so its size depends only on the row count. If the hashes can be broadcast,
    a large table is filtered without a shuffle. Otherwise they are first intersected with the table's keys in
    ``among``, if given. That shuffles only hashes, and leaves few when a feed consists mostly of new keys.

    Null keys match each other. A hash collision can let an extra key through, along with all of its rows.
    """
    key_hash = xxhash64(*keys).alias("_wanted_hash")
    hashes = keys_df.select(key_hash)
    if among is not None and not fits_broadcast(row_count * HASH_ENTRY_BYTES):
        hashes = materialize(
            among.select(key_hash).intersect(hashes.distinct()), "matched_keys"
        )
        row_count = hashes.count()
    hashes = (
        broadcast(hashes)
        if fits_broadcast(row_count * HASH_ENTRY_BYTES)
        else as_lookup(hashes.distinct())
    )
    return lambda df: df.join(
        hashes, xxhash64(*keys) == col("_wanted_hash"), "left_semi"
    )


def build_bucket_filter(
    keys_df: DataFrame, keys: Sequence[str], row_count: int, buckets: int
) -> RowFilter:
    """Build a filter like ``build_key_filter`` for a table bucketed and sorted by the ``KEY_HASH`` of ``keys``.

    A small set of hashes is pushed down as an IN list, so the scan prunes buckets and uses statistics to skip row
    groups and pages. Larger sets are broadcast or repartitioned to match the buckets. The table is never shuffled.
    """
    hashes = keys_df.select(xxhash64(*keys).alias(KEY_HASH))
    if row_count <= MAX_LISTED_KEYS:
        in_predicate = col(KEY_HASH).isin([value for (value,) in hashes.collect()])
        return lambda df: df.filter(in_predicate)
    hint = choose_join_hint(row_count * HASH_ENTRY_BYTES, buckets)
    if hint != "broadcast":
        hashes = hashes.distinct().repartition(buckets, KEY_HASH)
    return lambda df: df.join(hashes.hint(hint), KEY_HASH, "left_semi")


def estimate_task_count(row_count: int, buckets: int) -> int:
    """Estimate the tasks needed to sort without spilling, as a multiple of ``buckets`` so each task has one bucket."""
    return buckets * max(1, -(-row_count // (buckets * ROWS_PER_TASK)))


def is_sampled() -> Column:
    """Return the sampling predicate used by ``hot_hashes``."""
    return rand(seed=0) < _SAMPLED_PER_TASK / ROWS_PER_TASK


def hot_hashes(
    df: DataFrame, key_hash: Column, row_count: int, sample: DataFrame | None = None
) -> list[int]:
    """Return the ``key_hash`` values estimated, by sampling, to have at least half of ``ROWS_PER_TASK`` rows each.

    Pass a ``sample`` taken earlier with ``is_sampled`` to avoid scanning ``df`` again.
    """
    if row_count <= ROWS_PER_TASK:
        return []
    if sample is None:
        sample = df.filter(is_sampled())
    hot_keys = (
        sample.groupBy(key_hash.alias(KEY_HASH))
        .count()
        .filter(col("count") >= _SAMPLED_PER_TASK / 2)
    )
    return [value for value, _ in hot_keys.collect()]


def as_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregated DataFrame for a join with data whose keys may be skewed.

    Adaptive query execution (AQE) handles skew only when both join inputs are plain shuffles, but the join would
    reuse the partitioning of an aggregation on the join key. Rebalancing the small side prevents that reuse.
    """
    return aggregated_df.hint("rebalance")


def skew_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = 2_000_000
) -> DataFrame:
    """Inner join two DataFrames of distinct rows on a key that may be heavily skewed on either side.

    AQE detects skew from input size, so it misses keys whose join output is large. This salts the keys with the
    most matches: the larger side is split across the salt values and the smaller side is replicated. The salt table
    holds at most ``MAX_HOT_KEYS`` fixed-width rows, and all other keys are joined without splitting.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    key_hash = xxhash64(key)
    left_keys = left.select(key_hash.alias("_hash"), lit(True).alias("is_left"))
    all_keys = left_keys.union(right.select(key_hash, lit(False)))
    pair_count = col("left_rows").cast("double") * col("right_rows")
    hot_keys = (
        all_keys.groupBy("_hash")
        .agg(
            count_if("is_left").alias("left_rows"),
            count_if(~col("is_left")).alias("right_rows"),
        )
        .filter(pair_count > pairs_per_task)
        .orderBy(pair_count.desc(), "_hash")
        .limit(MAX_HOT_KEYS)
        .select(
            "_hash",
            least(ceil(pair_count / pairs_per_task), lit(num_partitions)).alias(
                "_parts"
            ),
            (col("left_rows") >= col("right_rows")).alias("_deal_left"),
        )
    )

    def add_salt(df: DataFrame, is_left: bool) -> DataFrame:
        num_salts = coalesce("_parts", lit(1))
        row_salt = array(pmod(xxhash64(*df.columns), num_salts))
        salts = when(col("_deal_left") == is_left, row_salt).otherwise(
            sequence(lit(0), num_salts - 1)
        )
        joined = df.join(broadcast(hot_keys), key_hash == col("_hash"), "left")
        return joined.select(*df.columns, explode(salts).alias("_salt")).repartition(
            num_partitions, key, "_salt"
        )

    return (
        add_salt(left, True).join(add_salt(right, False), [key, "_salt"]).drop("_salt")
    )
