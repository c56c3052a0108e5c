"""Uniform random shuffle into exactly sized shards using a hypergeometric communication matrix (Gustedt, 2003).

Each input partition is permuted locally. The matrix then determines how many of its rows go to each cell, a target
partition holding a contiguous range of slots in one shard. The matrix is sampled from the distribution it would have
under a uniform permutation of all rows, so after one exchange and a second permutation within each cell, every row
order is equally likely. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.numbers import deterministic_uniform
from tillhouse.functions.sharing import let, with_shared_column
from tillhouse.operators.distribution import HASH_ENTRY_BYTES, broadcast_if_small
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import materialize

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID in the upper bits.
ROW_NUMBER_BITS = 33
HALVINGS_PER_STAGE = 6


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, seed: int, *keys: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, deterministically for a seed and keys.

    Uses weighted reservoir sampling over the outcomes in order, which only needs the ratio of consecutive
    probabilities. Outcomes more than ``10 * sqrt(mean) + 40`` from the mean are skipped, since their combined
    probability is far below the resolution of the uniform generator.
    """

    def sample(params: Column) -> Column:
        num_successes = params["marked"]
        total = params["population"]
        num_draws = params["draws"]
        mean = num_draws * (num_successes / greatest(total, lit(1)))
        max_deviation = 10 * sqrt(mean) + 40
        low = greatest(
            lit(0), num_draws + num_successes - total, floor(mean - max_deviation)
        )
        high = least(num_successes, num_draws, ceil(mean + max_deviation))

        def update_reservoir(state: Column, outcome: Column) -> Column:
            ratio = (
                (num_successes - outcome + 1)
                / outcome
                * (num_draws - outcome + 1)
                / (total - num_successes - num_draws + outcome)
            )
            accept_prob = state["share"] * ratio / (1 + state["share"] * ratio)
            choice = when(
                deterministic_uniform(seed, params["key"], outcome) < accept_prob,
                outcome,
            ).otherwise(state["choice"])
            return struct(accept_prob.alias("share"), choice.alias("choice"))

        initial_state = struct(lit(1.0).alias("share"), low.alias("choice"))
        return when(
            low < high,
            aggregate(sequence(low + 1, high), initial_state, update_reservoir)[
                "choice"
            ],
        ).otherwise(low)

    inputs = {
        "marked": successes,
        "population": population,
        "draws": draws,
        "key": xxhash64(*keys),
    }
    return let(
        struct(*(value.cast("long").alias(name) for name, value in inputs.items())),
        sample,
    )


def _sample_bounds(
    bounds: Column, draws: Column, num_cells: int, seed: int, key: Column
) -> Column:
    """Sample ``draws`` slots without replacement and return the cumulative count at each cell boundary in ``bounds``.

    Starts from the known counts at both endpoints and bisects, filling in the midpoints in each round.
    """

    def refine(counts: Column, stride: Column) -> Column:
        def sample_count(index: Column) -> Column:
            lower, middle, upper = (
                bounds[least((index + step) * stride, lit(num_cells))]
                for step in (-1, 0, 1)
            )
            lower_count = counts[shiftright(index, 1)]
            upper_count = counts[shiftright(index, 1) + 1]
            increment = sample_hypergeometric(
                middle - lower,
                upper - lower,
                upper_count - lower_count,
                seed,
                key,
                index * stride,
            )
            return when(index % 2 == 0, lower_count).otherwise(lower_count + increment)

        return transform(sequence(lit(0), 2 * size(counts) - 2), sample_count)

    strides = lit(
        [1 << level for level in reversed(range((num_cells - 1).bit_length()))]
    ).cast("array<int>")
    return F.slice(
        aggregate(strides, array(lit(0).cast("long"), draws), refine), 1, num_cells + 1
    )


def sample_communication_matrix(
    partition_sizes: DataFrame,
    num_sources: int,
    bounds: Column,
    num_cells: int,
    seed: int,
) -> DataFrame:
    """Sample the matrix as one row per ``source`` partition, with its cumulative row counts per cell in ``bounds``.

    ``partition_sizes`` holds the row count (``rows``) of each of the ``num_sources`` partitions, and the ``bounds``
    argument holds the cumulative cell sizes, starting at zero. The sources are recursively split in half: one half
    samples its slots and the other gets the remainder. Each half is a DataFrame row, so a large matrix is sampled
    across many tasks and is never collected in one place.
    """
    groups = partition_sizes.agg(
        sort_array(collect_list(struct("source", "rows"))).alias("members")
    )
    groups = groups.withColumn("bounds", bounds).filter("size(members) > 0")
    half_size = shiftright(size("members") + 1, 1)
    left_members = F.slice("members", 1, half_size)
    right_members = F.slice("members", half_size + 1, half_size)
    left_row_count = aggregate(
        left_members, lit(0).cast("long"), lambda acc, member: acc + member["rows"]
    )
    group_key = expr("xxhash64(members[0].source, size(members))")
    left_bounds = _sample_bounds(
        col("bounds"), left_row_count, num_cells, seed, group_key
    )
    right_bounds = zip_with(
        "bounds", "drawn", lambda bound, left_bound: bound - left_bound
    )
    halves = array(
        struct(left_members.alias("members"), col("drawn").alias("bounds")),
        struct(right_members.alias("members"), right_bounds.alias("bounds")),
    )
    for level in range(max(num_sources - 1, 0).bit_length()):
        if level and level % HALVINGS_PER_STAGE == 0:
            groups = groups.repartition(
                get_shuffle_partitions(partition_sizes.sparkSession),
                expr("members[0].source"),
            )
        groups = (
            with_shared_column(groups, "drawn", left_bounds)
            .select(inline(halves))
            .filter("size(members) > 0")
        )
    return groups.selectExpr("members[0].source AS source", "bounds")


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. Shards are split into enough cells to fill the session's shuffle
    partitions, which avoids sorting a whole shard in one task. The result is deterministic for a given seed and input
    partitioning. The first permutation is materialized so that task retries stay consistent with the counts used to
    sample the matrix.

    Assignment does not depend on column values, so nulls, long texts and duplicates need no special handling and key
    skew cannot occur. If there are fewer rows than shards, the last shards are empty. Existing ``shard`` and ``slot``
    columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    payload = df.drop("shard", "slot")
    row_id = monotonically_increasing_id()
    keyed = payload.select(
        struct("*").alias("row"), xxhash64(lit(seed), row_id).alias("order")
    )
    materialized = materialize(
        keyed.sortWithinPartitions("order").select("row", row_id.alias("serial")),
        "permuted",
    )
    permuted = materialized.withColumns(
        {
            "source": shiftright("serial", ROW_NUMBER_BITS),
            "rank": col("serial") % (1 << ROW_NUMBER_BITS),
        }
    )
    partition_sizes = permuted.groupBy("source").agg(count("*").alias("rows"))
    num_sources, total_rows = partition_sizes.agg(count("*"), F.sum("rows")).first()

    cells_per_shard = -(-get_shuffle_partitions(df.sparkSession) // shards)
    num_cells = shards * cells_per_shard
    min_shard_size, num_larger_shards = (
        lit(number).cast("long") for number in divmod(total_rows or 0, shards)
    )

    def get_shard(cell: Column) -> Column:
        return (cell / cells_per_shard).cast("int")

    def get_first_slot(cell: Column) -> Column:
        shard_size = min_shard_size + (get_shard(cell) < num_larger_shards).cast("long")
        return floor(cell % cells_per_shard * shard_size / cells_per_shard)

    def get_global_offset(cell: Column) -> Column:
        return (
            get_shard(cell) * min_shard_size
            + least(get_shard(cell), num_larger_shards)
            + get_first_slot(cell)
        )

    bounds = transform(sequence(lit(0), lit(num_cells)), get_global_offset)
    matrix = materialize(
        sample_communication_matrix(
            partition_sizes, num_sources, bounds, num_cells, seed
        ),
        "matrix",
    )
    routed = permuted.join(
        broadcast_if_small(matrix, num_sources * (HASH_ENTRY_BYTES + 9 * num_cells)),
        "source",
    )

    # Binary search for the last cell whose lower bound is at most the row's rank.
    cell = col("cell")
    routed = routed.withColumn("cell", lit(0))
    for level in reversed(range((num_cells - 1).bit_length())):
        candidate = cell + (1 << level)
        routed = routed.withColumn(
            "cell",
            when(get("bounds", candidate) <= col("rank"), candidate).otherwise(cell),
        )

    cell_window = Window.partitionBy("cell").orderBy(
        xxhash64(lit(seed), "cell", "serial"), "serial"
    )
    slot = get_first_slot(cell) + row_number().over(cell_window) - 1
    repartitioned = routed.select("row", "serial", cell).repartitionById(
        num_cells, cell
    )
    return repartitioned.select(
        "row.*", get_shard(cell).alias("shard"), slot.alias("slot")
    )
