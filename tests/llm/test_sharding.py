"""Test that the shuffle is a permutation with exact shard sizes and samples from the expected distributions."""

import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows
from tillhouse.llm.jobs import shuffled_shards
from tillhouse.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)


def expected_shard_slots(total, shards):
    return [
        (shard, slot)
        for shard in range(shards)
        for slot in range(total // shards + (shard < total % shards))
    ]


def test_job_outputs_each_document_exactly_once(spark, corpus_dir, corpus_texts):
    result_df = shuffled_shards(spark, corpus_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in corpus_texts.items()
    ]
    assert_rows(result_df.select("doc_id", "size", "text_crc32"), expected)
    assert_rows(
        result_df.select("shard", "slot"), expected_shard_slots(len(corpus_texts), 40)
    )


@pytest.mark.parametrize(
    ("total", "partitions", "shards"), [(1003, 70, 3), (5, 3, 8), (20, 1, 1), (0, 2, 4)]
)
def test_slots_are_contiguous_and_shard_sizes_are_exact(
    spark, total, partitions, shards
):
    result_df = shuffle_into_shards(spark.range(0, total, 1, partitions), shards)
    assert_rows(result_df.select("shard", "slot"), expected_shard_slots(total, shards))
    assert_rows(result_df.select("id"), [(i,) for i in range(total)])


@pytest.mark.parametrize(
    ("marked", "population", "draws"), [(7, 20, 9), (18, 20, 15), (3000, 10_000, 2000)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, population, draws):
    trials = 8000
    sample_col = sample_hypergeometric(
        lit(marked), lit(population), lit(draws), 1, col("id")
    )
    counts = Counter(spark.range(trials).select(sample_col).toArrow()[0].to_pylist())
    pmf = [
        comb(marked, k) * comb(population - marked, draws - k) / comb(population, draws)
        for k in range(draws + 1)
    ]
    assert all(pmf[k] > 0 for k in counts)
    assert (
        np.abs(
            np.cumsum([counts[k] / trials - prob for k, prob in enumerate(pmf)])
        ).max()
        < 1.63 / trials**0.5
    )


def test_matrix_has_exact_marginals_and_expected_chi_square(frame):
    sizes = [300 + 40 * source for source in range(21)]
    bounds = np.linspace(0, sum(sizes), 31).astype(int).tolist()
    sizes_df = frame(enumerate(sizes), "source long, rows long")
    rows = sorted(
        sample_communication_matrix(
            sizes_df, 21, lit(bounds).cast("array<long>"), 30, seed=3
        ).collect()
    )
    matrix = np.diff([row.bounds for row in rows])
    assert (
        matrix.sum(axis=1).tolist() == sizes
        and (matrix.sum(axis=0) == np.diff(bounds)).all()
    )
    expected = np.outer(sizes, np.diff(bounds)) / sum(sizes)
    degrees_of_freedom = 20 * 29
    assert (
        abs(((matrix - expected) ** 2 / expected).sum() - degrees_of_freedom)
        < 4 * (2 * degrees_of_freedom) ** 0.5
    )


def test_order_is_random_and_reproducible_by_seed(spark):
    def get_shuffled_ids(seed):
        shuffled_df = shuffle_into_shards(spark.range(0, 4000, 1, 5), 2, seed)
        return shuffled_df.orderBy("shard", "slot").toArrow()["id"].to_numpy()

    ids = get_shuffled_ids(1)
    assert (ids == get_shuffled_ids(1)).all() and (
        ids == get_shuffled_ids(2)
    ).mean() < 0.01
    assert abs(np.corrcoef(ids, np.arange(4000))[0, 1]) < 0.06
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.06


def test_handles_nulls_duplicates_and_column_collisions_without_python_udfs(frame):
    rows = [(None, None, None, 9)] * 3 + [("x" * 200_000, 1, 2, 9)]
    result_df = shuffle_into_shards(
        frame(rows, "row string, cell int, source int, shard int"), 2
    )
    assert_rows(result_df.drop("shard", "slot"), [row[:3] for row in rows])
    assert_rows(result_df.select("shard", "slot"), expected_shard_slots(4, 2))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
