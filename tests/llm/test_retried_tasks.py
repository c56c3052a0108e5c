"""Test that operators that shuffle or persist rows return the same result when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.comparison import assert_rows, collect_sorted_rows
from tillhouse.llm.decontamination import with_contamination
from tillhouse.llm.interpolation import compute_interpolated_scores
from tillhouse.llm.sharding import shuffle_into_shards
from tillhouse.llm.simhash import find_near_duplicate_groups

NUM_DOCUMENTS = 200
OPERATORS = {
    "sharding": lambda documents_df, benchmark_df: shuffle_into_shards(
        documents_df, shards=3
    ),
    "near duplicates": lambda documents_df, benchmark_df: find_near_duplicate_groups(
        documents_df
    ),
    "model scores": lambda documents_df, benchmark_df: compute_interpolated_scores(
        documents_df, col("doc_id") % 7 != 0
    ),
    "decontamination": lambda documents_df, benchmark_df: with_contamination(
        documents_df, benchmark_df
    ),
}


def make_flaky_documents(spark, failing_attempts):
    """Build a documents DataFrame whose tasks fail after partial output on their first `failing_attempts` attempts."""

    def inject_failure(batches):
        for batch_index, batch in enumerate(batches):
            if (
                batch_index == 3
                and TaskContext.get().attemptNumber() < failing_attempts
            ):
                raise OSError("simulated loss of an executor")
            yield batch

    text_expr = "concat_ws(' ', 'word', id % 5, 'then', id % 3, 'and', id % 4) AS text"
    documents_df = spark.range(0, NUM_DOCUMENTS, numPartitions=4).selectExpr(
        "id AS doc_id", text_expr
    )
    return documents_df.mapInArrow(inject_failure, documents_df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_result(spark, frame, set_options, name):
    set_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    benchmark_df = frame([(1, "word 2 then 1")], "item_id long, text string")
    baseline_rows = collect_sorted_rows(
        OPERATORS[name](make_flaky_documents(spark, 0), benchmark_df)
    )
    assert len(baseline_rows) == NUM_DOCUMENTS
    assert_rows(
        OPERATORS[name](make_flaky_documents(spark, 1), benchmark_df), baseline_rows
    )
