"""Tests that mid-task failures, such as executor loss, do not affect output rows or row counts."""

import pytest
from pyspark import TaskContext

from tests.comparison import assert_rows
from tillhouse.operators.quality import Rule, extract_rule_results
from tillhouse.sources.checked import ValidatedTable, read_event_log
from tillhouse.sources.landing import land
from tillhouse.sources.versioned import VersionedTable

NUM_ROWS = 400


@pytest.fixture
def flaky_ids(spark, set_options):
    """Return a DataFrame of IDs whose tasks fail on the first attempt after emitting partial output."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and TaskContext.get().attemptNumber() == 0:
                raise OSError("simulated loss of an executor")
            yield batch

    set_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    return spark.range(0, NUM_ROWS, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_task_retry_inserts_rows_once_with_unique_row_ids(spark, flaky_ids, tmp_path):
    table = VersionedTable(spark, tmp_path, flaky_ids.schema)
    assert table.insert(flaky_ids).table_rows == NUM_ROWS
    table.delete("id % 2 = 1")
    assert_rows(table.read(), [(n,) for n in range(0, NUM_ROWS, 2)])


def test_task_retry_does_not_double_count_quality_metrics(spark, flaky_ids, tmp_path):
    table = ValidatedTable(
        spark, tmp_path, flaky_ids.schema, [Rule("even", "id % 2 = 0").or_drop()]
    )
    table.append(flaky_ids, "first")
    counts_df = extract_rule_results(read_event_log(spark, table.event_log)).select(
        "passed_records", "failed_records"
    )
    assert_rows(counts_df, [(table.read().count(), table.read_quarantine().count())])
    assert_rows(counts_df, [(NUM_ROWS // 2, NUM_ROWS // 2)])


def test_task_retry_does_not_duplicate_landed_rows(spark, flaky_ids, tmp_path):
    land(flaky_ids.selectExpr("id", "int(id % 2) AS batch_no"), tmp_path, "batch_no")
    assert_rows(
        spark.read.json(str(tmp_path)).select("id"), [(n,) for n in range(NUM_ROWS)]
    )
