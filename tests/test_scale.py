"""Scalability tests covering query plans and data skew handling."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tillhouse.functions.user_defined import define_lookup_function
from tillhouse.operators.cdc import ChangeRules, change_history
from tillhouse.operators.changes import fold_changes
from tillhouse.operators.distribution import (
    as_lookup,
    skew_join,
    hot_hashes,
    build_key_filter,
)
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.plans import (
    analytics,
    features,
    governance,
    history,
    ingestion,
    quality,
    runs,
    warehouse,
)
from tillhouse.plans.history_sql import FACT_INSERT_TIME_TRAVEL
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.keyed import CurrentRowFlow

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def largest_task_share(df):
    sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job",
    [
        analytics.country_sales,
        analytics.daily_sales_and_weather,
        analytics.product_history,
        analytics.trading_slot_coverage,
        analytics.busy_time_sales,
        analytics.popular_ingredient_combinations,
        warehouse.sql_function_lookup,
        warehouse.orders_by_city_above_threshold,
        quality.quality_daily_trend,
        governance.effective_grants,
        governance.customers_group_view,
        governance.customers_masked_view,
        features.feature_correlations,
        features.feature_histograms,
        runs.model_current_stages,
    ],
    ids=lambda job: job.__name__,
)
def test_relational_jobs_avoid_python_udfs_and_non_equi_joins(
    spark, small_tables, plan_of, job
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", plan_of(job(spark, small_tables))
    )


def test_country_sales_prunes_unused_columns(spark, small_tables, plan_of):
    plan = plan_of(analytics.country_sales(spark, small_tables), "formatted")
    assert (
        "ReadSchema: struct<id:string,store_id:string,ts:string,batch_no:int>" in plan
    )


@pytest.mark.parametrize(
    "job",
    [ingestion.store_document_paths, quality.quality_log_report],
    ids=lambda job: job.__name__,
)
def test_json_is_parsed_once(spark, small_tables, plan_of, job):
    assert plan_of(job(spark, small_tables)).count("parseJson") == 1


def test_folder_filter_is_pushed_down(spark, small_tables, plan_of):
    assert "EqualTo(folder,store_docs)" in plan_of(
        ingestion.store_document_paths(spark, small_tables), "formatted"
    )


def test_quality_report_is_sorted_newest_first(spark, medium_tables, set_options):
    set_options(NO_COALESCING)
    timestamps = [
        row.event_ts
        for row in quality.quality_log_report(spark, medium_tables).collect()
    ]
    assert timestamps == sorted(timestamps, reverse=True)


def test_small_merge_writes_only_changes_and_read_avoids_shuffle(
    spark, tmp_path, plan_of, set_options
):
    set_options(NO_BROADCAST)
    table = VersionedTable(spark, tmp_path)
    table.insert(spark.range(10_000).withColumn("value", lit(0)), add_columns=True)
    table.merge(spark.range(3).withColumn("value", lit(1)), ["id"])
    assert spark.read.parquet(f"{tmp_path}/changes/_commit_version=1").count() == 6
    assert "hashpartitioning" not in plan_of(table.read())


def shuffles_stored_table(plan):
    """Return whether the plan shuffles a scan of the change files before any join has filtered it."""
    ancestors = {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {level: node for level, node in ancestors.items() if level < depth}
        if "FileScan" in line and "_commit_version" in line:
            joins_and_exchanges = [
                node for node in ancestors.values() if re.search("Join|Exchange", node)
            ]
            if joins_and_exchanges and "hashpartitioning" in joins_and_exchanges[-1]:
                return True
        ancestors[depth] = line
    return False


@pytest.fixture
def bucketed_flow(spark, tmp_path, monkeypatch, set_options):
    """Return an SCD Type 1 flow whose second batch increased the bucket count from 8 to 16."""
    set_options(NO_BROADCAST | {"spark.sql.shuffle.partitions": "20"})
    monkeypatch.setattr("tillhouse.sources.history.MAX_UNBUCKETED_ROWS", 100)
    df = spark.range(500).selectExpr("nullif(id, 7) AS id", "0 AS step")
    flow = CurrentRowFlow(df, tmp_path, ChangeRules(["id"], ["step"], ["step"]))
    flow.take(df.filter("id < 150"), 0)
    flow.take(df, 1)
    assert [
        flow.table.record(version).buckets for version in flow.table.versions()
    ] == [8, 8, 16]
    return flow


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000])
def test_upserts_and_reads_do_not_shuffle_large_table(
    bucketed_flow, database, plan_of, monkeypatch, broadcast_bytes
):
    def spy_fold_changes(*args):
        changes_df = fold_changes(*args)
        plans.append(plan_of(changes_df))
        return changes_df

    plans = []
    monkeypatch.setattr("tillhouse.operators.changes.fold_changes", spy_fold_changes)
    monkeypatch.setattr(
        "tillhouse.operators.distribution.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    monkeypatch.setattr("tillhouse.operators.distribution.MAX_LISTED_KEYS", 0)
    for step in (2, 3):
        bucketed_flow.take(
            bucketed_flow.source.filter("id < 50 OR id IS NULL").withColumn(
                "step", lit(step)
            ),
            step,
        )
    bucketed_flow.publish(database, "current")
    for df in (bucketed_flow.read(), database.read("current")):
        assert "Exchange" not in plan_of(df)
        assert_rows(df.groupBy("step").count(), [(0, 450), (3, 50)])
    assert len(plans) == 2 and not any(
        "Broadcast" in plan or shuffles_stored_table(plan) for plan in plans
    )
    assert shuffles_stored_table(
        plan_of(bucketed_flow.table.read_changes(0).repartition("id"))
    )


def test_large_upsert_shuffles_once_and_colocates_rows_by_cluster_key(
    spark, tmp_path, plan_of, monkeypatch
):
    def spy_save_as_table(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_save_as_table(writer, *args, **kwargs)

    items_df = spark.range(600).selectExpr("id", "id DIV 3 AS sale", "0 AS step")
    plans = []
    original_save_as_table = type(items_df.write).saveAsTable
    monkeypatch.setattr(type(items_df.write), "saveAsTable", spy_save_as_table)
    monkeypatch.setattr("tillhouse.sources.history.MAX_UNBUCKETED_ROWS", 200)
    flow = CurrentRowFlow(
        items_df,
        tmp_path,
        ChangeRules(["id"], ["step"], ["sale", "step"], cluster_by=["sale"]),
    )
    flow.take(items_df, 0)
    assert [plan.count("Exchange") for plan in plans] == [1]
    files = [pq.ParquetFile(path) for path in tmp_path.glob("changes/*/*/*.parquet")]
    assert sum(len(file.read()["sale"].unique()) for file in files) == 200
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    flow.take(items_df.filter("id % 6 = 0").withColumn("step", lit(1)), 1)
    assert flow.table.record().updated_rows == 100
    assert_rows(flow.read(), [(n, n // 3, int(n % 6 == 0)) for n in range(600)])


def test_hot_key_is_preaggregated_before_bucketing(spark, tmp_path, monkeypatch):
    def spy_fold_changes(table, source, *args):
        source_counts.append(source.count())
        return fold_changes(table, source, *args)

    source_counts = []
    monkeypatch.setattr("tillhouse.operators.changes.fold_changes", spy_fold_changes)
    monkeypatch.setattr("tillhouse.sources.history.MAX_UNBUCKETED_ROWS", 2_000)
    monkeypatch.setattr("tillhouse.operators.distribution.ROWS_PER_TASK", 500)
    events_df = spark.range(5_000).selectExpr(
        "if(id < 100, id, NULL) AS key", "id AS step"
    )
    flow = CurrentRowFlow(events_df, tmp_path, ChangeRules(["key"], ["step"], ["step"]))
    flow.take(events_df, 0)
    assert source_counts == [101]
    assert_rows(flow.read(), [(None, 4_999), *[(n, n) for n in range(100)]])


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_stored_batch_is_counted_validated_and_sampled_in_one_pass(
    spark, tmp_path, monkeypatch
):
    def spy_hot_hashes(*args):
        hot_hash_counts.append(len(hashes := hot_hashes(*args)))
        return hashes

    hot_hash_counts = []
    monkeypatch.setattr("tillhouse.sources.versioned.hot_hashes", spy_hot_hashes)
    monkeypatch.setattr("tillhouse.sources.history.MAX_UNBUCKETED_ROWS", 2_000)
    monkeypatch.setattr("tillhouse.operators.distribution.ROWS_PER_TASK", 500)
    df, rows_read = with_read_counter(
        spark.range(5_000).selectExpr("nullif(id, 7) AS key", "0 AS step")
    )
    flow = CurrentRowFlow(
        df,
        tmp_path,
        ChangeRules(["key"], ["step"], ["step"]),
        "key >= 0",
        source_is_stored=True,
    )
    flow.take(df, 0)
    assert rows_read.value == 2 * 5_000
    assert flow.table.record().table_rows == 4_999

    flow.take(
        spark.range(5_000).selectExpr(
            "if(id < 2500, 3, NULL) :: long AS key", "int(id) AS step"
        ),
        1,
    )
    assert hot_hash_counts == [0, 1]
    assert_rows(flow.read().filter("step > 0"), [(3, 2_499)])
    assert flow.read_rejected().count() == 2_501


def test_small_key_lookup_pushes_down_key_hash_filter(bucketed_flow, plan_of):
    table = bucketed_flow.table
    keys_df = bucketed_flow.source.filter("id = 3")
    matched_df = table._rows_with_keys(table.record(), keys_df, 1, ["id"])
    assert "EqualTo(_key_hash" in plan_of(matched_df, "formatted")
    assert_rows(matched_df.select("id"), [(3,)])


def test_compaction_splits_large_buckets_across_tasks(
    bucketed_flow, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.distribution.ROWS_PER_TASK", 12)
    commit = bucketed_flow.table.compact()
    files = list(tmp_path.glob(f"changes/_commit_version={commit.version}/*/*.parquet"))
    assert 2 * commit.buckets < len(files) <= 3 * commit.buckets
    bucketed_flow.take(
        bucketed_flow.source.filter("id < 5").withColumn("step", lit(2)), 2
    )
    assert_rows(bucketed_flow.read().groupBy("step").count(), [(0, 495), (2, 5)])


def test_insert_unseen_shuffles_only_matching_existing_keys(
    spark, tmp_path, monkeypatch
):
    def spy_as_lookup(existing_keys_df):
        shuffled_counts.append(existing_keys_df.count())
        return as_lookup(existing_keys_df)

    shuffled_counts = []
    monkeypatch.setattr("tillhouse.sources.versioned.as_lookup", spy_as_lookup)
    table = VersionedTable(spark, tmp_path)
    table.insert(spark.range(1_000), add_columns=True)
    table.delete("id = 998")
    assert (
        table.insert_unseen(
            spark.range(997, 1_002).selectExpr("int(id) AS id"), ["id"]
        ).inserted_rows
        == 3
    )
    assert shuffled_counts == [2]
    assert_rows(table.read(), [(n,) for n in range(1_002)])


def test_shallow_clone_broadcasts_small_delete_set(
    spark, database, tmp_path, plan_of, set_options
):
    set_options(NO_BROADCAST)
    table = VersionedTable(spark, tmp_path)
    table.insert(spark.range(100), add_columns=True)
    table.delete("id < 10")
    assert "hashpartitioning" not in plan_of(table.shallow_clone(database, "named"))


def test_fifty_versions_are_summarized_in_one_scan(
    spark, small_tables, tmp_path, plan_of
):
    facts_df = spark.read.parquet(f"{small_tables}/sale_facts.parquet")
    facts_df.withColumn("load_no", expr("2 * pmod(hash(*), 50)")).write.parquet(
        f"{tmp_path}/sale_facts.parquet"
    )
    summary_df = history.fact_insert_time_travel(spark, str(tmp_path))
    assert plan_of(summary_df).count("FileScan") == 1
    assert_rows(
        summary_df, collect_sorted_rows(run_sql(FACT_INSERT_TIME_TRAVEL, str(tmp_path)))
    )


def test_key_filter_broadcasts_only_small_key_sets(spark, plan_of, set_options):
    set_options(NO_BROADCAST)
    for key_count, is_broadcast in ((3, True), (10**9, False)):
        filtered_df = build_key_filter(spark.range(3), ["id"], key_count)(
            spark.range(10)
        )
        assert ("Broadcast" in plan_of(filtered_df)) is is_broadcast
        assert_rows(filtered_df, [(0,), (1,), (2,)])


def test_change_history_distributes_hot_key_across_partitions(spark, set_options):
    set_options(NO_COALESCING)
    events_df = spark.range(60_000).selectExpr(
        "'busy' AS key",
        "timestamp_seconds(id * 30) AS at",
        "if(id = 0, 'a', NULL) AS name",
    )
    history_df = change_history(
        events_df, ChangeRules(["key"], ["at"], ["name"], ignore_nulls=True)
    )
    assert largest_task_share(history_df) < 0.25
    assert_rows(
        history_df.groupBy("name", "current_record").count(),
        [("a", "N", 59_999), ("a", "Y", 1)],
    )


def test_add_row_numbers_handles_ties_across_range_partitions(spark, set_options):
    set_options(NO_COALESCING)
    df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 500, nullif(id * 7 % 1000, 1)) AS value"
    )
    sorted_rows = sorted(
        collect_sorted_rows(df),
        key=lambda row: (row[1] is None, -(row[1] or 0), row[0]),
    )
    assert_rows(
        add_row_numbers(df, [desc("value"), "id"]),
        [(n, *row) for n, row in enumerate(sorted_rows, 1)],
    )


def test_skew_join_splits_hot_keys_on_either_side(spark, set_options):
    set_options(NO_BROADCAST)
    left_df = spark.range(3_000).selectExpr(
        "if(id < 2000, 0, nullif(id % 100, 7)) AS key", "id AS a"
    )
    right_df = spark.range(3_000).selectExpr(
        "if(id < 2000, 1, nullif(id % 100, 7)) AS key", "id AS b"
    )
    joined_df = skew_join(left_df, right_df, "key", pairs_per_task=500)
    assert (
        largest_task_share(joined_df)
        < 0.3
        < largest_task_share(left_df.join(right_df, "key"))
    )
    assert_rows(joined_df, collect_sorted_rows(left_df.join(right_df, "key")))


def test_lookups_allow_aqe_skew_join_optimization(spark, plan_of, set_options):
    set_options(NO_BROADCAST | LOW_SKEW_THRESHOLDS)
    facts_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    spark.range(1_000).selectExpr(
        "id AS key", "string(id) AS name"
    ).createOrReplaceTempView("names")
    define_lookup_function(spark, "name_of", "names", "key", "name")
    joined_df = facts_df.join(
        as_lookup(spark.table("names").groupBy("key").count()), "key", "left"
    )
    for result_df in (joined_df, facts_df.selectExpr("payload", "name_of(key)")):
        assert len(result_df.collect()) == 30_000
        assert "skew=true" in plan_of(result_df)
