"""Tests for streaming flows under restarts, retries, crashes and out-of-order arrival."""

import json
import os

import pytest
from hypothesis import given, settings
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.types import StructType

from tests.awkward_tables import SALE_FEED
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.test_cdc import (
    EVENT_SCHEMA,
    events,
    replay_current_state,
    replay_history,
    make_change_rules,
)
from tillhouse.functions.documents import string_at
from tillhouse.operators.cdc import ChangeRules, change_history
from tillhouse.operators.distribution import HASH_ENTRY_BYTES, broadcast_if_small
from tillhouse.operators.quality import Rule, extract_rule_results
from tillhouse.plans.streams import approx_store_distinct_sales, silver_sales_stream
from tillhouse.plans.streams_sql import SILVER_SALES_STREAM
from tillhouse.session import run_concurrently
from tillhouse.sources.checked import read_event_log
from tillhouse.sources.landing import StreamReplay
from tillhouse.sources.storage import BATCH_BYTES_SETTING, Folder
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.appending import (
    AppendFlow,
    ValidatedAppendFlow,
    TransformedAppendFlow,
)
from tillhouse.streaming.evolving import JsonLoadFlow
from tillhouse.streaming.flow import running
from tillhouse.streaming.keyed import (
    CurrentRowFlow,
    DistinctCountFlow,
    ScdType2Flow,
    ReplicaFlow,
)
from tillhouse.workspace import make_scratch_path

ROWS = [
    (1, "a", 0),
    (2, None, 0),
    (1, "b", 1),
    (None, "c", 1),
    (1, "c", 2),
    (1, "d", 3),
]


@pytest.fixture
def feed(frame, tmp_path):
    return StreamReplay(
        frame(ROWS, "id int, value string, batch_no int"), f"{tmp_path}/landing"
    )


def crash_once_after(monkeypatch, target, method_name):
    """Patch a method to raise once after it completes, simulating a crash before Spark commits the batch."""
    original = getattr(target, method_name)

    def call_then_crash(*args):
        original(*args)
        monkeypatch.setattr(target, method_name, original)
        raise OSError("simulated crash")

    monkeypatch.setattr(target, method_name, call_then_crash)


@settings(max_examples=2)
@given(cdc_events=events)
def test_scd_flows_match_batch_result_for_any_arrival_order(spark, frame, cdc_events):
    base_path = make_scratch_path(spark, "flows")
    rows = [
        (*event, index % 3)
        for index, event in enumerate(cdc_events[::-1] + cdc_events[::4])
    ]
    feed = StreamReplay(
        frame(rows, f"{EVENT_SCHEMA}, batch_no int"), f"{base_path}/landing"
    )
    for _ in feed.deliveries():
        scd1_flow = CurrentRowFlow(
            feed.stream(), f"{base_path}/current", make_change_rules(True)
        )
        scd2_flow = ScdType2Flow(
            feed.stream(), f"{base_path}/history", make_change_rules(True)
        )
        run_concurrently(spark, [scd1_flow.drain, scd2_flow.drain])
    assert_rows(scd1_flow.read(), replay_current_state(cdc_events, True))
    assert_rows(scd2_flow.read(), replay_history(cdc_events, True))


def test_scd1_table_is_readable_after_each_batch_and_auto_compacts(
    feed, database, tmp_path
):
    rules = ChangeRules(["id"], ["batch_no"], ["value"])
    flow = CurrentRowFlow(
        feed.stream(), f"{tmp_path}/table", rules, accept="id > 0 AND value IS NOT NULL"
    )
    for _, value in zip(feed.deliveries(), "abcd", strict=True):
        flow.drain().publish(database, "latest", quality="silver")
        assert_rows(database.read("latest"), [(1, value)])
    assert_rows(flow.read_rejected(), [(2, None, 0), (None, "c", 1)])
    assert flow.table.record().operation == "COMPACT"


@pytest.mark.parametrize(
    ("accept", "kept", "rejected"),
    [
        ("true", [(1, "d"), (2, None), (None, "c")], []),
        ("false", [], ROWS),
        ("id > 0 AND value != ''", [(1, "d")], [(2, None, 0), (None, "c", 1)]),
    ],
)
def test_scd1_with_stored_source_handles_nulls_duplicates_and_rejected_rows(
    frame, tmp_path, accept, kept, rejected
):
    df = frame(ROWS * 2, "id int, value string, batch_no int")
    flow = CurrentRowFlow(
        df,
        tmp_path,
        ChangeRules(["id"], ["batch_no"], ["value"]),
        accept,
        source_is_stored=True,
    )
    for batch_id, batch_df in ((0, df.filter("isnull(batch_no)")), (1, df), (1, df)):
        flow.take(batch_df, batch_id)
    assert_rows(flow.read(), kept)
    assert_rows(flow.read_rejected(), rejected * 2)
    assert len(flow.table.versions()) == bool(kept)


def test_batch_replayed_after_crash_is_counted_once(feed, tmp_path, monkeypatch):
    flow = DistinctCountFlow(
        feed.stream(), f"{tmp_path}/table", "id", {"values": col("value")}
    )
    list(feed.deliveries())
    crash_once_after(monkeypatch, flow, "take")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        flow.drain()
    assert_rows(flow.drain().read(), [(1, 4, 4), (2, 1, 0), (None, 1, 1)])


@pytest.mark.parametrize("crash_point", ["quarantine", "rows"])
def test_validated_flow_writes_and_logs_exactly_once_after_crash(
    spark, feed, tmp_path, monkeypatch, crash_point
):
    flow = ValidatedAppendFlow(
        feed.stream(),
        f"{tmp_path}/table",
        [Rule("has_id", "id > 0").or_drop(), Rule("is_a", "value = 'a'")],
    )
    list(feed.deliveries())
    crash_once_after(monkeypatch, getattr(flow.table, crash_point), "publish")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        flow.drain()
    assert_rows(flow.drain().read(), [row for row in ROWS if row[0]])
    assert_rows(flow.table.read_quarantine(), [(None, "c", 1, "has_id,is_a")])
    assert_rows(
        extract_rule_results(read_event_log(spark, flow.table.event_log)).drop(
            "id", "event_ts"
        ),
        [("table", "has_id", 5, 1, 1, 5), ("table", "is_a", 1, 5, 1, 5)],
    )


def test_fail_rule_stops_stream_and_preserves_earlier_batches(feed, tmp_path):
    flow = ValidatedAppendFlow(
        feed.stream(), f"{tmp_path}/table", [Rule("has_id", "id > 0").or_fail()]
    )
    with pytest.raises(StreamingQueryException, match="breaks has_id"):
        for _ in feed.deliveries():
            flow.drain()
    assert_rows(flow.read(), ROWS[:2])


def test_running_flows_process_new_batches_and_resume_without_duplicates(
    feed, tmp_path
):
    bronze_flow = AppendFlow(feed.stream(), f"{tmp_path}/bronze")
    clean_flow = AppendFlow(bronze_flow.stream(), f"{tmp_path}/clean")
    deliveries = feed.deliveries()
    with running([bronze_flow, clean_flow], "50 milliseconds") as catch_up:
        for expected_count in (2, 4):
            next(deliveries)
            catch_up()
            assert_rows(clean_flow.read(), ROWS[:expected_count])
    list(deliveries)
    with running([bronze_flow, clean_flow], "50 milliseconds"):
        pass
    assert_rows(clean_flow.read(), ROWS)


def test_sketch_size_is_bounded_and_estimate_ignores_duplicates(spark, tmp_path):
    ids_df = spark.range(200_000).selectExpr(
        "'busy' AS store", "string(id) AS id", "int(id % 2) AS batch_no"
    )
    feed = StreamReplay(
        ids_df.union(ids_df.withColumn("batch_no", lit(2))), f"{tmp_path}/landing"
    )
    flow = DistinctCountFlow(
        feed.stream(), f"{tmp_path}/table", "store", {"sales": col("id")}
    )
    estimates = [flow.drain().read().first().sales for _ in feed.deliveries()]
    assert estimates[1] == estimates[2] == pytest.approx(200_000, rel=0.03)
    assert len(flow.table.read().first().sales) < 132_000


def test_approx_distinct_counts_per_store_are_within_tolerance(spark, medium_tables):
    exact_counts_sql = """
        SELECT store_id, count(*), count(DISTINCT id), count(DISTINCT nullif(customer_id, 0)) FROM sale_feed GROUP BY 1
    """
    approx_rows = collect_sorted_rows(approx_store_distinct_sales(spark, medium_tables))
    exact_rows = collect_sorted_rows(run_sql(exact_counts_sql, medium_tables))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_json_load_ingests_files_once_and_evolves_schema_without_data_loss(
    spark, tmp_path
):
    def load():
        return JsonLoadFlow(
            Folder(spark, tmp_path / "in"), f"{tmp_path}/table", {"id": string_at}
        ).drain()

    # Synthetic JSON lines, one of them deliberately truncated.
    (tmp_path / "in/sub").mkdir(parents=True)
    (tmp_path / "in/first file+1.json").write_text('{"id":"a","n":1}\n{"id":"cut\n\n')
    load()
    late_file = tmp_path / "in/sub/late.json"
    late_file.write_text('{"id":5,"ID":"b","n":"many","till":{"no":4.5,"tags":[]}}\n')
    os.utime(late_file, (1e9, 1e9))
    load()
    flow = load()
    first, second = flow.read().orderBy("source_file").collect()
    assert (first.source_file, first.id, first.n.toPython()) == (
        "first file+1.json",
        "a",
        1,
    )
    assert first.till is first._rescued_data is None
    assert (second.source_file, second.id, second.ID_2, second.n.toPython()) == (
        "late.json",
        None,
        "b",
        "many",
    )
    assert second.till.asDict() == {"no": 4.5, "tags": []}
    assert json.loads(second._rescued_data) == {"id": 5}
    assert first.processing_time < second.processing_time
    assert_rows(flow.read_corrupt(), [("first file+1.json", '{"id":"cut')])


def load_incrementally(spark, base_path, documents):
    flow = JsonLoadFlow(Folder(spark, base_path / "in"), f"{base_path}/table")
    for index, document in enumerate(documents):
        (base_path / f"in/{index}.json").write_text(json.dumps(document))
        flow.drain()
    return flow


def test_json_load_handles_schema_drift_without_failure_or_truncation(spark, tmp_path):
    documents = [
        {
            "empty": {},
            "cases": {"a": 1, "A": 2},
            "numbers": [1, None],
            "later": [],
            "odd `name`, 1.5": True,
        },
        {
            "empty": {"now": [{}]},
            "cases": 3,
            "numbers": [1.5, "x"],
            "later": ["filled"],
        },
    ]
    flow = load_incrementally(spark, tmp_path, documents)
    json_df = (
        flow.read()
        .orderBy("source_file")
        .drop("source_file", "processing_time")
        .selectExpr("to_json(struct(*))")
    )
    assert [json.loads(text) for (text,) in json_df.collect()] == documents
    assert_rows(
        flow.read_as(StructType.fromDDL("later array<string>, absent int")),
        [([], None), (["filled"], None)],
    )


@pytest.mark.parametrize("step", [1, -1])
def test_schema_mismatch_does_not_corrupt_earlier_or_later_records(
    spark, tmp_path, step
):
    mismatched_doc = {"kcal": "n/a", "ingredients": "none", "Category": "odd"}
    valid_doc = {"kcal": 120, "ingredients": ["x", "y"], "category": "sour"}
    flow = load_incrementally(spark, tmp_path, [mismatched_doc, valid_doc][::step])
    typed_df = flow.read_as(
        StructType.fromDDL("kcal bigint, ingredients array<string>, category string")
    )
    assert_rows(typed_df, [(None, None, None), tuple(valid_doc.values())])


def test_json_load_supports_wide_schemas_and_underscore_prefixed_fields(
    spark, tmp_path
):
    document = {f"field{index}": index for index in range(1_500)} | {
        "_note": "kept",
        "_change_type": "insert",
    }
    row = load_incrementally(spark, tmp_path, [document]).read().first()
    assert {name: row[name] for name in document} == document


def test_backlog_drains_in_bounded_micro_batches(feed, tmp_path, set_options):
    set_options({BATCH_BYTES_SETTING: "1"})
    list(feed.deliveries())
    flow = DistinctCountFlow(
        feed.stream(), f"{tmp_path}/table", "id", {"values": col("value")}
    ).drain()
    assert flow.table.record().last_batch_id >= 3
    assert_rows(flow.read(), [(1, 4, 4), (2, 1, 0), (None, 1, 1)])


def test_transformed_batch_is_written_exactly_once_after_crash(
    feed, tmp_path, monkeypatch
):
    flow = TransformedAppendFlow(
        feed.stream(), f"{tmp_path}/table", lambda df: df.select("value").distinct()
    )
    list(feed.deliveries())
    crash_once_after(monkeypatch, flow, "take")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        flow.drain()
    assert_rows(flow.drain().read(), {(row[1],) for row in ROWS})


def test_late_event_recomputes_only_intervals_from_its_timestamp_onward(
    spark, tmp_path, monkeypatch
):
    def spy_change_history(events, rules, resumed):
        input_counts.append((events.count(), resumed.count()))
        return change_history(events, rules, resumed)

    input_counts = []
    events_df = spark.range(50).selectExpr(
        "'k' AS key",
        "timestamp_seconds(id) AS at",
        "if(id = 0, 'first', NULL) AS name",
        "int(id = 48) AS batch_no",
    )
    rules = ChangeRules(["key"], ["at"], ["name"], ignore_nulls=True)
    feed = StreamReplay(events_df, f"{tmp_path}/landing")
    flow = ScdType2Flow(feed.stream(), f"{tmp_path}/table", rules)
    monkeypatch.setattr("tillhouse.streaming.keyed.change_history", spy_change_history)
    for _ in feed.deliveries():
        flow.drain()
    assert input_counts == [(49, 0), (2, 1)]
    assert_rows(flow.read(), collect_sorted_rows(change_history(events_df, rules)))


def test_scd2_events_are_written_once_per_attempt_and_survive_crash(
    frame, tmp_path, monkeypatch
):
    def spy_parquet(writer, path, **options):
        event_write_flags.append("batch_no" in writer._df.columns)
        original_parquet(writer, path, **options)

    df = frame(ROWS * 2, "id int, value string, batch_no int").withColumn(
        "at", timestamp_seconds("batch_no")
    )
    rules = ChangeRules(["id"], ["at"], ["value"], ignore_nulls=True)
    flow = ScdType2Flow(df, tmp_path, rules, accept="batch_no != 2")
    event_write_flags = []
    original_parquet = type(df.write).parquet
    monkeypatch.setattr(type(df.write), "parquet", spy_parquet)
    crash_once_after(monkeypatch, flow._events, "publish")
    with pytest.raises(OSError, match="simulated crash"):
        flow.take(df, 0)
    flow.take(df, 0)
    accepted_df = df.filter("batch_no != 2")
    assert sum(event_write_flags) == 2  # One write per attempt.
    assert_rows(flow._stored_events(), collect_sorted_rows(accepted_df))
    assert_rows(flow.read(), collect_sorted_rows(change_history(accepted_df, rules)))
    assert flow.read_rejected().count() == 2


def test_affected_keys_are_sized_during_write_without_collect(
    frame, tmp_path, monkeypatch
):
    def spy_collect(df):
        collect_calls.append(df.columns)
        return original_collect(df)

    def spy_broadcast(df, size_bytes):
        key_counts.append(size_bytes // HASH_ENTRY_BYTES)
        return broadcast_if_small(df, size_bytes)

    rows = [
        ("k", None, "untimed", 0),
        ("k", 5, "late", 1),
        (None, 9, "keyless", 1),
        ("k", 2, None, 1),
    ] * 2
    events_df = frame(rows, "key string, at int, name string, batch_no int").withColumn(
        "at", timestamp_seconds("at")
    )
    rules = ChangeRules(["key"], ["at"], ["name"], ignore_nulls=True)
    flow = ScdType2Flow(events_df, tmp_path, rules)
    collect_calls = []
    key_counts = []
    original_collect = type(events_df).collect
    with monkeypatch.context() as patch:
        patch.setattr(type(events_df), "collect", spy_collect)
        patch.setattr("tillhouse.streaming.keyed.broadcast_if_small", spy_broadcast)
        for batch_no in (0, 1):
            flow.take(events_df.filter(col("batch_no") == batch_no), batch_no)
    assert (collect_calls, key_counts) == ([], [1, 2])
    assert_rows(flow.read(), collect_sorted_rows(change_history(events_df, rules)))


def test_replica_catches_up_on_multiple_versions_after_crash(
    spark, frame, tmp_path, monkeypatch
):
    schema = "id int, value string"
    table = VersionedTable(spark, f"{tmp_path}/source", StructType.fromDDL(schema))
    replica = ReplicaFlow(table, f"{tmp_path}/replica", ["id"])
    table.merge(frame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], schema), ["id"])
    assert_rows(
        replica.drain().read().select("id", "value"), collect_sorted_rows(table.read())
    )
    table.delete("id = 1")
    table.merge(frame([(1, "a"), (2, "b"), (3, None)], schema), ["id"])
    table.update({"id": "5"}, where="id = 4")
    crash_once_after(monkeypatch, replica, "take")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replica.drain()
    assert_rows(
        replica.drain().read(),
        [(1, "a", 2, 2), (2, "b", 0, 0), (3, None, 0, 2), (5, "d", None, 3)],
    )
    assert len(replica.table.versions()) == 2


def test_each_sales_batch_is_upserted_separately(spark, awkward_tables, tmp_path):
    result_df = silver_sales_stream(spark, awkward_tables, str(tmp_path))
    assert_rows(
        result_df, collect_sorted_rows(run_sql(SILVER_SALES_STREAM, awkward_tables))
    )
    assert len(VersionedTable(spark, tmp_path / "silver_sales").versions()) == len(
        {sale[-1] for sale in SALE_FEED}
    )
