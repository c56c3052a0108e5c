"""Tests for versioned tables: DML, time travel, change data feed, constraints and clones."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from tests.comparison import assert_rows, collect_sorted_rows
from tillhouse.operators import distribution
from tillhouse.operators.changes import diff_snapshots
from tillhouse.retail.customers import store_exports
from tillhouse.retail.outlets import rebuild_outlets
from tillhouse.sources import versioned
from tillhouse.sources.history import CommitOptions
from tillhouse.sources.tables import load_table
from tillhouse.sources.versioned import (
    NullConstraintError,
    DuplicateKeyError,
    VersionedTable,
)
from tillhouse.workspace import make_scratch_path

SCHEMA = "id int, a string, b string"
ROWS = [(1, "x", "y"), (1, "x", "y"), (2, None, "z"), (None, "n", None)]


@pytest.fixture
def table(spark, frame, tmp_path):
    versioned_table = VersionedTable(
        spark, f"{tmp_path}/table", StructType.fromDDL(SCHEMA)
    )
    versioned_table.insert(
        frame(ROWS, SCHEMA), stamp=CommitOptions(time=datetime(2025, 1, 1))
    )
    return versioned_table


def test_insert_matches_by_name_and_rejects_unknown_columns(table, frame):
    table.insert(frame([("q", "7")], "B string, id string"))
    with pytest.raises(ValueError, match="no column c"):
        table.insert(frame([(1,)], "c int"))
    table.insert(frame([(5,)], "c int"), add_columns=True)
    assert_rows(table.read(1), [*ROWS, (7, None, "q")])
    assert_rows(table.read().select("c"), [(None,)] * 5 + [(5,)])


def test_update_uses_old_values_and_null_predicates_match_no_rows(table):
    table.update({"a": "b", "b": "a"}, where="a != 'n'")
    table.delete("b != 'x'")
    assert_rows(table.read(), [(1, "y", "x"), (1, "y", "x"), (None, "n", None)])
    assert_rows(
        table.history().drop("commit_time"),
        [
            (0, "INSERT", 4, 0, 0, 4),
            (1, "UPDATE", 0, 2, 0, 4),
            (2, "DELETE", 0, 0, 1, 3),
        ],
    )


def test_insert_by_position_uses_current_schema(table, frame):
    table.rename_column("a", "first")
    table.insert_by_position(frame([("7", 8)], "b string, id int"))
    with pytest.raises(ValueError, match="too few for 4"):
        table.insert_by_position(frame([(1, "", "", "")], f"{SCHEMA}, c string"))
    assert_rows(table.read(), [*ROWS, (7, "8", None)])
    assert table.versions() == [0, 1, 2]


def test_merge_evaluates_source_once(spark, table):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    table.merge(spark.range(5).mapInArrow(count_rows, "id long"), ["id"])
    assert row_counter.value == 5


@pytest.mark.parametrize("broadcast_bytes", [distribution.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("large_rows", [versioned.LARGE_TABLE_ROWS, 0])
def test_merge_updates_all_matches_and_null_keys_never_match(
    table, frame, monkeypatch, broadcast_bytes, large_rows
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(versioned, "LARGE_TABLE_ROWS", large_rows)
    source = [
        (1, None, "new"),
        (2, None, "z"),
        (None, "m", None),
        (None, "m", None),
        (3, "c", "c"),
    ]
    commit = table.merge(frame(source, SCHEMA), ["id"])
    assert_rows(table.read(), [*source, source[0], ROWS[3]])
    assert (commit.inserted_rows, commit.updated_rows) == (3, 2)


def test_merge_into_large_table_with_many_removed_rows(table, frame, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(versioned, "LARGE_TABLE_ROWS", 0)
    for source in (
        [(2, "second", None), (3, "first", None)],
        [(2, "third", None)],
        [(3, "second", None), (4, "", "")],
    ):
        table.merge(frame(source, SCHEMA), ["id"])
    assert_rows(
        table.read().filter("id > 1"),
        [(2, "third", None), (3, "second", None), (4, "", "")],
    )
    assert_rows(table.read_new_keys(["id"]), [(4, "", "")])


def test_insert_unseen_skips_existing_keys(table, frame):
    table.insert_unseen(
        frame(
            [(1, "new", None), (3, "c", None), (3, "c", None), (None, "m", None)],
            SCHEMA,
        ),
        ["id"],
    )
    assert_rows(
        table.read(), [*ROWS, (3, "c", None), (3, "c", None), (None, "m", None)]
    )


def test_failed_statement_leaves_table_unchanged(table, frame):
    with pytest.raises(DuplicateKeyError):
        table.merge(frame([(5, "p", "p"), (5, "q", "q")], SCHEMA), ["id"])
    with pytest.raises(Exception, match="half way"):
        table.update(
            {"a": when(col("id") == 2, raise_error("half way")).otherwise("done")}
        )
    assert table.versions() == [0]
    assert_rows(table.read(), ROWS)


def test_not_null_violation_rejects_entire_statement(table, frame):
    with pytest.raises(NullConstraintError):
        table.require_not_null("id")
    table.delete("id IS NULL")
    table.require_not_null("id")
    table.rename_column("id", "key")
    with pytest.raises(NullConstraintError, match="2 row.* key"):
        table.insert(frame([(8,), (None,), (None,)], "key int"))
    with pytest.raises(NullConstraintError):
        table.update({"key": "NULL"})
    table.add_columns("c int")
    assert_rows(table.read().drop("c"), ROWS[:3])


def test_old_versions_keep_their_schema(table, frame):
    table.rename_column("a", "first")
    table.add_columns("a int")
    table.insert(frame([("f", 9)], "first string, a int"))
    assert table.read(0).columns == ["id", "a", "b"]
    assert_rows(
        table.read().select("first", "a"),
        [("x", None), ("x", None), (None, None), ("n", None), ("f", 9)],
    )
    for invalid_change in (
        lambda: table.rename_column("b", "FIRST"),
        lambda: table.add_columns("B int"),
    ):
        with pytest.raises(ValueError):
            invalid_change()


def test_version_and_timestamp_bounds_are_inclusive(table):
    table.delete("id = 1", CommitOptions(4, datetime(2025, 1, 5)))
    table.delete("id = 2", CommitOptions(6, datetime(2025, 1, 7)))
    assert [table.read(version).count() for version in (-1, 0, 3, 4, 99)] == [
        0,
        4,
        4,
        2,
        1,
    ]
    assert [table.read_at(datetime(2025, 1, day)).count() for day in (4, 5)] == [4, 2]
    assert table.read_at(datetime(2024, 1, 1)).count() == 0
    assert [
        table.read_changes(*bounds).count() for bounds in ((4, 4), (1, 99), (5,), (7,))
    ] == [2, 3, 1, 0]
    day_ranges = [(5, 5), (2, 7), (6, 6), (8, 9)]
    assert [
        table.read_changes_during(*[datetime(2025, 1, day) for day in bounds]).count()
        for bounds in day_ranges
    ] == [2, 3, 0, 0]
    for commit_options in (CommitOptions(6), CommitOptions(7, datetime(2025, 1, 6))):
        with pytest.raises(ValueError, match="does not follow"):
            table.delete(stamp=commit_options)


def test_streaming_batch_insert_is_idempotent(table, frame):
    for _ in range(2):
        table.insert(frame(ROWS[:1], SCHEMA), stamp=CommitOptions(batch_id=0))
    assert table.record().table_rows == table.read().count() == 5


def test_clones_ignore_later_changes_and_only_deep_clone_copies_files(
    table, database, tmp_path
):
    table.delete("id = 2")
    table.deep_clone(database, "deep", version=0)
    table.shallow_clone(database, "shallow")
    table.delete()
    assert_rows(database.read("deep"), ROWS)
    assert_rows(database.read("shallow"), [row for row in ROWS if row[0] != 2])
    assert not any(str(tmp_path) in file for file in database.read("deep").inputFiles())
    assert all(str(tmp_path) in file for file in database.read("shallow").inputFiles())


def test_deep_clone_copies_metadata_and_has_independent_history(table, database):
    table.delete("id IS NULL")
    table.require_not_null("id")
    table.annotate({"a": "a note"}, comment="Letters", quality="silver")
    rename_time = datetime.fromisoformat(table.rename_column("a", "first").commit_time)
    table.delete("id = 1")
    clone = table.deep_clone(database, "sandbox", time=rename_time)
    with pytest.raises(NullConstraintError):
        clone.update({"id": "NULL"})
    clone.delete("id = 2")
    assert_rows(
        clone.history().select("version", "operation"), [(0, "CLONE"), (1, "DELETE")]
    )
    assert_rows(database.read("sandbox"), ROWS[:2])
    assert_rows(table.read(), [ROWS[2]])
    column_info = database.describe("sandbox").filter("position = 1").first()
    assert column_info[:-1] == (
        "first",
        1,
        "string",
        "a note",
        "Letters",
        "silver",
        2,
        "spark_catalog",
    )
    assert all(
        column_info.location.removeprefix("file:") in file
        for file in clone.read().inputFiles()
    )


@settings(max_examples=3)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 5), st.sampled_from([None, "p", "gone"]), min_size=3
        ),
        min_size=3,
        max_size=4,
    )
)
def test_replaying_change_feed_reproduces_every_version(spark, frame, merges):
    table = VersionedTable(
        spark, make_scratch_path(spark, "table"), StructType.fromDDL("id int, a string")
    )
    snapshots = {}
    rows = {}
    for step, source in enumerate(merges):
        rows = {key: value for key, value in (rows | source).items() if value != "gone"}
        snapshots[
            table.merge(
                frame(source.items(), "id int, a string"),
                ["id"],
                delete_when="a = 'gone'",
            ).version
        ] = rows
        if step == 1:
            snapshots[table.compact().version] = rows
    replayed = Counter()
    change_feed = collect_sorted_rows(table.read_changes(0))
    for version, expected in snapshots.items():
        assert_rows(table.read(version), expected.items())
        for key, value, change_type, _, _ in (
            change for change in change_feed if change[3] == version
        ):
            replayed[key, value] += (
                1 if change_type in ("insert", "update_postimage") else -1
            )
        assert replayed == Counter(expected.items())


def test_diff_snapshots_returns_only_changed_rows(frame):
    old_df = frame(
        [(1, None, "s"), (2, "a", None), (3, "a", "a"), (None, None, None)], SCHEMA
    )
    new_df = frame(
        [(1, None, "s"), (2, None, "a"), (4, None, None), (None, None, None)], SCHEMA
    )
    assert_rows(
        diff_snapshots(old_df, new_df, ["id"]),
        [
            (2, "a", None, "update_preimage"),
            (2, None, "a", "update_postimage"),
            (3, "a", "a", "delete"),
            (4, None, None, "insert"),
        ],
    )


def test_store_exports_rerun_loads_only_new_exports(spark, awkward_tables, tmp_path):
    exports_df = load_table(spark, awkward_tables, "customer_profiles")
    renames = {2: {"id": "customer_id"}}
    store_exports(exports_df.filter("export_no <= 1"), tmp_path, renamed_from=renames)
    table = store_exports(exports_df, tmp_path, renamed_from=renames)
    assert {
        version: table.read(version).columns[0] for version in table.versions()
    } == {
        0: "id",
        1: "id",
        3: "customer_id",
        4: "customer_id",
    }


def test_rebuild_outlets_writes_history_and_reports(
    spark, frame, database, awkward_tables
):
    table = rebuild_outlets(
        database,
        load_table(spark, awkward_tables, "landing_lines").filter(
            "folder = 'stores_csv'"
        ),
    )
    assert table.versions() == list(range(8))
    assert_rows(
        table.read(0).select("id", "name"),
        [("A1", "Second"), ("N1", "Loses email"), ("x1", "Stays")],
    )
    assert_rows(
        database.read("outlets").select("store_id"),
        [("A1",), ("A1 ",), ("N2",), ("x1",)],
    )
    assert_rows(
        database.read("outlets_per_country"), [("AUS", 2), ("NZL", 1), (None, 1)]
    )
    assert_rows(
        database.read("outlet_cleanup").groupBy("_change_type").count(),
        [("update_preimage", 4), ("update_postimage", 4), ("delete", 1)],
    )
    with pytest.raises(NullConstraintError, match="store_id"):
        table.insert(frame([("No id",)], "name string"))
