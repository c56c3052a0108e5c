"""Versioned tables, stored as an append-only Parquet table of row-level changes.

``changes/`` is partitioned by version and change type. A statement writes only the affected rows, then adds one JSON
commit record to ``history/``. A version is invisible to readers until its record exists, so commits are atomic. The
snapshot at a version is the rows added up to that version, anti-joined with the ids of the removed rows. Large keyed
tables are bucketed by key hash, so neither the anti-join nor an upsert shuffles them. Concurrent writers are not
supported.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.functions.sql_text import identifier
from tillhouse.operators import changes
from tillhouse.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    Expression,
)
from tillhouse.operators.columns import (
    rename_by_position,
    column,
    conform_to_schema,
    find_missing_fields,
)
from tillhouse.operators.distribution import (
    KEY_HASH,
    RowFilter,
    as_lookup,
    build_bucket_filter,
    hot_hashes,
    choose_join_hint,
    build_key_filter,
    estimate_task_count,
)
from tillhouse.sources.catalog import DATA_LOCATION, Database
from tillhouse.sources.history import (
    COMPACT,
    DEFAULT_COMMIT_OPTIONS,
    CommitLog,
    CommitOptions,
    Version,
    compute_bucket_count,
)
from tillhouse.sources.storage import PARQUET_CODEC, Folder
from tillhouse.workspace import get_checkpoint_dir, make_unique_name

COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
LARGE_TABLE_ROWS = 10_000_000
# Spark reads bucketing metadata only from its catalog, so bucketed change tables are registered in this database.
BUCKETS_DATABASE = "tillhouse_buckets"

_SNAPSHOT = "snapshot"
_ADDING = (INSERT, POSTIMAGE, _SNAPSHOT)
_REMOVING = (DELETE, PREIMAGE)
_ADDED_IN = "_added_in"
_ROW_ID = (_ADDED_IN, "_row_no")
_ROW_ID_BYTES = 96

BOOKKEEPING = {
    _ADDED_IN: "integer",
    "_row_no": "long",
    KEY_HASH: "long",
    COMMIT_TIMESTAMP: "timestamp",
    COMMIT_VERSION: "integer",
    CHANGE_TYPE: "string",
}


class NullConstraintError(ValueError):
    """Raised when a statement would violate a NOT NULL constraint."""

    def __init__(self, columns: Sequence[str], row_count: int):
        super().__init__(
            f"{row_count} row(s) have a null in the required column(s) {', '.join(columns)}"
        )
        self.columns = list(columns)
        self.rows = row_count


class DuplicateKeyError(ValueError):
    """Raised when rows that must have unique keys contain duplicates."""


def _version_range_predicate(first: int | None, last: int | None) -> str:
    """Return a SQL predicate for an inclusive version range. It matches nothing if ``last`` is None."""
    return "false" if last is None else f"{COMMIT_VERSION} BETWEEN {first} AND {last}"


def _plan_removal_join(record: Version) -> tuple[str, str]:
    """Return the hint and condition for anti-joining the ``added`` rows with the ``removed`` rows.

    Spark uses a bucketed join only if the bucket column is the entire join key. In that case row ids are compared
    by subtraction, so that Spark does not treat them as equi-join keys.
    """
    hint = choose_join_hint(record.removed_since_base * _ROW_ID_BYTES, record.buckets)
    if hint == "broadcast" or not record.buckets:
        return hint, " AND ".join(f"added.{name} = removed.{name}" for name in _ROW_ID)
    row_id_conditions = [f"added.{name} - removed.{name} = 0" for name in _ROW_ID]
    return hint, " AND ".join(
        [f"added.{KEY_HASH} = removed.{KEY_HASH}", *row_id_conditions]
    )


def _get_live_rows(
    changes_df: DataFrame, record: Version, row_filter: RowFilter
) -> DataFrame:
    """Return a version's live rows with their row ids. The record's removal count determines the join strategy.

    ``row_filter`` is applied before the anti-join to keep unneeded rows out of it.
    """
    df = row_filter(changes_df.filter(col(CHANGE_TYPE).isin(*_ADDING)))
    if record.removed_since_base:
        hint, condition = _plan_removal_join(record)
        removed_df = changes_df.filter(col(CHANGE_TYPE).isin(*_REMOVING))
        removed_df = removed_df if hint == "broadcast" else row_filter(removed_df)
        df = df.alias("added").join(
            removed_df.alias("removed").hint(hint), expr(condition), "left_anti"
        )
    return df.select(*map(column, record.names), *_ROW_ID)


def _validate_unique_keys_and_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count, raising ``DuplicateKeyError`` on duplicate keys. Keys containing a null are exempt."""
    is_duplicate = " AND ".join(
        ["_rows > 1", *[f"{identifier(key)} IS NOT NULL" for key in keys]]
    )
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    total, duplicates = key_counts_df.selectExpr(
        "coalesce(sum(_rows), 0)", f"count_if({is_duplicate})"
    ).first()
    if duplicates:
        raise DuplicateKeyError(
            f"{duplicates} value(s) of the key ({', '.join(keys)}) occur more than once"
        )
    return total


class VersionedTable:
    """A table with time travel: every statement commits a numbered version that stays readable.

    ``schema`` and ``required`` (the NOT NULL columns) define the table until its first commit. Naive datetimes are UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        required: Sequence[str] = (),
    ):
        self.spark = spark
        self._changes = Folder(spark, f"{path}/changes").create()
        self._history = CommitLog(Folder(spark, f"{path}/history"))
        self._declared = Version(required=list(required)).widened(
            schema or StructType()
        )
        self._published_as: tuple[Database, str] | None = None

    def versions(self) -> list[int]:
        """Return all version numbers in ascending order."""
        return [record.version for record in self._history]

    def record(self, version: int | None = None) -> Version:
        """Return the latest commit record, or the latest one at or before ``version``."""
        return self._history.latest(version) or self._declared

    def version_at(self, time: datetime) -> int | None:
        """Return the latest version committed at or before ``time``, or None if there is none."""
        version_range = self._history.span(None, time)
        return version_range[1] if version_range else None

    def history(self) -> DataFrame:
        """Return one row per version with its commit time, operation, changed row counts and resulting table size."""
        return self._history.read()

    def stream_history(self) -> DataFrame:
        """Stream the commit history, which tells consumers which changes are committed and safe to read."""
        return self._history.stream()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one as of ``version``, using that version's column names."""
        return self._stored_rows(self.record(version)).drop(*_ROW_ID)

    def read_at(self, time: datetime) -> DataFrame:
        """Read the latest version committed at or before ``time``. The result is empty if there is none."""
        version = self.version_at(time)
        return self.read().limit(0) if version is None else self.read(version)

    def read_changes(self, start: int, end: int | None = None) -> DataFrame:
        """Read the change feed for versions ``start`` to ``end``, inclusive. ``end`` may exceed the latest version."""
        last = self.record(end)
        feed_df = self._change_rows(
            replace(last, base_version=start, buckets=0)
        ).filter(col(CHANGE_TYPE) != _SNAPSHOT)
        return feed_df.select(
            *map(column, last.names), CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP
        )

    def read_changes_during(
        self, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read the change feed for versions committed between ``start`` and ``end``, inclusive."""
        version_range = self._history.span(start, end)
        return (
            self.read_changes(*version_range)
            if version_range
            else self.read_changes(0).limit(0)
        )

    def read_new_keys(self, keys: Sequence[str]) -> DataFrame:
        """Read the rows of the latest version whose keys were absent from the previous version."""
        if len(self._history) < 2:
            return self.read()
        head = self.record()
        added_df = self.read_changes(head.version).filter(
            col(CHANGE_TYPE).isin(*_ADDING)
        )
        aligned_previous = replace(
            self.record(head.version - 1),
            stored_schema=head.stored_schema,
            names=head.names,
        )
        existing_df = self._rows_with_keys(
            aligned_previous, added_df, head.inserted_rows + head.updated_rows, keys
        )
        return added_df.join(existing_df, list(keys), "left_anti").select(
            *map(column, head.names)
        )

    def insert(
        self,
        df: DataFrame,
        add_columns: bool = False,
        stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS,
    ) -> Version:
        """Append rows by column name, without deduplicating. ``add_columns`` adds any new columns to the schema."""
        head = self.record().widened(df.schema) if add_columns else self.record()
        return self._commit(
            head,
            "INSERT",
            changes.build_insert_changes(conform_to_schema(df, head.schema)),
            stamp,
        )

    def insert_by_position(
        self, df: DataFrame, stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS
    ) -> Version:
        """Append rows by position, cast to the leading columns' types. Input with too many columns is rejected."""
        return self.insert(rename_by_position(df, self.record().schema), stamp=stamp)

    def update(
        self,
        assignments: Mapping[str, Expression],
        where: Expression = "true",
        stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS,
    ) -> Version:
        """Update the rows matching ``where``. All assignments are evaluated against the pre-update row."""
        head = self.record()
        changes_df = changes.build_update_changes(
            self._stored_rows(head), assignments, where, _ROW_ID
        )
        return self._commit(head, "UPDATE", changes_df, stamp)

    def delete(
        self, where: Expression = "true", stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS
    ) -> Version:
        """Delete the rows matching ``where``."""
        head = self.record()
        return self._commit(
            head,
            "DELETE",
            changes.build_delete_changes(self._stored_rows(head), where),
            stamp,
        )

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        on_update: Mapping[str, Expression] | None = None,
        delete_when: Expression = "false",
        renames: Mapping[str, str] | None = None,
        stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS,
    ) -> Version:
        """Upsert whole rows by key (see ``build_merge_changes``). A source with duplicate keys is rejected.

        The source is materialized once. ``renames`` are applied in the same commit, to handle columns that were
        renamed upstream.
        """
        head = self.record().renamed(renames or {})
        with self._changes.staging() as staging_dir:
            source = staging_dir.store(conform_to_schema(source, head.schema))
            source_count = _validate_unique_keys_and_count(source, keys)
            matched_df = self._rows_with_keys(head, source, source_count, keys)
            split_hot_keys = head.table_rows >= LARGE_TABLE_ROWS
            changes_df = changes.build_merge_changes(
                matched_df,
                source,
                keys,
                on_update,
                delete_when,
                _ROW_ID,
                split_hot_keys,
            )
            return self._commit(
                head.keyed(keys, source_count), "MERGE", changes_df, stamp
            )

    def insert_unseen(
        self,
        source: DataFrame,
        keys: Sequence[str],
        stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS,
    ) -> Version:
        """Insert source rows whose keys are not in the table, without deduplicating. Null keys never match.

        The source is materialized once, and only the existing keys that also appear in it are shuffled.
        """
        head = self.record()
        with self._changes.staging() as staging_dir:
            source = staging_dir.store(conform_to_schema(source, head.schema))
            existing_keys_df = (
                self._rows_with_keys(head, source, source.count(), keys)
                .select(*keys)
                .distinct()
            )
            unmatched_df = source.join(
                as_lookup(existing_keys_df), list(keys), "left_anti"
            )
            return self._commit(
                head, "MERGE", changes.build_insert_changes(unmatched_df), stamp
            )

    def fold(
        self,
        source: DataFrame,
        source_count: int,
        keys: Sequence[str],
        aggregations: Mapping[str, Column],
        stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS,
        cluster_by: Sequence[str] = (),
        sample: DataFrame | None = None,
    ) -> Version:
        """Aggregate the ``source_count`` rows of ``source`` into the existing row for each key (see ``fold_changes``).

        ``cluster_by`` lists columns that are functionally dependent on the keys, such as the sale an item belongs to.
        Large tables are bucketed by these columns to co-locate related rows and improve compression. Rows are shuffled
        once, directly into their buckets; only hot keys are pre-aggregated. ``hot_hashes`` detects those keys, using
        the source ``sample`` if one is given.
        """
        head = self.record()
        keyed_head = head.keyed(cluster_by or keys, source_count)
        is_bucket_aligned = bool(keyed_head.buckets) and keyed_head.keys in (
            list(keys),
            list(cluster_by),
        )
        matched_df = self._rows_with_keys(
            head, source, source_count, keyed_head.keys if is_bucket_aligned else keys
        )
        if not is_bucket_aligned:
            return self._commit(
                keyed_head,
                "MERGE",
                changes.fold_changes(matched_df, source, keys, aggregations, _ROW_ID),
                stamp,
            )

        key_hash = xxhash64(*map(column, keyed_head.keys))
        if hot_key_hashes := hot_hashes(source, key_hash, source_count, sample):
            hot_agg_df = (
                source.filter(key_hash.isin(hot_key_hashes))
                .groupBy(*keys)
                .agg(*[aggregations[name].alias(name) for name in aggregations])
            )
            source = source.filter(~key_hash.isin(hot_key_hashes)).unionByName(
                hot_agg_df, allowMissingColumns=True
            )
        num_partitions = estimate_task_count(
            source_count + min(source_count, head.table_rows), keyed_head.buckets
        )

        def repartition_by_key_hash(df: DataFrame) -> DataFrame:
            return df.withColumn(KEY_HASH, key_hash).repartition(
                num_partitions, KEY_HASH
            )

        changes_df = changes.fold_changes(
            matched_df, source, keys, aggregations, _ROW_ID, repartition_by_key_hash
        )
        return self._commit(keyed_head, "MERGE", changes_df, stamp, is_bucket_aligned)

    def replace_part(
        self,
        row_filter: RowFilter,
        df: DataFrame,
        keys: Sequence[str],
        stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS,
    ) -> Version:
        """Replace the rows selected by ``row_filter`` with ``df``, writing only the differences."""
        head = self.record()
        changes_df = changes.diff_snapshots(
            self._stored_rows(head, row_filter), df, keys, _ROW_ID
        )
        return self._commit(
            head.keyed(keys, head.table_rows), "MERGE", changes_df, stamp
        )

    def add_columns(
        self, columns: str, stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS
    ) -> Version:
        """Add columns from a DDL string. Existing rows read them as null and are not rewritten."""
        head = self.record()
        new_fields = StructType.fromDDL(columns)
        if len(find_missing_fields(head.schema, new_fields)) < len(new_fields):
            raise ValueError(f"The table already has one of the columns {columns}")
        return self._commit(head.widened(new_fields), "ADD COLUMNS", None, stamp)

    def rename_column(
        self, old: str, new: str, stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS
    ) -> Version:
        """Rename a column from this version onward without rewriting any data."""
        return self._commit(
            self.record().renamed({old: new}), "RENAME COLUMN", None, stamp
        )

    def require_not_null(
        self, name: str, stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS
    ) -> Version:
        """Add a NOT NULL constraint. Raises ``NullConstraintError`` if the column already contains nulls."""
        head = self.record()
        null_count = self._stored_rows(head).filter(column(name).isNull()).count()
        if null_count:
            raise NullConstraintError([name], null_count)
        return self._commit(
            replace(head, required=[*head.required, name]), "SET NOT NULL", None, stamp
        )

    def annotate(
        self, column_comments: Mapping[str, str] | None = None, **properties: str
    ) -> Version:
        """Set column comments and table properties, such as ``comment``. Column comments persist across renames."""
        return self._commit(
            self.record().annotated(column_comments or {}, properties),
            "ANNOTATE",
            None,
            DEFAULT_COMMIT_OPTIONS,
        )

    def compact(self, stamp: CommitOptions = DEFAULT_COMMIT_OPTIONS) -> Version:
        """Rewrite the current snapshot with a bucket count suited to its size. Older versions stay readable."""
        head = self.record()
        snapshot_df = self._stored_rows(head).withColumn(CHANGE_TYPE, lit(_SNAPSHOT))
        num_buckets = compute_bucket_count(head.table_rows) if head.keys else 0
        return self._commit(
            replace(head, buckets=num_buckets), COMPACT, snapshot_df, stamp
        )

    def publish(self, database: Database, name: str) -> None:
        """Register the table as a catalog view, refreshed on every later commit made through this instance."""
        self._published_as = database, name
        self.shallow_clone(database, name)

    def deep_clone(
        self,
        database: Database,
        name: str,
        version: int | None = None,
        time: datetime | None = None,
    ) -> "VersionedTable":
        """Copy the table as of a version or time into a new, independent table and publish it.

        The clone starts its own history at version 0 and inherits this table's comments, properties and constraints.
        """
        record = self.record(self.version_at(time) if time else version)
        snapshot_df = self.read_at(time) if time else self.read(version)
        metadata = {
            name: getattr(record, name)
            for name in ("required", "properties", "keys", "buckets")
        }
        clone = VersionedTable(self.spark, database.path(make_unique_name(name)))
        clone._commit(
            Version(**metadata).widened(record.schema),
            "CLONE",
            changes.build_insert_changes(snapshot_df),
            DEFAULT_COMMIT_OPTIONS,
        )
        clone.publish(database, name)
        return clone

    def shallow_clone(
        self, database: Database, name: str, version: int | None = None
    ) -> DataFrame:
        """Create a read-only view of one version without copying data. Later commits do not affect it."""
        properties = {
            **self.record(version).properties,
            DATA_LOCATION: self._changes.path,
        }
        database.create_view(
            name,
            self.as_sql(database, f"{name}_changes", version),
            replace=True,
            **properties,
        )
        return database.read(name)

    def as_sql(
        self, database: Database, change_table: str, version: int | None = None
    ) -> str:
        """Register the change table as ``change_table`` and return a SQL query for one version's snapshot."""
        record = self.record(version)
        database.forget(change_table)
        self._declare_changes(database, change_table, record)
        version_predicate = _version_range_predicate(
            record.base_version, record.version
        )
        query_prefix = f"SELECT * FROM {database.qualified(change_table)} WHERE {version_predicate} AND {CHANGE_TYPE} IN"
        columns = ", ".join(
            f"{identifier(field.name)} AS {identifier(name)}"
            for field, name in zip(record.stored_fields, record.names)
        )
        if not record.removed_since_base:
            return f"SELECT {columns} FROM ({query_prefix} {_ADDING})"
        hint, condition = _plan_removal_join(record)
        return (
            f"SELECT /*+ {hint}(removed) */ {columns} FROM ({query_prefix} {_ADDING}) AS added "
            f"LEFT ANTI JOIN ({query_prefix} {_REMOVING}) AS removed ON {condition}"
        )

    @staticmethod
    def _file_schema(record: Version) -> StructType:
        schema = StructType(record.stored_fields)
        for name, data_type in BOOKKEEPING.items():
            schema.add(name, data_type)
        return schema

    def _buckets_database(self) -> Database:
        return Database.open(
            self.spark, BUCKETS_DATABASE, get_checkpoint_dir(self.spark)
        )

    def _declare_changes(self, database: Database, name: str, record: Version) -> None:
        partition_cols = (COMMIT_VERSION, CHANGE_TYPE)
        database.declare(
            name,
            self._file_schema(record),
            self._changes.path,
            partition_cols,
            KEY_HASH,
            record.buckets,
        )

    def _change_rows(self, record: Version) -> DataFrame:
        """Read changes from the base version through ``record``, using its column names. No other files are listed."""
        schema = self._file_schema(record)
        if record.buckets:
            database = self._buckets_database()
            layout_id = uuid.uuid5(
                uuid.NAMESPACE_URL,
                f"{self._changes.path} {record.buckets} {record.stored_schema}",
            )
            self._declare_changes(database, f"changes_{layout_id.hex}", record)
            scan_df = database.read(f"changes_{layout_id.hex}")
        else:
            version_range = (
                range(0)
                if record.version is None
                else range(record.base_version, record.version + 1)
            )
            partition_dirs = [
                name
                for name in self._changes.names()
                if int(name.partition("=")[2]) in version_range
            ]
            reader = self.spark.read.schema(schema).option(
                "basePath", self._changes.path
            )
            scan_df = reader.parquet(
                *(f"{self._changes.path}/{name}" for name in partition_dirs)
            )
        changes_df = scan_df.filter(
            _version_range_predicate(record.base_version, record.version)
        )
        return changes_df.toDF(*record.names, *BOOKKEEPING)

    def _stored_rows(
        self, record: Version, row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        return _get_live_rows(self._change_rows(record), record, row_filter)

    def _rows_with_keys(
        self, record: Version, source: DataFrame, source_count: int, keys: Sequence[str]
    ) -> DataFrame:
        """Return the live rows whose keys appear in ``source``.

        For large tables, a key-only scan first finds the versions that added matching rows. Most changes affect
        recent rows, so partition pruning then skips the non-key columns of most versions.
        """
        if record.version is None:
            return self._stored_rows(record)
        changes_df = self._change_rows(record)
        added_df = changes_df.filter(col(CHANGE_TYPE).isin(*_ADDING))
        if record.buckets and record.keys == list(keys):
            key_filter = build_bucket_filter(source, keys, source_count, record.buckets)
        else:
            key_filter = build_key_filter(source, keys, source_count, among=added_df)
        if record.table_rows < LARGE_TABLE_ROWS:
            return _get_live_rows(changes_df, record, key_filter)
        matching_versions = (
            key_filter(added_df).agg(collect_set(COMMIT_VERSION)).first()[0]
        )
        partition_predicate = col(COMMIT_VERSION).isin(matching_versions) | col(
            CHANGE_TYPE
        ).isin(*_REMOVING)
        return _get_live_rows(
            changes_df, record, lambda df: key_filter(df.filter(partition_predicate))
        )

    def _commit(
        self,
        head: Version,
        operation: str,
        changes_df: DataFrame | None,
        stamp: CommitOptions,
        is_bucket_aligned: bool = False,
    ) -> Version:
        """Commit ``changes_df`` as the version after ``head``, which must already have the new version's schema.

        ``is_bucket_aligned`` indicates that the changes are already partitioned to match the table's buckets.
        """
        if stamp.batch_id is not None and stamp.batch_id <= head.last_batch_id:
            return self.record()
        record = head.successor(operation, stamp)
        if changes_df is None and self._changes.has(
            f"{COMMIT_VERSION}={record.version}"
        ):
            # Overwrite orphan files from a rejected or interrupted write so they are not read as part of this version.
            changes_df = changes.build_insert_changes(self._stored_rows(head).limit(0))
        counts = (
            (0, 0, 0)
            if changes_df is None
            else self._write_changes(record, changes_df, is_bucket_aligned)
        )
        record = record.with_counts(*counts)
        self._history.add(record)
        if self._published_as:
            self.shallow_clone(*self._published_as)
        return record

    def _write_changes(
        self, record: Version, changes_df: DataFrame, is_bucket_aligned: bool
    ) -> tuple[int, int, int]:
        """Write a version's changes, checking NOT NULL constraints and counting each change type in the same pass."""
        is_added = f"{CHANGE_TYPE} IN {_ADDING}"
        null_checks = {
            name: f"{is_added} AND {identifier(name)} IS NULL"
            for name in record.required
        }
        conditions = {
            **{
                change_type: f"{CHANGE_TYPE} = '{change_type}'"
                for change_type in (INSERT, POSTIMAGE, DELETE)
            },
            **{f"lacking {name}": condition for name, condition in null_checks.items()},
            "refused": " OR ".join(null_checks.values()) or "false",
        }
        key_hash = (
            xxhash64(*map(column, record.keys))
            if record.buckets
            else lit(None).cast("long")
        )
        changes_df = changes_df.withColumn(KEY_HASH, key_hash)
        if record.buckets and not is_bucket_aligned:
            num_partitions = (
                estimate_task_count(record.table_rows, record.buckets)
                if record.operation == COMPACT
                else record.buckets
            )
            changes_df = changes_df.repartition(num_partitions, KEY_HASH)
        observation = Observation()
        observed_df = changes_df.observe(
            observation,
            *[count_if(expr(sql)).alias(name) for name, sql in conditions.items()],
        )

        row_id = dict(
            zip(_ROW_ID, (lit(record.version), monotonically_increasing_id()))
        )
        if set(_ROW_ID) <= set(changes_df.columns):
            row_id = {
                name: when(expr(is_added), new_id).otherwise(col(name))
                for name, new_id in row_id.items()
            }
        output_df = observed_df.select(
            *[
                column(name).alias(field.name)
                for name, field in zip(record.names, record.stored_fields)
            ],
            *[value.alias(name) for name, value in row_id.items()],
            KEY_HASH,
            lit(record.commit_time).cast("timestamp").alias(COMMIT_TIMESTAMP),
            CHANGE_TYPE,
        )
        writer = output_df.write.mode("overwrite").partitionBy(CHANGE_TYPE)
        writer = writer.options(
            partitionOverwriteMode="static", compression=PARQUET_CODEC
        )
        path = f"{self._changes.path}/{COMMIT_VERSION}={record.version}"
        if record.buckets:
            database = self._buckets_database()
            name = make_unique_name("version")
            writer = writer.bucketBy(record.buckets, KEY_HASH).sortBy(KEY_HASH)
            writer.saveAsTable(database.qualified(name), "parquet", path=path)
            database.forget(name)
        else:
            writer.parquet(path)

        counts = observation.get
        if counts["refused"]:
            raise NullConstraintError(
                [name for name in null_checks if counts[f"lacking {name}"]],
                counts["refused"],
            )
        return counts[INSERT], counts[POSTIMAGE], counts[DELETE]
