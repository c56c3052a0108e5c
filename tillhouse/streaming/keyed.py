"""Flows that upsert into keyed tables.

Each micro-batch reads only the stored rows for its keys and commits only the changed rows, as a single version of a
``VersionedTable``. There is no watermark, so late events are applied correctly regardless of their age.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    theta_sketch_agg,
    theta_union_agg,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.sql_text import identifier
from tillhouse.operators.cdc import ChangeRules, change_history
from tillhouse.operators.changes import CHANGE_TYPE, INSERT, POSTIMAGE
from tillhouse.operators.distribution import (
    HASH_ENTRY_BYTES,
    broadcast_if_small,
    is_sampled,
)
from tillhouse.sources.catalog import Database
from tillhouse.sources.history import CommitOptions, compute_bucket_count
from tillhouse.sources.storage import PARQUET_CODEC, Folder
from tillhouse.sources.versioned import COMMIT_VERSION, VersionedTable
from tillhouse.streaming.flow import Flow

MAX_UNCOMPACTED_VERSIONS = 1_000
SKETCH_LG_ENTRIES = 14


class UpsertFlow(Flow):
    """Applies each micro-batch to a versioned table exactly once, quarantining rows that fail ``accept``.

    Subclasses set ``table`` and define how a batch is applied and which rows and columns are exposed to readers.
    Batches are staged because they are read several times. The same pass counts accepted rows and quarantines the rest.
    """

    table: VersionedTable
    visible_columns: Sequence[str] = ("*",)
    visible_rows = "true"

    def __init__(self, source: DataFrame, path: str, accept: str = "true"):
        super().__init__(source, path)
        self._is_accepted = expr(f"({accept}) IS TRUE")
        self._rejected = self.folder / "rejected"

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter(self.visible_rows)
            .selectExpr(*self.visible_columns)
        )

    def read_rejected(self) -> DataFrame:
        """Return the quarantined source rows."""
        return self._rejected.read_parquet(self.source.schema)

    def publish(self, database: Database, name: str, **properties: str) -> None:
        """Create or replace a view over the table's current snapshot."""
        snapshot_sql = self.table.as_sql(database, f"{name}_changes")
        query = f"SELECT {', '.join(self.visible_columns)} FROM ({snapshot_sql}) WHERE {self.visible_rows}"
        database.create_view(name, query, replace=True, **properties)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, skipping it if it has already been committed."""
        if batch_id <= self.table.record().last_batch_id:
            return
        observation = Observation()
        flagged_df = batch_df.withColumn("_accepted", self._is_accepted)
        flagged_df = flagged_df.observe(
            observation, count_if("_accepted").alias("rows")
        )
        with self.folder.staging() as staging_dir:
            output_df = flagged_df.filter(~col("_accepted") | self._is_staged())
            output_df.write.partitionBy("_accepted").parquet(
                staging_dir.path, compression=PARQUET_CODEC
            )
            if staging_dir.has("_accepted=false"):
                self._rejected.publish(
                    f"{staging_dir.path}/_accepted=false", f"batch-{batch_id}"
                )
            if row_count := observation.get["rows"]:
                self._apply_staged(
                    batch_df,
                    staging_dir / "_accepted=true",
                    row_count,
                    CommitOptions(batch_id=batch_id),
                )
                self._compact_if_due()

    def _is_staged(self) -> Column:
        """Return a predicate selecting the accepted rows to stage for ``_apply_staged``."""
        return lit(True)

    def _apply_staged(
        self,
        batch_df: DataFrame,
        staging_dir: Folder,
        row_count: int,
        options: CommitOptions,
    ) -> None:
        self._apply(staging_dir.read_parquet(batch_df.schema), row_count, options)

    def _compact_if_due(self) -> None:
        """Compact when most stored rows are stale, too many versions have accumulated, or more buckets are needed."""
        head = self.table.record()
        is_mostly_stale = head.removed_since_base > 2 * head.table_rows
        has_too_many_versions = (
            head.version - head.base_version >= MAX_UNCOMPACTED_VERSIONS
        )
        if (
            is_mostly_stale
            or has_too_many_versions
            or compute_bucket_count(head.table_rows) > head.buckets
        ):
            self.table.compact()

    @abstractmethod
    def _apply(self, df: DataFrame, row_count: int, options: CommitOptions) -> None:
        """Commit the ``row_count`` accepted rows of a micro-batch."""

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.take)


class CurrentRowFlow(UpsertFlow):
    """Maintains the current row for each key of a change feed (SCD Type 1).

    Set ``source_is_stored`` when batches are derived from files by cheap, deterministic transformations. Each batch is
    then read directly from its source, and only the sample used to detect hot keys is staged.
    """

    def __init__(
        self,
        source: DataFrame,
        path: str,
        rules: ChangeRules,
        accept: str = "true",
        source_is_stored: bool = False,
    ):
        super().__init__(source, path, accept)
        self._source_is_stored = source_is_stored
        self.rules = rules
        self.table = VersionedTable(self.spark, path, rules.states(source).schema)
        self.visible_columns = [
            identifier(name) for name in (*rules.keys, *rules.columns)
        ]
        self.visible_rows = rules.is_live

    def _is_staged(self) -> Column:
        return is_sampled() if self._source_is_stored else super()._is_staged()

    def _apply_staged(
        self,
        batch_df: DataFrame,
        staging_dir: Folder,
        row_count: int,
        options: CommitOptions,
    ) -> None:
        if self._source_is_stored:
            self._apply(
                batch_df.filter(self._is_accepted),
                row_count,
                options,
                sample=staging_dir.read_parquet(batch_df.schema),
            )
        else:
            super()._apply_staged(batch_df, staging_dir, row_count, options)

    def _apply(
        self,
        df: DataFrame,
        row_count: int,
        options: CommitOptions,
        sample: DataFrame | None = None,
    ) -> None:
        rules = self.rules
        self.table.fold(
            rules.states(df),
            row_count,
            rules.keys,
            rules.folds(),
            options,
            rules.cluster_by,
            sample,
        )


class ScdType2Flow(UpsertFlow):
    """Maintains the history of each key of a change feed (SCD Type 2).

    Events are also retained, because a late event can split a closed interval or change the values that later intervals
    inherit. Each affected key's history is recomputed from the interval containing its earliest new event. File
    statistics are used to skip files whose events or intervals all precede the batch.
    """

    def __init__(
        self, source: DataFrame, path: str, rules: ChangeRules, accept: str = "true"
    ):
        super().__init__(source, path, accept)
        self.rules = rules
        self._events = self.folder / "events"
        self.table = VersionedTable(
            self.spark, path, change_history(self._stored_events(), rules).schema
        )

    def _stored_events(self) -> DataFrame:
        return self._events.read_parquet(self.source.schema)

    def _apply_staged(
        self,
        batch_df: DataFrame,
        staging_dir: Folder,
        row_count: int,
        options: CommitOptions,
    ) -> None:
        """Move the staged files to the events directory, where a retried batch can reuse them, then apply them."""
        dir_name = f"accepted-{options.batch_id}"
        self._events.publish(staging_dir.path, dir_name)
        super()._apply_staged(batch_df, self._events / dir_name, row_count, options)

    def _apply(self, df: DataFrame, row_count: int, options: CommitOptions) -> None:
        event_time = col(self.rules.sequence_by[0])
        key_hash = xxhash64(*self.rules.keys)
        since = col("_since")
        observation = Observation()
        keys_df = df.groupBy(key_hash.alias("_hash")).agg(
            F.min(event_time).alias("_since")
        )
        keys_df = keys_df.observe(
            observation,
            count("*").alias("keys"),
            unix_micros(F.min(since)).alias("earliest"),
        )
        with self.folder.staging() as staging_dir:
            staged_keys_df = (staging_dir / "keys").store(keys_df)
            key_count = observation.get["keys"]
            earliest_micros = observation.get["earliest"]
            staged_keys_df = broadcast_if_small(
                staged_keys_df, key_count * HASH_ENTRY_BYTES
            )

            def get_affected_rows(stored_df: DataFrame, until: Column) -> DataFrame:
                recent_df = stored_df.filter(
                    until.isNull() | (until >= timestamp_micros(lit(earliest_micros)))
                )
                return recent_df.join(
                    staged_keys_df,
                    (key_hash == col("_hash")) & (until.isNull() | (until >= since)),
                )

            def get_affected_intervals(history_df: DataFrame) -> DataFrame:
                return get_affected_rows(history_df, col("end_date"))

            seed_df = (staging_dir / "resumed").store(
                get_affected_intervals(self.table.read()).filter(
                    col("start_date") < since
                )
            )
            history_df = change_history(
                get_affected_rows(self._stored_events(), event_time),
                self.rules,
                seed_df,
            )
            self.table.replace_part(
                get_affected_intervals,
                history_df,
                [*self.rules.keys, "start_date"],
                options,
            )


class ReplicaFlow(UpsertFlow):
    """Replicates a versioned table with unique ``keys`` using only its change feed.

    The flow streams the table's history, so only committed versions are processed, and a micro-batch may span several
    versions. Each row also records the versions in which it was last inserted and last changed.
    """

    def __init__(self, upstream: VersionedTable, path: str, keys: Sequence[str]):
        super().__init__(upstream.stream_history(), path)
        self._upstream = upstream
        columns = [*upstream.record().names, "inserted_version", "changed_version"]
        value_columns = [name for name in columns if name not in keys]
        self._rules = ChangeRules(
            keys,
            ["changed_version", "_is_added"],
            value_columns,
            delete_when="NOT _is_added",
        )
        self.table = VersionedTable(
            self.spark, path, self._states(upstream.read_changes(0)).schema
        )
        self.visible_columns = [identifier(name) for name in columns]
        self.visible_rows = self._rules.is_live

    def _states(self, changes_df: DataFrame) -> DataFrame:
        metadata_columns = {
            "inserted_version": when(col(CHANGE_TYPE) == INSERT, col(COMMIT_VERSION)),
            "changed_version": col(COMMIT_VERSION),
            "_is_added": col(CHANGE_TYPE).isin(INSERT, POSTIMAGE),
        }
        return self._rules.states(changes_df.withColumns(metadata_columns))

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply upstream changes up to the latest version in ``batch_df``, recording that version as the batch ID."""
        end_version = batch_df.agg(F.max("version")).first()[0]
        if end_version is not None:
            super().take(
                self._upstream.read_changes(
                    self.table.record().last_batch_id + 1, end_version
                ),
                end_version,
            )

    def _apply(self, df: DataFrame, row_count: int, options: CommitOptions) -> None:
        aggregations = self._rules.folds() | {
            "inserted_version": F.max("inserted_version")
        }
        self.table.fold(
            self._states(df), row_count, self._rules.keys, aggregations, options
        )


class DistinctCountFlow(UpsertFlow):
    """Maintains, per key, an exact ``row_count`` and an approximate non-null distinct count for each of ``columns``.

    Each estimate uses a theta sketch of at most 128 KB. It is exact up to 16,384 values and has a standard error of
    0.8% above that. It depends only on the set of values, so it is unaffected by replays and ordering.
    """

    def __init__(
        self, source: DataFrame, path: str, key: str, columns: Mapping[str, Column]
    ):
        super().__init__(
            source.select(
                key, *[column.alias(name) for name, column in columns.items()]
            ),
            path,
        )
        self._key = key
        self._counted = list(columns)
        self.table = VersionedTable(
            self.spark, path, self._sketched(self.source).schema
        )
        self.visible_columns = [
            key,
            "row_count",
            *[f"theta_sketch_estimate({name}) AS {name}" for name in columns],
        ]

    def _sketched(self, df: DataFrame) -> DataFrame:
        sketch_aggs = [
            theta_sketch_agg(name, SKETCH_LG_ENTRIES).alias(name)
            for name in self._counted
        ]
        return df.groupBy(self._key).agg(count("*").alias("row_count"), *sketch_aggs)

    def _apply(self, df: DataFrame, row_count: int, options: CommitOptions) -> None:
        union_aggs = {
            name: theta_union_agg(name, SKETCH_LG_ENTRIES) for name in self._counted
        }
        with self.folder.staging() as staging_dir:
            sketch_df = staging_dir.store(self._sketched(df))
            self.table.fold(
                sketch_df,
                sketch_df.count(),
                [self._key],
                {"row_count": F.sum("row_count"), **union_aggs},
                options,
            )
