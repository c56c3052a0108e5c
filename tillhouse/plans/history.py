"""Versioned table jobs: DML, time travel, change data feeds and clones."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
)
from pyspark.sql.types import StructType

from tillhouse.functions.times import parse_second
from tillhouse.operators.changes import diff_snapshots
from tillhouse.operators.columns import profile_text_ranges
from tillhouse.plans.inputs import read_landing_lines
from tillhouse.retail.customers import (
    IS_DELETED,
    get_customer_table,
    get_latest_profiles,
    merge_all_exports,
    store_exports,
)
from tillhouse.retail.outlets import rebuild_outlets
from tillhouse.retail.warehouse import FACT_COLUMNS
from tillhouse.sources.catalog import Database
from tillhouse.sources.history import CommitOptions
from tillhouse.sources.landing import iter_deliveries
from tillhouse.sources.tables import literal_rows, load_table
from tillhouse.sources.versioned import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    NullConstraintError,
    VersionedTable,
)
from tillhouse.streaming.keyed import ReplicaFlow
from tillhouse.workspace import make_scratch_path

FIRST_EXPORT_TIME = datetime(2025, 4, 1)
CONTACT_COLUMNS = ("id", "country", "customer_email", "address", "age_group")


def store_table_maintenance(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the franchise outlets table from its exports, then update and clean it.

    Each step commits a version, so a bad change can be traced and its rows recovered. Outlets without an email are
    deleted last.
    """
    database = database or Database.fresh(spark, "franchise")
    return rebuild_outlets(
        database, read_landing_lines(spark, data_dir, "stores_csv")
    ).read()


def fact_insert_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each fact load as a version and return cumulative row and sale counts by version and order state.

    The table has no key, so duplicates are kept. Later loads never change earlier versions, so one scan of the change
    feed covers all of them: each sale is counted in the version where it first appears, then in the running totals.
    """
    facts_df = load_table(spark, data_dir, "sale_facts")
    table = VersionedTable(
        spark, make_scratch_path(spark, "facts"), facts_df.select(*FACT_COLUMNS).schema
    )
    for load_no, batch_df in iter_deliveries(facts_df, "load_no"):
        table.insert(batch_df.select(*FACT_COLUMNS), stamp=CommitOptions(load_no))
    versions = table.versions()
    inserts_df = table.read_changes(min(versions, default=0)).withColumnRenamed(
        COMMIT_VERSION, "added"
    )
    is_first_version = col("added") == F.min("added").over(
        Window.partitionBy("order_state", "sale_id")
    )
    increments_df = (
        inserts_df.groupBy("order_state", "sale_id", "added")
        .agg(count("*").alias("rows"), F.max(parse_second(col("ts"))).alias("ts"))
        .withColumn("is_first", is_first_version & col("sale_id").isNotNull())
        .groupBy("order_state", "added")
        .agg(
            F.sum("rows").alias("rows"),
            count_if("is_first").alias("sales"),
            F.max("ts").alias("ts"),
        )
    )
    running_window = Window.partitionBy("order_state").orderBy("added")
    running_totals = {
        "row_count": F.sum("rows").over(running_window),
        "sale_count": F.sum("sales").over(running_window),
        "newest_ts": F.max("ts").over(running_window),
    }
    last_valid_version = coalesce(
        lead("added").over(running_window) - 1, lit(max(versions, default=0))
    )
    valid_versions = F.filter(
        lit(versions).cast("array<int>"), lambda v: v.between(col("added"), col("last"))
    )
    totals_df = increments_df.withColumns(
        {**running_totals, "last": last_valid_version}
    )
    return totals_df.select(
        explode(valid_versions).alias("version"), "order_state", *running_totals
    )


def positional_insert_and_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert fact loads into a ledger table with different column names and return its catalog metadata.

    Inserts match columns by position, so commenting, renaming or adding a column between loads needs no loader change.
    Each column's metadata is returned with its non-null count and its minimum and maximum values.
    """
    facts_df = load_table(spark, data_dir, "sale_facts")
    database = Database.fresh(spark, "ledger")
    column_names = (
        "id",
        "buyer",
        "place",
        "sold_at",
        "channel",
        "status",
        "loyalty_id",
        "store",
    )
    schema = StructType.fromDDL(", ".join(f"{name} string" for name in column_names))
    table = VersionedTable(spark, database.path("ledger"), schema)
    table.insert_by_position(
        facts_df.filter("load_no = 0").select(facts_df.columns[: len(column_names)])
    )
    table.annotate({"id": "sale identifier"})
    table.rename_column("id", "sale_key")
    table.add_columns("delivery bigint")
    table.insert_by_position(facts_df.filter("load_no != 0"))
    table.publish(database, "ledger")
    metadata_df = database.describe("ledger").join(
        profile_text_ranges(database.read("ledger")), "column_name"
    )
    stat_columns = ("filled_rows", "min_value", "max_value")
    return metadata_df.select(
        "column_name",
        "position",
        "data_type",
        "column_comment",
        *stat_columns,
        "catalog_name",
    )


def not_null_guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each fact load into a table with NOT NULL sale and store IDs, and report which loads were accepted.

    A single constraint violation rejects the entire load. Subsequent loads are still attempted.
    """
    facts_df = load_table(spark, data_dir, "sale_facts")
    table = VersionedTable(
        spark,
        make_scratch_path(spark, "facts"),
        facts_df.schema,
        required=["sale_id", "store_id"],
    )
    load_results = []
    for load_no, batch_df in iter_deliveries(facts_df, "load_no"):
        try:
            load_results.append((load_no, True, 0, table.insert(batch_df).table_rows))
        except NullConstraintError as error:
            load_results.append((load_no, False, error.rows, table.record().table_rows))
    return literal_rows(
        spark,
        load_results,
        "load_no int, accepted boolean, null_rows bigint, table_rows bigint",
    )


def fact_update_and_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark pending offline orders as completed and delete cancelled online orders from the fact table.

    Updated rows keep their old state in ``previous_state``. Rows with a null source or state match neither
    predicate.
    """
    table = VersionedTable(spark, make_scratch_path(spark, "facts"))
    table.insert(load_table(spark, data_dir, "sale_facts"), add_columns=True)
    table.add_columns("previous_state string")
    table.update(
        {"order_state": "'COMPLETED'", "previous_state": "order_state"},
        where="order_state = 'PENDING' AND order_source != 'ONLINE'",
    )
    table.delete("order_state = 'CANCELED' AND order_source = 'ONLINE'")
    return table.read().select(
        "sale_id",
        "customer_skey",
        "slocation_skey",
        "ts",
        "order_source",
        "order_state",
        "store_id",
        "previous_state",
    )


def profile_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later customer exports into the initial one, recording each row's merge outcome in ``action``.

    A customer's latest record overwrites every stored column, even where the new value is null.
    """
    exports_df = load_table(spark, data_dir, "customer_profiles")
    initial_df = get_latest_profiles(exports_df.filter("export_no = 0")).withColumn(
        "action", lit("kept")
    )
    table = VersionedTable(
        spark, make_scratch_path(spark, "customers"), initial_df.schema
    )
    table.merge(initial_df, ["id"])
    updates_df = get_latest_profiles(exports_df.filter("export_no != 0")).withColumn(
        "action", lit("inserted")
    )
    table.merge(updates_df, ["id"], on_update={"action": "'updated'"})
    return table.read()


def profile_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inserts, updates and deletes between the initial customer export and the current snapshot.

    This provides a change feed for a snapshot-only source.
    """
    exports_df = load_table(spark, data_dir, "customer_profiles")
    current_df = get_latest_profiles(exports_df).filter(~expr(IS_DELETED))
    return diff_snapshots(
        get_latest_profiles(exports_df.filter("export_no = 0")), current_df, ["id"]
    )


def _build_versioned_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    renamed_from: Mapping[int, Mapping[str, str]] | None = None,
) -> VersionedTable:
    """Build the customer table with one version per export and commit timestamps one day apart."""
    exports_df = load_table(spark, data_dir, "customer_profiles")
    path = output or make_scratch_path(spark, "customers")
    return store_exports(
        exports_df,
        path,
        lambda export_no: FIRST_EXPORT_TIME + timedelta(export_no),
        renamed_from,
    )


def profile_as_of_version(
    spark: SparkSession, data_dir: str, output: str | None = None, version: int = 1
) -> DataFrame:
    """Read the customer table as of a given version, using that version's column names.

    Version 2 renames ``id`` to ``customer_id``, which must not break a report on version 1.
    """
    return _build_versioned_customers(
        spark, data_dir, output, {2: {"id": "customer_id"}}
    ).read(version)


def profile_as_of_timestamp(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    time: datetime = datetime(2025, 4, 3),
) -> DataFrame:
    """Read the customer table as of a given timestamp, to reproduce a past report."""
    return _build_versioned_customers(spark, data_dir, output).read_at(time)


def profile_changes_by_version(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: int = 1,
    end: int | None = 2,
) -> DataFrame:
    """Read the customer change feed for a version range, for consumers that track their last processed version."""
    return (
        _build_versioned_customers(spark, data_dir, output)
        .read_changes(start, end)
        .drop(COMMIT_TIMESTAMP)
    )


def profile_changes_by_time(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = datetime(2025, 4, 2, 12),
    end: datetime | None = None,
) -> DataFrame:
    """Read the customer change feed for a time range, for consumers that track their last run time."""
    return _build_versioned_customers(spark, data_dir, output).read_changes_during(
        start, end
    )


def profile_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the commit time, change counts and resulting table row count for each customer export."""
    return (
        _build_versioned_customers(spark, data_dir, output).history().drop("operation")
    )


def profile_new_since_version(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the customers inserted by the latest export, including previously deleted ones."""
    return _build_versioned_customers(spark, data_dir, output).read_new_keys(["id"])


def profile_table_clones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a source delete affects neither a deep clone of version 1 nor a shallow clone of the latest version.

    The deep clone has its own data files and suits backups. The shallow clone is a zero-copy view for pinning inputs.
    """
    source = _build_versioned_customers(spark, data_dir)
    database = Database.fresh(spark, "clones")
    source.deep_clone(database, "deep", version=1)
    source.shallow_clone(database, "shallow")
    source.delete("country = 'USA'")
    snapshots = {
        "deep": database.read("deep"),
        "shallow": database.read("shallow"),
        "source": source.read(),
    }
    labelled_dfs = [
        df.select(lit(label).alias("copy"), *CONTACT_COLUMNS)
        for label, df in snapshots.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)


def profile_clone_sandbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    time: datetime = datetime(2025, 4, 3, 12),
) -> DataFrame:
    """Test a cleanup on a point-in-time deep clone of the customer table and return every version of the clone.

    French addresses are set to null and then Spanish customers are deleted, in separate commits to the clone. The
    result also includes the unchanged source table.
    """
    source = _build_versioned_customers(spark, data_dir, output)
    clone = source.deep_clone(Database.fresh(spark, "sandbox"), "customers", time=time)
    clone.update({"address": "NULL"}, where="country = 'FR'")
    clone.delete("country = 'SPAIN'")
    snapshots = [
        *(("clone", clone, v) for v in clone.versions()),
        ("source", source, source.record().version),
    ]
    labelled_dfs = [
        table.read(version).select(
            lit(label), lit(version).cast("int"), *CONTACT_COLUMNS
        )
        for label, table, version in snapshots
    ]
    return reduce(DataFrame.union, labelled_dfs).toDF(
        "copy", "version", *CONTACT_COLUMNS
    )


def profile_change_feed_replica(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync a customer replica from the change feed and return its rows with their insert and last-change versions.

    Only changed rows are applied after each export, so the sync cost does not depend on the table size.
    """
    exports_df = load_table(spark, data_dir, "customer_profiles")
    output = output or make_scratch_path(spark, "replicated")
    table = get_customer_table(exports_df, f"{output}/customers")
    replica = ReplicaFlow(table, f"{output}/replica", ["id"])
    for _ in merge_all_exports(exports_df, table):
        replica.drain()
    return replica.drain().read()
