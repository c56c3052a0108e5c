"""Access control and lineage jobs: permissions, secured views, grant audits and impact analysis."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.governance import access, lineage
from tillhouse.session import prepare_session, run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.history import CommitOptions
from tillhouse.sources.tables import export, literal_rows, load_table
from tillhouse.sources.versioned import VersionedTable
from tillhouse.workspace import make_scratch_path

DEFAULT_CALLER = "ilvo.tamsk@corp.example"
LINEAGE_TIME = datetime(2025, 4, 1)
SENSITIVE_COLUMNS = tuple(f"core.customers.{name}" for name in access.PII_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Return the SQL source expression for each input table, for use in persistent view definitions."""
    return [
        access.parquet_source_sql(prepare_session(spark), f"{data_dir}/{table}.parquet")
        for table in tables
    ]


def analyst_permissions_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    caller: str = DEFAULT_CALLER,
) -> DataFrame:
    """Insert new analysts from later exports into the permissions table, then give the caller unmasked access to FR.

    The export merge is insert-only, so a sync cannot overwrite manually set permissions. Each export is merged only
    once, because rows with a null email never match the merge key and would be duplicated on every run.
    """
    exports_df = load_table(spark, data_dir, "analyst_permissions")
    output_dir = output or make_scratch_path(spark, "permissions")
    table = VersionedTable(spark, f"{output_dir}/table")
    if not table.versions():
        table.insert(
            exports_df.filter("export_no = 0").drop("export_no"), add_columns=True
        )
    unmerged_df = exports_df.filter(
        col("export_no") > max(0, table.record().last_batch_id)
    )
    landing_df = export(unmerged_df.drop("export_no"), f"{output_dir}/landing", "json")
    latest_export_no = exports_df.agg(F.max("export_no")).first()[0]
    table.insert_unseen(
        landing_df, ["analyst_email"], CommitOptions(batch_id=latest_export_no)
    )
    table.merge(
        literal_rows(spark, [(caller, "FR", 0)], landing_df.schema), ["analyst_email"]
    )
    return table.read()


def customers_group_view(
    spark: SparkSession, data_dir: str, caller: str = DEFAULT_CALLER
) -> DataFrame:
    """Return customers in the countries whose analyst groups the caller belongs to."""
    database = Database.fresh(spark, "secured")
    customers, grants = _inputs(spark, data_dir, "customer_profiles", "access_grants")
    access.create_group_view(database, "customers_by_group", customers, grants)
    return access.read_as(database, "customers_by_group", caller).drop("export_no")


def customers_masked_view(
    spark: SparkSession, data_dir: str, caller: str = DEFAULT_CALLER
) -> DataFrame:
    """Return customers in the caller's permitted countries, masking names and emails where required."""
    database = Database.fresh(spark, "secured")
    customers, permissions = _inputs(
        spark, data_dir, "customer_profiles", "analyst_permissions"
    )
    access.create_masked_view(database, "customers_masked", customers, permissions)
    return access.read_as(database, "customers_masked", caller)


def secured_views_publish(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    caller: str = DEFAULT_CALLER,
) -> DataFrame:
    """Publish both secured views and return the rows visible to the caller before and after a permission change.

    The caller is reassigned to masked access for the USA. They query the views by name only, from a separate
    session, where the new permissions take effect immediately.
    """
    database = database or Database.fresh(spark, "secured")
    tables = ("customer_profiles", "access_grants", "analyst_permissions")
    loads = [
        partial(
            database.insert, table, load_table(spark, data_dir, table), overwrite=True
        )
        for table in tables
    ]
    run_concurrently(spark, loads)
    customers, grants, permissions = (
        access.parquet_source_sql(spark, database.path(table)) for table in tables
    )
    access.create_group_view(database, "customers_by_group", customers, grants)
    access.create_masked_view(database, "customers_masked", customers, permissions)

    caller_session = prepare_session(spark.newSession())
    snapshots_path = make_scratch_path(spark, "readings")

    def snapshot_view(label: str, view_name: str) -> None:
        with access.acting_as(caller_session, caller):
            df = caller_session.table(database.qualified(view_name)).withColumn(
                "reading", lit(label)
            )
            df.select(
                "reading", *access.NON_PII_COLUMNS, *access.PII_COLUMNS
            ).write.parquet(snapshots_path, "append")

    snapshot_view("group", "customers_by_group")
    snapshot_view("before", "customers_masked")
    access.reassign_analyst(
        database, "analyst_permissions", caller, "USA", is_masked=True
    )
    snapshot_view("after", "customers_masked")
    return spark.read.parquet(snapshots_path)


def customer_group_flags(
    spark: SparkSession, data_dir: str, caller: str = DEFAULT_CALLER
) -> DataFrame:
    """Return the group required to see each customer row in the group view, and whether the caller is a member."""
    customers_df = load_table(spark, data_dir, "customer_profiles").select(
        "id",
        "country",
        "customer_firstname",
        expr(access.ANALYST_GROUP).alias("group_name"),
    )
    return access.with_membership_flag(
        customers_df, load_table(spark, data_dir, "access_grants"), caller
    )


def effective_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each principal's effective privileges from direct grants, group membership and ownership."""
    return access.get_effective_privileges(load_table(spark, data_dir, "access_grants"))


def table_lineage_impact(
    spark: SparkSession,
    data_dir: str,
    caller: str = DEFAULT_CALLER,
    now: datetime = LINEAGE_TIME,
) -> DataFrame:
    """Return the upstream and downstream lineage of each table visible to the caller.

    Edges come from the last 30 days of flow definitions. Related tables the caller cannot see have a null name.
    """
    definitions_df = lineage.get_recent_definitions(
        load_table(spark, data_dir, "flow_events"), now
    )
    visible_tables = access.get_visible_tables(
        load_table(spark, data_dir, "access_grants"), caller
    )
    return lineage.compute_table_impact(
        lineage.extract_table_edges(definitions_df), visible_tables
    )


def change_impact_people(
    spark: SparkSession, data_dir: str, now: datetime = LINEAGE_TIME
) -> DataFrame:
    """List the users to notify before changing a table: anyone who can read, modify or owns a downstream table.

    Edges come from the last 30 days of flow definitions and are traversed with no depth limit.
    """
    definitions_df = lineage.get_recent_definitions(
        load_table(spark, data_dir, "flow_events"), now
    )
    table_users = access.get_table_users(load_table(spark, data_dir, "access_grants"))
    return lineage.find_affected_users(
        lineage.extract_table_edges(definitions_df), table_users
    )


def sensitive_column_lineage(
    spark: SparkSession,
    data_dir: str,
    sensitive: Sequence[str] = SENSITIVE_COLUMNS,
    now: datetime = LINEAGE_TIME,
) -> DataFrame:
    """Return all columns transitively derived from the sensitive columns (customer names and emails by default)."""
    definitions_df = lineage.get_recent_definitions(
        load_table(spark, data_dir, "flow_events"), now
    )
    return lineage.find_derived_columns(
        lineage.extract_column_edges(definitions_df), sensitive
    )
