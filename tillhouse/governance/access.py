"""Row-level filtering, column masking and grant auditing.

The views are stored in the catalog and show each caller (Spark's ``current_user()``) only the data they may access.
They are not a security boundary: anyone who can read the underlying files or impersonate a user can see everything.

Spark broadcasts a caller's groups or countries once it has runtime size statistics. If it does not, the ``REBALANCE``
hint lets it split the skewed partitions of the few very large countries; see ``as_lookup``.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, expr, lit, when

from tillhouse.functions.sql_text import identifier
from tillhouse.operators.distribution import skew_join, broadcast_if_small
from tillhouse.sources.catalog import Database
from tillhouse.sources.storage import Folder
from tillhouse.workspace import materialize

ANALYST_GROUP = "concat('ANALYST_', country)"
NON_PII_COLUMNS = ("id", "creation_date", "country", "gender", "age_group")
PII_COLUMNS = ("customer_firstname", "customer_lastname", "customer_email")

# Expand ownership into the privileges it implies for each object type.
_PRIVILEGES = """
    CASE WHEN action_type = 'OWN' AND object_type = 'TABLE' THEN array('OWN', 'SELECT', 'MODIFY')
         WHEN action_type = 'OWN' AND object_type = 'SCHEMA' THEN array('OWN', 'CREATE', 'USAGE')
         ELSE array(action_type) END
"""


def parquet_source_sql(spark: SparkSession, path: str) -> str:
    """Return a SQL table reference that lists the Parquet files at ``path`` on every read.

    A session caches the file listing of a table read by name, which would keep revoked grants in effect.
    """
    return f"parquet.{identifier(Folder(spark, path).path)}"


@contextmanager
def acting_as(spark: SparkSession, caller: str) -> Iterator[None]:
    """Set ``current_user()`` to ``caller`` for queries on this thread, as a SQL gateway does at login."""
    user_context = (
        spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    )
    previous_user = user_context.get()
    user_context.set(caller)
    try:
        yield
    finally:
        user_context.set(previous_user)


def read_as(database: Database, view: str, caller: str) -> DataFrame:
    """Read a secured view as ``caller``. The result is materialized, since a lazy read would run as another user."""
    with acting_as(database.spark, caller):
        return materialize(database.read(view), view)


def create_group_view(
    database: Database, view: str, customers_table: str, grants_table: str
) -> None:
    """Create a view, if it does not exist, of customers in countries whose analyst group includes the caller."""
    database.create_view(
        view,
        f"""
        SELECT * FROM {customers_table}
        WHERE {ANALYST_GROUP} IN (
            SELECT /*+ REBALANCE */ DISTINCT object_key
            FROM {grants_table} WHERE action_type = 'MEMBER' AND grantee = current_user()
        )
        """,
    )


def create_masked_view(
    database: Database,
    view: str,
    customers_table: str,
    permissions_table: str,
    salt: str | None = None,
) -> None:
    """Create a view, if it does not exist, of customers in the caller's permitted countries, excluding addresses.

    Names and emails are hashed if any of the caller's permissions for the country requires masking. The default is
    unsalted SHA-1, which is vulnerable to dictionary attacks. Pass ``salt``, a SQL expression for a secret, to use
    salted SHA-256. It should be a subquery, since readers of a view can see its definition.
    """

    def mask_column(name: str) -> str:
        digest = (
            f"sha1({name})" if salt is None else f"sha2(concat(({salt}), {name}), 256)"
        )
        return f"if(is_masked, {digest}, {name}) AS {name}"

    database.create_view(
        view,
        f"""
        SELECT {", ".join([*NON_PII_COLUMNS, *map(mask_column, PII_COLUMNS)])}
        FROM {customers_table}
        JOIN (
            SELECT /*+ REBALANCE */ country_filter AS country, bool_or(gdpr_filter <=> 1) AS is_masked
            FROM {permissions_table} WHERE analyst_email = current_user() GROUP BY country_filter
        ) USING (country)
        """,
    )


def reassign_analyst(
    database: Database,
    permissions_table: str,
    analyst: str,
    country: str,
    is_masked: bool,
) -> None:
    """Update the country and masking flag on all of an analyst's permission rows. No rows are inserted."""
    matches_analyst = col("analyst_email") == analyst
    new_values = {"country_filter": country, "gdpr_filter": int(is_masked)}
    updates = {
        name: when(matches_analyst, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    updated_df = materialize(
        database.read(permissions_table).withColumns(updates), permissions_table
    )
    database.insert(permissions_table, updated_df, overwrite=True)


def get_memberships(grants_df: DataFrame) -> DataFrame:
    """Return the distinct direct memberships as ``group_name`` and ``member`` pairs."""
    memberships_df = grants_df.filter("action_type = 'MEMBER' AND grantee IS NOT NULL")
    return memberships_df.selectExpr(
        "object_key AS group_name", "grantee AS member"
    ).distinct()


def get_caller_groups(grants_df: DataFrame, caller: str) -> DataFrame:
    """Return the ``group_name`` of each group the caller is a direct member of."""
    return (
        get_memberships(grants_df).filter(col("member") == caller).select("group_name")
    )


def with_membership_flag(df: DataFrame, grants_df: DataFrame, caller: str) -> DataFrame:
    """Add an ``is_member`` column indicating whether the caller belongs to the row's ``group_name``."""
    groups_df = get_caller_groups(grants_df, caller)
    size_bytes = groups_df.selectExpr(
        "coalesce(sum(octet_length(group_name) + 64), 0)"
    ).first()[0]
    flags_df = broadcast_if_small(
        groups_df.withColumn("is_member", lit(True)), size_bytes
    )
    return (
        df.join(flags_df, "group_name", "left")
        .select(*df.columns, "is_member")
        .fillna({"is_member": False})
    )


def get_visible_tables(grants_df: DataFrame, caller: str) -> DataFrame:
    """Return each ``table`` on which the caller has SELECT or OWN, directly or through a group."""
    read_grants_df = grants_df.filter(
        "object_type = 'TABLE' AND action_type IN ('SELECT', 'OWN')"
    )
    flagged_df = with_membership_flag(
        read_grants_df.withColumn("group_name", col("grantee")), grants_df, caller
    )
    return (
        flagged_df.filter(col("is_member") | (col("grantee") == caller))
        .selectExpr("object_key AS table")
        .distinct()
    )


def get_effective_privileges(grants_df: DataFrame) -> DataFrame:
    """Return every privilege each principal has on an object through a grant, ownership or group membership.

    ``direct`` is true if any of the underlying grants was made to the principal itself.
    """
    granted_df = (
        grants_df.filter("action_type != 'MEMBER' AND grantee IS NOT NULL")
        .select(
            "grantee",
            "object_type",
            "object_key",
            explode(expr(_PRIVILEGES)).alias("privilege"),
        )
        .distinct()
    )
    privilege_cols = ["object_type", "object_key", "privilege"]
    inherited_df = skew_join(
        granted_df,
        get_memberships(grants_df).withColumnRenamed("group_name", "grantee"),
        "grantee",
    )
    return (
        granted_df.select(
            col("grantee").alias("principal"),
            *privilege_cols,
            lit(True).alias("direct"),
        )
        .union(inherited_df.select("member", *privilege_cols, lit(False)))
        .groupBy("principal", *privilege_cols)
        .agg(bool_or("direct").alias("direct"))
    )


def get_table_users(grants_df: DataFrame) -> DataFrame:
    """Return each ``person`` with SELECT, MODIFY or OWN on a ``table``, directly or through a group.

    ``owns`` flags table owners. A principal counts as a person if its name contains ``@``.
    """
    table_access_filter = (
        "object_type = 'TABLE' AND action_type IN ('SELECT', 'MODIFY', 'OWN')"
    )
    privileges_df = get_effective_privileges(
        grants_df.filter(f"action_type = 'MEMBER' OR {table_access_filter}")
    ).filter(col("principal").contains("@"))
    by_table_and_user = privileges_df.groupBy(
        col("object_key").alias("table"), col("principal").alias("person")
    )
    return by_table_and_user.agg(bool_or(col("privilege") == "OWN").alias("owns"))
