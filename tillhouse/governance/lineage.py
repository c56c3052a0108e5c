"""Table and column lineage derived from the flow definitions in the event log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, inline

from tillhouse.functions.documents import array_at, text_at, with_document
from tillhouse.functions.times import as_utc
from tillhouse.operators.distribution import skew_join
from tillhouse.operators.graph import reachable
from tillhouse.sources.tables import literal_rows
from tillhouse.workspace import materialize


def get_recent_definitions(
    event_log_df: DataFrame, now: datetime, days: int = 30
) -> DataFrame:
    """Return events from the ``days`` days before ``now``, with their details parsed into a ``document`` column."""
    event_ts = col("event_ts")
    end = as_utc(now)
    return with_document(
        event_log_df.filter((event_ts >= end - timedelta(days)) & (event_ts < end)),
        "details",
    )


def extract_table_edges(definitions_df: DataFrame) -> DataFrame:
    """Return an edge from each input table (``source``) to the table derived from it (``target``)."""
    details = col("document")
    return definitions_df.select(
        explode(array_at(details, "$.flow_definition.input_datasets", "string")).alias(
            "source"
        ),
        text_at(details, "$.flow_definition.output_dataset").alias("target"),
    )


def extract_column_edges(definitions_df: DataFrame) -> DataFrame:
    """Return an edge from each input column (``source``) to each column derived from it (``target``)."""
    edges = array_at(
        col("document"),
        "$.flow_definition.column_lineage",
        "struct<source: string, target: string>",
    )
    return definitions_df.select(inline(edges))


def compute_table_impact(edges_df: DataFrame, visible_df: DataFrame) -> DataFrame:
    """Return all tables upstream and downstream of each visible table. Hidden tables are included with a null name.

    Both directions are covered in a single traversal, using (direction, table) pairs as nodes.
    """

    def build_node(direction: str, table: str) -> str:
        return f"struct('{direction}' AS direction, {table} AS table)"

    visible_df = materialize(visible_df, "visible")
    bidirectional_edges_df = edges_df.dropna().selectExpr(f"""inline(array(
            struct({build_node("downstream", "source")} AS source, {build_node("downstream", "target")} AS target),
            struct({build_node("upstream", "target")} AS source, {build_node("upstream", "source")} AS target)
        ))""")
    origins_df = visible_df.selectExpr(
        f"explode(array({build_node('downstream', 'table')}, {build_node('upstream', 'table')})) AS origin"
    )
    visible_names_df = visible_df.select(col("table").alias("related"))
    return (
        reachable(bidirectional_edges_df, origins_df)
        .join(visible_names_df, col("node.table") == col("related"), "left")
        .select(
            col("origin.table").alias("dataset"), "origin.direction", "related", "hops"
        )
    )


def find_affected_users(edges_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """For each table and user, count the downstream tables they use and own, and the hops to the nearest one.

    A skew join spreads tables with many upstream sources and many users across several tasks.
    """
    edges_df = materialize(edges_df.dropna().distinct(), "links")
    downstream_df = reachable(
        edges_df, edges_df.select(col("source").alias("origin")).distinct()
    )
    usage_df = skew_join(
        downstream_df.toDF("dataset", "table", "hops"),
        materialize(users_df, "users"),
        "table",
    )
    return usage_df.groupBy("dataset", "person").agg(
        count("*").alias("used_tables"),
        count_if("owns").alias("owned_tables"),
        F.min("hops").alias("nearest_hops"),
    )


def find_derived_columns(
    edges_df: DataFrame, sensitive_cols: Sequence[str]
) -> DataFrame:
    """Return every column derived, directly or transitively, from any of ``sensitive_cols``."""
    origins_df = literal_rows(
        edges_df.sparkSession, [(name,) for name in sensitive_cols], "origin string"
    )
    return reachable(edges_df, origins_df).toDF(
        "sensitive_column", "derived_column", "hops"
    )
