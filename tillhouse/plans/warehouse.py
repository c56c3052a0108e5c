"""Views, parameterized queries, alerts and UDFs on the warehouse fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, struct

from tillhouse.functions.times import parse_second
from tillhouse.functions.user_defined import define_lookup_function, with_python_column
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.retail import warehouse
from tillhouse.retail.customers import email_slug
from tillhouse.sources.catalog import Database
from tillhouse.sources.tables import load_table, file_row_id


def _build_initial_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Database, DataFrame]:
    """Create a warehouse with the initial load, stores and order-count view. Return it with the remaining facts."""
    facts = load_table(spark, data_dir, "sale_facts")
    database = Database.fresh(spark, "warehouse")
    database.insert("fact_sales", facts.filter("load_no = 0"))
    database.insert("dim_stores", load_table(spark, data_dir, "store_locations"))
    warehouse.create_orders_by_city_view(
        database, "orders_by_city", "fact_sales", "dim_stores"
    )
    return database, facts.filter("load_no != 0")


def orders_by_city_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per store, source and state through a view created before the incremental loads.

    The view is not materialized, so it reflects those loads without a refresh.
    """
    database, incremental_facts = _build_initial_warehouse(spark, data_dir)
    database.insert("fact_sales", incremental_facts)
    return database.read("orders_by_city")


def cancellation_alert(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Flag the stores and sources with more than ``threshold`` cancelled orders after the incremental loads.

    The count from before those loads is included to distinguish new problems from existing ones.
    """
    database, incremental_facts = _build_initial_warehouse(spark, data_dir)
    before = database.save(
        "last_alert",
        warehouse.cancellation_alert(database.read("orders_by_city"), threshold),
    )
    database.insert("fact_sales", incremental_facts)
    after = warehouse.cancellation_alert(database.read("orders_by_city"), threshold)

    join_key = struct(*warehouse.ALERT_GROUP_COLUMNS).alias("group")
    previous_counts = before.select(
        join_key, col("canceled_per_store").alias("canceled_before")
    )
    joined = (
        after.select("*", join_key)
        .join(previous_counts, "group", "left")
        .fillna({"canceled_before": 0})
    )
    return joined.select(
        *warehouse.ALERT_GROUP_COLUMNS,
        "canceled_before",
        "canceled_per_store",
        "triggered"
    )


def orders_by_city_above_threshold(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Count orders per store, source and state, keeping only groups with more than ``threshold`` orders."""
    facts = load_table(spark, data_dir, "sale_facts")
    stores = load_table(spark, data_dir, "store_locations")
    return warehouse.orders_by_city_above(facts, stores, threshold)


def facts_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the fact rows from 1 in descending timestamp order, with unparseable timestamps last."""
    tiebreakers = ("sale_id", "store_id", "order_state")
    facts = load_table(spark, data_dir, "sale_facts").select(
        parse_second(col("ts")).alias("ts"), *tiebreakers, file_row_id().alias("place")
    )
    return add_row_numbers(facts, [desc_nulls_last("ts"), *tiebreakers, "place"]).drop(
        "place"
    )


def sql_function_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each fact's customer last name with the SQL UDF ``lastname_of``, so analysts need not write the join."""
    load_table(spark, data_dir, "customer_profiles").createOrReplaceTempView(
        "exported_customers"
    )
    define_lookup_function(
        spark, "lastname_of", "exported_customers", key="id", value="customer_lastname"
    )
    return spark.sql(
        "SELECT sale_id, customer_skey, lastname_of(customer_skey) AS customer_lastname FROM {facts}",
        facts=load_table(spark, data_dir, "sale_facts"),
    )


def custom_function_email_slug(
    spark: SparkSession,
    data_dir: str,
    rule: Callable = email_slug,
    result_type: str = "string",
) -> DataFrame:
    """Apply ``rule`` as a Python UDF to each customer's email address. The default produces a path-safe slug."""
    customers = load_table(spark, data_dir, "customer_profiles").select(
        "id", "export_no", "customer_email"
    )
    return with_python_column(customers, "slug", rule, result_type, "customer_email")
