"""Gold tables and reports. Facts are aggregated before joining to dimensions to avoid skew from high-volume stores."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    lower,
    row_number,
    size,
    sort_array,
    to_date,
    when,
)

from tillhouse.operators.timeline import as_of_join
from tillhouse.retail.sales import ANONYMOUS_CUSTOMER, CUSTOM_PRODUCT, basket


def country_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Count sales per country, excluding sales with no matching store. Expects one row per sale."""
    per_store = sales.groupBy("store_id").agg(count("*").alias("sales"))
    countries = stores.select(col("id").alias("store_id"), "country_code").distinct()
    return (
        per_store.join(countries, "store_id")
        .groupBy("country_code")
        .agg(F.sum("sales").alias("number_of_sales"))
    )


def daily_sales(items: DataFrame) -> DataFrame:
    """Compute the average and total sale amount per day."""
    per_sale = items.groupBy("sale_id", "sale_ts").agg(
        F.sum("product_cost").alias("cost")
    )
    return per_sale.groupBy(to_date("sale_ts").alias("day")).agg(
        avg("cost").alias("average_daily_cost"), F.sum("cost").alias("total_daily_cost")
    )


def daily_temperature(readings: DataFrame) -> DataFrame:
    """Compute the average temperature per day across all locations and hours."""
    return readings.groupBy(to_date("time").alias("day")).agg(
        avg("temperature_2m").alias("average_temperature")
    )


def daily_sales_and_weather(items: DataFrame, readings: DataFrame) -> DataFrame:
    """Return daily sales with each day's average temperature, where available."""
    return daily_sales(items).join(daily_temperature(readings), "day", "left")


def recent_sales(
    sales: DataFrame,
    stores: DataFrame,
    now: datetime,
    store_id: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Count sales per store since midnight ``days`` days before ``now``, optionally filtered to ``store_id``."""
    return sales.sparkSession.sql(
        f"""
        WITH listed AS (SELECT DISTINCT id AS store_id FROM {{stores}}),
        recent AS (
            SELECT store_id, count(*) AS sales FROM {{sales}} WHERE ts >= date_sub(:today, :days) GROUP BY store_id
        )
        SELECT store_id, coalesce(sales, 0) AS sales_last_{int(days)}_days
        FROM listed LEFT JOIN recent USING (store_id)
        WHERE :store_id IS NULL OR store_id = :store_id
        """,
        args={"today": now.date(), "days": days, "store_id": store_id},
        sales=sales,
        stores=stores,
    )


def popular_combinations(sales: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` best-selling custom juice combinations, ignoring ingredient order and duplicates."""
    items = sales.select(inline(basket(["id", "ingredients"]))).filter(
        lower("id") == CUSTOM_PRODUCT
    )
    ingredient_set = sort_array(array_distinct(array_compact("ingredients")))
    combination = when(size("ingredient_set") > 0, array_join("ingredient_set", "+"))
    sort_keys = [desc("times_sold"), "combination"]
    return (
        items.select(ingredient_set.alias("ingredient_set"))
        .groupBy(combination.alias("combination"))
        .agg(count(combination).alias("times_sold"))
        .filter("times_sold > 0")
        .orderBy(*sort_keys)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("rank"),
            "combination",
            "times_sold",
        )
    )


def product_sales(sales: DataFrame, name_changes: DataFrame) -> DataFrame:
    """Aggregate items sold and revenue per product, using the product name as of the time of sale."""
    item = col("item")
    item_totals = (
        sales.select("ts", explode(basket(["id", "cost"])).alias("item"))
        .groupBy(item["id"].alias("product_id"), "ts")
        .agg(count("*").alias("items_sold"), F.sum(item["cost"]).alias("revenue"))
    )
    name_history = name_changes.selectExpr(
        "id AS product_id", "changed_at AS ts", "name AS product_name"
    )
    return (
        as_of_join(item_totals, name_history, ["product_id"], "ts")
        .groupBy("product_id", "product_name")
        .agg(F.sum("items_sold").alias("items_sold"), F.sum("revenue").alias("revenue"))
    )


def customer_spend(sales: DataFrame) -> DataFrame:
    """Aggregate visits, items bought and total spend per loyalty customer."""
    loyalty_sales = sales.filter(
        col("unique_customer_id").isNotNull()
        & (col("customer_id") != ANONYMOUS_CUSTOMER)
    )
    visits = loyalty_sales.select(
        "unique_customer_id", "ts", coalesce(basket(["cost"]), array()).alias("items")
    )
    spend = aggregate(
        "items", lit(0.0), lambda acc, item: acc + coalesce(item["cost"], lit(0.0))
    )
    return visits.groupBy("unique_customer_id").agg(
        count("*").alias("visits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(size("items")).alias("items_bought"),
        F.sum(spend).alias("total_spend"),
    )
