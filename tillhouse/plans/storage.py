"""Jobs for exporting, sampling and describing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring,
    when,
)

from tillhouse.functions.numbers import deterministic_uniform
from tillhouse.functions.times import parse_second
from tillhouse.retail.sales import build_order_documents
from tillhouse.sources.catalog import Database
from tillhouse.sources.tables import (
    export,
    get_file_stats,
    load_table,
    file_row_id,
    overwrite_partitions,
)
from tillhouse.workspace import make_scratch_path


def landing_partition_overwrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rerun_month: str = "2025-03",
) -> DataFrame:
    """Write sales as JSON partitioned by store and month, rerun one month, and return row counts per partition.

    The rerun writes only that month's completed sales. It overwrites the partitions it has rows for and leaves all
    other files untouched.
    """
    month = when(parse_second(col("ts")).isNotNull(), substring("ts", 1, 7))
    sales = load_table(spark, data_dir, "sale_feed").withColumn("month", month)
    valid_sales = sales.filter(
        col("month").isNotNull() & col("store_id").rlike(r"\A[A-Z0-9]{5}\z")
    )
    path = output or make_scratch_path(spark, "monthly")
    partition_by = ["store_id", "month"]
    is_completed = col("state") == "COMPLETED"
    overwrite_partitions(valid_sales, path, "json", partition_by)
    overwrite_partitions(
        valid_sales.filter((col("month") == rerun_month) & is_completed),
        path,
        "json",
        partition_by,
    )
    stored = spark.read.json(path, valid_sales.schema)
    return stored.groupBy(*partition_by).agg(
        count("*").alias("row_count"), count_if(is_completed).alias("completed_count")
    )


def order_documents_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export one JSON document per order with nested line items, and summarize the exported documents.

    Line item order is preserved, and an order without line items has an empty array.
    """
    headers = load_table(spark, data_dir, "orders").selectExpr(
        "o_orderkey AS id", "o_custkey AS customer_id", "o_orderstatus AS state"
    )
    items = load_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS sale_id",
        "l_linenumber AS position",
        "l_partkey AS id",
        "l_extendedprice AS cost",
    )
    exported = export(
        build_order_documents(headers, items),
        output or make_scratch_path(spark, "orders"),
        "json",
        files,
    )
    total_cost = aggregate(
        "sale_items.cost",
        lit(None).cast("double"),
        lambda acc, cost: coalesce(acc + cost, acc, cost),
    )
    return exported.select(
        *headers.columns,
        array_size("sale_items").alias("item_count"),
        col("sale_items.id").alias("product_ids"),
        total_cost.alias("total_cost"),
    )


def table_catalog_describe(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Save the sales feed as a bronze table with table and column comments, and return its catalog metadata."""
    database = database or Database.fresh(spark, "documented")
    database.save("bronze_sales", load_table(spark, data_dir, "sale_feed"))
    database.annotate(
        "bronze_sales",
        {"id": "sale identifier"},
        comment="All uploaded sales",
        quality="bronze",
    )
    return database.describe("bronze_sales").drop("catalog_name", "location")


def table_file_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales feed partitioned by batch, and return file statistics for each partition.

    Slow reads are usually caused by many small files or a single very large one.
    """
    sales = load_table(spark, data_dir, "sale_feed")
    path = make_scratch_path(spark, "sales")
    sales.write.partitionBy("batch_no").parquet(path)
    return get_file_stats(
        spark.read.schema(sales.schema).parquet(path), by=["batch_no"]
    )


def sales_sample_table(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    share: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Save a small sample of the sales feed for experimentation, unless the sample table already exists.

    Sampling is keyed on each row's position in its file, so the same files give the same sample at any cluster size.
    """
    sample = load_table(spark, data_dir, "sale_feed").filter(
        deterministic_uniform(seed, file_row_id()) < share
    )
    database = database or Database.fresh(spark, "experiments")
    stored = database.save_if_absent("sales_sample", sample)
    return stored.select("id", "store_id", "ts", "state", "batch_no")
