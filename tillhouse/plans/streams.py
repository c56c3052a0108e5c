"""Standalone streaming jobs that replay a source table's batches in arrival order.

Target tables are updated after each batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from tillhouse.retail import sales, silver, stores, weather
from tillhouse.sources.landing import StreamReplay, land_unseen
from tillhouse.sources.storage import Folder
from tillhouse.sources.tables import load_table
from tillhouse.streaming.appending import AppendFlow
from tillhouse.streaming.flow import Flow, running
from tillhouse.streaming.keyed import DistinctCountFlow
from tillhouse.workspace import make_scratch_path


def _run_flows_per_batch(feed: StreamReplay, flows: Sequence[Flow]) -> DataFrame:
    """Restart the flows after each batch, and return the last flow's target table."""
    for _ in feed.deliveries():
        for flow in flows:
            flow.drain()
    return flows[-1].read()


def silver_sales_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one row per sale from a stream that includes duplicates, corrections and amendments.

    Keeps the record with the latest timestamp regardless of arrival order, breaking ties by the later batch. Records
    with an unparseable timestamp cannot be sequenced and are written to the table's ``rejected`` folder.
    """
    output = output or make_scratch_path(spark, "stream")
    feed = StreamReplay(load_table(spark, data_dir, "sale_feed"), f"{output}/landing")
    return _run_flows_per_batch(
        feed, [silver.sales_flow(sales.clean_sales(feed.stream()), output)]
    )


def silver_sale_items_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one row per sale and basket position from the sales stream.

    Every item is first appended to a clean table, where custom juices without ingredients are counted. Each position
    then takes its values from the latest record that contains it, so an update with a shorter basket does not delete
    the trailing items.
    """
    output = output or make_scratch_path(spark, "stream")
    feed = StreamReplay(load_table(spark, data_dir, "sale_feed"), f"{output}/landing")
    clean_flow = silver.clean_items_flow(feed.stream(), output)
    return _run_flows_per_batch(
        feed, [clean_flow, silver.items_flow(clean_flow.stream(), output)]
    )


def silver_stores_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load stores through bronze and silver, adding a country code and an id validity flag.

    An invalid id is only a warning: no row is dropped or deduplicated, because sales may reference any of them.
    """
    output = output or make_scratch_path(spark, "stream")
    landing = Folder(spark, f"{output}/landing")
    land_unseen(
        load_table(spark, data_dir, "store_locations"), landing.path, stores.STORE_KEY
    )
    bronze_flow = AppendFlow(
        stores.with_country(landing.stream("json", stores.STORE_SCHEMA)),
        f"{output}/bronze_stores",
    )
    validated_stores = (
        silver.stores_flow(bronze_flow.drain().stream(), output).drain().read()
    )
    return validated_stores.drop("current_record", "start_date", "end_date")


def silver_products_history_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of product names and ingredients from a stream of change events.

    This supports point-in-time product lookups for past sales. A late-arriving event splits the validity interval in
    which it falls.
    """
    output = output or make_scratch_path(spark, "stream")
    feed = StreamReplay(
        load_table(spark, data_dir, "product_changes"), f"{output}/landing"
    )
    return _run_flows_per_batch(feed, [silver.products_flow(feed.stream(), output)])


def product_current_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current set of products (SCD Type 1) from a stream of change events.

    Deletes are kept as tombstones, so a late-arriving event cannot restore a product or its old values.
    """
    output = output or make_scratch_path(spark, "stream")
    feed = StreamReplay(
        load_table(spark, data_dir, "product_changes"), f"{output}/landing"
    )
    return _run_flows_per_batch(
        feed, [silver.current_products_flow(feed.stream(), output)]
    )


def silver_weather_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one reading per location and hour from overlapping weather API responses.

    Each column keeps its latest non-null value, so nulls in a newer response do not overwrite existing data.
    """
    output = output or make_scratch_path(spark, "stream")
    feed = StreamReplay(
        load_table(spark, data_dir, "weather_responses"), f"{output}/landing"
    )
    clean_flow = silver.clean_weather_flow(
        weather.parse_weather_responses(feed.stream()), output
    )
    return _run_flows_per_batch(
        feed, [clean_flow, silver.weather_flow(clean_flow.stream(), output)]
    )


def clean_sales_continuous(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the bronze and clean flows running, and return the clean sales once all batches are processed.

    The queries are not restarted between batches, which keeps latency low. The clean flow reads the bronze table
    incrementally.
    """
    output = output or make_scratch_path(spark, "stream")
    feed = StreamReplay(load_table(spark, data_dir, "sale_feed"), f"{output}/landing")
    bronze_flow = AppendFlow(feed.stream(), f"{output}/bronze_sales")
    clean_flow = AppendFlow(
        sales.clean_sales(bronze_flow.stream()).drop("batch_no"),
        f"{output}/clean_sales",
    )
    with running(
        [bronze_flow, clean_flow], every="50 milliseconds"
    ) as process_available:
        for _ in feed.deliveries():
            process_available()
    return clean_flow.read()


def approx_store_distinct_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each store's record count and approximate distinct counts of sales and loyalty customers.

    Exact distinct counts would keep every id in state indefinitely. Sketches use fixed-size state per store and are
    accurate to about 2%.
    """
    output = output or make_scratch_path(spark, "stream")
    feed = StreamReplay(load_table(spark, data_dir, "sale_feed"), f"{output}/landing")
    distinct_columns = {
        "approx_sales": col("id"),
        "approx_customers": nullif("customer_id", lit(sales.ANONYMOUS_CUSTOMER)),
    }
    count_flow = DistinctCountFlow(
        feed.stream(), f"{output}/counts", "store_id", distinct_columns
    )
    return _run_flows_per_batch(feed, [count_flow])
