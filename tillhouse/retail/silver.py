"""Streaming flows that maintain the silver tables. Each takes an input stream and the root output directory."""

from pyspark.sql import DataFrame

from tillhouse.retail import products, sales, stores, weather
from tillhouse.streaming.appending import AppendFlow, ValidatedAppendFlow
from tillhouse.streaming.keyed import CurrentRowFlow, ScdType2Flow


def event_log_path(output: str) -> str:
    """Return the path where all flows under ``output`` log their data quality metrics."""
    return f"{output}/event_log"


def clean_sales_flow(feed: DataFrame, output: str) -> ValidatedAppendFlow:
    """Build the flow that maps every uploaded sale to the silver schema and validates it against the sale rules."""
    return ValidatedAppendFlow(
        sales.clean_sales(feed),
        f"{output}/silver_sales_clean",
        sales.SALE_RULES,
        event_log_path(output),
    )


def sales_flow(clean: DataFrame, output: str) -> CurrentRowFlow:
    """Build the SCD Type 1 flow that upserts the latest version of each sale."""
    parsed_sales = sales.with_parsed_time(clean)
    path = f"{output}/silver_sales"
    return CurrentRowFlow(
        parsed_sales,
        path,
        sales.get_sale_cdc_rules(clean),
        sales.IS_VALID_SALE,
        source_is_stored=True,
    )


def clean_items_flow(feed: DataFrame, output: str) -> ValidatedAppendFlow:
    """Build the flow that appends every uploaded line item and validates it against the item rules."""
    path = f"{output}/silver_sales_items_clean"
    return ValidatedAppendFlow(
        sales.sale_items(feed), path, sales.ITEM_RULES, event_log_path(output)
    )


def items_flow(clean: DataFrame, output: str) -> CurrentRowFlow:
    """Build the SCD Type 1 flow that upserts the latest line item for each sale and position."""
    parsed_items = sales.with_parsed_time(clean, "sale_ts")
    path = f"{output}/silver_sales_items"
    return CurrentRowFlow(
        parsed_items,
        path,
        sales.get_item_cdc_rules(clean),
        sales.IS_VALID_ITEM,
        source_is_stored=True,
    )


def stores_flow(bronze: DataFrame, output: str) -> ValidatedAppendFlow:
    """Build the flow that appends every store row and validates it against the store rules."""
    return ValidatedAppendFlow(
        stores.with_id_check(bronze),
        f"{output}/silver_stores",
        stores.STORE_RULES,
        event_log_path(output),
    )


def products_flow(feed: DataFrame, output: str) -> ScdType2Flow:
    """Build the SCD Type 2 flow that tracks product history."""
    events = products.product_events(feed)
    return ScdType2Flow(
        events,
        f"{output}/silver_products",
        products.PRODUCT_CDC_RULES,
        products.IS_VALID_EVENT,
    )


def current_products_flow(feed: DataFrame, output: str) -> CurrentRowFlow:
    """Build the SCD Type 1 flow of current products, for consumers that do not need history."""
    events = products.product_events(feed)
    return CurrentRowFlow(
        events,
        f"{output}/silver_current_products",
        products.CURRENT_PRODUCT_CDC_RULES,
        products.IS_VALID_EVENT,
    )


def clean_weather_flow(documents: DataFrame, output: str) -> AppendFlow:
    """Build the flow that appends the hourly readings of every weather document."""
    return AppendFlow(
        weather.get_timestamped_readings(documents), f"{output}/silver_weather_clean"
    )


def weather_flow(clean: DataFrame, output: str) -> CurrentRowFlow:
    """Build the SCD Type 1 flow that upserts the latest known reading for each location and hour."""
    path = f"{output}/silver_weather"
    return CurrentRowFlow(
        clean,
        path,
        weather.READING_CDC_RULES,
        weather.HAS_LOCATION_AND_TIME,
        source_is_stored=True,
    )
