"""Marts and reports on sales, products and weather."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import read_landing_lines
from tillhouse.plans.refresh import REPORT_TIME
from tillhouse.retail import marts, products, stores, trading_hours, weather
from tillhouse.retail.outlets import parse_outlet_exports
from tillhouse.retail.sales import get_latest_item_costs, get_latest_sales
from tillhouse.sources.catalog import Database
from tillhouse.sources.tables import literal_rows, load_table

HOLIDAYS = (
    ("AU", date(2024, 11, 5)),
    ("AU", date(2024, 12, 25)),
    ("AU", date(2025, 3, 10)),
    ("NZ", date(2024, 11, 15)),
    ("NZ", date(2024, 12, 25)),
    ("NZ", date(2025, 3, 24)),
)


def _sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_latest_sales(load_table(spark, data_dir, "sale_feed"), *columns)


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per country directly from the feed, without writing any tables.

    Each sale is counted once, under the store in its latest version, and only if that store is in ``store_locations``.
    """
    store_locations = stores.with_country(
        load_table(spark, data_dir, "store_locations")
    )
    return marts.country_sales(_sales(spark, data_dir, "store_id"), store_locations)


def stores_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count franchise outlets per country from the CSV exports. Outlets with an unknown country form one group."""
    outlets = (
        parse_outlet_exports(read_landing_lines(spark, data_dir, "stores_csv"))
        .select("id")
        .distinct()
    )
    return stores.count_per_country(stores.with_country(outlets))


def daily_sales_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and temperature directly from the feeds, to backfill or validate the refreshed mart."""
    items = get_latest_item_costs(load_table(spark, data_dir, "sale_feed"))
    responses = weather.parse_weather_responses(
        load_table(spark, data_dir, "weather_responses")
    )
    return marts.daily_sales_and_weather(
        items, weather.get_latest_readings(responses, "temperature_2m")
    )


def recent_sales_count(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Count each store's sales over the last seven days, directly from the feed."""
    store_locations = load_table(spark, data_dir, "store_locations")
    return marts.recent_sales(
        _sales(spark, data_dir, "ts", "store_id"), store_locations, now
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 product history from the full change feed in one batch."""
    return products.product_history(load_table(spark, data_dir, "product_changes"))


def product_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current products by applying all change events in one batch.

    A null in an update keeps the existing value, and a delete discards all earlier state.
    """
    return products.get_current_products(load_table(spark, data_dir, "product_changes"))


def popular_ingredient_combinations(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Rank the most frequently ordered ingredient combinations in custom juices, as candidates for the menu."""
    return marts.popular_combinations(_sales(spark, data_dir, "sale_items"), top)


def product_sales_as_of(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish items sold and revenue, grouped by product and its name at the time of sale.

    A renamed product has separate totals for each name. The name is null if the product did not exist at that time.
    """
    name_changes = products.get_name_changes(
        load_table(spark, data_dir, "product_changes")
    )
    mart = marts.product_sales(
        _sales(spark, data_dir, "ts", "sale_items"), name_changes
    )
    database = database or Database.fresh(spark, "marts")
    return database.save("product_sales", mart, quality="gold")


def loyalty_customer_spend(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish each loyalty customer's visit count, first and last visit, items bought and total spend.

    Anonymous sales are excluded. Loyalty numbers are scoped to a store.
    """
    mart = marts.customer_spend(
        _sales(spark, data_dir, "ts", "customer_id", "unique_customer_id", "sale_items")
    )
    database = database or Database.fresh(spark, "marts")
    return database.save("customer_spend", mart, quality="gold")


def weather_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly readings of every valid weather response as received, including gaps and overlaps."""
    responses = weather.parse_weather_responses(
        load_table(spark, data_dir, "weather_responses")
    )
    return weather.explode_hourly_readings(responses).select(
        "response_id",
        "position",
        "latitude",
        "longitude",
        "time",
        "temperature_2m",
        "rain",
    )


def trading_slot_coverage(
    spark: SparkSession, data_dir: str, today: date = date(2025, 3, 15)
) -> DataFrame:
    """Report the ten-minute slots within trading hours that have no sales, per store and day.

    The date range runs from the start of the month about three months earlier through ``today``. Stores with no
    sales are included.
    """
    store_locations = load_table(spark, data_dir, "store_locations")
    return trading_hours.slot_coverage(
        _sales(spark, data_dir, "ts", "store_id"), store_locations, today
    )


def busy_time_sales(
    spark: SparkSession, data_dir: str, holidays: Sequence[tuple[str, date]] = HOLIDAYS
) -> DataFrame:
    """Count sales by hour of day, split by peak period and holiday status, for staff planning."""
    holiday_calendar = literal_rows(spark, holidays, "country string, day date")
    return trading_hours.sales_by_busy_time(
        _sales(spark, data_dir, "ts", "store_id"), holiday_calendar
    )
