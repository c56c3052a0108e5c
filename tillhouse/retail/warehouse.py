"""SQL warehouse: star schema loading, the order-count view and the cancellation alert."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.retail.stores import COUNTRY_CODE
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.csv_lines import Dialect, load_csv_once

FACT_COLUMNS = (
    "customer_skey",
    "slocation_skey",
    "sale_id",
    "ts",
    "order_source",
    "order_state",
    "unique_customer_id",
    "store_id",
)
ALERT_GROUP_COLUMNS = ("store_id", "order_source", "city", "country_code", "store_name")

# Pre-aggregate the facts so that high-volume stores do not skew the join.
_ORDERS_BY_CITY = f"""
    SELECT store_id, order_source, order_state, city, {COUNTRY_CODE} AS country_code, name AS store_name,
           sum(facts) AS cnt
    FROM (SELECT slocation_skey, store_id, order_source, order_state, count(*) AS facts FROM {{facts}} GROUP BY ALL)
    JOIN {{stores}} USING (slocation_skey)
    GROUP BY ALL
"""


@dataclass(frozen=True)
class CsvExport:
    """A source's raw CSV lines, their dialect, and the columns the target table must always have."""

    lines: DataFrame
    dialect: Dialect = Dialect()
    expected: Sequence[str] = ()


def load_warehouse(
    spark: SparkSession,
    name: str,
    root: str,
    exports: Mapping[str, CsvExport],
    reset: bool = False,
) -> Database:
    """Load each export into its table, skipping files already loaded. ``reset`` recreates the database first."""
    database = Database.open(spark, name, root, reset)
    run_concurrently(
        spark,
        [
            partial(
                load_csv_once,
                database,
                table,
                export.lines,
                export.dialect,
                export.expected,
            )
            for table, export in exports.items()
        ],
    )
    return database


def create_orders_by_city_view(
    database: Database, view: str, fact_table: str, store_table: str
) -> None:
    """Create the view of order counts by store, source, state and city if it does not exist."""
    query = _ORDERS_BY_CITY.format(
        facts=database.qualified(fact_table), stores=database.qualified(store_table)
    )
    database.create_view(view, query)


def orders_by_city_above(
    facts: DataFrame, stores: DataFrame, threshold: int
) -> DataFrame:
    """Run the order-count query and return the groups with more than ``threshold`` orders."""
    query = f"{_ORDERS_BY_CITY} HAVING cnt > :threshold"
    return facts.sparkSession.sql(
        query, args={"threshold": threshold}, facts=facts, stores=stores
    )


def cancellation_alert(orders_by_city: DataFrame, threshold: int) -> DataFrame:
    """Return canceled order counts per store and source, flagging those that exceed ``threshold``."""
    return orders_by_city.filter("order_state = 'CANCELED'").select(
        *ALERT_GROUP_COLUMNS,
        col("cnt").alias("canceled_per_store"),
        (col("cnt") > threshold).alias("triggered"),
    )
