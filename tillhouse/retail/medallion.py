"""Medallion pipeline that refreshes the bronze, silver and gold tables.

::

    landing/sales    -> bronze_sales    -> silver_sales_clean       -> silver_sales       -+-> country_sales
                                        -> silver_sales_items_clean -> silver_sales_items -|-+
    landing/stores   -> bronze_stores   -> silver_stores ----------------------------------+ |
    landing/products -> bronze_products -> silver_products                                   |
    landing/weather  -> bronze_weather  -> silver_weather_clean     -> silver_weather -------+-> daily_sales_and_weather

Bronze and silver tables are loaded incrementally. Gold tables are overwritten on each run.
Bronze preserves every raw value: in a string column, in ``_rescued_data``, or with its line in ``_corrupt_record``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull
from pyspark.sql.types import StructType

from tillhouse.retail import marts, products, sales, silver, stores, weather
from tillhouse.session import prepare_session, run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.checked import read_event_log
from tillhouse.sources.json_lines import CORRUPT_RECORD, read_fields, read_text_fields
from tillhouse.sources.landing import (
    stream_lines,
    stream_lines_with_metadata,
    with_line_position,
)
from tillhouse.sources.storage import Folder
from tillhouse.streaming.appending import AppendFlow, TransformedAppendFlow
from tillhouse.streaming.keyed import UpsertFlow

_GENERATION_PREFIX = "generation-"

_TABLE_DESCRIPTIONS = {
    "bronze_sales": "Sales as the tills uploaded them",
    "bronze_stores": "Store rows as exported, with their country",
    "bronze_products": "Change events of the product list",
    "bronze_weather": "Documents from the weather archive",
    "silver_sales_clean": "Every upload of every sale, checked",
    "silver_sales": "The last version of each sale",
    "silver_sales_items_clean": "Every upload of every basket item, checked",
    "silver_sales_items": "The last version of each basket position",
    "silver_stores": "Store rows, checked",
    "silver_products": "Type 2 history of the products",
    "silver_weather_clean": "Every hour of every weather document",
    "silver_weather": "The last known reading per place and hour",
    "country_sales": "Number of sales per country",
    "daily_sales_and_weather": "Takings and temperature per day",
}


def _parse_bronze_sales(lines: DataFrame) -> DataFrame:
    return read_text_fields(with_line_position(lines), [*sales.SALE_FIELDS, "batch_no"])


def _cast_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    return df.select(
        *[col(field.name).try_cast(field.dataType) for field in schema], *extra_columns
    )


class MedallionPipeline:
    """Load the JSON files under ``landing`` into tables stored under ``output`` and registered in ``database``.

    A full refresh starts a new generation of tables and checkpoints in its own folder, so it reprocesses every landing
    file. Earlier generations are retained. Upstream tables are read by path, never by catalog name, and each refresh
    re-registers the names against its own paths, so several outputs can reuse one database name sequentially.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output: str,
        database: str,
        full_refresh: bool = False,
    ):
        self.spark = prepare_session(spark)
        self._landing = Folder(spark, landing)
        names = Folder(spark, output).names()
        generations = [
            int(name.removeprefix(_GENERATION_PREFIX))
            for name in names
            if name.startswith(_GENERATION_PREFIX)
        ]
        generation = max(generations) + full_refresh if generations else 0
        self._tables = (
            Folder(spark, f"{output}/{_GENERATION_PREFIX}{generation}").create().path
        )
        self.database = Database.open(spark, database, output, reset=full_refresh)
        self._flows: dict[str, AppendFlow | UpsertFlow] = {}

    def refresh(self) -> Database:
        """Refresh all fourteen tables."""
        self._refresh_sources(lambda: self._sales(with_items=True), self._weather)
        run_concurrently(
            self.spark, [self._country_sales, self._daily_sales_and_weather]
        )
        return self.database

    def refresh_country_sales(self) -> Database:
        """Refresh the sales, store and product tables and ``country_sales``."""
        self._refresh_sources(lambda: self._sales(with_items=False))
        self._country_sales()
        return self.database

    def refresh_sales(self) -> Database:
        """Refresh the sales, item and store tables and ``country_sales``."""
        run_concurrently(
            self.spark, [lambda: self._sales(with_items=True), self._stores]
        )
        self._country_sales()
        return self.database

    def read(self, table_name: str) -> DataFrame:
        """Read a bronze or silver table refreshed by this pipeline, bypassing the catalog."""
        return self._flows[table_name].read()

    def event_log(self) -> DataFrame:
        """Return the data quality rule counts for all runs of this generation."""
        return read_event_log(self.spark, silver.event_log_path(self._tables))

    def _refresh_sources(self, *fact_tasks: Callable[[], None]) -> None:
        run_concurrently(self.spark, [*fact_tasks, self._stores, self._products])

    def _sales(self, with_items: bool) -> None:
        lines = stream_lines_with_metadata(self._landing / "sales")
        bronze_df = self._bronze(
            TransformedAppendFlow(
                lines, f"{self._tables}/bronze_sales", _parse_bronze_sales
            )
        )
        feed = bronze_df.withColumn(
            "batch_no", coalesce("delivery", col("batch_no").try_cast("int"))
        )
        branches = [
            lambda: self._silver(feed, silver.clean_sales_flow, silver.sales_flow)
        ]
        if with_items:
            branches.append(
                lambda: self._silver(feed, silver.clean_items_flow, silver.items_flow)
            )
        run_concurrently(self.spark, branches)

    def _stores(self) -> None:
        schema = StructType.fromDDL(stores.STORE_SCHEMA)
        raw_df = stores.with_country(
            read_text_fields(stream_lines(self._landing / "stores"), schema.names)
        )
        bronze_df = self._bronze(AppendFlow(raw_df, f"{self._tables}/bronze_stores"))
        self._silver(
            _cast_to_schema(bronze_df, schema, "country_code"), silver.stores_flow
        )

    def _products(self) -> None:
        schema = StructType.fromDDL(products.FEED_SCHEMA)
        raw_df = read_text_fields(
            stream_lines(self._landing / "products"), schema.names
        )
        bronze_df = self._bronze(AppendFlow(raw_df, f"{self._tables}/bronze_products"))
        self._silver(_cast_to_schema(bronze_df, schema), silver.products_flow)

    def _weather(self) -> None:
        raw_df = read_fields(
            stream_lines(self._landing / "weather"), weather.DOCUMENT_FIELDS
        )
        bronze_df = self._bronze(AppendFlow(raw_df, f"{self._tables}/bronze_weather"))
        self._silver(
            weather.parse_bronze_documents(bronze_df),
            silver.clean_weather_flow,
            silver.weather_flow,
        )

    def _country_sales(self) -> None:
        self._gold(
            "country_sales",
            marts.country_sales(self.read("silver_sales"), self.read("silver_stores")),
        )

    def _daily_sales_and_weather(self) -> None:
        mart = marts.daily_sales_and_weather(
            self.read("silver_sales_items"), self.read("silver_weather")
        )
        self._gold("daily_sales_and_weather", mart)

    def _bronze(self, flow: AppendFlow) -> DataFrame:
        """Run a bronze flow and return its output stream. Corrupt records stay in bronze and are not passed on."""
        self._run(flow, "bronze")
        return flow.stream().filter(isnull(CORRUPT_RECORD))

    def _silver(
        self,
        upstream: DataFrame,
        *steps: Callable[[DataFrame, str], AppendFlow | UpsertFlow],
    ) -> None:
        """Run a chain of silver flows."""
        first_step, *remaining_steps = steps
        flow = first_step(upstream, self._tables)
        self._run(flow, "silver")
        if remaining_steps:
            self._silver(flow.stream(), *remaining_steps)

    def _run(self, flow: AppendFlow | UpsertFlow, layer: str) -> None:
        name = flow.folder.name
        self._flows[name] = flow.drain()
        flow.publish(
            self.database, name, comment=_TABLE_DESCRIPTIONS[name], quality=layer
        )

    def _gold(self, name: str, df: DataFrame) -> None:
        self.database.save(
            name,
            df,
            f"{self._tables}/{name}",
            comment=_TABLE_DESCRIPTIONS[name],
            quality="gold",
        )
