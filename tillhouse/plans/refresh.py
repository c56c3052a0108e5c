"""End-to-end refresh jobs for the bronze-to-gold pipeline."""

from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.documents import get_field_ignore_case, parse_text_fields
from tillhouse.plans.inputs import read_landing_lines
from tillhouse.retail.medallion import MedallionPipeline
from tillhouse.retail.stores import STORE_KEY
from tillhouse.retail.workflow import Feeds, exclusive_run, ingest, run_workflow
from tillhouse.sources.json_lines import RESCUED_DATA
from tillhouse.sources.landing import land_lines_incrementally, land_unseen
from tillhouse.sources.tables import load_table
from tillhouse.workspace import make_scratch_path, make_unique_name

REPORT_TIME = datetime(2025, 3, 28, 9, 30)


@dataclass(frozen=True)
class Locations:
    """The landing directory, table output directory and database name of a pipeline."""

    landing: str
    output: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Locations":
        """Return unused paths in the shared scratch directory and a unique database name."""
        base_dir = make_scratch_path(spark, "retail")
        return cls(
            f"{base_dir}/landing", f"{base_dir}/tables", make_unique_name("retail")
        )


def _load_feeds(spark: SparkSession, data_dir: str, with_weather: bool = True) -> Feeds:
    table_names = [
        "sale_feed",
        "store_locations",
        "product_changes",
        *(["weather_responses"] if with_weather else []),
    ]
    return Feeds(*[load_table(spark, data_dir, name) for name in table_names])


def retail_medallion_refresh(
    spark: SparkSession,
    data_dir: str,
    locations: Locations | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Ingest all four feeds, refresh the fourteen tables, and return daily revenue and temperature.

    Reruns with the same ``locations`` process only new batches. Set ``full_refresh`` to rebuild every table from the
    landed files instead, as is required after a logic change.
    """
    locations = locations or Locations.fresh(spark)
    with exclusive_run(spark, locations.output):
        ingest(_load_feeds(spark, data_dir), locations.landing)
        return (
            MedallionPipeline(spark, *astuple(locations), full_refresh)
            .refresh()
            .read("daily_sales_and_weather")
        )


def country_sales_refresh(
    spark: SparkSession, data_dir: str, locations: Locations | None = None
) -> DataFrame:
    """Refresh only the sales, store and product tables, and return the sales count per country.

    This skips the expensive basket and weather tables, so it can run more often than the complete pipeline.
    """
    locations = locations or Locations.fresh(spark)
    with exclusive_run(spark, locations.output):
        ingest(_load_feeds(spark, data_dir, with_weather=False), locations.landing)
        return (
            MedallionPipeline(spark, *astuple(locations))
            .refresh_country_sales()
            .read("country_sales")
        )


def landed_sales_refresh(
    spark: SparkSession, data_dir: str, locations: Locations | None = None
) -> DataFrame:
    """Refresh the sales tables from raw till files after each batch, and return the latest version of each sale.

    Tills use inconsistent field name casing, send numbers as strings and add fields without notice. Bronze preserves
    all of this, so the voucher and till number can be read from the rescued data although no schema declares them.
    """
    locations = locations or Locations.fresh(spark)
    with exclusive_run(spark, locations.output):
        pipeline = MedallionPipeline(spark, *astuple(locations))
        land_unseen(
            load_table(spark, data_dir, "store_locations"),
            f"{locations.landing}/stores",
            STORE_KEY,
        )
        for _ in land_lines_incrementally(
            read_landing_lines(spark, data_dir, "sales_json"),
            f"{locations.landing}/sales",
        ):
            pipeline.refresh_sales()
    rescued = col(RESCUED_DATA)
    undeclared_columns = {
        "voucher": get_field_ignore_case(rescued, "voucher"),
        "till_number": get_field_ignore_case(
            parse_text_fields(get_field_ignore_case(rescued, "till")), "number"
        ),
    }
    sales_df = pipeline.read("silver_sales").withColumn(
        RESCUED_DATA, parse_text_fields(rescued)
    )
    return sales_df.withColumns(undeclared_columns).drop("sale_items", RESCUED_DATA)


def ingest_transform_report(
    spark: SparkSession,
    data_dir: str,
    locations: Locations | None = None,
    now: datetime = REPORT_TIME,
    first_run_up_to: int = 4,
) -> DataFrame:
    """Run the daily workflow twice, and return the second run's count of recent sales per store.

    The first run processes batches up to ``first_run_up_to``. The second loads the rest incrementally into the same
    tables and produces the same report as a single run over all the data.
    """
    locations = locations or Locations.fresh(spark)
    feeds = _load_feeds(spark, data_dir)
    run_workflow(feeds.up_to(first_run_up_to), *astuple(locations), now)
    return run_workflow(feeds, *astuple(locations), now)
