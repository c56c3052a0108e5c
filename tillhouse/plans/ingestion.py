"""Jobs that ingest and profile JSON and CSV files from the landing zone."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    json_object_keys,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions import documents
from tillhouse.functions.times import epoch_to_day
from tillhouse.operators.columns import profile_completeness
from tillhouse.plans.inputs import read_landing_lines
from tillhouse.retail import products, weather
from tillhouse.retail.customers import CUSTOMER_SCHEMA
from tillhouse.retail.outlets import OUTLET_CDC_RULES
from tillhouse.retail.sales import ingredient_list
from tillhouse.retail.warehouse import FACT_COLUMNS, CsvExport, load_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.csv_lines import (
    Dialect,
    apply_types,
    infer_types,
    load_csv_once,
    parse_csv,
)
from tillhouse.sources.json_inference import describe_paths, read_with_inferred_schema
from tillhouse.sources.json_lines import (
    CORRUPT_RECORD,
    RESCUED_DATA,
    summarize_schema_drift,
    read_fields,
)
from tillhouse.sources.landing import (
    StreamReplay,
    land_lines,
    land_lines_incrementally,
    land_incrementally,
    read_landed_lines,
)
from tillhouse.sources.storage import Folder
from tillhouse.sources.tables import get_latest_export_path, export, load_table
from tillhouse.streaming.appending import AppendFlow
from tillhouse.streaming.evolving import JsonLoadFlow
from tillhouse.workspace import (
    cached,
    make_scratch_path,
    get_checkpoint_dir,
    make_unique_name,
)

JSON_FOLDERS = ("sales_json", "epoch_sales", "products_json", "store_docs")
APOSTROPHE_QUOTED = Dialect(quote="'")
PRODUCT_DIMENSION_COLUMNS = (
    "product_skey",
    "id",
    "ingredients",
    "name",
    "current_record",
    "start_date",
    "end_date",
)
PRODUCT_LIST_SCHEMA = (
    "id string, name string, ingredients array<string>, category string, kcal bigint"
)

# Maps each sale field to the reader for its expected type.
SALE_READERS = {
    "id": documents.string_at,
    "store_id": documents.string_at,
    "ts": documents.string_at,
    "state": documents.string_at,
    "payment_method": documents.string_at,
    "sale_items": documents.array_at,
    "customer_id": documents.lenient_integer_at,
    "order_source": documents.string_at,
}


def sales_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_after_batch: int = 1,
) -> DataFrame:
    """Ingest sales files into bronze up to ``stop_after_batch``, then resume with the remaining files.

    Each row records its source file and ingestion time. Values are kept as raw strings, and malformed lines are
    captured without failing the load.
    """
    lines = read_landing_lines(spark, data_dir, "sales_json")
    output = output or make_scratch_path(spark, "sales_files")
    text_fields = [
        "id",
        "store_id",
        "ts",
        "state",
        "payment_method",
        "customer_id",
        "order_source",
        "voucher",
    ]
    landing = Folder(spark, f"{output}/landing")
    bronze = JsonLoadFlow(
        landing,
        f"{output}/bronze_sales",
        SALE_READERS | dict.fromkeys(text_fields, documents.text_at),
    )
    for available_lines in (lines.filter(col("batch_no") <= stop_after_batch), lines):
        land_lines(available_lines, landing.path)
        bronze.drain()
    return bronze.read().select(
        "source_file", *text_fields, array_size("sale_items").alias("item_count")
    )


def product_files_load_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load product files incrementally with an inferred schema, then rerun the last load to show it is idempotent.

    Suppliers add fields without notice, so the schema evolves: a new field becomes a column that is null for existing
    rows, and a column's type is widened when later values do not fit it.
    """
    output = output or make_scratch_path(spark, "product_files")
    landing = Folder(spark, f"{output}/landing")
    lines = read_landing_lines(spark, data_dir, "products_json")
    flow = JsonLoadFlow(landing, f"{output}/products")
    for _ in land_lines_incrementally(lines, landing.path):
        flow.drain()
    return flow.drain().read_as(StructType.fromDDL(PRODUCT_LIST_SCHEMA))


def bronze_rescued_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report, for each line of the sales files, whether it is corrupt and which fields do not match the schema.

    Bronze stores mismatched fields in ``_rescued_data`` and invalid JSON in ``_corrupt_record``, so schema drift from
    a till neither fails the stream nor loses data.
    """
    output = output or make_scratch_path(spark, "rescue")
    replay = StreamReplay(
        read_landing_lines(spark, data_dir, "sales_json"), f"{output}/landing"
    )
    bronze = AppendFlow(
        read_fields(replay.stream(), SALE_READERS), f"{output}/bronze_sales"
    )
    for _ in replay.deliveries():
        bronze.drain()
    is_corrupt = col(CORRUPT_RECORD).isNotNull()
    rescued_keys = sort_array(coalesce(json_object_keys(RESCUED_DATA), array()))
    return bronze.read().select(
        "file_name",
        "line_no",
        is_corrupt.alias("is_corrupt"),
        "id",
        "customer_id",
        when(~is_corrupt, rescued_keys).alias("rescued_keys"),
    )


def epoch_sales_day_table(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write sales from legacy tills, which send epoch seconds, to a table sorted by UTC date.

    Sorting enables file skipping for queries that filter on date.
    """
    database = database or Database.fresh(spark, "epoch")
    lines = read_landing_lines(spark, data_dir, "epoch_sales").select(
        "file_name", "line_no", "line"
    )
    parsed_df = read_fields(
        lines, SALE_READERS | {"ts": documents.integer_at}, keep_corrupt=False
    )
    with cached(parsed_df.withColumn("ts_date", epoch_to_day(col("ts")))) as sales_df:
        # Include file name and line number in the range key so that a high-volume day is split across several files.
        sorted_df = sales_df.repartitionByRange(
            "ts_date", "file_name", "line_no"
        ).sortWithinPartitions("ts_date")
        table = database.save("bronze_sales", sorted_df, quality="bronze")
    return table.select("id", "store_id", "state", "ts", "ts_date")


def weather_api_ingest(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Split weather archive API responses into valid documents and failures, and return one outcome per response.

    Valid documents are written in full, as received, as the landing folder's current export. Failures are saved to
    ``failed_responses`` with their URLs so that they can be retried.
    """
    database = database or Database.fresh(spark, "weather")
    with cached(
        weather.with_response_outcome(load_table(spark, data_dir, "weather_responses"))
    ) as responses_df:
        landed_df = export(
            weather.to_json_lines(responses_df).select("line"),
            database.path("landing/weather"),
            "text",
        )
        failed_df = database.save("failed_responses", weather.failed(responses_df))
    document = col("document")
    readings = F.filter(
        documents.array_at(document, "$.hourly.temperature_2m"), documents.is_present
    )
    succeeded_df = documents.with_document(landed_df, "line").select(
        documents.integer_at(document, "$.response_id").alias("response_id"),
        lit(weather.HTTP_OK).alias("status"),
        lit("ok").alias("outcome"),
        *[
            documents.number_at(document, f"$.{field}").alias(field)
            for field in ("latitude", "longitude", "generationtime_ms")
        ],
        documents.string_at(document, "$.timezone").alias("timezone"),
        array_size(documents.array_at(document, "$.hourly.time")).alias("hours"),
        array_size(readings).alias("temperatures"),
    )
    return succeeded_df.unionByName(failed_df.drop("url"), allowMissingColumns=True)


def json_nested_inference(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load sales files, store documents and weather responses into typed tables, and list each table's field paths.

    Schemas are inferred from all documents: objects become structs and lists become typed arrays. Analysts can then
    query nested fields as columns and benefit from Parquet column pruning.
    """
    database = database or Database.fresh(spark, "inferred")
    responses_df = load_table(spark, data_dir, "weather_responses").filter(
        col("status") == weather.HTTP_OK
    )
    sources = {
        folder: read_landing_lines(spark, data_dir, folder)
        for folder in ("sales_json", "store_docs")
    }
    sources["weather"] = responses_df.select(col("body").alias("line"))

    def load_and_describe(source: str) -> DataFrame:
        typed_df = read_with_inferred_schema(sources[source])
        if typed_df.columns:
            typed_df = database.save(source, typed_df, quality="bronze")
        else:
            database.forget(source)
        return describe_paths(typed_df).select(lit(source).alias("source"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(load_and_describe, source) for source in sources]
        ),
    )


def customer_table_load(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    export_files: int | None = None,
) -> DataFrame:
    """Load each customer export exactly once using an explicit schema, then export the table as Parquet.

    No cleaning is applied: the output contains exactly the rows and values that were received.
    """
    profiles_df = load_table(spark, data_dir, "customer_profiles")
    database = database or Database.fresh(spark, "customers")
    landing = Folder(spark, database.path("landing"))
    flow = AppendFlow(
        landing.stream("json", CUSTOMER_SCHEMA), database.path("customers")
    )
    flow.publish(database, "customers")
    for _ in land_incrementally(
        profiles_df, landing.path, "export_no", leave_out=["export_no"]
    ):
        flow.drain()
    flow.drain().publish(database, "customers")
    return export(
        database.read("customers"), database.path("export"), "parquet", export_files
    )


def product_snapshot_to_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    taken_at: str = "2023-01-01 00:00:00.000",
) -> DataFrame:
    """Seed a product change feed with one insert per snapshot row, and return it with the subsequent change events.

    Consumers then need only one read path for products. Ingredients are parsed into an array whether they arrived as a
    JSON array or as a JSON-encoded string.
    """
    feed_dir = output or make_scratch_path(spark, "product_feed")
    readers = dict.fromkeys(("id", "name", "ingredients"), documents.text_at)
    snapshot_df = read_fields(
        read_landing_lines(spark, data_dir, "products_json"),
        readers,
        keep_corrupt=False,
    ).select(*readers)
    export(
        products.snapshot_to_events(snapshot_df, taken_at),
        f"{feed_dir}/snapshot",
        "json",
    )
    export(
        load_table(spark, data_dir, "product_changes"), f"{feed_dir}/changes", "json"
    )
    export_paths = [
        get_latest_export_path(spark, f"{feed_dir}/{subdir}")
        for subdir in ("snapshot", "changes")
    ]
    events_df = spark.read.json(export_paths, products.EVENT_SCHEMA)
    return events_df.withColumn("ingredients", ingredient_list(col("ingredients")))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema drift in the landed JSON files to inform table design.

    For each folder and field, report the first batch it appeared in, its file and line counts, and its observed types.
    """
    landing_dir = make_scratch_path(spark, "landing")
    lines = load_table(spark, data_dir, "landing_lines").filter(
        col("folder").isin(*JSON_FOLDERS)
    )
    land_lines(lines, landing_dir, subfolders=["folder"])
    return summarize_schema_drift(
        read_landed_lines(spark, landing_dir, subfolders=["folder"]), by=["folder"]
    )


def store_document_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fields that analysts need from the nested store documents.

    The documents have no fixed schema, so each column is extracted by JSON path and is null where the path is missing.
    """
    document = col("document")
    return documents.with_document(
        read_landing_lines(spark, data_dir, "store_docs"), "line"
    ).select(
        "file_name",
        "line_no",
        documents.string_at(document, "$.owner").alias("owner"),
        documents.string_at(document, "$['zip code']").alias("zip_code"),
        documents.string_at(document, "$['fb:testid']").alias("fb_testid"),
        documents.number_at(document, "$.store.bicycle.price").alias("bicycle_price"),
        documents.string_at(document, "$.store.bicycle.color").alias("bicycle_color"),
        documents.string_at(document, "$.store.fruit[0].type").alias("first_fruit"),
        documents.string_at(document, "$.store.fruit[1].type").alias("second_fruit"),
        documents.pluck(document, "$.store.book", "$.isbn").alias("isbns"),
    )


def warehouse_csv_load(
    spark: SparkSession,
    data_dir: str,
    database_name: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Load the warehouse's fact, product and store tables from CSV exports, and return the fact table.

    The exports differ in quoting, columns and column order, so each line is parsed using its own file's header.
    Previously loaded files are skipped unless ``reset`` is set, which drops the database first.
    """
    sources = {
        "fact_sales": (
            "facts_csv",
            APOSTROPHE_QUOTED,
            [*FACT_COLUMNS, "payment_method"],
        ),
        "dim_products": ("products_csv", APOSTROPHE_QUOTED, PRODUCT_DIMENSION_COLUMNS),
        "dim_stores": (
            "stores_csv",
            Dialect(),
            [*OUTLET_CDC_RULES.keys, *OUTLET_CDC_RULES.columns],
        ),
    }
    exports = {
        table: CsvExport(read_landing_lines(spark, data_dir, folder), dialect, columns)
        for table, (folder, dialect, columns) in sources.items()
    }
    database = load_warehouse(
        spark,
        database_name or make_unique_name("warehouse"),
        get_checkpoint_dir(spark),
        exports,
        reset,
    )
    return database.read("fact_sales").select(*exports["fact_sales"].expected)


def product_dimension_csv_load(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    dialect: Dialect = APOSTROPHE_QUOTED,
) -> DataFrame:
    """Load the product dimension from its single-quoted CSV exports.

    Values are neither trimmed nor cast, and embedded double quotes are preserved.
    """
    lines = read_landing_lines(spark, data_dir, "products_csv")
    database = database or Database.fresh(spark, "warehouse")
    table = load_csv_once(
        database, "dim_products", lines, dialect, PRODUCT_DIMENSION_COLUMNS
    )
    return table.select(*PRODUCT_DIMENSION_COLUMNS)


def csv_type_inference(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the laboratory's CSV export with inferred types, and return each column's type and completeness.

    Types are inferred from all rows rather than a sample, which could miss a nonconforming value and lose it on cast.
    """
    raw_df = parse_csv(read_landing_lines(spark, data_dir, "samples_csv")).select(
        "record.*"
    )
    if not raw_df.columns:
        return profile_completeness(raw_df)
    database = database or Database.fresh(spark, "laboratory")
    with cached(raw_df):
        table = database.save("samples", apply_types(raw_df, infer_types(raw_df)))
    return profile_completeness(table)
