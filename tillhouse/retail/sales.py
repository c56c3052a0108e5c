"""Transformations for point-of-sale (POS) sales and their line items."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    forall,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.documents import parse_typed
from tillhouse.functions.numbers import parse_number
from tillhouse.functions.sharing import let
from tillhouse.functions.text import concat_ws_strict
from tillhouse.functions.times import parse_second
from tillhouse.operators.cdc import ChangeRules, apply_changes
from tillhouse.operators.quality import Rule
from tillhouse.sources.json_lines import RESCUED_DATA

SALE_FIELDS = (
    "id",
    "store_id",
    "ts",
    "state",
    "payment_method",
    "sale_items",
    "customer_id",
    "order_source",
)
# Source file and line position of a file-based sale. These break ties on timestamp and batch: the last record wins.
PROVENANCE_COLUMNS = ("source_file", "line_place")

# The line item schema, the product id for custom juices, and the loyalty number for anonymous customers.
ITEM_FIELDS = {
    "id": "string",
    "size": "string",
    "notes": "string",
    "cost": "double",
    "ingredients": "array<string>",
}
CUSTOM_PRODUCT = "custom"
ANONYMOUS_CUSTOMER = 0

# Data quality rules for every upload. Pending sales are not final, so they violate the state rule.
STORE_ID_LENGTH = Rule("store_id_length", "length(store_id) = 5")
STATE_ALLOWED = Rule("state_allowed", "order_state IN ('CANCELED', 'COMPLETED')")
CUSTOM_HAS_INGREDIENTS = Rule(
    "custom_has_ingredients",
    f"has_ingredients OR lower(product_id) != '{CUSTOM_PRODUCT}'",
)
SALE_RULES = (STORE_ID_LENGTH, STATE_ALLOWED)
ITEM_RULES = (CUSTOM_HAS_INGREDIENTS,)

IS_VALID_SALE = "id IS NOT NULL AND ts IS NOT NULL"
IS_VALID_ITEM = "id IS NOT NULL AND sale_ts IS NOT NULL"

# An amendment has a later timestamp than the sale it replaces; a correction has the same timestamp and a later batch.
SALE_CDC_RULES = ChangeRules(
    keys=["id"],
    sequence_by=["ts", "batch_no"],
    columns=[
        "ts",
        "store_id",
        "customer_id",
        "unique_customer_id",
        "order_source",
        "order_state",
        "sale_items",
    ],
)
ITEM_CDC_RULES = ChangeRules(
    keys=["id"],
    sequence_by=["sale_ts", "batch_no"],
    columns=[
        "sale_id",
        "sale_ts",
        "store_id",
        "item_number",
        "product_id",
        "product_size",
        "product_notes",
        "product_cost",
        "product_ingredients",
    ],
    cluster_by=["sale_id"],
)


def _get_existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]


def get_sale_cdc_rules(clean_df: DataFrame) -> ChangeRules:
    """Return ``SALE_CDC_RULES``, adding provenance ordering, ``source_file`` and rescued data for file-based sales."""
    sequence_by = [
        *SALE_CDC_RULES.sequence_by,
        *_get_existing_columns(clean_df, *PROVENANCE_COLUMNS),
    ]
    columns = [
        *SALE_CDC_RULES.columns,
        *_get_existing_columns(clean_df, "source_file", RESCUED_DATA),
    ]
    return replace(SALE_CDC_RULES, sequence_by=sequence_by, columns=columns)


def get_item_cdc_rules(items: DataFrame) -> ChangeRules:
    """Return ``ITEM_CDC_RULES``, adding provenance ordering for file-based items."""
    return replace(
        ITEM_CDC_RULES,
        sequence_by=[
            *ITEM_CDC_RULES.sequence_by,
            *_get_existing_columns(items, *PROVENANCE_COLUMNS),
        ],
    )


def clean_sales(feed: DataFrame) -> DataFrame:
    """Map raw sales to the silver schema. Loyalty numbers are per store, so ``unique_customer_id`` adds the store id."""
    return feed.select(
        "id",
        "ts",
        "store_id",
        "customer_id",
        concat_ws_strict("-", col("store_id"), col("customer_id")).alias(
            "unique_customer_id"
        ),
        "order_source",
        col("state").alias("order_state"),
        "sale_items",
        "batch_no",
        *_get_existing_columns(feed, *PROVENANCE_COLUMNS, RESCUED_DATA),
    )


def with_parsed_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Parse a POS timestamp column (null if invalid) and keep the raw string in ``<column>_as_sent``."""
    return df.withColumns(
        {f"{column}_as_sent": col(column), column: parse_second(col(column))}
    )


def get_latest_sales(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and the given silver columns of each sale's latest version, skipping invalid timestamps."""
    valid_sales = with_parsed_time(clean_sales(feed)).filter(IS_VALID_SALE)
    return apply_changes(valid_sales, SALE_CDC_RULES.only(*columns))


def basket(fields: Collection[str] = ITEM_FIELDS) -> Column:
    """Parse the given fields of ``sale_items`` into an array of structs; null unless it is a JSON array of objects.

    Costs may be quoted or unquoted numbers; any other cost becomes null. Non-array ingredients also become null and
    are flagged by ``has_odd_ingredients``. Only baskets with such values are parsed a second time, field by field.
    """
    parsers = {"cost": parse_number, "ingredients": ingredient_list}

    def parse_item(item: Column) -> Column:
        values = {
            name: parsers[name](item[name]) if name in parsers else item[name]
            for name in fields
        }
        is_malformed = (
            item["ingredients"].isNotNull()
            & ingredient_list(item["ingredients"]).isNull()
        )
        return when(item.isNotNull(), struct(*values.values(), is_malformed))

    typed_schema = f"array<struct<{', '.join(f'{name} {ITEM_FIELDS[name]}' for name in fields)}, has_odd_ingredients boolean>>"
    string_schema = (
        f"array<struct<{', '.join(f'{name} string' for name in ITEM_FIELDS)}>>"
    )
    text = col("sale_items")
    items = coalesce(
        parse_typed(text, typed_schema),
        transform(parse_typed(text, string_schema), parse_item).cast(typed_schema),
    )
    return let(
        items,
        lambda parsed: when(forall(parsed, lambda item: item.isNotNull()), parsed),
    )


def ingredient_list(text: Column) -> Column:
    """Parse a JSON array, preserving order, duplicates and nulls. Return null for any other input."""
    return parse_typed(text, "array<string>")


def sale_items(feed: DataFrame) -> DataFrame:
    """Explode sales into one row per line item, keyed by sale id and zero-based position."""
    item = col("item")
    return feed.select("*", posexplode(basket()).alias("item_number", "item")).select(
        concat_ws_strict("-", col("id"), col("item_number")).alias("id"),
        col("id").alias("sale_id"),
        col("ts").alias("sale_ts"),
        "store_id",
        "item_number",
        item["id"].alias("product_id"),
        item["size"].alias("product_size"),
        item["notes"].alias("product_notes"),
        item["cost"].alias("product_cost"),
        item["ingredients"].alias("product_ingredients"),
        (
            item["ingredients"].isNotNull()
            | item["has_odd_ingredients"].eqNullSafe(True)
        ).alias("has_ingredients"),
        "batch_no",
        *_get_existing_columns(feed, *PROVENANCE_COLUMNS),
    )


def get_latest_item_costs(feed: DataFrame) -> DataFrame:
    """Return each line item's timestamp and cost from the latest version of the sale that contains its position."""
    valid_sales = with_parsed_time(feed).filter(IS_VALID_SALE)
    items = valid_sales.select(
        col("id").alias("sale_id"),
        col("ts").alias("sale_ts"),
        "batch_no",
        posexplode(basket(["cost"])["cost"]).alias("item_number", "product_cost"),
    )
    return apply_changes(
        items,
        replace(ITEM_CDC_RULES, keys=["sale_id", "item_number"]).only(
            "sale_ts", "product_cost"
        ),
    )


def build_order_documents(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Nest flat items (``sale_id``, ``position`` and item fields) into a ``sale_items`` array on each order header.

    Items are sorted by position, then by their fields. Orphan items are removed before the aggregation by a semi
    join that Spark can split on skew. Both joins and the aggregation share the same partitioning.
    """
    fields = [name for name in items.columns if name not in ("sale_id", "position")]
    indexed_item = struct("position", struct(*fields).alias("item"))
    nested_items = (
        items.join(headers.select(col("id").alias("sale_id")), "sale_id", "left_semi")
        .groupBy("sale_id")
        .agg(sort_array(collect_list(indexed_item))["item"].alias("sale_items"))
    )
    documents = headers.join(
        nested_items.withColumnRenamed("sale_id", "id"), "id", "left"
    )
    return documents.withColumn("sale_items", coalesce("sale_items", array()))
