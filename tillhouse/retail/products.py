"""Change data capture (CDC) transformations for the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.times import parse_millisecond
from tillhouse.operators.cdc import (
    ChangeRules,
    apply_changes,
    change_history,
    compute_net_changes,
)

EVENT_SCHEMA = "id string, name string, ingredients string, _change_type string, _change_timestamp string"
FEED_SCHEMA = f"{EVENT_SCHEMA}, batch_no int"

IS_VALID_EVENT = "id IS NOT NULL AND changed_at IS NOT NULL"

# Updates are partial. Events with the same timestamp are ordered by type (insert, other, delete), then by value.
PRODUCT_CDC_RULES = ChangeRules(
    keys=["id"],
    sequence_by=["changed_at", "type_order", "name"],
    columns=["name", "ingredients"],
    ignore_nulls=True,
    delete_when="_change_type = 'delete'",
)
CURRENT_PRODUCT_CDC_RULES = PRODUCT_CDC_RULES.only("name", "ingredients", "changed_at")


def product_events(feed: DataFrame) -> DataFrame:
    """Add the CDC sequencing columns. ``changed_at`` is null if the timestamp cannot be parsed."""
    type_order = expr(
        "CASE _change_type WHEN 'insert' THEN 0 WHEN 'delete' THEN 2 ELSE 1 END"
    )
    return feed.withColumns(
        {
            "changed_at": parse_millisecond(col("_change_timestamp")),
            "type_order": type_order,
        }
    )


def get_current_products(feed: DataFrame) -> DataFrame:
    """Return the current products, each with the timestamp of its latest event."""
    return apply_changes(
        product_events(feed).filter(IS_VALID_EVENT), CURRENT_PRODUCT_CDC_RULES
    )


def product_history(feed: DataFrame) -> DataFrame:
    """Return every version of each product with its validity interval (SCD Type 2)."""
    return change_history(
        product_events(feed).filter(IS_VALID_EVENT), PRODUCT_CDC_RULES
    )


def get_name_changes(feed: DataFrame) -> DataFrame:
    """Return ``id``, ``changed_at`` and ``name`` each time a product name is set or cleared by a delete."""
    changes = compute_net_changes(
        product_events(feed).filter(IS_VALID_EVENT), PRODUCT_CDC_RULES.only("name")
    )
    return changes.filter(col("name").isNotNull()).select(
        "id", "changed_at", col("name.value").alias("name")
    )


def snapshot_to_events(snapshot: DataFrame, snapshot_ts: str) -> DataFrame:
    """Seed a change feed by converting each snapshot row to an insert event at ``snapshot_ts``."""
    return snapshot.withColumns(
        {"_change_type": lit("insert"), "_change_timestamp": lit(snapshot_ts)}
    )
