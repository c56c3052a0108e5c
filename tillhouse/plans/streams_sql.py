"""DuckDB reference queries for the final tables produced by the ``streams`` jobs."""

from tillhouse.plans import analytics_sql
from tillhouse.plans.shared_sql import (
    LATEST_ITEMS_CTE,
    LATEST_SALES_CTE,
    WEATHER_READINGS_CTE,
    country_code_sql,
    texts,
)

_CLEAN_COLUMNS = """
    id, ts, store_id, customer_id, store_id || '-' || customer_id AS unique_customer_id, order_source,
    state AS order_state, sale_items
"""

SILVER_SALES_STREAM = f"WITH {LATEST_SALES_CTE} SELECT {_CLEAN_COLUMNS} FROM sales"

CLEAN_SALES_CONTINUOUS = f"SELECT {_CLEAN_COLUMNS} FROM sale_feed"

SILVER_SALE_ITEMS_STREAM = f"""
    WITH {LATEST_ITEMS_CTE}
    SELECT id || '-' || place AS id, id AS sale_id, ts AS sale_ts, store_id, place AS item_number,
           item ->> 'id' AS product_id, item ->> 'size' AS product_size, item ->> 'notes' AS product_notes,
           cost AS product_cost, {texts("item", "$.ingredients")} AS product_ingredients
    FROM latest_items
"""

SILVER_STORES_STREAM = f"""
    SELECT slocation_skey, id, name, email, city, hq_address, phone_number, {country_code_sql("id")} AS country_code,
           length(id) = 5 AS id_ok
    FROM store_locations
"""

SILVER_PRODUCTS_HISTORY_STREAM = analytics_sql.PRODUCT_HISTORY

PRODUCT_CURRENT_STREAM = analytics_sql.PRODUCT_CURRENT_STATE

SILVER_WEATHER_STREAM = f"WITH {WEATHER_READINGS_CTE} SELECT * FROM readings"
