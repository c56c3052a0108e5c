"""DuckDB SQL equivalents of the jobs in ``refresh``, computing the same marts over the complete feeds."""

from tillhouse.plans import analytics_sql
from tillhouse.plans.shared_sql import (
    json_documents_cte,
    parse_json_sql,
    parse_timestamp_sql,
)

RETAIL_MEDALLION_REFRESH = analytics_sql.DAILY_SALES_AND_WEATHER

COUNTRY_SALES_REFRESH = analytics_sql.COUNTRY_SALES

INGEST_TRANSFORM_REPORT = analytics_sql.RECENT_SALES_COUNT


def _first_field_sql(name: str, document: str = "doc") -> str:
    """Return SQL that extracts, as a string, the first JSON field whose lowercased key equals ``name``."""
    key_sql = (
        f"list_filter(json_keys({document}), lambda key: lower(key) = '{name}')[1]"
    )
    return f"json_extract_string({document}, '$.' || {key_sql})"


def _raw_field_sql(name: str) -> str:
    """Return SQL that extracts a top-level field case-insensitively, preserving the original formatting of numbers."""
    number_sql = rf"""regexp_extract(line, '(?i)"{name}": *(-?\d[\d.eE+-]*)?', 1)"""
    return f"coalesce(nullif({number_sql}, ''), {_first_field_sql(name)})"


LANDED_SALES_REFRESH = f"""
    WITH {json_documents_cte("sales_json")},
    uploads AS (
        SELECT batch_no, file_name, line_no, {_first_field_sql("id")} AS id, {parse_timestamp_sql(_first_field_sql("ts"))} AS ts,
               {_first_field_sql("store_id")} AS store_id, {_first_field_sql("order_source")} AS order_source,
               {_first_field_sql("state")} AS order_state, {_raw_field_sql("voucher")} AS voucher,
               {parse_json_sql(_first_field_sql("till"), "OBJECT")} AS till, {_raw_field_sql("customer_id")} AS customer_id
        FROM documents
    )
    SELECT id, ts, store_id, customer_id, store_id || '-' || customer_id AS unique_customer_id, order_source,
           order_state, file_name AS source_file, voucher, {_first_field_sql("number", "till")} AS till_number
    FROM uploads WHERE id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, batch_no DESC, file_name DESC, line_no DESC) = 1
"""
