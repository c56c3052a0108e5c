"""DuckDB reference queries for the ``warehouse`` jobs."""

from tillhouse.plans.shared_sql import country_code_sql, parse_timestamp_sql

_ORDER_COUNTS_CTE = f"""
    order_counts AS (
        SELECT store_id, order_source, order_state, city, {country_code_sql("id")} AS country_code, name AS store_name,
               count(*) AS cnt, count(*) FILTER (load_no = 0) AS bulk_cnt
        FROM sale_facts JOIN store_locations USING (slocation_skey) GROUP BY ALL
    )"""

ORDERS_BY_CITY_VIEW = (
    f"WITH {_ORDER_COUNTS_CTE} SELECT * EXCLUDE (bulk_cnt) FROM order_counts"
)

ORDERS_BY_CITY_ABOVE_THRESHOLD = f"{ORDERS_BY_CITY_VIEW} WHERE cnt > 5"

CANCELLATION_ALERT = f"""
    WITH {_ORDER_COUNTS_CTE}
    SELECT store_id, order_source, city, country_code, store_name, bulk_cnt AS canceled_before,
           cnt AS canceled_per_store, cnt > 5 AS triggered
    FROM order_counts WHERE order_state = 'CANCELED'
"""

FACTS_NEWEST_FIRST = f"""
    SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, sale_id, store_id NULLS FIRST, order_state NULLS FIRST)
               AS position, *
    FROM (SELECT {parse_timestamp_sql("ts")} AS ts, sale_id, store_id, order_state FROM sale_facts)
"""

SQL_FUNCTION_LOOKUP = """
    SELECT sale_id, customer_skey,
           (SELECT min(customer_lastname) FROM customer_profiles WHERE id = customer_skey) AS customer_lastname
    FROM sale_facts
"""

CUSTOM_FUNCTION_EMAIL_SLUG = r"""
    SELECT id, export_no, customer_email,
           regexp_replace(regexp_replace(customer_email, '(?s)^(.+)@[^@]*$', '\1'), '[^\p{L}\p{N}_]+', '_', 'g') AS slug
    FROM customer_profiles
"""
