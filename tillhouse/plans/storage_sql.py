"""DuckDB reference queries for the ``storage`` jobs that do not depend on file layout or random sampling."""

from tillhouse.plans.shared_sql import TIMESTAMPED_SALES_CTE

LANDING_PARTITION_OVERWRITE = f"""
    WITH {TIMESTAMPED_SALES_CTE},
    outputs AS (
        SELECT store_id, strftime(ts, '%Y-%m') AS month, count(*) AS first_run,
               count(*) FILTER (state = 'COMPLETED') AS completed_count
        FROM timed_sales WHERE regexp_full_match(store_id, '[A-Z0-9]{{5}}') GROUP BY ALL
    )
    SELECT store_id, month,
           CASE WHEN month = '2025-03' AND completed_count > 0 THEN completed_count ELSE first_run END AS row_count,
           completed_count
    FROM outputs
"""

ORDER_DOCUMENTS_EXPORT = """
    WITH nested AS (
        SELECT l_orderkey, sum(l_extendedprice) AS total_cost,
               list(l_partkey ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST) AS parts
        FROM lineitem GROUP BY l_orderkey
    )
    SELECT o_orderkey AS id, o_custkey AS customer_id, o_orderstatus AS state, coalesce(len(parts), 0) AS item_count,
           coalesce(parts, []) AS product_ids, total_cost
    FROM orders LEFT JOIN nested ON l_orderkey = o_orderkey
"""

TABLE_CATALOG_DESCRIBE = """
    SELECT column_name, ordinal_position - 1 AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
           CASE WHEN column_name = 'id' THEN 'sale identifier' END AS column_comment,
           'All uploaded sales' AS table_comment, 'bronze' AS quality, (SELECT count(*) FROM sale_feed) AS row_count
    FROM information_schema.columns WHERE table_name = 'sale_feed'
"""
