"""DuckDB SQL equivalents of the jobs in ``ingestion``."""

from tillhouse.plans.shared_sql import (
    WEATHER_HOURS_CTE,
    csv_columns_sql,
    csv_records_cte,
    parse_double_sql,
    json_documents_cte,
    elements,
    parse_json_sql,
    parse_timestamp_sql,
    texts,
    typed,
)

SALES_FILE_INGEST = rf"""
    WITH {json_documents_cte("sales_json")}
    SELECT split_part(file_name, '/', -1) AS source_file, doc ->> 'id' AS id, doc ->> 'store_id' AS store_id,
           doc ->> 'ts' AS ts, doc ->> 'state' AS state, doc ->> 'payment_method' AS payment_method,
           coalesce(nullif(regexp_extract(line, '"customer_id": *(-?\d[\d.eE+-]*)', 1), ''), doc ->> 'customer_id')
               AS customer_id,
           doc ->> 'order_source' AS order_source, doc ->> 'voucher' AS voucher,
           len({elements("doc", "$.sale_items")}) AS item_count
    FROM documents
"""

PRODUCT_FILES_LOAD_ONCE = f"""
    WITH {json_documents_cte("products_json")}
    SELECT doc ->> 'id' AS id, doc ->> 'name' AS name, {texts("doc", "$.ingredients")} AS ingredients,
           doc ->> 'category' AS category, {typed("doc", "$.kcal", "BIGINT")} AS kcal
    FROM documents
"""

BRONZE_RESCUED_FIELDS = rf"""
    WITH parsed AS (
        SELECT file_name, line_no, {parse_json_sql("line", "OBJECT")} AS doc,
               CASE WHEN regexp_full_match(doc ->> 'customer_id', '[+-]?\d+')
                    THEN TRY_CAST(doc ->> 'customer_id' AS BIGINT) END AS customer_id
        FROM landing_lines WHERE folder = 'sales_json' AND trim(line, ' ') != ''
    ),
    rescued AS (
        SELECT file_name, line_no, list(DISTINCT key ORDER BY key) AS names
        FROM parsed, json_each(doc)
        WHERE CASE WHEN key IN ('id', 'store_id', 'ts', 'state', 'payment_method', 'order_source')
                       THEN type NOT IN ('NULL', 'VARCHAR')
                   WHEN key = 'sale_items' THEN type NOT IN ('NULL', 'ARRAY')
                   WHEN key = 'customer_id' THEN type != 'NULL' AND customer_id IS NULL
                   ELSE true END
        GROUP BY ALL
    )
    SELECT file_name, line_no, doc IS NULL AS is_corrupt, {typed("doc", "$.id", "VARCHAR")} AS id, customer_id,
           CASE WHEN doc IS NOT NULL THEN coalesce(names, []) END AS rescued_keys
    FROM parsed LEFT JOIN rescued USING (file_name, line_no)
"""

EPOCH_SALES_DAY_TABLE = f"""
    WITH {json_documents_cte("epoch_sales")}
    SELECT {typed("doc", "$.id", "VARCHAR")} AS id, {typed("doc", "$.store_id", "VARCHAR")} AS store_id,
           {typed("doc", "$.state", "VARCHAR")} AS state, {typed("doc", "$.ts", "BIGINT")} AS ts,
           CASE WHEN ts BETWEEN 0 AND 253402300799
                THEN strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') END AS ts_date
    FROM documents
"""

WEATHER_API_INGEST = f"""
    WITH {WEATHER_HOURS_CTE}
    SELECT response_id, status,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
           latitude, longitude, generationtime_ms, timezone, len(times) AS hours,
           len(list_filter(answers.temperatures, lambda reading: json_type(reading) != 'NULL')) AS temperatures
    FROM answers
"""

CUSTOMER_TABLE_LOAD = "SELECT * EXCLUDE (export_no) FROM customer_profiles"

PRODUCT_SNAPSHOT_TO_FEED = f"""
    WITH {json_documents_cte("products_json")},
    events AS (
        SELECT doc ->> 'id' AS id, doc ->> 'name' AS name, doc ->> 'ingredients' AS ingredients,
               'insert' AS _change_type, '2023-01-01 00:00:00.000' AS _change_timestamp
        FROM documents
        UNION ALL SELECT * EXCLUDE (batch_no) FROM product_changes
    )
    SELECT * REPLACE ({texts("ingredients", "$")} AS ingredients)
    FROM (SELECT * REPLACE ({parse_json_sql("ingredients", "ARRAY")} AS ingredients) FROM events)
"""

LANDING_SCHEMA_DRIFT = f"""
    WITH {json_documents_cte("sales_json", "epoch_sales", "products_json", "store_docs")},
    fields AS (
        SELECT folder, key AS field, batch_no, file_name, line_no,
               CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(type) END AS kind
        FROM documents, json_each(doc)
    )
    SELECT folder, field, min(batch_no) AS first_batch, count(DISTINCT file_name) AS file_count,
           count(DISTINCT (file_name, line_no)) AS line_count, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
    FROM fields GROUP BY ALL
"""

STORE_DOCUMENT_PATHS = f"""
    WITH {json_documents_cte("store_docs")}
    SELECT file_name, line_no, {typed("doc", "$.owner", "VARCHAR")} AS owner,
           {typed("doc", '$."zip code"', "VARCHAR")} AS zip_code,
           {typed("doc", '$."fb:testid"', "VARCHAR")} AS fb_testid,
           {typed("doc", "$.store.bicycle.price", "DOUBLE")} AS bicycle_price,
           {typed("doc", "$.store.bicycle.color", "VARCHAR")} AS bicycle_color,
           {typed("doc", "$.store.fruit[0].type", "VARCHAR")} AS first_fruit,
           {typed("doc", "$.store.fruit[1].type", "VARCHAR")} AS second_fruit,
           list_transform({elements("doc", "$.store.book")}, lambda book: book ->> 'isbn') AS isbns
    FROM documents
"""

WAREHOUSE_CSV_LOAD = f"""
    WITH {csv_records_cte("facts_csv", "'")}
    SELECT {csv_columns_sql("customer_skey", "slocation_skey", "sale_id", "ts", "order_source", "order_state")},
           {csv_columns_sql("unique_customer_id", "store_id", "payment_method")}
    FROM records
"""

PRODUCT_DIMENSION_CSV_LOAD = f"""
    WITH {csv_records_cte("products_csv", "'")}
    SELECT {csv_columns_sql("product_skey", "id", "ingredients", "name", "current_record", "start_date", "end_date")}
    FROM records
"""

CSV_TYPE_INFERENCE = rf"""
    WITH {csv_records_cte("samples_csv", '"')},
    cells AS (SELECT unnest(names) AS column_name, unnest(fields) AS cell FROM records),
    headers AS (SELECT DISTINCT unnest(fields) AS column_name FROM split WHERE line_no = 0)
    SELECT column_name,
           CASE count(cell)
               WHEN 0 THEN 'string'
               WHEN count(TRY_CAST(cell AS INTEGER)) FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'int'
               WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'bigint'
               WHEN count({parse_double_sql("cell")}) THEN 'double'
               WHEN count({parse_timestamp_sql("cell")}) THEN 'timestamp'
               WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
               ELSE 'string'
           END AS data_type,
           count(cell) AS filled_rows, (SELECT count(*) FROM records) - count(cell) AS null_rows
    FROM headers LEFT JOIN cells USING (column_name)
    GROUP BY column_name
"""
