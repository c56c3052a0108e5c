"""Shared DuckDB SQL expressions and CTEs used by the other ``*_sql`` modules."""


def parse_timestamp_sql(
    expr: str, time_pattern: str = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
) -> str:
    """Build SQL to parse a timestamp. Yields null unless the string is a valid date followed by ``time_pattern``."""
    matches_format = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d{time_pattern}')"
    return f"CASE WHEN {matches_format} AND {expr} >= '0001' THEN TRY_CAST({expr} AS TIMESTAMP) END"


def parse_json_sql(expr: str, json_type: str) -> str:
    """Build SQL to parse JSON. Yields null unless the string is a single valid JSON value of ``json_type``."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = '{json_type}' THEN ({expr})::JSON END END"


def elements(document: str, path: str) -> str:
    """Build SQL to extract the JSON array at ``path`` as a list, or null if the value is not an array."""
    return f"CASE WHEN json_type({document}, '{path}') = 'ARRAY' THEN json_extract({document}, '{path}[*]') END"


def texts(document: str, path: str) -> str:
    """Build SQL to extract the JSON array at ``path`` as a list of strings."""
    return (
        f"list_transform({elements(document, path)}, lambda element: element ->> '$')"
    )


def typed(document: str, path: str, sql_type: str) -> str:
    """Build SQL to extract the value at ``path`` as ``sql_type``, or null if its JSON type does not match."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    value = f"TRY_CAST(json_extract_string({document}, '{path}') AS {sql_type})"
    return f"CASE WHEN json_type({document}, '{path}') IN ({json_types[sql_type]}) THEN {value} END"


def parse_double_sql(expr: str) -> str:
    """Build SQL to parse a decimal string as a double. Yields null for invalid or non-finite values."""
    is_decimal = rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def country_code_sql(store_id: str) -> str:
    """Build SQL to derive the country code from the store id prefix."""
    return f"CASE WHEN {store_id} LIKE 'A%' THEN 'AUS' WHEN {store_id} LIKE 'N%' THEN 'NZL' END"


def sale_items_cte(sales_table: str) -> str:
    """Build the ``items`` CTE: one row per basket item in ``sales_table``, with its position and numeric cost."""
    return f"""
    baskets AS (SELECT *, json_extract({parse_json_sql("sale_items", "ARRAY")}, '$[*]') AS basket FROM {sales_table}),
    items AS (
        SELECT *, {parse_double_sql("(item ->> 'cost')")} AS cost
        FROM (
            SELECT * EXCLUDE (basket, sale_items), unnest(basket) AS item, generate_subscripts(basket, 1) - 1 AS place
            FROM baskets
            WHERE len(list_filter(basket, lambda element: json_type(element) = 'OBJECT')) = len(basket)
        )
    )"""


def json_documents_cte(*folders: str) -> str:
    """Build the ``documents`` CTE: the lines in the given landing folders that are valid JSON objects."""
    return f"""
    documents AS (
        SELECT * FROM (SELECT *, {parse_json_sql("line", "OBJECT")} AS doc FROM landing_lines)
        WHERE folder IN {list(folders)} AND doc IS NOT NULL
    )"""


def csv_records_cte(folder: str, quote_char: str) -> str:
    """Build the ``records`` CTE: a folder's well-formed CSV rows, with header ``names`` and parsed ``fields``."""
    q = quote_char.replace("'", "''")
    quoted_pattern = f"{q}(?:[^{q}]|{q}{q})*{q}"
    field_pattern = f"(?:{quoted_pattern})?(?:[^,{q}][^,]*)?"
    unquote_sql = f"if(regexp_full_match(field, '{quoted_pattern}'), replace(field[2:-2], '{q}{q}', '{q}'), field)"
    return f"""
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || text, ',({field_pattern})', 1),
            lambda field: nullif({unquote_sql}, '')
        ) AS fields
        FROM (SELECT *, CASE WHEN line_no = 0 THEN ltrim(line, chr(65279)) ELSE line END AS text FROM landing_lines)
        WHERE folder = '{folder}' AND text != '' AND regexp_full_match(text, '{field_pattern}(?:,{field_pattern})*')
    ),
    records AS (
        SELECT body.*, header.fields AS names
        FROM split AS body JOIN split AS header ON header.file_name = body.file_name AND header.line_no = 0
        WHERE body.line_no > 0 AND len(body.fields) = len(header.fields)
    )"""


def csv_columns_sql(*names: str) -> str:
    """Build a select list that extracts the named columns from the ``records`` CTE."""
    return ", ".join(
        f"fields[list_position(names, '{name}')] AS {name}" for name in names
    )


TIMESTAMPED_SALES_CTE = f"""
    timed_sales AS (SELECT * FROM (SELECT * REPLACE ({parse_timestamp_sql("ts")} AS ts) FROM sale_feed) WHERE ts IS NOT NULL)"""

LATEST_SALES_CTE = f"""{TIMESTAMPED_SALES_CTE},
    sales AS (
        SELECT * FROM timed_sales QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, batch_no DESC) = 1
    )"""

LATEST_ITEMS_CTE = f"""{TIMESTAMPED_SALES_CTE}, {sale_items_cte("timed_sales")},
    latest_items AS (
        SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY id, place ORDER BY ts DESC, batch_no DESC) = 1
    )"""

PRODUCT_INTERVALS_CTE = f"""
    product_events AS (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY changed_at, _change_type = 'delete', _change_type != 'insert',
                     name NULLS FIRST, ingredients NULLS FIRST
        ) AS step
        FROM (
            SELECT *, {parse_timestamp_sql("_change_timestamp", r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d\d\d")} AS changed_at
            FROM product_changes
        )
        WHERE id IS NOT NULL AND changed_at IS NOT NULL
    ),
    product_lives AS (
        SELECT *, count(*) FILTER (_change_type = 'delete') OVER (PARTITION BY id ORDER BY step) AS life
        FROM product_events
    ),
    product_states AS (
        SELECT id, _change_type, changed_at AS start_date,
               lead(changed_at) OVER (PARTITION BY id ORDER BY step) AS end_date,
               last_value(if(_change_type = 'delete', NULL, name) IGNORE NULLS) OVER this_life AS name,
               last_value(if(_change_type = 'delete', NULL, ingredients) IGNORE NULLS) OVER this_life AS ingredients
        FROM product_lives WINDOW this_life AS (PARTITION BY id, life ORDER BY step)
    ),
    product_history AS (
        SELECT id, name, ingredients, start_date, end_date FROM product_states
        WHERE _change_type != 'delete' AND start_date IS DISTINCT FROM end_date
    )"""

WEATHER_HOURS_CTE = f"""
    answers AS (
        SELECT *, {elements("doc", "$.hourly.time")} AS times, {elements("doc", "$.hourly.rain")} AS rains,
               {elements("doc", "$.hourly.temperature_2m")} AS temperatures,
               {typed("doc", "$.latitude", "DOUBLE")} AS latitude, {typed("doc", "$.longitude", "DOUBLE")} AS longitude,
               {typed("doc", "$.generationtime_ms", "DOUBLE")} AS generationtime_ms,
               {typed("doc", "$.timezone", "VARCHAR")} AS timezone
        FROM (SELECT *, CASE WHEN status = 200 THEN {parse_json_sql("body", "OBJECT")} END AS doc FROM weather_responses)
    ),
    hours AS (
        SELECT * REPLACE (
            time ->> '$' AS time,
            {typed("temperature_2m", "$", "DOUBLE")} AS temperature_2m,
            {typed("rain", "$", "DOUBLE")} AS rain
        )
        FROM (
            SELECT response_id, latitude, longitude, generationtime_ms, timezone,
                   unnest(range(greatest(len(times), len(temperatures), len(rains)))) AS position,
                   unnest(times) AS time, unnest(temperatures) AS temperature_2m, unnest(rains) AS rain
            FROM answers
        )
    )"""

WEATHER_READINGS_CTE = f"""{WEATHER_HOURS_CTE},
    placed_hours AS (
        SELECT * REPLACE ({parse_timestamp_sql("time", r"T([01]\d|2[0-3]):[0-5]\d")} AS time),
               row_number() OVER (ORDER BY generationtime_ms NULLS FIRST, response_id, position) AS step
        FROM hours
    ),
    readings AS (
        SELECT latitude, longitude, time, arg_max(timezone, step) AS timezone,
               arg_max(generationtime_ms, step) AS generationtime_ms,
               arg_max(temperature_2m, step) AS temperature_2m, arg_max(rain, step) AS rain
        FROM placed_hours WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time IS NOT NULL
        GROUP BY ALL
    )"""
