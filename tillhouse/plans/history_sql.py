"""DuckDB reference queries for the jobs in ``history``."""

from tillhouse.plans.shared_sql import (
    country_code_sql,
    csv_columns_sql,
    csv_records_cte,
    parse_timestamp_sql,
)

_VERSIONS_CTE = """
    versions AS (
        SELECT version, TIMESTAMP '2025-04-01' + to_days(version) AS commit_time,
               lead(version) OVER (ORDER BY version) AS next_version
        FROM (SELECT DISTINCT export_no AS version FROM customer_profiles)
    ),
    exports AS (
        SELECT id, export_no, struct_pack(
            id, creation_date, customer_firstname, customer_lastname, country,
            customer_email, address, gender, age_group
        ) AS image
        FROM customer_profiles
    ),
    snapshots AS (
        SELECT version, next_version, id, arg_max(image, export_no) AS image
        FROM versions JOIN exports ON export_no <= version
        GROUP BY ALL HAVING arg_max(image, export_no).country IS NOT NULL
    ),
    pairs AS (
        SELECT version, id, earlier.image AS was, later.image AS now
        FROM (SELECT next_version AS version, id, image FROM snapshots WHERE next_version IS NOT NULL) AS earlier
        FULL JOIN snapshots AS later USING (version, id)
    )"""


def _changes_cte(pairs_table: str) -> str:
    return f"""
    changes AS (
        SELECT version, was AS image, CASE WHEN now IS NULL THEN 'delete' ELSE 'update_preimage' END AS _change_type
        FROM {pairs_table} WHERE was IS DISTINCT FROM now AND was IS NOT NULL
        UNION ALL
        SELECT version, now, CASE WHEN was IS NULL THEN 'insert' ELSE 'update_postimage' END
        FROM {pairs_table} WHERE was IS DISTINCT FROM now AND now IS NOT NULL
    )"""


def _snapshot_sql(condition: str) -> str:
    return f"SELECT image.* FROM snapshots WHERE version = (SELECT max(version) FROM versions WHERE {condition})"


STORE_TABLE_MAINTENANCE = f"""
    WITH {csv_records_cte("stores_csv", '"')},
    outlets AS (
        SELECT {csv_columns_sql("id", "name", "email", "city", "hq_address", "phone_number")} FROM records
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, file_name DESC, line_no DESC) = 1
    )
    SELECT id AS store_id, name, email, city, coalesce(hq_address, 'unknown') AS hq_address, phone_number,
           {country_code_sql("id")} AS store_country
    FROM outlets WHERE id IS NOT NULL AND email IS NOT NULL
"""

FACT_INSERT_TIME_TRAVEL = f"""
    SELECT version, order_state, count(*) AS row_count, count(DISTINCT sale_id) AS sale_count,
           max({parse_timestamp_sql("ts")}) AS newest_ts
    FROM (SELECT DISTINCT load_no AS version FROM sale_facts) JOIN sale_facts ON load_no <= version
    GROUP BY ALL
"""

NOT_NULL_GUARDED_LOAD = """
    WITH loads AS (
        SELECT load_no, count(*) AS size, count(*) FILTER (sale_id IS NULL OR store_id IS NULL) AS null_rows
        FROM sale_facts GROUP BY load_no
    )
    SELECT load_no, null_rows = 0 AS accepted, null_rows,
           (sum(CASE WHEN null_rows = 0 THEN size ELSE 0 END) OVER (ORDER BY load_no))::BIGINT AS table_rows
    FROM loads
"""

FACT_UPDATE_AND_DELETE = """
    WITH marked AS (SELECT *, order_state = 'PENDING' AND order_source != 'ONLINE' AS updated FROM sale_facts)
    SELECT sale_id, customer_skey, slocation_skey, ts, order_source,
           CASE WHEN updated THEN 'COMPLETED' ELSE order_state END AS order_state, store_id,
           CASE WHEN updated THEN 'PENDING' END AS previous_state
    FROM marked WHERE (marked.order_state = 'CANCELED' AND order_source = 'ONLINE') IS NOT TRUE
"""

PROFILE_MERGE_UPSERT = """
    SELECT * EXCLUDE (export_no),
           CASE WHEN export_no = 0 THEN 'kept' WHEN bool_or(export_no = 0) OVER (PARTITION BY id) THEN 'updated'
                ELSE 'inserted' END AS action
    FROM customer_profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_no DESC) = 1
"""

PROFILE_SNAPSHOT_DIFF = f"""
    WITH {_VERSIONS_CTE},
    ends AS (
        SELECT id, 0 AS version, any_value(image) FILTER (export_no = 0) AS was,
               CASE WHEN arg_max(image, export_no).country IS NOT NULL THEN arg_max(image, export_no) END AS now
        FROM exports GROUP BY id
    ),
    {_changes_cte("ends")}
    SELECT image.*, _change_type FROM changes
"""

PROFILE_AS_OF_VERSION = f"WITH {_VERSIONS_CTE} {_snapshot_sql('version <= 1')}"

PROFILE_AS_OF_TIMESTAMP = (
    f"""WITH {_VERSIONS_CTE} {_snapshot_sql("commit_time <= TIMESTAMP '2025-04-03'")}"""
)

PROFILE_CHANGES_BY_VERSION = f"""
    WITH {_VERSIONS_CTE}, {_changes_cte("pairs")}
    SELECT image.*, _change_type, version AS _commit_version FROM changes WHERE version BETWEEN 1 AND 2
"""

PROFILE_CHANGES_BY_TIME = f"""
    WITH {_VERSIONS_CTE}, {_changes_cte("pairs")}
    SELECT image.*, _change_type, version AS _commit_version, commit_time AS _commit_timestamp
    FROM changes JOIN versions USING (version) WHERE commit_time >= TIMESTAMP '2025-04-02 12:00:00'
"""

PROFILE_VERSION_HISTORY = f"""
    WITH {_VERSIONS_CTE}
    SELECT version, commit_time, count(now) FILTER (was IS NULL) AS inserted_rows,
           count(now) FILTER (was IS NOT NULL AND was IS DISTINCT FROM now) AS updated_rows,
           count(was) FILTER (now IS NULL) AS deleted_rows, count(now) AS table_rows
    FROM versions LEFT JOIN pairs USING (version) GROUP BY ALL
"""

PROFILE_NEW_SINCE_VERSION = f"""
    WITH {_VERSIONS_CTE}
    SELECT now.* FROM pairs WHERE was IS NULL AND version = (SELECT max(version) FROM versions)
"""

PROFILE_TABLE_CLONES = f"""
    WITH {_VERSIONS_CTE},
    copies AS (
        SELECT 'deep' AS copy, * FROM ({_snapshot_sql("version <= 1")})
        UNION ALL SELECT 'shallow', * FROM ({_snapshot_sql("true")})
        UNION ALL SELECT 'source', * FROM ({_snapshot_sql("true")}) WHERE country != 'USA'
    )
    SELECT copy, id, country, customer_email, address, age_group FROM copies
"""

PROFILE_CLONE_SANDBOX = f"""
    WITH {_VERSIONS_CTE},
    cloned AS ({_snapshot_sql("commit_time <= TIMESTAMP '2025-04-03 12:00:00'")})
    SELECT 'clone' AS copy, step AS version, id, country, customer_email,
           CASE WHEN step = 0 OR country != 'FR' THEN address END AS address, age_group
    FROM cloned JOIN (VALUES (0), (1), (2)) AS steps(step) ON step < 2 OR country != 'SPAIN'
    UNION ALL
    SELECT 'source', (SELECT max(version) FROM versions), id, country, customer_email, address, age_group
    FROM ({_snapshot_sql("true")})
"""

PROFILE_CHANGE_FEED_REPLICA = f"""
    WITH {_VERSIONS_CTE},
    moves AS (
        SELECT id, max(version) FILTER (was IS NULL) AS inserted_version, max(version) AS changed_version
        FROM pairs WHERE was IS DISTINCT FROM now GROUP BY id
    )
    SELECT * FROM ({_snapshot_sql("true")}) JOIN moves USING (id)
"""

POSITIONAL_INSERT_AND_DESCRIBE = """
    WITH names AS (
        SELECT unnest(listed) AS column_name, generate_subscripts(listed, 1) - 1 AS position
        FROM (SELECT split('sale_key buyer place sold_at channel status loyalty_id store delivery', ' ') AS listed)
    ),
    cells AS (
        SELECT unnest(listed) AS cell, generate_subscripts(listed, 1) - 1 AS position
        FROM (
            SELECT [sale_id, customer_skey::VARCHAR, slocation_skey::VARCHAR, ts, order_source, order_state,
                    unique_customer_id, store_id, nullif(load_no, 0)::VARCHAR] AS listed
            FROM sale_facts
        )
    )
    SELECT column_name, position, if(position = 8, 'bigint', 'string') AS data_type,
           if(position = 0, 'sale identifier', NULL) AS column_comment, count(cell) AS filled_rows,
           min(cell) AS min_value, max(cell) AS max_value, 'spark_catalog' AS catalog_name
    FROM names LEFT JOIN cells USING (position) GROUP BY column_name, position
"""
