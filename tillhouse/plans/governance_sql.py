"""DuckDB reference queries for the jobs in ``governance``."""

from tillhouse.plans.governance import DEFAULT_CALLER, SENSITIVE_COLUMNS
from tillhouse.plans.shared_sql import elements, parse_json_sql, texts

_CALLER_GROUPS = f"SELECT object_key FROM access_grants WHERE action_type = 'MEMBER' AND grantee = '{DEFAULT_CALLER}'"

_FLOW_DEFINITIONS_CTE = f"""
    definitions AS (
        SELECT {parse_json_sql("details", "OBJECT")} AS doc FROM flow_events
        WHERE event_ts >= TIMESTAMP '2025-03-02' AND event_ts < TIMESTAMP '2025-04-01'
    )"""

_TABLE_LINEAGE_CTE = f"""{_FLOW_DEFINITIONS_CTE},
    links AS (
        SELECT unnest({texts("doc", "$.flow_definition.input_datasets")}) AS source,
               doc ->> '$.flow_definition.output_dataset' AS target
        FROM definitions
    )"""


def _lineage_paths_cte(origins_sql: str) -> str:
    return f"""
    paths(origin, node, hops) USING KEY (origin, node) AS (
        SELECT DISTINCT origin, origin, 0 FROM ({origins_sql})
        UNION ALL
        SELECT DISTINCT paths.origin, target, paths.hops + 1
        FROM paths JOIN links ON source = paths.node AND target IS NOT NULL
        ANTI JOIN recurring.paths AS seen ON seen.origin = paths.origin AND seen.node = target
    )"""


ANALYST_PERMISSIONS_SYNC = f"""
    WITH merged AS (
        SELECT * EXCLUDE (export_no) FROM analyst_permissions AS candidate
        WHERE export_no = 0 OR NOT EXISTS (
            SELECT 1 FROM analyst_permissions WHERE export_no = 0 AND analyst_email = candidate.analyst_email
        )
    )
    SELECT * FROM merged WHERE analyst_email IS DISTINCT FROM '{DEFAULT_CALLER}'
    UNION ALL
    SELECT analyst_email, 'FR', 0
    FROM (SELECT '{DEFAULT_CALLER}' AS analyst_email) LEFT JOIN merged USING (analyst_email)
"""

CUSTOMERS_GROUP_VIEW = f"""
    SELECT * EXCLUDE (export_no) FROM customer_profiles WHERE 'ANALYST_' || country IN ({_CALLER_GROUPS})
"""

CUSTOMERS_MASKED_VIEW = f"""
    WITH permitted AS (SELECT * FROM analyst_permissions WHERE analyst_email = '{DEFAULT_CALLER}'),
    seen AS (
        SELECT *, country IN (SELECT country_filter FROM permitted WHERE gdpr_filter = 1) AS masked
        FROM customer_profiles WHERE country IN (SELECT country_filter FROM permitted)
    )
    SELECT id, creation_date, country, gender, age_group,
           CASE WHEN masked THEN sha1(customer_firstname) ELSE customer_firstname END AS customer_firstname,
           CASE WHEN masked THEN sha1(customer_lastname) ELSE customer_lastname END AS customer_lastname,
           CASE WHEN masked THEN sha1(customer_email) ELSE customer_email END AS customer_email
    FROM seen
"""

SECURED_VIEWS_PUBLISH = f"""
    SELECT 'before' AS reading, * FROM ({CUSTOMERS_MASKED_VIEW})
    UNION ALL BY NAME
    SELECT 'group' AS reading, * EXCLUDE (address) FROM ({CUSTOMERS_GROUP_VIEW})
    UNION ALL
    SELECT 'after', id, creation_date, country, gender, age_group,
           sha1(customer_firstname), sha1(customer_lastname), sha1(customer_email)
    FROM customer_profiles
    WHERE country = 'USA' AND '{DEFAULT_CALLER}' IN (SELECT analyst_email FROM analyst_permissions)
"""

CUSTOMER_GROUP_FLAGS = f"""
    SELECT id, country, customer_firstname, 'ANALYST_' || country AS group_name,
           coalesce('ANALYST_' || country IN ({_CALLER_GROUPS}), false) AS is_member
    FROM customer_profiles
"""

EFFECTIVE_GRANTS = """
    WITH listed AS (SELECT * FROM access_grants WHERE grantee IS NOT NULL),
    granted AS (
        SELECT grantee, object_type, object_key, action_type AS privilege FROM listed WHERE action_type != 'MEMBER'
        UNION ALL
        SELECT grantee, object_type, object_key, privilege
        FROM listed JOIN (
            VALUES ('TABLE', 'SELECT'), ('TABLE', 'MODIFY'), ('SCHEMA', 'CREATE'), ('SCHEMA', 'USAGE')
        ) AS implied(object_type, privilege) USING (object_type)
        WHERE action_type = 'OWN'
    ),
    holders AS (
        SELECT grantee AS principal, grantee FROM listed
        UNION SELECT grantee, object_key FROM listed WHERE action_type = 'MEMBER'
    )
    SELECT principal, object_type, object_key, privilege, bool_or(principal = grantee) AS direct
    FROM granted JOIN holders USING (grantee) GROUP BY ALL
"""

TABLE_LINEAGE_IMPACT = f"""
    WITH RECURSIVE {_TABLE_LINEAGE_CTE},
    visible AS (
        SELECT object_key FROM access_grants
        WHERE object_type = 'TABLE' AND action_type IN ('SELECT', 'OWN')
          AND (grantee = '{DEFAULT_CALLER}' OR grantee IN ({_CALLER_GROUPS}))
    ),
    {_lineage_paths_cte("SELECT source AS origin FROM links WHERE source IS NOT NULL")}
    SELECT dataset, direction, CASE WHEN other IN (FROM visible) THEN other END AS related, hops
    FROM (
        SELECT origin AS dataset, 'downstream' AS direction, node AS other, hops FROM paths
        UNION ALL SELECT node, 'upstream', origin, hops FROM paths
    )
    WHERE hops > 0 AND dataset IN (FROM visible)
"""

CHANGE_IMPACT_PEOPLE = f"""
    WITH RECURSIVE {_TABLE_LINEAGE_CTE},
    {_lineage_paths_cte("SELECT source AS origin FROM links WHERE source IS NOT NULL")}
    SELECT origin AS dataset, principal AS person, count(DISTINCT node) AS used_tables,
           count(DISTINCT node) FILTER (privilege = 'OWN') AS owned_tables, min(hops) AS nearest_hops
    FROM paths JOIN ({EFFECTIVE_GRANTS}) ON object_key = node
    WHERE hops > 0 AND object_type = 'TABLE' AND privilege IN ('SELECT', 'MODIFY', 'OWN') AND principal LIKE '%@%'
    GROUP BY ALL
"""

SENSITIVE_COLUMN_LINEAGE = f"""
    WITH RECURSIVE {_FLOW_DEFINITIONS_CTE},
    links AS (
        SELECT link ->> 'source' AS source, link ->> 'target' AS target
        FROM (SELECT unnest({elements("doc", "$.flow_definition.column_lineage")}) AS link FROM definitions)
    ),
    {_lineage_paths_cte(f"SELECT unnest({list(SENSITIVE_COLUMNS)}) AS origin")}
    SELECT origin AS sensitive_column, node AS derived_column, hops FROM paths WHERE hops > 0
"""
