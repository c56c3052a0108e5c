"""DuckDB SQL equivalents of the jobs in ``quality``."""

from tillhouse.plans.shared_sql import (
    elements,
    sale_items_cte,
    parse_json_sql,
    texts,
    typed,
)

_CHECKED_SALES_CTE = """
    checked AS (
        SELECT *, coalesce(length(store_id) = 5, false) AS id_ok,
               coalesce(state IN ('CANCELED', 'COMPLETED'), false) AS state_ok
        FROM sale_feed
    )"""


def _rule_results_cte(events_relation: str) -> str:
    return f"""
    results AS (
        SELECT id, event_ts, result ->> 'dataset' AS dataset, result ->> 'name' AS name,
               {typed("result", "$.failed_records", "BIGINT")} AS failed_records,
               {typed("result", "$.passed_records", "BIGINT")} AS passed_records
        FROM (
            SELECT id, event_ts, unnest({elements("doc", "$.flow_progress.data_quality.expectations")}) AS result
            FROM (SELECT *, {parse_json_sql("details", "OBJECT")} AS doc FROM {events_relation})
            WHERE json_type(doc, '$.flow_progress.metrics') != 'NULL'
        )
    )"""


EXPECTATION_COUNTS = f"""
    WITH {_CHECKED_SALES_CTE}, {sale_items_cte("sale_feed")},
    checked_items AS (
        SELECT coalesce(json_type(item, '$.ingredients') != 'NULL' OR lower(item ->> 'id') != 'custom', false) AS ok
        FROM items
    )
    SELECT 'sales' AS dataset, 'store_id_length' AS rule, count(*) FILTER (id_ok) AS passed_records,
           count(*) FILTER (NOT id_ok) AS failed_records FROM checked
    UNION ALL SELECT 'sales', 'state_allowed', count(*) FILTER (state_ok), count(*) FILTER (NOT state_ok) FROM checked
    UNION ALL SELECT 'items', 'custom_has_ingredients', count(*) FILTER (ok), count(*) FILTER (NOT ok)
    FROM checked_items
    UNION ALL SELECT 'stores', 'id_length', count(*) FILTER (length(id) = 5), count(*) FILTER (length(id) != 5)
    FROM store_locations
"""

SALES_DROP_INVALID = f"""
    WITH {_CHECKED_SALES_CTE}
    SELECT id, ts, store_id, customer_id, order_source, state AS order_state FROM checked WHERE id_ok AND state_ok
"""

SALES_QUARANTINE = f"""
    WITH {_CHECKED_SALES_CTE}
    SELECT id, ts, store_id, state, batch_no,
           CASE WHEN id_ok THEN 'state_allowed' WHEN state_ok THEN 'store_id_length'
                ELSE 'state_allowed,store_id_length' END AS failed_rules
    FROM checked WHERE NOT (id_ok AND state_ok)
"""

SALES_FAIL_ON_VIOLATION = f"""
    WITH {_CHECKED_SALES_CTE},
    deliveries AS (
        SELECT batch_no, count(*) AS size, count(*) FILTER (NOT id_ok) AS failures,
               (SELECT min(batch_no) FROM checked WHERE NOT id_ok) AS first_failed
        FROM checked GROUP BY batch_no
    )
    SELECT batch_no,
           CASE WHEN batch_no = first_failed THEN 'failed' WHEN batch_no > first_failed THEN 'not_run'
                ELSE 'committed' END AS outcome,
           CASE WHEN outcome != 'not_run' THEN failures END AS failed_records,
           CASE WHEN outcome = 'committed' THEN size ELSE 0 END AS stored_rows
    FROM deliveries
"""

FLOW_PROGRESS_LOGGING = f"""
    WITH {_CHECKED_SALES_CTE}
    SELECT batch_no, rule, count(*) FILTER (ok) AS passed_records, count(*) FILTER (NOT ok) AS failed_records,
           count(*) FILTER (NOT id_ok) AS dropped_records, count(*) FILTER (id_ok) AS num_output_rows
    FROM (
        SELECT batch_no, id_ok, unnest(['store_id_length', 'state_allowed']) AS rule, unnest([id_ok, state_ok]) AS ok
        FROM checked
    )
    GROUP BY ALL
"""

QUALITY_LOG_REPORT = f"WITH {_rule_results_cte('flow_events')} SELECT * FROM results"

QUALITY_DAILY_TREND = f"""
    WITH {_rule_results_cte("(SELECT DISTINCT * FROM flow_events)")},
    totals AS (
        SELECT event_ts::DATE AS day, dataset, name, count(*) AS checks,
               coalesce(sum(passed_records), 0)::BIGINT AS passed_records,
               coalesce(sum(failed_records), 0)::BIGINT AS failed_records
        FROM results GROUP BY ALL
    )
    SELECT *, failed_records / nullif(passed_records + failed_records, 0) AS failure_rate FROM totals
"""

EVENT_LOG_TYPED_BY_EXAMPLE = f"""
    SELECT id, event_ts, event_type, doc ->> '$.flow_definition.output_dataset' AS output_dataset,
           {texts("doc", "$.flow_definition.input_datasets")} AS input_datasets,
           doc ->> '$.flow_definition.flow_type' AS flow_type,
           {typed("doc", "$.flow_progress.metrics.num_output_rows", "BIGINT")} AS num_output_rows,
           {typed("doc", "$.flow_progress.data_quality.dropped_records", "BIGINT")} AS dropped_records,
           list_transform(
               {elements("doc", "$.flow_progress.data_quality.expectations")},
               lambda result: CASE WHEN json_type(result) = 'OBJECT' THEN struct_pack(
                   dataset := result ->> 'dataset', failed_records := {typed("result", "$.failed_records", "BIGINT")},
                   name := result ->> 'name', passed_records := {typed("result", "$.passed_records", "BIGINT")}
               ) END
           ) AS expectations
    FROM (SELECT *, {parse_json_sql("details", "OBJECT")} AS doc FROM flow_events)
"""
