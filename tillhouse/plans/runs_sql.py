"""DuckDB SQL equivalents of the reports in ``runs``."""


def _last_text_sql(condition: str) -> str:
    return f"last(text_value ORDER BY event_ts, event_id) FILTER ({condition})"


def _final_metric_sql(name: str) -> str:
    return (
        "last(metric_value ORDER BY step NULLS FIRST, event_ts, event_id) "
        f"FILTER (kind = 'metric' AND name = '{name}' AND NOT isnan(metric_value)) AS {name}"
    )


RUN_SUMMARY = f"""
    SELECT run_id, first(experiment_id ORDER BY event_ts, event_id) AS experiment_id,
           first(parent_run_id ORDER BY event_ts, event_id) AS parent_run_id,
           {_last_text_sql("kind = 'status'")} AS status,
           {_last_text_sql("kind = 'param' AND name = 'max_depth'")} AS max_depth,
           {_last_text_sql("kind = 'param' AND name = 'learning_rate'")} AS learning_rate,
           {_final_metric_sql("loss")}, {_final_metric_sql("val_roc_auc")}
    FROM tracking_events GROUP BY run_id
"""

BEST_AND_WORST_RUNS = f"""
    WITH finished AS (
        SELECT experiment_id, run_id, {_final_metric_sql("val_roc_auc")} FROM tracking_events GROUP BY ALL
        HAVING {_last_text_sql("kind = 'status'")} = 'FINISHED' AND val_roc_auc IS NOT NULL
    )
    SELECT experiment_id, 'best' AS pick, run_id, val_roc_auc FROM finished
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY val_roc_auc DESC, run_id) = 1
    UNION ALL
    SELECT experiment_id, 'worst', run_id, val_roc_auc FROM finished
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY val_roc_auc, run_id) = 1
"""

MODEL_CURRENT_STAGES = """
    WITH moves AS (
        SELECT *, row_number() OVER (ORDER BY event_ts, event_id) AS turn FROM tracking_events
        WHERE kind = 'stage' AND name IS NOT NULL AND model_version IS NOT NULL AND text_value IS NOT NULL
    ),
    stages AS (
        SELECT name AS model, model_version,
               CASE WHEN text_value IN ('Staging', 'Production') AND EXISTS (
                   SELECT 1 FROM moves
                   WHERE name = own.name AND text_value = own.text_value AND archive_existing AND turn > own.turn
               ) THEN 'Archived' ELSE text_value END AS stage
        FROM (FROM moves QUALIFY turn = max(turn) OVER (PARTITION BY name, model_version)) AS own
    )
    SELECT *, model_version IS NOT DISTINCT FROM
              max(model_version) FILTER (stage = 'Production') OVER (PARTITION BY model) AS is_serving
    FROM stages
"""
