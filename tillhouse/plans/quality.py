"""Jobs that apply data quality rules to the feeds and report on the metrics recorded in the event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillhouse.functions.documents import parse_by_example
from tillhouse.functions.sharing import with_shared_column
from tillhouse.operators.columns import flatten_struct
from tillhouse.operators.quality import daily_failure_rates, extract_rule_results
from tillhouse.retail import sales, stores
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.checked import ValidatedTable, RuleViolationError, read_event_log
from tillhouse.sources.landing import StreamReplay, iter_deliveries
from tillhouse.sources.tables import literal_rows, load_table, file_row_id
from tillhouse.streaming.appending import ValidatedAppendFlow
from tillhouse.workspace import make_scratch_path

WHOLE_FEED = "all"
EXAMPLE_DETAILS = """{
    "flow_definition": {"output_dataset": "str", "input_datasets": ["str"], "flow_type": "str"},
    "flow_progress": {
        "metrics": {"num_output_rows": 42},
        "data_quality": {
            "dropped_records": 42,
            "expectations": [{"dataset": "str", "failed_records": 42, "name": "str", "passed_records": 42}]
        }
    }
}"""


def _load_uploaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed, renaming ``state`` to ``order_state`` as the rules expect."""
    return load_table(spark, data_dir, "sale_feed").withColumnRenamed(
        "state", "order_state"
    )


def _build_checked_sales_table(spark: SparkSession, data_dir: str) -> ValidatedTable:
    sales_df = _load_uploaded_sales(spark, data_dir)
    rules = [rule.or_drop() for rule in sales.SALE_RULES]
    table = ValidatedTable(
        spark, f"{make_scratch_path(spark, 'checked')}/sales", sales_df.schema, rules
    )
    table.append(sales_df, WHOLE_FEED)
    return table


def expectation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales, sale items and stores that pass and fail each warn-only rule.

    All rows are written regardless of violations. The counts are read from the event log.
    """
    sales_df = load_table(spark, data_dir, "sale_feed")
    output_dir = make_scratch_path(spark, "checked")
    datasets = {
        "sales": (sales.clean_sales(sales_df), sales.SALE_RULES),
        "items": (sales.sale_items(sales_df), sales.ITEM_RULES),
        "stores": (load_table(spark, data_dir, "store_locations"), stores.STORE_RULES),
    }
    event_log_path = f"{output_dir}/event_log"
    run_concurrently(
        spark,
        [
            partial(
                ValidatedTable(
                    spark, f"{output_dir}/{name}", df.schema, rules, event_log_path
                ).append,
                df,
                WHOLE_FEED,
            )
            for name, (df, rules) in datasets.items()
        ],
    )
    results_df = extract_rule_results(read_event_log(spark, event_log_path))
    return results_df.select(
        "dataset", col("name").alias("rule"), "passed_records", "failed_records"
    )


def sales_drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales records that have a well-formed store ID and a terminal order state.

    Invalid records are dropped and counted in the table's event log.
    """
    valid_df = _build_checked_sales_table(spark, data_dir).read()
    return valid_df.select(
        "id", "ts", "store_id", "customer_id", "order_source", "order_state"
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined sales records, each with the rules it failed.

    Records are stored in full so that they can be corrected and resubmitted.
    """
    quarantine_df = _build_checked_sales_table(spark, data_dir).read_quarantine()
    return quarantine_df.select(
        "id",
        "ts",
        "store_id",
        col("order_state").alias("state"),
        "batch_no",
        "failed_rules",
    )


def sales_fail_on_violation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append batches in order until one contains a malformed store ID, and report each batch's outcome.

    The failed batch writes no rows and later batches are skipped, so the table never has a gap.
    """
    sales_df = load_table(spark, data_dir, "sale_feed")
    rule = sales.STORE_ID_LENGTH.or_fail()
    table = ValidatedTable(
        spark,
        f"{output or make_scratch_path(spark, 'checked')}/sales",
        sales_df.schema,
        [rule],
    )
    outcomes = []
    batches = iter_deliveries(sales_df, "batch_no")
    for batch_no, batch_df in batches:
        try:
            table.append(batch_df, f"batch-{batch_no}")
        except RuleViolationError as violation:
            outcomes.append((batch_no, "failed", violation.failures[rule.name]))
            break
        outcomes.append((batch_no, "committed", 0))
    outcomes += [(batch_no, "not_run", None) for batch_no, _ in batches]

    row_counts_df = (
        table.read().groupBy("batch_no").agg(count("*").alias("stored_rows"))
    )
    report_df = literal_rows(
        spark, outcomes, "batch_no int, outcome string, failed_records bigint"
    )
    return report_df.join(row_counts_df, "batch_no", "left").fillna({"stored_rows": 0})


def flow_progress_logging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report rows written, rows dropped and per-rule results for each source batch of the sales stream.

    A malformed store ID drops the row, while an unexpected state only warns. Totals are read from the event log and do
    not depend on micro-batch boundaries.
    """
    output_dir = output or make_scratch_path(spark, "logged")
    replay = StreamReplay(
        _load_uploaded_sales(spark, data_dir), f"{output_dir}/landing"
    )
    rules = [sales.STORE_ID_LENGTH.or_drop(), sales.STATE_ALLOWED]
    flow = ValidatedAppendFlow(
        replay.stream(),
        f"{output_dir}/sales",
        rules,
        f"{output_dir}/event_log",
        count_by=["batch_no"],
    )
    for _ in replay.deliveries():
        flow.drain()
    count_columns = (
        "passed_records",
        "failed_records",
        "dropped_records",
        "num_output_rows",
    )
    return (
        extract_rule_results(
            read_event_log(spark, f"{output_dir}/event_log"), scope=["batch_no"]
        )
        .groupBy(
            col("batch_no").cast("int").alias("batch_no"), col("name").alias("rule")
        )
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def quality_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rule results of every logged refresh, newest first, for on-call engineers."""
    events_df = load_table(spark, data_dir, "flow_events")
    events_df.withColumn("place", file_row_id()).createOrReplaceTempView(
        "refresh_event_log"
    )
    # Sort first so that events are parsed only once. The row ID in the sort key lets duplicates span several tasks.
    results_df = extract_rule_results(
        spark.table("refresh_event_log").orderBy(desc("event_ts"), "place")
    )
    return results_df.select(
        "id", "event_ts", "dataset", "name", "failed_records", "passed_records"
    )


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily failure rate per dataset and rule, to help detect gradual degradation."""
    return daily_failure_rates(load_table(spark, data_dir, "flow_events"))


def event_log_typed_by_example(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    example: str = EXAMPLE_DETAILS,
) -> DataFrame:
    """Save the event log with ``details`` flattened into typed columns, using a schema inferred from ``example``.

    Providing a sample event is easier than writing the schema by hand. Fields absent from the example are dropped, and
    a value of the wrong type becomes null without affecting other fields.
    """
    events_df = load_table(spark, data_dir, "flow_events").select(
        "id", "event_ts", "event_type", "details"
    )
    typed_df = flatten_struct(
        with_shared_column(
            events_df, "details", parse_by_example(col("details"), example)
        ),
        "details",
    )
    return (database or Database.fresh(spark, "monitoring")).save(
        "typed_events", typed_df
    )
