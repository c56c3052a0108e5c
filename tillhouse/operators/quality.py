"""Data quality rules, their metrics, and the event log that records those metrics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    lit,
    md5,
    struct,
    to_date,
    to_json,
    try_divide,
    when,
)

from tillhouse.functions.documents import (
    array_at,
    integer_at,
    is_present,
    text_at,
    extract_value,
    with_document,
)

EVENT_LOG_SCHEMA = "id string, event_ts timestamp, event_type string, details string"


class OnViolation(Enum):
    """The action to take when a row violates a rule. Violations are always counted."""

    WARN = "the row is kept"
    DROP = "the row is set aside"
    FAIL = "its whole delivery is refused"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. As in a WHERE clause, a null result does not pass."""

    name: str
    condition: str
    on_violation: OnViolation = OnViolation.WARN

    def or_drop(self) -> "Rule":
        """Return a copy of this rule that drops violating rows."""
        return replace(self, on_violation=OnViolation.DROP)

    def or_fail(self) -> "Rule":
        """Return a copy of this rule that rejects the whole batch if any row violates it."""
        return replace(self, on_violation=OnViolation.FAIL)

    @property
    def is_broken(self) -> Column:
        """A boolean column that is true when a row violates the rule, and is never null."""
        return expr(f"({self.condition}) IS NOT TRUE")


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, in alphabetical order."""
    return concat_ws(
        ",",
        *[
            when(rule.is_broken, rule.name)
            for rule in sorted(rules, key=lambda r: r.name)
        ],
    )


def is_dropped(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true when a row violates any ``DROP`` rule."""
    should_drop = lit(False)
    for rule in rules:
        if rule.on_violation is OnViolation.DROP:
            should_drop |= rule.is_broken
    return should_drop


def build_rule_aggregates(rules: Sequence[Rule]) -> list[Column]:
    """Build aggregates for ``input_rows``, ``dropped_records`` and each rule's failure count, ``failed_<index>``."""
    return [
        count("*").alias("input_rows"),
        count_if(is_dropped(rules)).alias("dropped_records"),
        *[
            count_if(rule.is_broken).alias(f"failed_{index}")
            for index, rule in enumerate(rules)
        ],
    ]


def build_progress_events(
    counts: DataFrame,
    rules: Sequence[Rule],
    dataset: str,
    batch_id: str,
    by: Sequence[str] = (),
    failed: bool = False,
) -> DataFrame:
    """Build one event log row for each row of ``build_rule_aggregates`` results, recording ``by`` under ``scope``.

    The event ID is a hash of the scope, so a retried batch gets the same ID.
    """
    input_count = col("input_rows")
    dropped_count = col("dropped_records")
    expectations = [
        struct(
            lit(rule.name).alias("name"),
            lit(dataset).alias("dataset"),
            (input_count - col(f"failed_{index}")).alias("passed_records"),
            col(f"failed_{index}").alias("failed_records"),
        )
        for index, rule in enumerate(rules)
    ]
    scope = struct(lit(dataset).alias("dataset"), lit(batch_id).alias("delivery"), *by)
    progress = struct(
        lit("FAILED" if failed else "COMPLETED").alias("status"),
        scope.alias("scope"),
        struct(
            (lit(0) if failed else input_count - dropped_count).alias("num_output_rows")
        ).alias("metrics"),
        struct(dropped_count, array(*expectations).alias("expectations")).alias(
            "data_quality"
        ),
    )
    return counts.select(
        md5(to_json(scope)).alias("id"),
        current_timestamp().alias("event_ts"),
        lit("flow_progress").alias("event_type"),
        to_json(struct(progress.alias("flow_progress"))).alias("details"),
    )


def extract_rule_results(event_log: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per rule for each event that has metrics. Counts that are not 64-bit integers become null."""
    details = col("document")
    result = col("result")
    has_metrics = is_present(extract_value(details, "$.flow_progress.metrics"))
    events = with_document(event_log, "details").filter(has_metrics)
    return events.select(
        "*",
        explode(array_at(details, "$.flow_progress.data_quality.expectations")).alias(
            "result"
        ),
    ).select(
        "id",
        "event_ts",
        *[
            text_at(details, f"$.flow_progress.scope.{name}").alias(name)
            for name in scope
        ],
        text_at(result, "$.dataset").alias("dataset"),
        text_at(result, "$.name").alias("name"),
        integer_at(result, "$.passed_records").alias("passed_records"),
        integer_at(result, "$.failed_records").alias("failed_records"),
        integer_at(details, "$.flow_progress.data_quality.dropped_records").alias(
            "dropped_records"
        ),
        integer_at(details, "$.flow_progress.metrics.num_output_rows").alias(
            "num_output_rows"
        ),
    )


def daily_failure_rates(event_log: DataFrame) -> DataFrame:
    """Deduplicate events, then compute checks, passes, failures and the failure rate per day, dataset and rule."""
    passed, failed = (
        coalesce(F.sum(name), lit(0)) for name in ("passed_records", "failed_records")
    )
    return (
        extract_rule_results(event_log.select("id", "event_ts", "details").distinct())
        .groupBy(to_date("event_ts").alias("day"), "dataset", "name")
        .agg(
            count("*").alias("checks"),
            passed.alias("passed_records"),
            failed.alias("failed_records"),
            try_divide(failed, passed.cast("double") + failed).alias("failure_rate"),
        )
    )
