"""Tables that validate each batch against data quality rules on write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators import quality
from tillhouse.operators.quality import OnViolation, Rule
from tillhouse.sources.storage import PARQUET_CODEC, Folder
from tillhouse.sources.tables import literal_rows


class RuleViolationError(ValueError):
    """Raised when a batch is rejected for violating an ``OnViolation.FAIL`` rule."""

    def __init__(self, batch_id: str, failures: dict[str, int]):
        summary = ", ".join(
            f"{name} ({row_count} rows)" for name, row_count in failures.items()
        )
        super().__init__(f"Delivery {batch_id} breaks {summary}")
        self.failures = failures


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the events of all tables that log to ``path``."""
    return Folder(spark, path).read_parquet(quality.EVENT_LOG_SCHEMA)


class ValidatedTable:
    """An append-only table with data quality rules, a quarantine for dropped rows, and an event log of metrics.

    Metrics are recorded per batch, grouped by the ``count_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rules: Sequence[Rule],
        event_log: str | None = None,
        count_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.rules = rules
        self.count_by = count_by
        self.folder = Folder(spark, path)
        self.dataset = self.folder.name
        self.event_log = event_log or f"{path}/event_log"
        self.rows = self.folder / "rows"
        self.quarantine = self.folder / "quarantine"

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch atomically and idempotently, or raise ``RuleViolationError`` without committing any rows.

        A single pass collects metrics and stages the rows, partitioned by ``is_dropped``. Accepted rows are
        published last, so a retry either finds the batch committed or repeats only idempotent steps.
        """
        if self.rows.has(batch_id):
            return
        observation = Observation()
        flagged_df = df.observe(
            observation, *quality.build_rule_aggregates(self.rules)
        ).withColumns(
            {
                "failed_rules": quality.failed_rules(self.rules),
                "is_dropped": quality.is_dropped(self.rules),
            }
        )
        with self.folder.staging() as staging_dir:
            flagged_df.write.partitionBy("is_dropped").parquet(
                staging_dir.path, compression=PARQUET_CODEC
            )
            metrics = observation.get
            failures = {
                rule.name: metrics[f"failed_{index}"]
                for index, rule in enumerate(self.rules)
                if rule.on_violation is OnViolation.FAIL and metrics[f"failed_{index}"]
            }
            self._log(staging_dir, metrics, batch_id, failed=bool(failures))
            if failures:
                raise RuleViolationError(batch_id, failures)
            for partition, target in (
                ("is_dropped=true", self.quarantine),
                ("is_dropped=false", self.rows),
            ):
                if staging_dir.has(partition):
                    target.publish(f"{staging_dir.path}/{partition}", batch_id)

    def read(self) -> DataFrame:
        """Read the accepted rows."""
        return self.rows.read_parquet(self.schema)

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined rows with all their original columns and ``failed_rules``."""
        return self.quarantine.read_parquet(
            StructType([*self.schema, StructField("failed_rules", StringType())])
        )

    def _log(
        self, staging_dir: Folder, metrics: dict[str, int], batch_id: str, failed: bool
    ) -> None:
        if self.count_by:
            counts = (
                staging_dir.read_parquet(self.schema)
                .groupBy(*self.count_by)
                .agg(*quality.build_rule_aggregates(self.rules))
            )
        else:
            counts = literal_rows(
                self.spark,
                [metrics.values()],
                ", ".join(f"{name} bigint" for name in metrics),
            )
        events = quality.build_progress_events(
            counts, self.rules, self.dataset, batch_id, self.count_by, failed
        )
        events.write.mode("overwrite").parquet(
            f"{self.event_log}/{self.dataset}/{batch_id}"
        )
