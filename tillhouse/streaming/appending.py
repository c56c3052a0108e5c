"""Append-only flows. Their target tables can be read as streams, which allows flows to be chained."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.quality import Rule
from tillhouse.sources.catalog import Database
from tillhouse.sources.checked import ValidatedTable
from tillhouse.sources.storage import PARQUET_CODEC
from tillhouse.sources.tables import literal_rows
from tillhouse.streaming.flow import Flow


class AppendFlow(Flow):
    """Appends a stream to a Parquet table."""

    def __init__(self, source: DataFrame, path: str):
        super().__init__(source, path)
        self.schema = source.schema
        self._rows = self.folder / "rows"

    def read(self) -> DataFrame:
        return self._rows.read_parquet(self.schema)

    def stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        return self._rows.stream("parquet", self.schema)

    def publish(self, database: Database, name: str, **properties: str) -> None:
        """Register the table's current state in the catalog, replacing any table with the same name."""
        database.declare(name, self.schema, self._rows.create().path)
        database.annotate(name, **properties)

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.format("parquet").options(
            path=self._rows.path, compression=PARQUET_CODEC
        )


class TransformedAppendFlow(AppendFlow):
    """Applies ``transform`` to each micro-batch and appends the result, for steps that need a batch DataFrame."""

    def __init__(
        self, source: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(source, path)
        self._transform = transform
        self.schema = transform(literal_rows(self.spark, [], source.schema)).schema

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch atomically, unless it has already been committed."""
        with self.folder.staging() as staging_dir:
            self._transform(batch_df).write.parquet(
                staging_dir.path, compression=PARQUET_CODEC
            )
            self._rows.publish(staging_dir.path, f"batch-{batch_id}")

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.take)


class ValidatedAppendFlow(AppendFlow):
    """Writes a stream to a ``ValidatedTable``, with one append per micro-batch."""

    def __init__(
        self,
        source: DataFrame,
        path: str,
        rules: Sequence[Rule],
        event_log: str | None = None,
        count_by: Sequence[str] = (),
    ):
        super().__init__(source, path)
        self.table = ValidatedTable(
            self.spark, path, source.schema, rules, event_log, count_by
        )

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(
            lambda df, batch_id: self.table.append(df, f"batch-{batch_id}")
        )
