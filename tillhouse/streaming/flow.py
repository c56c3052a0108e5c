"""Base class for flows. Each has a source stream, a target table folder, and a checkpoint inside that folder."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.storage import Folder


class Flow(ABC):
    """Keeps one target table up to date from a stream, with exactly-once semantics across restarts."""

    def __init__(self, source: DataFrame, path: str):
        self.spark = source.sparkSession
        self.source = source
        self.folder = Folder(self.spark, path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the target table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer that connects the source to its sink."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval. If omitted, process all available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer()
            .option("checkpointLocation", f"{self.folder.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> Self:
        """Process all available input, blocking until it is committed."""
        self.start().awaitTermination()
        return self


@contextmanager
def running(flows: Sequence[Flow], every: str) -> Iterator[Callable[[], None]]:
    """Run a chain of flows, ordered upstream first, and yield a function that blocks until all have caught up."""
    with ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(flow.start(every))
            stack.callback(queries[-1].stop)

        def process_all_available() -> None:
            for query in queries:
                query.processAllAvailable()

        yield process_all_available
        process_all_available()
