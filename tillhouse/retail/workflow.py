"""Daily workflow: ingest new data, refresh the tables, and report each store's recent sales."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.retail.marts import recent_sales
from tillhouse.retail.medallion import MedallionPipeline
from tillhouse.retail.stores import STORE_KEY
from tillhouse.retail.weather import to_json_lines, with_response_outcome
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import land, land_unseen
from tillhouse.sources.storage import Folder

_log = logging.getLogger(__name__)


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lock on the same output directory."""


@dataclass(frozen=True)
class Feeds:
    """Source data received so far. Every feed except ``stores`` identifies its batches with ``batch_no``."""

    sales: DataFrame
    stores: DataFrame
    product_changes: DataFrame
    weather_responses: DataFrame | None = None

    def up_to(self, batch_no: int) -> "Feeds":
        """Return the feeds filtered to batches up to and including ``batch_no``."""
        batch_filter = col("batch_no") <= batch_no
        weather = (
            None
            if self.weather_responses is None
            else self.weather_responses.filter(batch_filter)
        )
        return Feeds(
            self.sales.filter(batch_filter),
            self.stores,
            self.product_changes.filter(batch_filter),
            weather,
        )


def ingest(feeds: Feeds, landing: str) -> None:
    """Write new batches to the landing zone as gzipped JSON files, excluding failed weather responses."""
    tasks = [
        partial(land, feeds.sales, f"{landing}/sales", "batch_no", compressed=True),
        partial(land_unseen, feeds.stores, f"{landing}/stores", STORE_KEY),
        partial(
            land,
            feeds.product_changes,
            f"{landing}/products",
            "batch_no",
            compressed=True,
        ),
    ]
    if feeds.weather_responses is not None:
        lines = to_json_lines(with_response_outcome(feeds.weather_responses))
        weather_path = f"{landing}/weather"
        tasks.append(
            partial(
                land,
                lines,
                weather_path,
                "batch_no",
                "text",
                leave_out=["batch_no"],
                compressed=True,
            )
        )
    run_concurrently(feeds.sales.sparkSession, tasks)


@contextmanager
def exclusive_run(
    spark: SparkSession, output: str, take_over: bool = False
) -> Iterator[None]:
    """Lock ``output`` by claiming the next run number, or raise ``AlreadyRunningError`` if a run is in progress.

    The lock never expires. A killed run leaves no end marker and blocks later runs until ``take_over`` is set,
    which should only be done after confirming that the run has stopped.
    """
    runs_dir = Folder(spark, f"{output}/runs")
    last_run = max(
        (int(name.partition(".")[0]) for name in runs_dir.names()), default=0
    )
    if last_run and not take_over and not runs_dir.has(f"{last_run}.ended"):
        raise AlreadyRunningError(
            f"Run {last_run} on {output} has been going since {runs_dir.read_text(f'{last_run}.started')}"
        )
    try:
        runs_dir.write_new_text(
            f"{last_run + 1}.started", datetime.now(UTC).isoformat()
        )
    except FileExistsError as error:
        raise AlreadyRunningError(
            f"Run {last_run + 1} on {output} has just been started elsewhere"
        ) from error
    try:
        yield
    finally:
        runs_dir.write_new_text(f"{last_run + 1}.ended", datetime.now(UTC).isoformat())


def run_workflow(
    feeds: Feeds,
    landing: str,
    output: str,
    database: str,
    now: datetime,
    store_id: str | None = None,
) -> DataFrame:
    """Ingest, transform and report, in that order. Ingestion is retried once; a failed task stops downstream tasks."""
    spark = feeds.sales.sparkSession
    with exclusive_run(spark, output):
        try:
            ingest(feeds, landing)
        except Exception:
            _log.warning("Ingest failed and is tried once more", exc_info=True)
            ingest(feeds, landing)
        pipeline = MedallionPipeline(spark, landing, output, database)
        pipeline.refresh()
        return recent_sales(
            pipeline.read("silver_sales"), pipeline.read("silver_stores"), now, store_id
        )
