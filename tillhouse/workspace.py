"""Scratch directories on shared storage that all executors can access and that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def make_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, usable as a directory, database, view or function name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder, which goes when the process ends. On a
    cluster the setting is required, because executors cannot see one another's disks.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{make_unique_name(prefix)}"


def materialize(
    rows: DataFrame, prefix: str = "step", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch directory and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    ``options`` are passed to the Parquet writer. The directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, prefix)
    rows.write.options(**options or {}).parquet(path)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_preserving_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
