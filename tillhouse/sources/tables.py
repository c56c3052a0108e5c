"""Input tables, literal rows and file exports."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import prepare_session
from tillhouse.sources.storage import Folder


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, interpreting timestamps without a time zone as UTC."""
    df = prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")
    ntz_cols = [
        column for column, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    return (
        df.withColumns({column: col(column).cast("timestamp") for column in ntz_cols})
        if ntz_cols
        else df
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def file_row_id() -> Column:
    """Return an ID that distinguishes duplicate rows in a Parquet scan and is stable across runs on the same files."""
    return xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def export(
    rows: DataFrame, path: str, file_format: str, files: int | None = None
) -> DataFrame:
    """Write ``rows`` as the latest export under ``path`` (see ``get_latest_export_path``) and read it back.

    Each export is published atomically as a new numbered subfolder, so a failure leaves the previous export current
    and existing data under ``path`` is never modified. The rows are only repartitioned if ``files`` is set.
    """
    output_df = rows.repartition(files) if files else rows
    folder = Folder(rows.sparkSession, path)
    with folder.staging() as staged:
        output_df.write.format(file_format).save(staged.path)
        name = str(folder.last_number() + 1)
        folder.publish(staged.path, name)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .format(file_format)
        .load((folder / name).path)
    )


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the folder containing the latest ``export`` to ``path``."""
    folder = Folder(spark, path)
    if not (export_number := folder.last_number()):
        raise FileNotFoundError(f"Nothing has been exported to {folder.path}")
    return f"{folder.path}/{export_number}"


def overwrite_partitions(
    rows: DataFrame, path: str, file_format: str, by: Sequence[str]
) -> None:
    """Write ``rows`` partitioned on the ``by`` columns, overwriting only the partitions present in the input.

    Rebalancing writes a small partition as one file and spreads a large one across many tasks.
    """
    writer = (
        rows.hint("rebalance", *map(col, by)).write.partitionBy(*by).format(file_format)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def get_file_stats(scan_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return row counts, file counts and sizes in bytes for a file scan. Only data columns in ``by`` are read."""
    file_stats_df = scan_df.groupBy(
        *by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return file_stats_df.groupBy(*by).agg(
        F.sum("count").alias("num_rows"),
        count("*").alias("num_files"),
        F.sum("file_size").alias("size_bytes"),
        F.max("file_size").alias("largest_file_bytes"),
    )
