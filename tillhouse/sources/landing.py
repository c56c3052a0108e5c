"""Landing folders, where numbered deliveries are published as files atomically and exactly once."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tillhouse.functions.sql_text import identifier, format_identifiers, string_literal
from tillhouse.sources.storage import Folder
from tillhouse.workspace import get_checkpoint_dir, make_unique_name

_DELIVERY = "delivery"
# Gzip is not splittable, so limit the records per file to keep read tasks small.
_COMPRESSED_TEXT_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}


def land_incrementally(
    rows: DataFrame,
    folder: str,
    number: Column | str,
    file_format: str = "json",
    leave_out: Sequence[str] = (),
    split_by: Sequence[str] = (),
    compressed: bool = False,
) -> Iterator[int | None]:
    """Publish one subfolder per delivery ``number`` in ascending order, yielding each number once it has landed.

    All deliveries are written to a hidden staging folder in one pass, then published one at a time. Existing
    deliveries are skipped, so retries are idempotent. If there is nothing to land, None is yielded once so that the
    caller can finish any work left by a failed run. JSON, CSV and text files can be ``compressed`` without any change
    to their readers.
    """
    landing = Folder(rows.sparkSession, folder).create()
    number = col(number) if isinstance(number, str) else number
    pending_df = (
        rows.filter(~number.isin(_list_delivery_numbers(landing)))
        .withColumn(_DELIVERY, number)
        .drop(*leave_out)
    )
    with landing.staging() as staged:
        options = _COMPRESSED_TEXT_OPTIONS if compressed else {}
        pending_df.write.partitionBy(_DELIVERY, *split_by).format(file_format).save(
            staged.path, **options
        )
        delivery_numbers = _list_delivery_numbers(staged)
        if not delivery_numbers:
            yield None
        for delivery in delivery_numbers:
            landing.publish(
                f"{staged.path}/{_DELIVERY}={delivery}", f"{_DELIVERY}={delivery}"
            )
            yield delivery


def land(
    rows: DataFrame,
    folder: str,
    number: Column | str,
    file_format: str = "json",
    leave_out: Sequence[str] = (),
    compressed: bool = False,
) -> list[int]:
    """Write all new deliveries to the landing folder and return their numbers."""
    delivery_numbers = land_incrementally(
        rows, folder, number, file_format, leave_out, compressed=compressed
    )
    return [delivery for delivery in delivery_numbers if delivery is not None]


def land_unseen(
    rows: DataFrame, folder: str, key: str, file_format: str = "json"
) -> None:
    """Write rows whose ``key`` has not landed yet as the next delivery, for sources without delivery numbers."""
    spark = rows.sparkSession
    delivery_numbers = _list_delivery_numbers(Folder(spark, folder))
    if delivery_numbers:
        existing_df = spark.read.load(
            folder, file_format, rows.schema, recursiveFileLookup=True
        )
        rows = rows.join(existing_df.select(key), key, "left_anti")
    land(rows, folder, lit(max(delivery_numbers, default=-1) + 1), file_format)


def iter_deliveries(rows: DataFrame, number: str) -> Iterator[tuple[int, DataFrame]]:
    """Yield each delivery's number and rows in arrival order, for callers that must commit them one at a time.

    The input is partitioned in one pass. The yielded DataFrames are readable until iteration ends, when their
    temporary files are deleted.
    """
    with Folder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    ).staging() as staged:
        rows.withColumn(_DELIVERY, col(number)).write.partitionBy(_DELIVERY).parquet(
            staged.path
        )
        for delivery in _list_delivery_numbers(staged):
            yield delivery, (staged / f"{_DELIVERY}={delivery}").read_parquet(
                rows.schema
            )


@dataclass(frozen=True)
class StreamReplay:
    """Replays a table as a stream by landing its deliveries in ``folder`` in their original order."""

    rows: DataFrame
    folder: str
    number: str = "batch_no"

    def stream(self) -> DataFrame:
        """Return the landed rows as a streaming DataFrame."""
        return Folder(self.rows.sparkSession, self.folder).stream(
            "parquet", self.rows.schema
        )

    def deliveries(self) -> Iterator[int | None]:
        """Land the deliveries one at a time, yielding after each."""
        return land_incrementally(self.rows, self.folder, self.number, "parquet")


def land_lines_incrementally(
    lines: DataFrame, folder: str, subfolders: Sequence[str] = ()
) -> Iterator[int | None]:
    """Land a DataFrame of ``batch_no``, ``file_name``, ``line_no`` and ``line`` as JSON Lines files.

    Each source file becomes a folder of part files that preserve line order, so no task has to write a whole file.
    The ``subfolders`` columns add partition levels above ``file_name``.
    """
    partition_cols = [*subfolders, "file_name"]
    sorted_df = lines.orderBy("batch_no", *partition_cols, "line_no").select(
        "batch_no", *partition_cols, "line"
    )
    return land_incrementally(
        sorted_df,
        folder,
        "batch_no",
        "text",
        leave_out=["batch_no"],
        split_by=partition_cols,
    )


def land_lines(
    lines: DataFrame, folder: str, subfolders: Sequence[str] = ()
) -> list[int]:
    """Write the files of all new deliveries to the landing folder and return the delivery numbers."""
    return [
        number
        for number in land_lines_incrementally(lines, folder, subfolders)
        if number is not None
    ]


def read_landed_lines(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ()
) -> DataFrame:
    """Query the lines written by ``land_lines`` in place, without loading them into a table."""
    view = make_unique_name("landed_files")
    partition_cols = [*subfolders, "file_name"]
    partition_ddl = ", ".join(f"{identifier(name)} string" for name in partition_cols)
    if not Folder(spark, folder).names():
        return spark.createDataFrame([], f"batch_no int, {partition_ddl}, line string")
    spark.sql(
        f"CREATE TEMPORARY VIEW {view} (line string, {_DELIVERY} int, {partition_ddl}) "
        f"USING text OPTIONS (path {string_literal(str(folder))}, lineSep '\\n')"
    )
    return spark.sql(
        f"SELECT {_DELIVERY} AS batch_no, {format_identifiers(partition_cols)}, line FROM {view}"
    )


def stream_lines_with_metadata(landing: Folder) -> DataFrame:
    """Stream each ``line`` of the text files under a folder, with its ``source_file``, ``delivery`` and ``split``.

    ``delivery`` is null for files outside the numbered subfolders. Sorting by ``split`` puts a file's splits in order.
    """
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    partition = regexp_extract(path, r"/file_name=([^/]*)/[^/]*\z", 1)
    source_file = when(partition == "", _percent_decode(name)).otherwise(
        _percent_decode(_percent_decode(partition))
    )
    part_number = regexp_extract(name, r"\Apart-(\d+)", 1).try_cast("int")
    return landing.stream("text", "line string", lineSep="\n").select(
        source_file.alias("source_file"),
        regexp_extract(path, rf"/{_DELIVERY}=(-?\d+)/", 1)
        .try_cast("int")
        .alias(_DELIVERY),
        struct(
            part_number.alias("part"), col("_metadata.file_block_start").alias("start")
        ).alias("split"),
        "line",
    )


def with_line_position(lines: DataFrame) -> DataFrame:
    """Replace ``split`` with ``line_place``, a sort key for the lines within a file.

    Expects a micro-batch from ``stream_lines_with_metadata``.
    """
    position = col("split").withField("serial", monotonically_increasing_id())
    return lines.withColumn("line_place", position).drop("split")


def stream_lines(landing: Folder) -> DataFrame:
    """Stream each ``line`` of the text files under a folder, with the file's base name as ``source_file``."""
    return stream_lines_with_metadata(landing).select(
        substring_index("source_file", "/", -1).alias("source_file"), "line"
    )


def _percent_decode(text: Column) -> Column:
    """Decode one layer of percent-encoding. Paths are encoded once as a URI and again as a partition value."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _list_delivery_numbers(folder: Folder) -> list[int]:
    prefix = f"{_DELIVERY}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in folder.names()
        if name.startswith(prefix)
    )
