"""Read and load CSV files with varying headers.

Spark's CSV reader applies one schema to all files by position, so it silently misreads a file with a different column
order. These functions take a DataFrame of lines (``file_name``, ``line_no``, ``line``) and parse each line against
its own file's header. Files can be of any size, since no single task has to process a whole file.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.numbers import parse_integer, parse_number
from tillhouse.functions.sharing import with_shared_column
from tillhouse.functions.sql_text import string_literal
from tillhouse.functions.times import parse_second
from tillhouse.operators.columns import (
    column,
    conform_to_schema,
    make_unique_names,
    build_source_name_metadata,
    get_source_name,
)
from tillhouse.operators.distribution import broadcast_if_small
from tillhouse.sources.catalog import Database
from tillhouse.sources.storage import Folder
from tillhouse.workspace import materialize, make_unique_name

SOURCE_FILE = "_source_file"

_FILE_MANIFEST = "_files"
_FILE_MANIFEST_SCHEMA = "file_name string, loaded_lines bigint, skipped_lines bigint"
_BYTE_ORDER_MARK = "\ufeff"

# Candidate column types, narrowest first. Each parser returns null for strings that are invalid for its type.
_PARSERS = {
    "int": lambda text: parse_integer(text).try_cast("int"),
    "bigint": parse_integer,
    "double": parse_number,
    "timestamp": parse_second,
    "boolean": lambda text: when(
        lower(text).isin("true", "false"), text.try_cast("boolean")
    ),
    "string": lambda text: text,
}


@dataclass(frozen=True)
class Dialect:
    """CSV delimiter and quote settings. A quote inside a quoted field is escaped by doubling it."""

    delimiter: str = ","
    quote: str = '"'


def read_lines(
    spark: SparkSession, folder: str, leave_out: Collection[str] = ()
) -> DataFrame:
    """Read text files recursively, numbering each file's lines from 0. Files in ``leave_out`` are not opened.

    Large files are still read in splits: each split numbers its own lines, offset by the lines in earlier splits.
    """
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    if leave_out:
        text_df = text_df.filter(
            f"_metadata.file_path NOT IN ({', '.join(map(string_literal, leave_out))})"
        )
    scan_df = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    lines = materialize(scan_df, "lines")
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "split",
            (running_line_count - 1 - col("last_serial")).alias("shift"),
        )
    )
    joined_df = lines.join(materialize(offsets_df, "shifts"), ["file_name", "split"])
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line")


def split_fields(line: Column, dialect: Dialect) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if a quoted field is never closed.

    A quote that does not start a field is treated as a literal character. A field with text after its closing quote
    is kept verbatim.
    """
    delimiter = re.escape(dialect.delimiter)
    quote = re.escape(dialect.quote)
    quoted_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
    field_pattern = f"(?:{quoted_pattern}|(?!{quote}))[^{delimiter}]*+"

    def unquote(text: Column) -> Column:
        inner = replace(
            text.substr(lit(2), length(text) - 2),
            lit(dialect.quote * 2),
            lit(dialect.quote),
        )
        return when(
            text.startswith(dialect.quote) & text.rlike(rf"\A{quoted_pattern}\z"), inner
        ).otherwise(text)

    raw_fields = regexp_extract_all(
        concat(lit(dialect.delimiter), line), lit(f"{delimiter}({field_pattern})")
    )
    return when(~line.contains(dialect.quote), split(line, delimiter)).when(
        line.rlike(rf"\A{field_pattern}(?:{delimiter}{field_pattern})*+\z"),
        transform(raw_fields, unquote),
    )


def _is_data_line() -> Column:
    return (col("line_no") > 0) & (col("line") != "")


def parse_csv(
    lines: DataFrame,
    dialect: Dialect = Dialect(),
    expected: Sequence[str] = (),
    max_columns: int = 10_000,
) -> DataFrame:
    """Replace ``line`` with a ``record`` struct of the ``expected`` columns plus any others found in the headers.

    Names are matched exactly. Duplicate names (ignoring case) get a numeric suffix. Values remain strings, and empty
    fields and missing columns are null. Header lines, files without a header, blank lines, and lines with an unclosed
    quote or a different field count from their header are skipped. Raises ``ValueError`` for more than
    ``max_columns`` names, which suggests that the first lines are not headers.
    """

    def make_unique_label(name: Column, index: Column) -> Column:
        """Disambiguate duplicate names by appending newlines, which cannot occur in a header name."""
        duplicate_count = size(
            F.filter(F.slice("names", 1, index), lambda previous: previous == name)
        )
        return concat(name, repeat(lit("\n"), duplicate_count))

    header = regexp_replace("line", rf"\A{_BYTE_ORDER_MARK}", "")
    headers_df = lines.filter((col("line_no") == 0) & (header != "")).withColumn(
        "names", split_fields(header, dialect)
    )
    headers_df = headers_df.select(
        "file_name", transform("names", make_unique_label).alias("labels")
    )
    header_labels, file_count, name_bytes = _collect_header_labels(
        headers_df, max_columns
    )
    expected_labels = [
        name + "\n" * expected[:i].count(name) for i, name in enumerate(expected)
    ]
    labels = list(dict.fromkeys([*expected_labels, *header_labels]))
    source_names = [label.rstrip("\n") for label in labels]
    positions = [array_position("labels", label).cast("int") for label in labels]
    layouts_df = headers_df.select(
        "file_name", size("labels").alias("_width"), array(*positions).alias("_places")
    )

    def extract_field(index: int, name: str) -> Column:
        text = nullif(get("_fields", col("_places")[index] - 1), lit(""))
        return text.alias(
            name, metadata=build_source_name_metadata(source_names[index], name)
        )

    values = [
        extract_field(i, name)
        for i, name in enumerate(make_unique_names(source_names, taken=[SOURCE_FILE]))
    ]
    return (
        with_shared_column(
            lines.filter(_is_data_line()), "_fields", split_fields(col("line"), dialect)
        )
        .join(
            broadcast_if_small(
                layouts_df, name_bytes + file_count * (64 + 4 * len(labels))
            ),
            "file_name",
        )
        .filter(size("_fields") == col("_width"))
        .select(
            *[name for name in lines.columns if name != "line"],
            struct(*values).alias("record"),
        )
    )


def _collect_header_labels(
    headers_df: DataFrame, max_columns: int
) -> tuple[list[str], int, int]:
    """Return the distinct header labels by average position, the file count, and the total bytes of the file names."""
    labels_df = headers_df.select(
        "file_name", posexplode_outer("labels").alias("place", "label")
    )
    is_first_column = coalesce("place", lit(0)) == 0
    summary_df = labels_df.groupBy("label").agg(
        avg("place").alias("place"),
        count_if(is_first_column).alias("files"),
        F.sum(when(is_first_column, octet_length("file_name")).otherwise(0)).alias(
            "name_bytes"
        ),
    )
    label_stats = summary_df.orderBy("place", "label").take(max_columns + 1)
    if len(label_stats) > max_columns:
        raise ValueError(
            f"The headers name over {max_columns} columns; raise max_columns if they really are headers"
        )
    labels = [row.label for row in label_stats if row.label is not None]
    return (
        labels,
        sum(row.files for row in label_stats),
        sum(row.name_bytes for row in label_stats),
    )


def get_loaded_files(database: Database, table: str) -> DataFrame:
    """Return each ``file_name`` loaded into the table, with its counts of loaded and skipped data lines."""
    folder = Folder(database.spark, database.path(table))
    manifests = [
        f"{folder.path}/{name}/{_FILE_MANIFEST}/part-*"
        for name in folder.names()
        if name.startswith("load_")
    ]
    return database.spark.read.schema(_FILE_MANIFEST_SCHEMA).parquet(*manifests)


def load_csv_once(
    database: Database,
    table: str,
    lines: DataFrame,
    dialect: Dialect = Dialect(),
    expected: Sequence[str] = (),
) -> DataFrame:
    """Append files that have not been loaded yet, add any new columns to the schema, and return the table.

    Each load commits its rows and file manifest atomically, so finding the loaded files never requires a table scan.
    """
    if database.has(table):
        existing_names = [
            get_source_name(field)
            for field in database.read(table).drop(SOURCE_FILE).schema
        ]
        expected = [
            *existing_names,
            *[name for name in expected if name not in existing_names],
        ]
        lines = lines.join(get_loaded_files(database, table), "file_name", "left_anti")
    parsed_df = parse_csv(lines, dialect, expected).select(
        col("file_name").alias(SOURCE_FILE), "record.*"
    )
    folder = Folder(database.spark, database.path(table)).create()
    with folder.staging() as staged:
        stored_df = staged.store(
            conform_to_schema(parsed_df, database.widen(table, parsed_df.schema))
        )
        input_df = lines.select(
            "file_name",
            lit(0).alias("loaded"),
            _is_data_line().cast("int").alias("skipped"),
        )
        counts_df = (
            input_df.union(stored_df.select(SOURCE_FILE, lit(1), lit(-1)))
            .groupBy("file_name")
            .sum()
        )
        counts_df.toDF("file_name", "loaded_lines", "skipped_lines").write.parquet(
            f"{staged.path}/{_FILE_MANIFEST}"
        )
        folder.publish(staged.path, make_unique_name("load"))
    database.spark.catalog.refreshTable(database.qualified(table))
    return database.read(table).drop(SOURCE_FILE)


def load_csv_folder(
    database: Database,
    table: str,
    folder: str,
    dialect: Dialect = Dialect(),
    expected: Sequence[str] = (),
) -> DataFrame:
    """Run ``load_csv_once`` on the files under a folder, pruning already loaded files without reading them."""
    loaded_files = [
        name
        for (name,) in get_loaded_files(database, table).select("file_name").collect()
    ]
    return load_csv_once(
        database,
        table,
        read_lines(database.spark, folder, loaded_files),
        dialect,
        expected,
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits each string column's non-null values. All-null columns remain strings."""
    text = col("text")
    values_df = df.unpivot(
        [], [column(name) for name in df.columns], "name", "text"
    ).filter(text.isNotNull())
    type_checks_df = values_df.groupBy("name").agg(
        *[
            bool_and(parse(text).isNotNull()).alias(dtype)
            for dtype, parse in _PARSERS.items()
        ]
    )
    inferred_types = {
        row["name"]: next(dtype for dtype in _PARSERS if row[dtype])
        for row in type_checks_df.collect()
    }
    return {name: inferred_types.get(name, "string") for name in df.columns}


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns into the types returned by ``infer_types``."""
    return df.select(
        [
            _PARSERS[types[f.name]](column(f.name)).alias(f.name, metadata=f.metadata)
            for f in df.schema
        ]
    )
