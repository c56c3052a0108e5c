"""Schema alignment and column helpers. Column names are matched case-insensitively, as in Spark."""

from collections.abc import Iterable, Iterator
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.sql_text import identifier

_SOURCE_NAME_COMMENT = "In the source: "


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(identifier(name))


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make names unique, ignoring case, by adding a numeric suffix on collision. An empty name becomes ``_``."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidates = chain([name or "_"], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def build_source_name_metadata(source_name: str, name: str) -> dict[str, str]:
    """Build metadata recording the source name of a column renamed to ``name``; empty if the name is unchanged."""
    return (
        {} if name == source_name else {"comment": _SOURCE_NAME_COMMENT + source_name}
    )


def get_source_name(field: StructField) -> str:
    """Return the column's original name in the source."""
    comment = field.metadata.get("comment", "")
    return (
        comment.removeprefix(_SOURCE_NAME_COMMENT)
        if comment.startswith(_SOURCE_NAME_COMMENT)
        else field.name
    )


def find_missing_fields(
    target_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    """Return the incoming fields that are missing from the target schema."""
    target_names = {name.lower() for name in target_schema.names}
    return [
        field for field in incoming_schema if field.name.lower() not in target_names
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to the schema's columns, order and types. Missing columns become null; extra ones raise an error."""
    extra_fields = find_missing_fields(schema, df.schema)
    if extra_fields:
        raise ValueError(
            f"The table has no column {', '.join(field.name for field in extra_fields)}"
        )
    names = {name.lower() for name in df.columns}
    return df.select(
        [
            (column(field.name) if field.name.lower() in names else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema.toNullable()
        ]
    )


def rename_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns by position to match ``schema``. Raise an error if ``df`` has more columns than the schema."""
    if len(df.columns) > len(schema):
        raise ValueError(
            f"The table has {len(schema)} columns, too few for {len(df.columns)} values"
        )
    return df.toDF(*schema.names[: len(df.columns)])


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Recursively flatten a struct column into one top-level column per leaf field."""

    def iter_leaf_fields(
        value: Column, struct: StructType
    ) -> Iterator[tuple[str, Column]]:
        for field in struct:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_fields(value[field.name], field.dataType)
            else:
                yield field.name, value[field.name]

    other_cols = df.drop(name).columns
    names, values = zip(*iter_leaf_fields(column(name), df.schema[name].dataType))
    return df.select(*map(column, other_cols), *values).toDF(
        *other_cols, *make_unique_names(names, taken=other_cols)
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with its source name, data type, and non-null and null counts."""

    def build_stats(field: StructField) -> Column:
        values = column(field.name)
        labels = lit(get_source_name(field)), lit(field.dataType.simpleString())
        return F.struct(*labels, F.count(values), count_if(values.isNull()))

    schema = "array<struct<column_name: string, data_type: string, filled_rows: bigint, null_rows: bigint>>"
    return df.agg(
        array(*map(build_stats, df.schema)).cast(schema).alias("columns")
    ).select(inline("columns"))


def profile_text_ranges(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count and its minimum and maximum values, compared as strings."""

    def build_stats(name: str) -> Column:
        text = column(name).cast("string")
        return F.struct(lit(name), F.count(text), F.min(text), F.max(text))

    schema = "array<struct<column_name: string, filled_rows: bigint, min_value: string, max_value: string>>"
    return df.agg(
        array(*map(build_stats, df.columns)).cast(schema).alias("columns")
    ).select(inline("columns"))
