"""Profile JSON Lines with schema drift and parse them without data loss.

All functions take a DataFrame with the raw text in a ``line`` column and preserve its other columns.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    get,
    isnull,
    json_object_keys,
    lit,
    lower,
    map_filter,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    sort_array,
    substring_index,
    to_json,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructField

from tillhouse.functions import documents
from tillhouse.functions.sharing import with_shared_column
from tillhouse.functions.sql_text import identifier

RESCUED_DATA = "_rescued_data"
CORRUPT_RECORD = "_corrupt_record"

FieldReader = Callable[[Column], Column]


def read_fields(
    lines: DataFrame,
    readers: Mapping[str, FieldReader],
    keep_corrupt: bool = True,
    stored_as: Mapping[str, StructField] | None = None,
) -> DataFrame:
    """Replace ``line`` with one column per expected top-level field, matching names case-sensitively.

    Unexpected fields and values rejected by their reader are kept as JSON in ``_rescued_data``. Lines that are not
    complete JSON objects go to ``_corrupt_record``, or are dropped if ``keep_corrupt`` is false. Blank lines are
    skipped. ``stored_as`` overrides the output column name and metadata of individual fields.
    """
    line, values = col("line"), col("_values")
    aliases = {name: f"_field_{i}" for i, name in enumerate(readers)}
    by_name = documents.parse_typed(
        line, f"struct<{', '.join(f'{identifier(name)} variant' for name in aliases)}>"
    )
    by_alias = by_name.cast(
        f"struct<{', '.join(f'{alias} variant' for alias in aliases.values())}>"
    )
    df = with_shared_column(lines.filter(trim(line) != ""), "_values", by_alias)
    typed_df = df.select(
        "*",
        *[
            _read_field(name, values[c], readers[name]).alias(c)
            for name, c in aliases.items()
        ],
    )
    invalid = [
        when(isnull(c) & documents.is_present(values[c]), name)
        for name, c in aliases.items()
    ]
    unexpected = array_except(
        json_object_keys(line), lit(list(readers)).cast("array<string>")
    )
    flagged_df = typed_df.withColumn(
        "_rescued_names", concat(unexpected, array(*invalid).cast("array<string>"))
    )
    rescued = map_filter(
        documents.parse_fields(line),
        lambda name, _: array_contains("_rescued_names", name),
    )

    def build_output_column(name: str) -> Column:
        value = col(aliases[name])
        field = (stored_as or {}).get(name)
        return (
            value.alias(field.name, metadata=field.metadata)
            if field
            else value.alias(name)
        )

    result_df = flagged_df.select(
        *[name for name in lines.columns if name != "line"],
        *map(build_output_column, readers),
        when(
            values.isNotNull() & array_max("_rescued_names").isNotNull(),
            to_json(rescued),
        ).alias(RESCUED_DATA),
        when(values.isNull(), line).alias(CORRUPT_RECORD),
    )
    return (
        result_df
        if keep_corrupt
        else result_df.filter(col(CORRUPT_RECORD).isNull()).drop(CORRUPT_RECORD)
    )


def _read_field(name: str, value: Column, reader: FieldReader) -> Column:
    """Apply ``reader`` to a field, preserving the original formatting of numbers read as strings.

    Parsing normalizes numbers such as ``12.50`` and ``-0``, so these are re-read from the raw line.
    """
    if reader is not documents.text_at:
        return reader(value)
    line = col("line")
    text = reader(value)
    is_fractional = substring_index(schema_of_variant(value), "(", 1).isin(
        "DECIMAL", "DOUBLE"
    )
    may_be_negative_zero = (text == "0") & (line.contains(":-0") | line.contains(" -0"))
    return when(
        is_fractional | may_be_negative_zero, documents.parse_text_fields(line)[name]
    ).otherwise(text)


def read_text_fields(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Replace ``line`` with the ``expected`` top-level fields, read as strings to avoid type mismatches.

    Each column takes the first field that matches its name case-insensitively. Any field not stored under its exact
    name is kept as a string in the ``_rescued_data`` JSON object. Lines that are not complete JSON objects go to
    ``_corrupt_record``. Blank lines are skipped.
    """
    line, fields = col("line"), col("_fields")
    parsed_df = with_shared_column(
        lines.filter(trim(line) != ""), "_fields", documents.parse_text_fields(line)
    )
    df = parsed_df.withColumns(
        {"_names": transform(map_keys(fields), lower), "_texts": map_values(fields)}
    )

    def get_first_value(name: Column | str) -> Column:
        return get("_texts", array_position("_names", name).cast("int") - 1)

    def should_rescue(name: Column, text: Column) -> Column:
        return ~(name.isin(*expected) & text.eqNullSafe(get_first_value(lower(name))))

    return df.withColumn(RESCUED_DATA, map_filter(fields, should_rescue)).select(
        *[name for name in lines.columns if name != "line"],
        *[get_first_value(name.lower()).alias(name) for name in expected],
        when(size(RESCUED_DATA) > 0, to_json(RESCUED_DATA)).alias(RESCUED_DATA),
        when(fields.isNull(), line).alias(CORRUPT_RECORD),
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    fields = documents.parse_fields(col("line"))
    exploded_df = lines.select("*", explode(fields).alias("field", "value")).drop(
        "line"
    )
    return exploded_df.withColumn("kind", documents.get_json_kind(col("value")))


def summarize_schema_drift(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each top-level field's first ``batch_no``, file and line counts, and observed JSON types."""
    file_stats_df = (
        _explode_fields(lines)
        .groupBy(*by, "field", "file_name", "kind")
        .agg(F.min("batch_no").alias("first_batch"), count("*").alias("lines"))
    )
    return file_stats_df.groupBy(*by, "field").agg(
        F.min("first_batch").alias("first_batch"),
        count_distinct("file_name").alias("file_count"),
        F.sum("lines").alias("line_count"),
        array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
    )
