"""Nested schema inference for JSON documents, without sampling.

Spark's built-in inference merges or rejects names that differ only in case, and drops empty objects. This module
explodes every value into its path and JSON type, and collects only the distinct pairs to the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillhouse.functions import documents
from tillhouse.functions.json_types import (
    to_storable_type,
    widest,
    with_distinct_names,
    with_source_names,
)
from tillhouse.functions.sharing import with_shared_column
from tillhouse.operators.columns import column, get_source_name
from tillhouse.workspace import materialize

LEVELS_PER_PASS = 6

_SCALAR_TYPES = {
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "DECIMAL": DoubleType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
}

# Expand each value into one row for its type and one row per child. A null path segment means any array index.
_EXPAND_LEVEL_SQL = """
    inline(concat(
        array(named_struct('path', path, 'value', CAST(NULL AS VARIANT), 'kind', CASE
            WHEN kind IS NOT NULL THEN kind
            WHEN members IS NOT NULL THEN 'OBJECT'
            WHEN elements IS NOT NULL THEN 'ARRAY'
            ELSE coalesce(substring_index(schema_of_variant(value), '(', 1), 'VOID')
        END)),
        transform(
            coalesce(map_entries(members), transform(elements, it -> (string(NULL) AS key, it AS value)), array()),
            it -> struct(array_append(path, it.key) AS path, it.value AS value, string(NULL) AS kind)
        )
    ))
"""

Path = tuple[str | None, ...]


def _count_types_by_path(
    lines: DataFrame, leave_out: Collection[str], max_paths: int
) -> dict[Path, Counter[str]]:
    """Count the values of each JSON type at each path. Deeply nested values require additional passes."""
    members = documents.extract_object(documents.parse_object(col("line")))
    nodes_df = lines.select(explode(members)).filter(~col("key").isin(*leave_out))
    nodes_df = nodes_df.selectExpr(
        "array(key) AS path", "value", "string(NULL) AS kind"
    )
    child_cols = {
        "members": documents.extract_object(col("value")),
        "elements": documents.array_at(col("value")),
    }
    type_counts = defaultdict(Counter)
    while True:
        for _ in range(LEVELS_PER_PASS):
            nodes_df = nodes_df.withColumns(child_cols).selectExpr(_EXPAND_LEVEL_SQL)
        counts_df = nodes_df.groupBy("path", "kind").count()
        path_stats = (
            counts_df.groupBy("path")
            .agg(collect_list(struct("kind", "count")))
            .take(max_paths + 1)
        )
        for path, counts in path_stats:
            type_counts[tuple(path)].update(
                {kind: count for kind, count in counts if kind}
            )
        if len(type_counts) > max_paths:
            raise ValueError(
                f"The documents have over {max_paths} paths; raise max_paths if they are all meant"
            )
        if all(type_counts.values()):
            return type_counts
        nodes_df = materialize(nodes_df.filter("kind IS NULL"), "deep_values")


def infer_schema(
    lines: DataFrame, leave_out: Collection[str] = (), max_paths: int = 100_000
) -> StructType:
    """Infer the schema of all JSON objects in the ``line`` column, excluding the top-level fields in ``leave_out``.

    Fields are sorted by descending frequency, regardless of input order. Raises ``ValueError`` for more than
    ``max_paths`` paths, which usually means that data values are being used as field names.
    """
    type_counts = _count_types_by_path(lines, leave_out, max_paths)
    children = defaultdict(list)
    for path in sorted(
        type_counts,
        key=lambda path: (-type_counts[path].total(), (path[-1] or "").swapcase()),
    ):
        children[path[:-1]].append(path[-1])

    def build_struct(path: Path) -> StructType:
        return StructType(
            [StructField(name, infer_type((*path, name))) for name in children[path]]
        )

    def infer_type(path: Path) -> DataType:
        observed_types = set(type_counts.get(path, ())) - {"VOID"}
        if observed_types == {"OBJECT"}:
            return build_struct(path)
        if observed_types == {"ARRAY"}:
            return ArrayType(infer_type((*path, None)))
        return reduce(
            widest,
            (_SCALAR_TYPES.get(kind, VariantType()) for kind in observed_types),
            NullType(),
        )

    return build_struct(())


def as_stored(value: Column, stored_type: DataType) -> Column:
    """Cast a JSON value to its inferred storage type, whose field names may differ from those in the source."""
    return when(
        documents.is_present(value),
        value.try_cast(with_source_names(stored_type)).cast(stored_type),
    )


def read_with_inferred_schema(lines: DataFrame, max_paths: int = 100_000) -> DataFrame:
    """Parse each JSON object in the ``line`` column into a typed row. Fields with conflicting types become strings."""
    schema = infer_schema(lines, max_paths=max_paths)
    documents_df = documents.with_document(lines.select("line"), "line")
    if not len(schema):
        return documents_df.select()
    stored_type = with_distinct_names(to_storable_type(schema, StringType()))
    typed_df = with_shared_column(
        documents_df, "typed", as_stored(col("document"), stored_type)
    )
    return typed_df.select(
        [col("typed")[f.name].alias(f.name, metadata=f.metadata) for f in stored_type]
    )


def describe_paths(df: DataFrame) -> DataFrame:
    """Return the ``data_type`` and non-null value count for each field ``path``, such as ``store.book[].price``."""

    def iter_stats(path: str, values: Column, data_type: DataType) -> Iterator[Column]:
        non_null_values = array_compact(values)
        is_nested = isinstance(data_type, StructType | ArrayType)
        type_name = data_type.typeName() if is_nested else data_type.simpleString()
        yield struct(
            lit(path), lit(type_name), coalesce(F.sum(size(non_null_values)), lit(0))
        )
        if isinstance(data_type, ArrayType):
            yield from iter_stats(
                f"{path}[]", flatten(non_null_values), data_type.elementType
            )
        elif isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_stats(
                    f"{path}.{get_source_name(field)}",
                    values[field.name],
                    field.dataType,
                )

    stats = [
        stat
        for f in df.schema
        for stat in iter_stats(get_source_name(f), array(column(f.name)), f.dataType)
    ]
    report_type = "array<struct<path: string, data_type: string, value_count: bigint>>"
    return df.agg(array(*stats).cast(report_type).alias("paths")).select(
        inline("paths")
    )
