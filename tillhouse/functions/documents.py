"""Strict JSON parsing and value extraction by path.

Spark's built-in parsers ignore anything after the first value, so two concatenated records would be accepted as
one. This module parses the text inside a wrapper whose end marker is reached only if the text is exactly one value.

Documents are ``VARIANT`` values. Paths use Spark's syntax (``$.a.b[0]``, ``$['zip code']``) and are case-sensitive.
Each ``*_at`` function returns null if the path is missing or holds a value of another type.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tillhouse.functions.json_types import to_storable_type, structure_of
from tillhouse.functions.numbers import finite, parse_integer
from tillhouse.functions.sharing import let, with_shared_column
from tillhouse.functions.text import translate_code

_JSON_KIND_BY_TYPE = {
    "ARRAY": "array",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "STRING": "string",
}
_END_MARKER = "<end of the wrapped text>"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# A Unicode noncharacter: reserved for internal use, so it should never appear in input text.
_NUMBER_MARKER = "\ufdd0"


def parse_typed(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the SQL type ``data_type``; null unless it is one complete JSON value that fully conforms.

    This is several times faster than parsing to a ``VARIANT``, so try it first when most rows match the schema.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"complete":true}'))
    parsed = from_json(
        wrapped,
        f"values array<{data_type}>, complete boolean, misfit string",
        _STRICT_OPTIONS,
    )
    return let(
        parsed,
        lambda x: when(
            x["complete"] & x["misfit"].isNull() & (size(x["values"]) == 1),
            x["values"][0],
        ),
    )


def parse_by_example(text: Column, example: str) -> Column:
    """Parse a JSON object using a schema inferred from ``example``, which can be easier to write than the schema.

    Integers in the example are inferred as 64-bit. Values are converted with ``extract_typed``.
    """
    return extract_typed(
        parse_object(text),
        to_storable_type(structure_of(json.loads(example)), StringType()),
    )


def parse_fields(text: Column) -> Column:
    """Parse ``text`` into a map of top-level field names to values; null unless it is one complete JSON object."""

    def deduplicate_keys(fields: Column) -> Column:
        keys = map_keys(fields)
        last_entries = F.filter(
            map_entries(fields),
            lambda entry, index: array_position(reverse(keys), entry["key"])
            == size(keys) - index,
        )
        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(has_duplicates, map_from_entries(last_entries)).otherwise(fields)

    return let(parse_typed(text, "map<string,variant>"), deduplicate_keys)


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a ``VARIANT`` document; null unless it is one complete JSON object."""
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))
    document = let(
        wrapped,
        lambda x: when(text_at(x, "$[1]") == _END_MARKER, extract_value(x, "$[0]")),
    )
    return when(text.rlike(r"\A\s*\{"), document)


def with_document(
    df: DataFrame, text: Column | str, output_col: str = "document"
) -> DataFrame:
    """Add the parsed document as a column, dropping rows whose ``text`` is not a complete JSON object."""
    text = col(text) if isinstance(text, str) else text
    return with_shared_column(df, output_col, parse_object(text)).filter(
        col(output_col).isNotNull()
    )


def parse_text_fields(text: Column) -> Column:
    """Parse top-level JSON fields into a string map, preserving order; null unless ``text`` is one complete object.

    Strings are unquoted, and arrays and objects become compact JSON. Parsing reformats numbers such as ``12.50`` and
    ``1e3``, so input that may contain one is parsed again with its numbers quoted to preserve their formatting.
    """
    marked_fields = parse_typed(
        regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"'),
        "map<string,string>",
    )
    marker_pattern = rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*+)"'
    restored_fields = transform_values(
        marked_fields, lambda _, value: regexp_replace(value, marker_pattern, "$1")
    )
    return let(
        parse_typed(text, "map<string,string>"),
        lambda fields: when(
            fields.isNotNull() & text.rlike(_REFORMATTED_NUMBER), restored_fields
        ).otherwise(fields),
    )


def get_field_ignore_case(fields: Column, name: str) -> Column:
    """Return the value of the first map entry whose key matches ``name`` case-insensitively."""
    return get(
        F.filter(
            map_entries(fields), lambda entry: lower(entry["key"]) == name.lower()
        ),
        0,
    )["value"]


def get_json_kind(value: Column) -> Column:
    """Return the JSON type of a value: array, boolean, null, number, object or string."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    json_kind = when(
        value.isNotNull(),
        translate_code(type_name, _JSON_KIND_BY_TYPE, default="number"),
    )
    return when(extract_value(value, "$[0]").isNotNull(), "array").otherwise(json_kind)


def is_present(value: Column) -> Column:
    """Return whether a value is neither SQL null nor JSON ``null``."""
    return value.isNotNull() & ~is_variant_null(value)


def extract_value(document: Column, path: str) -> Column:
    """Extract the value at ``path`` as a ``VARIANT``."""
    return document if path == "$" else try_variant_get(document, path, "variant")


def text_at(document: Column, path: str = "$") -> Column:
    """Extract any value as text: strings unquoted, arrays and objects as JSON."""
    return try_variant_get(document, path, "string")


def string_at(document: Column, path: str = "$") -> Column:
    """Extract a JSON string."""
    return when(
        schema_of_variant(extract_value(document, path)) == "STRING",
        text_at(document, path),
    )


def boolean_at(document: Column, path: str = "$") -> Column:
    """Extract a JSON boolean."""
    is_boolean = schema_of_variant(extract_value(document, path)) == "BOOLEAN"
    return when(is_boolean, try_variant_get(document, path, "boolean"))


def integer_at(document: Column, path: str = "$") -> Column:
    """Extract a JSON integer that fits in 64 bits."""
    is_integer = schema_of_variant(extract_value(document, path)) == "BIGINT"
    return when(is_integer, try_variant_get(document, path, "bigint"))


def lenient_integer_at(document: Column, path: str = "$") -> Column:
    """Extract a quoted or unquoted integer that fits in 64 bits."""
    return coalesce(
        integer_at(document, path), parse_integer(string_at(document, path))
    )


def number_at(document: Column, path: str = "$") -> Column:
    """Extract a JSON number as a double."""
    is_number = schema_of_variant(extract_value(document, path)).rlike(
        r"\A(BIGINT|DECIMAL|DOUBLE)"
    )
    return when(is_number, finite(try_variant_get(document, path, "double")))


def array_at(
    document: Column, path: str = "$", element_type: str = "variant"
) -> Column:
    """Extract a JSON array, replacing elements that cannot be cast to ``element_type`` with null."""
    return try_variant_get(document, path, f"array<{element_type}>")


def extract_object(document: Column, path: str = "$") -> Column:
    """Extract a JSON object as a map of field names to values."""
    return try_variant_get(document, path, "map<string,variant>")


def extract_typed(value: Column, data_type: DataType) -> Column:
    """Convert a ``VARIANT`` to a type composed of structs, arrays and JSON scalars. Field names are case-sensitive.

    String types accept any value as text. For other types, a mismatched value becomes null without affecting its
    siblings or parent.
    """
    if isinstance(data_type, ArrayType):
        return transform(
            array_at(value),
            lambda element: extract_typed(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):

        def build_struct(members: Column) -> Column:
            fields = [
                extract_typed(members[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return when(members.isNotNull(), struct(*fields))

        return let(extract_object(value), build_struct)
    extractors = {
        "string": text_at,
        "bigint": integer_at,
        "int": integer_at,
        "double": number_at,
        "boolean": boolean_at,
    }
    return extractors[data_type.simpleString()](value).try_cast(data_type)


def pluck(document: Column, array_path: str, element_path: str) -> Column:
    """Extract the text at ``element_path`` from each array element, with null where the path is missing."""
    return transform(
        array_at(document, array_path), lambda element: text_at(element, element_path)
    )
