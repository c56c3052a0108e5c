"""Schema inference and schema merging for JSON values, using Spark types.

In an inferred schema, ``VOID`` means no value has been seen and ``VARIANT`` means conflicting types have. Field
names are taken verbatim from the JSON, so some may differ only in case.
"""

from collections.abc import Callable, Sequence
from functools import reduce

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

from tillhouse.operators.columns import (
    make_unique_names,
    build_source_name_metadata,
    get_source_name,
)

_SCALAR_TYPES = {
    type(None): NullType(),
    bool: BooleanType(),
    int: LongType(),
    float: DoubleType(),
    str: StringType(),
}


def widest(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common type that can hold values of both types."""
    match left, right:
        case (NullType(), other) | (other, NullType()):
            return other
        case ArrayType(), ArrayType():
            return ArrayType(widest(left.elementType, right.elementType))
        case StructType(), StructType():
            types = {field.name: field.dataType for field in left}
            types |= {
                field.name: widest(types.get(field.name, NullType()), field.dataType)
                for field in right
            }
            return StructType(
                [StructField(name, data_type) for name, data_type in types.items()]
            )
        case (LongType(), DoubleType()) | (DoubleType(), LongType()):
            return DoubleType()
    return left if left == right else VariantType()


def structure_of(value: object) -> DataType:
    """Infer the Spark type of a value returned by ``json.loads``."""
    if isinstance(value, dict):
        return StructType(
            [StructField(name, structure_of(member)) for name, member in value.items()]
        )
    if isinstance(value, list):
        return ArrayType(reduce(widest, map(structure_of, value), NullType()))
    return _SCALAR_TYPES[type(value)]


def to_storable_type(data_type: DataType, fallback: DataType) -> DataType:
    """Make a type storable by replacing ``VARIANT``, ``VOID`` and empty structs with ``fallback``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_storable_type(data_type.elementType, fallback))
    if isinstance(data_type, StructType) and len(data_type):
        return StructType(
            [
                StructField(field.name, to_storable_type(field.dataType, fallback))
                for field in data_type
            ]
        )
    return (
        fallback
        if isinstance(data_type, NullType | VariantType | StructType)
        else data_type
    )


def _rename_fields(
    data_type: DataType, get_names: Callable[[StructType], Sequence[str]]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_fields(data_type.elementType, get_names))
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                name,
                _rename_fields(field.dataType, get_names),
                metadata=build_source_name_metadata(get_source_name(field), name),
            )
            for field, name in zip(data_type, get_names(data_type))
        ]
    )


def with_distinct_names(data_type: DataType) -> DataType:
    """Recursively give fields unique names that are valid in a table, keeping the source names in metadata."""
    return _rename_fields(data_type, lambda struct: make_unique_names(struct.names))


def with_source_names(data_type: DataType) -> DataType:
    """Restore the source field names, reversing ``with_distinct_names``."""
    return _rename_fields(
        data_type, lambda struct: [get_source_name(field) for field in struct]
    )
