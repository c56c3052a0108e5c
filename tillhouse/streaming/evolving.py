"""JSON Lines ingestion with schema evolution: columns are added and widened as the source files change."""

import json
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    parse_json,
    to_variant_object,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DataType,
    DoubleType,
    NullType,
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
from tillhouse.operators.columns import (
    column,
    make_unique_names,
    build_source_name_metadata,
    get_source_name,
)
from tillhouse.sources.history import CommitOptions
from tillhouse.sources.json_inference import as_stored, infer_schema
from tillhouse.sources.json_lines import (
    CORRUPT_RECORD,
    RESCUED_DATA,
    FieldReader,
    read_fields,
)
from tillhouse.sources.landing import stream_lines
from tillhouse.sources.storage import Folder
from tillhouse.sources.versioned import BOOKKEEPING, VersionedTable
from tillhouse.streaming.flow import Flow

# Metadata key that records a physical column's source JSON field and the type inferred when the column was added.
_INFERRED_METADATA_KEY = "inferred"


def _get_inferred_type(stored: StructField) -> DataType:
    return StructField.fromJson(
        json.loads(stored.metadata[_INFERRED_METADATA_KEY])
    ).dataType


def _as_json_value(stored: StructField) -> Column:
    """Convert a physical column back to its source JSON value. Whole numbers in a double column become integers."""
    typed_col = column(stored.name).cast(with_source_names(stored.dataType))
    variant_col = documents.extract_value(to_variant_object(array(typed_col)), "$[0]")
    if stored.dataType != DoubleType():
        return variant_col
    return when(
        typed_col == typed_col.try_cast("long"),
        typed_col.try_cast("long").cast("variant"),
    ).otherwise(variant_col)


class JsonLoadFlow(Flow):
    """Ingests each file in a landing folder exactly once, adding ``source_file`` and ``processing_time``.

    ``declared_fields`` have fixed types, and mismatched values go to the rescued data column. Any other field gets a
    column on its first non-null value, including structs and arrays at any depth; older rows read it as null. When
    later values do not fit, the type is widened: structs gain fields, integers become doubles, and ``VARIANT`` is the
    fallback. Widening rewrites no rows. Wider values go to a new physical column, and the columns are coalesced on read.
    """

    def __init__(
        self,
        landing: Folder,
        path: str,
        declared_fields: Mapping[str, FieldReader] | None = None,
    ):
        super().__init__(
            stream_lines(landing).withColumn("processing_time", current_timestamp()),
            path,
        )
        self._declared = dict(declared_fields or {})
        self.table = VersionedTable(
            self.spark, path, read_fields(self.source, self._declared).schema
        )

    def read(self) -> DataFrame:
        """Read the parsed records. Field names that collide, ignoring case, get a numeric suffix."""
        valid_df = self._objects()
        fixed_names = [
            field.name
            for field in self.table.record().schema
            if _INFERRED_METADATA_KEY not in field.metadata
        ]
        inferred_columns = self._inferred_columns()

        def coalesce_physical_columns(source_name: str, name: str) -> Column:
            *narrower_fields, widest_field = inferred_columns[source_name]
            widened_cols = [
                as_stored(_as_json_value(field), widest_field.dataType)
                for field in narrower_fields
            ]
            return coalesce(column(widest_field.name), *widened_cols).alias(
                name, metadata=build_source_name_metadata(source_name, name)
            )

        output_names = make_unique_names(inferred_columns, taken=fixed_names)
        return valid_df.select(
            *map(column, fixed_names),
            *map(coalesce_physical_columns, inferred_columns, output_names),
        ).drop(CORRUPT_RECORD)

    def read_as(self, schema: StructType) -> DataFrame:
        """Read ``schema``'s fields by exact name from stored or rescued data. Missing or mismatched values are null."""
        declared_columns = {
            field.name: [field]
            for field in self.table.record().schema
            if field.name in self._declared
        }
        columns = self._inferred_columns() | declared_columns
        rescued_data = documents.extract_object(parse_json(RESCUED_DATA))

        def extract_field(field: StructField) -> Column:
            values = [
                *map(_as_json_value, columns.get(field.name, [])),
                rescued_data[field.name],
            ]
            return coalesce(
                *(documents.extract_typed(value, field.dataType) for value in values)
            ).alias(field.name)

        return self._objects().select(*map(extract_field, schema))

    def read_corrupt(self) -> DataFrame:
        """Read the lines that could not be parsed as a complete JSON object, along with their source files."""
        return (
            self.table.read()
            .filter(col(CORRUPT_RECORD).isNotNull())
            .select("source_file", CORRUPT_RECORD)
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch, unless it has already been committed."""
        columns = self._columns_for(infer_schema(batch_df, leave_out=self._declared))
        readers = {
            name: partial(as_stored, stored_type=field.dataType)
            for name, field in columns.items()
        }
        parsed_df = read_fields(batch_df, self._declared | readers, stored_as=columns)
        self.table.insert(
            parsed_df, add_columns=True, stamp=CommitOptions(batch_id=batch_id)
        )

    def _objects(self) -> DataFrame:
        return self.table.read().filter(col(CORRUPT_RECORD).isNull())

    def _inferred_columns(self) -> dict[str, list[StructField]]:
        """Map each inferred JSON field to its physical columns, ordered from narrowest to widest."""
        columns = defaultdict(list)
        for field in self.table.record().schema:
            if _INFERRED_METADATA_KEY in field.metadata:
                columns[get_source_name(field)].append(field)
        return dict(columns)

    def _columns_for(self, incoming_schema: StructType) -> dict[str, StructField]:
        """Map each incoming field to its latest physical column if that is wide enough, or otherwise to a new one."""
        existing_columns = {
            name: fields[-1] for name, fields in self._inferred_columns().items()
        }
        columns, widened_types = {}, {}
        for field in incoming_schema:
            current_type = (
                _get_inferred_type(existing_columns[field.name])
                if field.name in existing_columns
                else NullType()
            )
            if (merged_type := widest(current_type, field.dataType)) != current_type:
                widened_types[field.name] = merged_type
            elif field.name in existing_columns:
                columns[field.name] = existing_columns[field.name]
        physical_names = make_unique_names(
            widened_types, taken=[*self.table.record().names, *BOOKKEEPING]
        )
        for (source_name, inferred_type), name in zip(
            widened_types.items(), physical_names
        ):
            metadata = {
                _INFERRED_METADATA_KEY: StructField(source_name, inferred_type).json(),
                **build_source_name_metadata(source_name, name),
            }
            stored_type = with_distinct_names(
                to_storable_type(inferred_type, VariantType())
            )
            columns[source_name] = StructField(name, stored_type, metadata=metadata)
        return columns

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.take)
