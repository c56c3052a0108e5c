"""String helpers for building keys and mapping codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, create_map, lit


def concat_ws_strict(separator: str, first: Column, *others: Column) -> Column:
    """Concatenate columns as strings with ``separator``. Unlike ``concat_ws``, return null if any input is null."""
    rest = [
        part for column in others for part in (lit(separator), column.cast("string"))
    ]
    return concat(first.cast("string"), *rest)


def translate_code(
    code: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up ``code`` in a small mapping, returning ``default`` for unmapped or null codes."""
    lookup = create_map(*[lit(text) for pair in mapping.items() for text in pair])
    return coalesce(lookup[code], lit(default))
