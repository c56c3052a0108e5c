"""Helpers for applying vectorized Arrow functions to text columns in slices of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.functions.sharing import with_shared_column
from tillhouse.operators.columns import column
from tillhouse.workspace import make_unique_name

SLICE_LENGTH = 2 << 20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words in input order: word ``i`` is ``vocabulary[codes[i]]``, from text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def to_utf8_bytes(name: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating nulls as empty."""
    return text_or_empty(name).cast("binary")


def with_computed_columns(
    df: DataFrame, ddl: str, compute: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns declared in the ``ddl`` schema string, replacing existing columns with the same names.

    ``compute`` takes one Arrow array per input and returns one sequence per field. It is called on slices where the
    first input has a total length of about ``SLICE_LENGTH``, so its memory usage is independent of the batch size.
    Only the input columns are sent to Python, and downstream filters do not re-evaluate the UDF.
    """
    schema = StructType.fromDDL(ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_slice(arrays: list[pa.Array]) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(*arrays), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_slice([array[part] for array in arrays])
                for part in _iter_slices(arrays[0])
            ]
        )

    result_col = make_unique_name("result")
    computed_df = with_shared_column(
        df, result_col, arrow_udf(compute_batch, schema)(*inputs)
    )
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_LENGTH)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    words_per_text = pc.ascii_split_whitespace(texts)
    words = words_per_text.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(words_per_text).filter(is_non_empty)
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
