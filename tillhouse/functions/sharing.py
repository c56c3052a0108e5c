"""Helpers for evaluating an expensive expression only once.

Catalyst inlines an expression at every reference and in every pushed-down filter. For JSON parsing, this multiplies
the cost of the whole query.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def with_shared_column(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing."""
    return df.withColumn(output_col, explode(array(value)))
