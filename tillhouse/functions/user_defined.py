"""Helpers for SQL and Python user-defined functions (UDFs)."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier


def define_sql_function(
    spark: SparkSession, name: str, parameters: str, body: str
) -> None:
    """Create or replace a SQL function. Catalyst inlines its body, so calls add no overhead.

    A database-qualified name creates a persistent function; an unqualified name creates a session-scoped one.
    """
    modifier = "" if "." in name else "TEMPORARY"
    spark.sql(
        f"CREATE OR REPLACE {modifier} FUNCTION {name}({parameters}) RETURN {body}"
    )


def define_color_functions(spark: SparkSession) -> None:
    """Define ``blue()`` and ``to_hex(shade)``, which clamps to 0..255 and returns two hex digits (``00`` for null)."""
    define_sql_function(spark, "blue", "", "'0000FF'")
    define_sql_function(
        spark,
        "to_hex",
        "shade INT",
        "right(hex(256 + least(greatest(shade, 0), 255)), 2)",
    )


def define_lookup_function(
    spark: SparkSession, name: str, table: str, key: str, value: str
) -> None:
    """Define ``name(key)``, which returns the minimum non-null ``value`` for that key in ``table``, or null.

    Spark plans the calls as one aggregation and one left join, so duplicate keys never cause fan-out. The null-safe
    comparison forces a separate shuffle for that join, which adaptive query execution needs to split a skewed key.
    """
    key_type = spark.table(table).schema[key].dataType.simpleString()
    key = identifier(key)
    body = f"SELECT min({identifier(value)}) FROM {table} WHERE {key} <=> wanted_key AND {key} IS NOT NULL"
    define_sql_function(spark, name, f"wanted_key {key_type}", body)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def with_python_column(
    df: DataFrame,
    output_col: str,
    func: Callable,
    return_type: str,
    *input_cols: Column | str,
    deterministic: bool = True,
) -> DataFrame:
    """Add the column ``func(*input_cols)`` using a UDF, for Python-only logic. Inputs are sent in Arrow batches.

    Pass ``deterministic=False`` if ``func`` generates random values, or Spark may call it several times per row.
    """
    if (getattr(func, "__module__", None) or "").startswith("tillhouse."):
        register_pickle_by_value(func.__module__)
    udf = F.udf(func, return_type, useArrow=bool(input_cols))
    if not deterministic:
        udf = udf.asNondeterministic()
    return df.withColumn(output_col, udf(*input_cols))
