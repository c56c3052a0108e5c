"""Numeric parsing for dirty input. Anything that is not a finite number becomes null."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, shiftrightunsigned, when, xxhash64

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def finite(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a cast, this rejects ``NaN``, ``1d``, hexadecimal and padded text."""
    return when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based equal-width bin of ``value`` within ``low..high``. The last bin includes ``high``."""
    bin_index = floor(lit(float(num_bins)) * (value - low) / (high - low))
    return (
        when(high == low, 0).otherwise(least(bin_index, lit(num_bins - 1))).cast("int")
    )


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) that depends only on the seed and keys.

    Unlike ``rand``, the result is unaffected by partitioning, row order or task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)
