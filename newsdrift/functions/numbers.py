"""Numeric conversions that never raise. Missing values are null rather than NaN, which Spark sorts highest."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_divide, when

# Stricter than Spark's cast, which also accepts 'NaN', '1d' and hexadecimal notation.
_NUMBER = r"(?i)\A *[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity) *\z"
_LONG_LIMIT = float(2**63)


def parse_number(text: Column) -> Column:
    """Parse decimal notation, scientific notation or infinity as a double; return null for anything else."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def fits_64_bits(number: Column) -> Column:
    """Return whether the number's integer part fits in a `bigint`."""
    return (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT)


def whole_or_zero(number: Column) -> Column:
    """Truncate toward zero to a `bigint`, returning 0 for missing or out-of-range values."""
    return when(fits_64_bits(number), number.try_cast("bigint")).otherwise(0)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def relative_change(start: Column, end: Column) -> Column:
    """Compute the simple return from price `start` to price `end`, or null if `start` is 0."""
    return try_divide(end - start, start)
