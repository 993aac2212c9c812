"""Strict number parsing, range checks and fixed-point formatting."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

from roomtide.functions.columns import ColumnOrName, as_column

# Numeric formats accepted by a SQL database. Spark's own casts also accept "1.5f" and "NaN".
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_finite(col: ColumnOrName) -> Column:
    """Return false for NaN and infinite values, using a range check to allow predicate pushdown."""
    value = as_column(col)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(col), as_column(col))


def in_range(col: ColumnOrName, low: float, high: float) -> Column:
    """Check whether a value is within an inclusive range.

    A zero bound includes both -0.0 and 0.0, which Parquet filters treat as distinct.
    """
    return as_column(col).between(low or -0.0, high or 0.0)


def parse_integer(col: ColumnOrName, dtype: str = "int") -> Column:
    """Parse an optionally signed integer; null if invalid or out of range for ``dtype``."""
    text = as_column(col)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_double(col: ColumnOrName) -> Column:
    """Parse a finite double with optional sign, exponent and surrounding whitespace; else null."""
    text = as_column(col)
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_float(col: ColumnOrName) -> Column:
    """Parse a decimal string as a 4-byte float; null on invalid input, overflow or underflow."""
    text = as_column(col)
    value = text.try_cast("float")
    underflows = (value == 0) & text.rlike(r"\A[^eE]*[1-9]")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(value) & ~underflows, value)


def format_fixed(col: ColumnOrName, digits: int = 2) -> Column:
    """Format to ``digits`` decimal places, rounding the exact binary value half to even."""
    pattern = ("0." + "0" * digits).rstrip(".")
    return call_function("format_number", as_column(col), lit(pattern))
