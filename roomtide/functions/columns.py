"""Helpers for composing column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    lit,
    nullifzero,
    split,
    struct,
    transform,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(**cols: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for use in ``select``, ``agg`` or ``struct``."""
    return [as_column(col).alias(name) for name, col in cols.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*alias_columns(**fields))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is used."""
    return transform(F.array(value), func)[0]


def find_first_index(
    array: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the zero-based index of the first element matching ``predicate``, or null if none."""
    return (nullifzero(array_position(transform(array, predicate), True)) - 1).cast(
        "int"
    )


def numeric_array_literal(numbers: Sequence[float], dtype: str) -> Column:
    """Build a numeric array literal, sent to the JVM as one string to avoid a call per element."""
    string_array = (
        split(lit(",".join(map(str, numbers))), ",") if len(numbers) else F.array()
    )
    return string_array.cast(f"array<{dtype}>")
