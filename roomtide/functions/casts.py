"""String casts with the strictness of a SQL database."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import DataType

from roomtide.functions.columns import ColumnOrName, as_column
from roomtide.functions.dates import ISO_TIMESTAMP, parse_date, parse_timestamp
from roomtide.functions.numbers import parse_double, parse_float, parse_integer
from roomtide.schemas import BIGINT, DATE, DOUBLE, FLOAT, INT, TIMESTAMP

_PARSERS = {
    INT: parse_integer,
    BIGINT: lambda text: parse_integer(text, "bigint"),
    FLOAT: parse_float,
    DOUBLE: parse_double,
    DATE: parse_date,
    TIMESTAMP: lambda text: parse_timestamp(text, ISO_TIMESTAMP),
}


def cast_strict(
    col: ColumnOrName, dtype: DataType, on_error: Literal["fail", "null"] = "fail"
) -> Column:
    """Cast strings to ``dtype``. Invalid values fail the job or become null, per ``on_error``."""
    if on_error not in ("fail", "null"):
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    text = as_column(col)
    value = _PARSERS[dtype](text) if dtype in _PARSERS else text.try_cast(dtype)
    if on_error == "null":
        return value
    cast_error = raise_error(concat(lit(f"not a valid {dtype.simpleString()}: "), text))
    return when(text.isNotNull(), coalesce(value, cast_error))
