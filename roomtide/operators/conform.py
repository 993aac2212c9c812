"""Conform DataFrames to a target schema's columns, types and length limits."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nullif,
    raise_error,
    substring,
    when,
)
from pyspark.sql.types import StructType, VarcharType

from roomtide.functions.casts import cast_strict
from roomtide.functions.dates import timestamp_literal, utc_now
from roomtide.functions.text import exceeds_length, trim_excess_padding
from roomtide.operators.shaping import with_columns_once


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any of the named columns is missing."""
    existing_cols = set(df.columns)
    missing = [name for name in names if name not in existing_cols]
    if missing:
        raise MissingColumnsError(f"the input lacks the columns {', '.join(missing)}")


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them. Any invalid value fails the job."""
    require_columns(df, schema.names)
    source_types = {field.name: field.dataType for field in df.schema}
    output_cols: list[Column | str] = []
    for field in schema:
        name, dtype = field.name, field.dataType
        if isinstance(dtype, VarcharType):
            length_error = raise_error(
                f"{name} is longer than {dtype.length} characters"
            )
            length_check = when(exceeds_length(name, dtype.length), length_error)
            output_cols.append(
                length_check.otherwise(substring(name, 1, dtype.length)).alias(name)
            )
        elif source_types[name] == dtype:
            output_cols.append(name)
        else:
            # Cast via string to reject lossy conversions a direct cast allows, such as 1.5 to int.
            output_cols.append(cast_strict(col(name).cast("string"), dtype).alias(name))
    return df.select(*output_cols)


def check_schema(
    df: DataFrame,
    schema: StructType,
    parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Like ``conform_schema``, but flag invalid rows instead of failing.

    ``failed_columns`` lists a row's invalid columns alphabetically, or is null if there are none.
    Strings over the length limit are not truncated, and unparseable values become null. ``parsers``
    overrides the strict cast for individual columns. Columns outside the schema pass through.
    """
    require_columns(df, schema.names)
    source_types = {field.name: field.dataType for field in df.schema}
    parsed_cols = {}
    conformed_cols = {}
    failure_conditions = {}
    for field in schema:
        name, dtype = field.name, field.dataType
        if isinstance(dtype, VarcharType):
            conformed_cols[name] = trim_excess_padding(name, dtype.length)
            failure_conditions[name] = exceeds_length(name, dtype.length)
        elif source_types[name] != dtype:
            parser = (parsers or {}).get(name)
            text = col(name).cast("string")
            parsed_cols[f"_{name}"] = (
                parser(text) if parser else cast_strict(text, dtype, "null")
            )
            conformed_cols[name] = col(f"_{name}")
            failure_conditions[name] = conformed_cols[name].isNull() & text.isNotNull()
    failed_columns = concat_ws(
        ",",
        *(when(failure_conditions[name], name) for name in sorted(failure_conditions)),
    )
    checked_df = with_columns_once(df, **parsed_cols) if parsed_cols else df
    checked_df = checked_df.withColumns(
        {**conformed_cols, "failed_columns": failed_columns}
    ).drop(*parsed_cols)
    return checked_df.withColumn("failed_columns", nullif("failed_columns", lit("")))


def add_load_timestamp(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Set ``loaded_at`` to the same timestamp on all rows, defaulting to the current UTC time."""
    return df.withColumn("loaded_at", timestamp_literal(loaded_at or utc_now()))
