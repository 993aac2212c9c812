"""Read CSV files whose headers differ from file to file.

The input is one row per file with its text in ``body``: a table of landed files, or a directory
read by ``roomtide.sources.files.read_documents``. The other columns identify the file and are
passed through.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    get,
    lit,
    posexplode_outer,
    size,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from roomtide.functions.casts import cast_strict
from roomtide.functions.columns import alias_columns
from roomtide.functions.csv import (
    csv_fields,
    split_csv_records,
    ends_inside_quotes,
    missing_to_null,
)
from roomtide.operators.shaping import with_columns_once
from roomtide.schemas import RAW_READING_SCHEMA, TEXT

# Maps each target column to its header name in a sensor export.
SENSOR_HEADER = {
    "id": "id",
    "room_id": "room_id/id",
    "noted_date": "noted_date",
    "temp": "temp",
    "out_in": "out/in",
}


def split_csv(
    files: DataFrame, required_headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode CSV files into one row per data record.

    ``body`` is replaced by ``status`` (``empty``, ``cut_off``, ``bad_header`` or ``ok``),
    ``header_line``, the parsed ``header``, and ``record`` with its 1-based ``record_no`` and its
    ``fields``. Only ``ok`` files have records; a file with none yields one row with a null
    ``record``. For each column in ``required_headers``, ``<column>_at`` is its 0-based index in
    the header.
    """
    required_headers = required_headers or {}
    records = col("_records")
    with_header = with_columns_once(
        with_columns_once(files, _records=split_csv_records("body")).drop("body"),
        header_line=get(records, 0),
        header=csv_fields(get(records, 0)),
    )
    positions = {
        f"{column}_at": (array_position("header", name) - 1).cast("int")
        for column, name in required_headers.items()
    }
    status = (
        when(col("header").isNull(), "empty")
        .when(ends_inside_quotes(try_element_at(records, lit(-1))), "cut_off")
        .when(array_contains(array(lit(0), *positions.values()), -1), "bad_header")
        .otherwise("ok")
    )
    data_records = when(col("status") == "ok", F.slice(records, 2, size(records)))
    exploded = (
        with_columns_once(with_header, status=status, **positions)
        .select("*", posexplode_outer(data_records).alias("record_no", "record"))
        .withColumn("record_no", col("record_no").cast("bigint") + 1)
        .drop("_records")
    )
    return with_columns_once(exploded, fields=csv_fields(col("record")))


def parse_csv(
    files: DataFrame, schema: StructType, header: Mapping[str, str]
) -> DataFrame:
    """Parse CSV records into typed columns, resolving each column by its ``header`` name.

    Adds the schema's columns to the output of ``split_csv``. Missing-value markers and fields
    absent from a short record become null. ``reason`` is null for a valid record; otherwise it is
    the status of an unreadable file, ``surplus_fields``, or ``bad_<column>`` for a failed cast.
    """
    values = {}
    reason = when(col("status") != "ok", col("status"))
    reason = reason.when(size("fields") > size("header"), "surplus_fields")
    for field in schema:
        text = missing_to_null(get("fields", f"{field.name}_at"))
        if field.dataType == TEXT:
            values[field.name] = text
        else:
            values[field.name] = cast_strict(text, field.dataType, on_error="null")
            reason = reason.when(
                text.isNotNull() & col(field.name).isNull(), f"bad_{field.name}"
            )
    return with_columns_once(split_csv(files, header), **values).select(
        "*", *alias_columns(reason=reason)
    )


def parse_sensor_csv(files: DataFrame) -> DataFrame:
    """Parse sensor exports with the raw reading schema; see ``parse_csv``."""
    return parse_csv(files, RAW_READING_SCHEMA, SENSOR_HEADER)
