"""Serialize rows to JSON strings and parse JSON strings into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    from_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from roomtide.functions.columns import alias_columns
from roomtide.functions.json import (
    AS_JSON,
    JsonReader,
    array_of,
    struct_of,
    read_in_jvm,
    read_in_python,
)
from roomtide.operators.shaping import with_columns_once, union_all
from roomtide.session import configure_session

# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_parsed_document(
    df: DataFrame, reader: JsonReader = AS_JSON, col: str = "body"
) -> DataFrame:
    """Parse a JSON column with ``reader``, adding ``document`` and a ``well_formed`` flag.

    Only strings that the JVM fails to parse fall back to the Python parser.
    """
    configure_session(df.sparkSession)
    jvm_result = F.col("_first_try")
    python_result = F.col("_second_try")
    attempts_df = with_columns_once(df, _first_try=read_in_jvm(col, reader)).withColumn(
        "_second_try", read_in_python(when(jvm_result.isNull(), F.col(col)), reader)
    )
    result = coalesce(jvm_result, python_result)
    parsed_df = with_columns_once(
        attempts_df, well_formed=result.isNotNull(), document=result["value"]
    )
    return parsed_df.drop("_first_try", "_second_try")


def with_json_array(
    df: DataFrame, col: str, key: str | None, element_reader: JsonReader
) -> DataFrame:
    """Add ``elements``: the JSON array under ``key`` (the root if None), or null if absent."""
    if key is None:
        reader = array_of(element_reader)
        elements = F.col("document")
    else:
        reader = struct_of({key: array_of(element_reader)})
        elements = F.col("document")[key]
    return with_parsed_document(df, reader, col).select(
        *df.columns, elements.alias("elements")
    )


def explode_json_array(
    df: DataFrame, col: str, key: str | None, element_reader: JsonReader
) -> DataFrame:
    """Explode the JSON array under ``key``, replacing ``col`` with ``pos`` and ``element``.

    Documents that are malformed or lack the array produce no rows.
    """
    other_cols = [name for name in df.columns if name != col]
    exploded = posexplode("elements").alias("pos", "element")
    return with_json_array(df, col, key, element_reader).select(*other_cols, exploded)


def rows_to_json(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in ``value``, preserving nulls and microseconds."""
    return df.select(to_json(struct("*"), LOSSLESS_JSON_OPTIONS).alias("value"))


def rows_from_json(df: DataFrame, col: str, schema: StructType) -> DataFrame:
    """Replace a column of ``rows_to_json`` output with typed columns; fail on malformed input."""
    decoded = from_json(col, schema, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"})
    other_cols = [name for name in df.columns if name != col]
    return with_columns_once(df, _decoded=decoded).select(*other_cols, "_decoded.*")


def bundle_json_sections(
    sections: Mapping[str, DataFrame],
    keys: Sequence[str],
    required_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Combine several DataFrames into one JSON ``document`` of named arrays per key.

    Each DataFrame has the keys, an ``element`` struct and a ``position`` to sort by. Array lengths
    are returned as ``n_<section>``. A document is a single value built by one task, so choose
    keys granular enough to keep it well under Spark's 2 GB limit. Keys in ``required_keys_df``
    get a document even if all their arrays are empty.
    """
    entries_df = union_all(
        [
            section_df.select(*keys, struct("position", "element").alias(name))
            for name, section_df in sections.items()
        ]
        + ([] if required_keys_df is None else [required_keys_df])
    )
    arrays: dict[str, Column] = {
        name: sort_array(collect_list(name))["element"] for name in sections
    }
    return (
        entries_df.groupBy(*keys)
        .agg(*alias_columns(**arrays))
        .select(
            *keys,
            *(size(name).cast("bigint").alias(f"n_{name}") for name in sections),
            to_json(struct(*sections), LOSSLESS_JSON_OPTIONS).alias("document"),
        )
    )
