"""Lossless export and import of ordered JSON Lines and XML."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from roomtide.functions.columns import ColumnOrName, alias_columns
from roomtide.operators.conform import conform_schema
from roomtide.operators.json_rows import rows_from_json, rows_to_json
from roomtide.operators.numbering import assign_ids_by_block
from roomtide.schemas import TEXT, columns
from roomtide.sources.files import scan_xml

# XML files are not splittable, so each file is read by a single task.
ROWS_PER_XML_FILE = 50_000
# Spark pads part numbers to five digits, so file names sort incorrectly beyond this limit.
_MAX_FILES = 100_000
# Strings that are invalid in XML 1.0 or altered on read: empty, padded or with control characters.
_XML_UNSAFE_PATTERN = r"\A\z|\A\s|\s\z|\A\p{javaWhitespace}|[\x00-\x1F\uFFFE\uFFFF]"
_HEX_COLUMN_TEMPLATE = "{}_hex"


def export_json_lines(
    df: DataFrame,
    path: str,
    column_names: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> None:
    """Write the given columns to a new directory, globally sorted when read in file name order."""
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_FILES:
        sorted_df = df.repartitionByRange(_MAX_FILES, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        sorted_df = df.orderBy(*order_by)
    rows_to_json(sorted_df.select(*column_names)).write.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export, adding the global line number as ``line_no``."""
    offset = lpad(col("_metadata.file_block_start").cast("string"), 20, "0")
    split_key = concat_ws(" ", "_metadata.file_name", offset)
    return rows_from_json(
        assign_ids_by_block(spark.read.text(path), split_key, "line_no"),
        "value",
        schema,
    )


def export_xml(
    df: DataFrame,
    path: str,
    root_tag: str,
    row_tag: str,
    rows_per_file: int = ROWS_PER_XML_FILE,
) -> None:
    """Write XML to a new directory, with one element per row and one child per non-null value.

    Strings that would not round-trip are written to ``<column>_hex`` as hex-encoded UTF-8.
    Files are capped at ``rows_per_file`` rows so that large exports can be read in parallel.
    """
    xml_columns = {}
    for name in df.columns:
        text = col(name).cast("string")
        xml_columns[name] = when(~text.rlike(_XML_UNSAFE_PATTERN), text)
        encoded = concat(lit("x"), F.hex(text))
        xml_columns[_HEX_COLUMN_TEMPLATE.format(name)] = when(
            text.rlike(_XML_UNSAFE_PATTERN), encoded
        )
    writer = df.select(*alias_columns(**xml_columns)).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.save(path, "xml", rootTag=root_tag, rowTag=row_tag)


def read_xml(
    spark: SparkSession, path: str, row_tag: str, schema: StructType
) -> DataFrame:
    """Read an XML export. Malformed records and type mismatches fail the job."""

    def decode_column(name: str) -> Column:
        return coalesce(
            name,
            unhex(substr(_HEX_COLUMN_TEMPLATE.format(name), lit(2))).cast("string"),
        )

    xml_schema = columns(
        **dict.fromkeys(
            [*schema.names, *map(_HEX_COLUMN_TEMPLATE.format, schema.names)], TEXT
        )
    )
    raw_df = scan_xml(spark, path, row_tag, xml_schema)
    decoded_df = raw_df.select(
        *(decode_column(name).alias(name) for name in schema.names)
    )
    return conform_schema(decoded_df, schema)
