"""Split CSV file contents into records and fields in the JVM.

Spark's CSV reader applies one header to a whole directory, and cannot distinguish a short record
from one with empty fields or detect a truncated file. These expressions preserve that information.

Fields are separated by commas and records by LF or CRLF. A field that starts with a double quote
extends to the closing quote and may contain commas, doubled quotes and line breaks; a quote
anywhere else is a literal character. All patterns are possessive, so they run in linear time and
constant stack space regardless of file size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from roomtide.functions.columns import ColumnOrName, as_column

# Field values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_LENIENT_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_CONTENT_PATTERN}'
)
_RECORD_PATTERN = (
    rf"(?!\r?(?:\n|\z)){_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+"
)
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def split_csv_records(col: ColumnOrName) -> Column:
    """Split a file into an array of raw, non-empty record strings, including the header."""
    text = as_column(col)
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 0)


def ends_inside_quotes(csv_record: Column) -> Column:
    """Check for an unterminated quoted field, which can only occur in a file's last record."""
    return ~csv_record.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )


def _unquote(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, rf'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)', n)
        for n in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def csv_fields(csv_record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields."""
    raw_fields = regexp_extract_all(
        concat(csv_record, lit(",")), lit(f"({_CLOSED_FIELD_PATTERN}),")
    )
    return when(csv_record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(csv_record, ",")
    )


def missing_to_null(field: Column) -> Column:
    """Replace values listed in ``NULL_MARKERS`` with null."""
    return when(~field.isin(*NULL_MARKERS), field)
