"""Helpers for dates and timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval, regexp_replace

from roomtide.functions.columns import ColumnOrName, as_column


class DateTimeFormat(NamedTuple):
    """A datetime format: a full-match regex and a replacement that puts its groups in ISO order."""

    pattern: str
    iso_order: str


DAY_FIRST = DateTimeFormat(
    r"(\d\d?)-(\d\d?)-((?!0000)\d{4}) (\d\d?:\d\d?)", "$3-$2-$1 $4"
)
ISO_DATE = DateTimeFormat(r"((?!0000)\d{4}-\d\d?-\d\d?)", "$1")
ISO_TIMESTAMP = DateTimeFormat(
    r"((?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?:\.\d+)?)", "$1"
)


def _to_iso_string(col: ColumnOrName, layout: DateTimeFormat) -> Column:
    # Strings in any other format match the second alternative, which leaves every group empty.
    return regexp_replace(col, rf"(?s)\A(?:{layout.pattern}\z|.*)", layout.iso_order)


def parse_timestamp(col: ColumnOrName, layout: DateTimeFormat = DAY_FIRST) -> Column:
    """Parse a naive timestamp such as ``3-11-2023 7:05``; null if invalid or in another format."""
    return _to_iso_string(col, layout).try_cast("timestamp_ntz")


def parse_date(col: ColumnOrName, layout: DateTimeFormat = ISO_DATE) -> Column:
    """Parse a date or timestamp in the given format and truncate it to a date; null if invalid."""
    return parse_timestamp(col, layout).cast("date")


def timestamp_literal(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would shift ``value`` by the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_minute(col: ColumnOrName) -> Column:
    """Convert a naive timestamp to minutes since the Unix epoch, rounded down."""
    seconds = (as_column(col) - timestamp_literal(date(1970, 1, 1))).cast("bigint")
    return floor(seconds / 60)


def floor_to_hour(col: ColumnOrName) -> Column:
    """Truncate a naive timestamp to the hour."""
    midnight = as_column(col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(col))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def end_of_day(day: date) -> datetime:
    """Return midnight at the start of the following day."""
    return datetime.combine(day + timedelta(days=1), time.min)


def days_before(days: int, as_of: date | None = None) -> date:
    """Return the date ``days`` days before ``as_of``, which defaults to today in UTC."""
    return (as_of or utc_now().date()) - timedelta(days=days)
