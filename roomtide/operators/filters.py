"""Filter rows by flag, percentile or time range."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roomtide.functions.dates import days_before, timestamp_literal
from roomtide.functions.numbers import in_range
from roomtide.functions.text import equals_ignore_case
from roomtide.operators.quantiles import exact_quantiles

# Default lower and upper quantiles for percentile trimming.
TRIM_LOWER = 0.05
TRIM_UPPER = 0.95
# Default lookback window for recent readings, in days.
RECENT_DAYS = 7


class Bounds(NamedTuple):
    """An inclusive range. For empty input, both bounds are None and no value matches."""

    low: float | None = None
    high: float | None = None

    def contain(self, col: str) -> Column:
        """Return a predicate that checks whether the column's value is within the bounds."""
        return lit(False) if self.low is None else in_range(col, self.low, self.high)


def filter_ignore_case(df: DataFrame, col: str, value: str = "in") -> DataFrame:
    """Keep rows where ``col`` equals ``value``, ignoring case. Text is not trimmed or modified."""
    return df.filter(equals_ignore_case(col, value))


def compute_percentile_bounds(
    df: DataFrame, col: str, lower: float = TRIM_LOWER, upper: float = TRIM_UPPER
) -> Bounds:
    """Return the exact ``lower`` and ``upper`` quantiles of a column's finite values."""
    return Bounds(*(exact_quantiles(df, col, [lower, upper]) or ()))


def trim_percentiles(
    df: DataFrame, col: str, lower: float = TRIM_LOWER, upper: float = TRIM_UPPER
) -> DataFrame:
    """Drop rows where ``col`` is null, non-finite or outside the exact percentile bounds.

    The bounds are computed eagerly and inlined as literals, which avoids a join and allows
    predicate pushdown to the scan.
    """
    return df.filter(compute_percentile_bounds(df, col, lower, upper).contain(col))


def filter_recent_days(
    df: DataFrame, col: str, days: int = RECENT_DAYS, as_of: date | None = None
) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``days``, including future dates. Drop nulls."""
    return df.filter(F.col(col) >= days_before(days, as_of))


def filter_time_range(
    df: DataFrame, col: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows from ``start`` (inclusive) to ``end`` (exclusive). Both bounds are optional."""
    if start is not None:
        df = df.filter(F.col(col) >= timestamp_literal(start))
    if end is not None:
        df = df.filter(F.col(col) < timestamp_literal(end))
    return df
