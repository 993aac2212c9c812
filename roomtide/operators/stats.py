"""Mergeable temperature statistics.

*Partial stats* are ``n_rows``, ``n_temps``, ``sum_temp``, ``min_temp`` and ``max_temp``. Readings
are pre-aggregated per day, and every rollup, stored table and stream is built from partial stats,
so a skewed room or day is reduced to a few rows before any shuffle. Non-finite temperatures are
ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

from roomtide.functions.columns import ColumnOrName, alias_columns
from roomtide.functions.numbers import finite_or_null, is_finite
from roomtide.operators.shaping import union_labelled
from roomtide.schemas import BIGINT, DOUBLE, columns

PARTIAL_STATS_SCHEMA = columns(
    n_rows=BIGINT, n_temps=BIGINT, sum_temp=DOUBLE, min_temp=DOUBLE, max_temp=DOUBLE
)


def partial_stats_aggs(value_col: str = "temp") -> list[Column]:
    """Return aggregate expressions that compute partial stats from readings."""
    temp = finite_or_null(value_col)
    return alias_columns(
        n_rows=count("*"),
        n_temps=count(temp),
        sum_temp=F.sum(temp),
        min_temp=F.min(temp),
        max_temp=F.max(temp),
    )


def merge_stats_aggs(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions that merge partial stats, per group or over a window."""
    aggs = {
        "n_rows": F.sum("n_rows"),
        "n_temps": F.sum("n_temps"),
        "sum_temp": F.sum("sum_temp"),
        "min_temp": F.min("min_temp"),
        "max_temp": F.max("max_temp"),
    }
    return alias_columns(
        **{
            name: col if window is None else col.over(window)
            for name, col in aggs.items()
        }
    )


def report_metric_columns() -> list[ColumnOrName]:
    """Return ``n_rows``, ``avg_temp``, ``min_temp`` and ``max_temp``, derived from partial stats."""
    return [
        "n_rows",
        try_divide("sum_temp", "n_temps").alias("avg_temp"),
        "min_temp",
        "max_temp",
    ]


def summarise_days(
    daily_stats: DataFrame, keys: Sequence[str] = (), date_col: str = "noted_date"
) -> DataFrame:
    """Roll up partial stats into the report metrics and ``n_days``.

    Expects one row per key and day. Empty input returns no rows.
    """
    totals = daily_stats.groupBy(*keys).agg(
        *merge_stats_aggs(), count(date_col).alias("n_days")
    )
    return totals.filter(F.col("n_rows") > 0).select(
        *keys, *report_metric_columns(), "n_days"
    )


def summary_stats(
    df: DataFrame,
    keys: Sequence[str] = (),
    value_col: str = "temp",
    date_col: str = "noted_date",
) -> DataFrame:
    """Compute the row count, mean, min, max and exact distinct day count, overall or per key."""
    return summarise_days(
        df.groupBy(*keys, date_col).agg(*partial_stats_aggs(value_col)), keys, date_col
    )


def daily_mean(
    df: DataFrame,
    keys: Sequence[str] = (),
    value_col: str = "temp",
    date_col: str = "noted_date",
) -> DataFrame:
    """Compute ``avg_temp`` and ``n_readings`` per key and day.

    Rows with a null key, date or value, or with a non-finite value, are ignored.
    """
    for name in (*keys, date_col):
        df = df.filter(F.col(name).isNotNull())
    return (
        df.filter(is_finite(value_col))
        .groupBy(*keys, date_col)
        .agg(*alias_columns(avg_temp=avg(value_col), n_readings=count("*")))
    )


def audit_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table; an empty table reports 0."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled(counts, "table_name")
