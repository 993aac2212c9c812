"""Rollups and point-in-time reports over stored readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    months_between,
    sequence,
    transform,
    trunc,
    when,
)

from roomtide.functions.columns import alias_columns
from roomtide.operators.filters import RECENT_DAYS
from roomtide.operators.shaping import union_labelled
from roomtide.operators.stats import (
    merge_stats_aggs,
    summarise_days,
    partial_stats_aggs,
)


def rollup(history: DataFrame) -> DataFrame:
    """Aggregate the report metrics by room and month, by room, by month and overall."""
    room_daily_stats = (
        history.groupBy("location", "noted_date")
        .agg(*partial_stats_aggs())
        .withColumn("month_start", trunc("noted_date", "month"))
    )
    daily_stats = room_daily_stats.groupBy("month_start", "noted_date").agg(
        *merge_stats_aggs()
    )
    grains = {
        "location_month": summarise_days(room_daily_stats, ["location", "month_start"]),
        "location": summarise_days(room_daily_stats, ["location"]),
        "month": summarise_days(daily_stats, ["month_start"]),
        "total": summarise_days(daily_stats),
    }
    return union_labelled(grains, "grain")


def _get_latest_load_date(history: DataFrame) -> Column:
    (latest_date,) = history.agg(F.max("loaded_at").cast("date")).first()
    return lit(latest_date).cast("date")


def _build_point_in_time_reports(
    history: DataFrame, date_col: str, report_dates: Column
) -> DataFrame:
    """Build one report per date. ``report_dates`` lists the dates whose reports include each row.

    Rows are pre-aggregated by ``load_day`` and ``noted_date``, so the explode scales with the
    number of dates rather than the number of readings.
    """
    load_day = col("loaded_at").cast("date").alias("load_day")
    stats = (
        history.groupBy(load_day, "noted_date")
        .agg(*partial_stats_aggs())
        .withColumn(date_col, explode(report_dates))
    )
    return summarise_days(
        stats.groupBy(date_col, "noted_date").agg(*merge_stats_aggs()), [date_col]
    )


def build_monthly_reports(history: DataFrame) -> DataFrame:
    """Compute the full-history metrics as of each month end since the first load."""
    first_month = trunc("load_day", "month")
    last_month = trunc(_get_latest_load_date(history), "month")
    offsets = sequence(lit(0), months_between(last_month, first_month).cast("int"))
    months = transform(offsets, lambda n: add_months(first_month, n))
    return _build_point_in_time_reports(history, "month_start", months)


def build_daily_recent_reports(
    history: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute the lookback-window metrics for each past run date, using only data loaded by then."""
    last_run_date = least(
        date_add("noted_date", lookback_days), _get_latest_load_date(history)
    )
    max_offset = datediff(last_run_date, "load_day")
    offsets = when(max_offset >= 0, sequence(lit(0), max_offset))
    run_dates = transform(offsets, lambda n: date_add("load_day", n))
    return _build_point_in_time_reports(
        history.filter(col("noted_date").isNotNull()), "run_date", run_dates
    )


def find_unextracted_readings(
    history: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return the ``undated`` or ``late`` readings missed by every daily extract of recent rows."""
    is_undated = col("noted_date").isNull()
    days_late = datediff(col("loaded_at").cast("date"), "noted_date")
    return history.filter(is_undated | (days_late > lookback_days)).select(
        "id",
        "device_id",
        "location",
        "noted_date",
        "loaded_at",
        *alias_columns(
            days_late=days_late, reason=when(is_undated, "undated").otherwise("late")
        ),
    )
