"""Daily statistics that are finalised after an allowed lateness period.

A watermark would silently drop late rows, and a single bad timestamp could close every day.
Days are instead closed based on the feed's load timestamps, and excluded rows are quarantined with
a reason. The only state is the stored partial aggregates for the few days that are still open.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.columns import alias_columns
from roomtide.operators.stats import (
    PARTIAL_STATS_SCHEMA,
    merge_stats_aggs,
    report_metric_columns,
    partial_stats_aggs,
)
from roomtide.schemas import DATE, READING_HISTORY_SCHEMA, TEXT, columns
from roomtide.storage.tables import ByLoad, ByPeriod, Table
from roomtide.storage.warehouse import Warehouse
from roomtide.streaming.runner import start

TIMELY_STATS = Table(
    "timely_daily_stats",
    columns(columns(noted_date=DATE), PARTIAL_STATS_SCHEMA, last_load_day=DATE),
    ByPeriod("noted_date"),
)
UNTIMELY_READINGS = Table(
    "untimely_readings", columns(READING_HISTORY_SCHEMA, reason=TEXT), ByLoad()
)

# Allowed lateness: the maximum number of days between a reading's event date and load date.
CLOSE_AFTER_DAYS = 8


def _max_load_day(warehouse: Warehouse) -> Column:
    """Return the latest load date among the readings aggregated so far."""
    (max_load_date,) = (
        warehouse[TIMELY_STATS].read().agg(F.max("last_load_day")).first()
    )
    return lit(max_load_date).cast("date")


def _merge_daily_stats(stored: DataFrame, readings: DataFrame) -> DataFrame:
    batch_load_date = F.max("loaded_at").cast("date").alias("last_load_day")
    batch_stats_df = readings.groupBy("noted_date").agg(
        *partial_stats_aggs(), batch_load_date
    )
    max_load_date = F.max("last_load_day").alias("last_load_day")
    return (
        stored.unionByName(batch_stats_df)
        .groupBy("noted_date")
        .agg(*merge_stats_aggs(), max_load_date)
    )


def maintain_timely_stats(
    readings: DataFrame,
    warehouse: Warehouse,
    close_after_days: int = CLOSE_AFTER_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate readings into ``timely_daily_stats`` or quarantine them in ``untimely_readings``.

    Rejection reasons are ``undated``, ``future`` (dated after the load) and ``late`` (day already
    closed). Results are independent of batch boundaries if input arrives in ``loaded_at`` order.
    """
    stats_table = warehouse[TIMELY_STATS]
    rejected_table = warehouse[UNTIMELY_READINGS]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if stats_table.has_merged(batch_id):
            return
        event_date = col("noted_date")
        load_date = col("loaded_at").cast("date")
        lateness_days = datediff(
            greatest(load_date, _max_load_day(warehouse)), event_date
        )
        reason = (
            when(event_date.isNull(), "undated")
            .when(event_date > load_date, "future")
            .when(lateness_days > close_after_days, "late")
        )
        rejected_table.append(
            batch_df.withColumn("reason", reason).filter(reason.isNotNull()), batch_id
        )
        stats_table.merge(
            batch_df.filter(reason.isNull()), _merge_daily_stats, batch_id
        )

    stats_table.ensure()
    rejected_table.ensure()
    return start(readings, warehouse, TIMELY_STATS.name, write_batch, every)


def read_timely_stats(
    warehouse: Warehouse, close_after_days: int = CLOSE_AFTER_DAYS
) -> DataFrame:
    """Return each day's statistics, rejected row count and ``closed`` flag."""
    rejected_counts_df = (
        warehouse[UNTIMELY_READINGS].read().groupBy("noted_date").count()
    )
    is_closed = datediff(_max_load_day(warehouse), "noted_date") > close_after_days
    return (
        warehouse[TIMELY_STATS]
        .read()
        .join(rejected_counts_df, "noted_date", "full")
        .withColumn("n_rows", zeroifnull("n_rows"))
        .select(
            "noted_date",
            *report_metric_columns(),
            *alias_columns(n_set_aside=zeroifnull("count"), closed=is_closed)
        )
    )
