"""Daily statistics maintained from an append-only stream of stored readings.

The queries keep one aggregate per day in state and emit running totals rather than deltas, so
batch writes are idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_date, window
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.dates import days_before
from roomtide.operators.filters import RECENT_DAYS
from roomtide.operators.ranking import TOP_DAYS, rank_extreme_days
from roomtide.operators.shaping import union_labelled
from roomtide.operators.stats import (
    PARTIAL_STATS_SCHEMA,
    daily_mean,
    summarise_days,
    partial_stats_aggs,
)
from roomtide.schemas import BIGINT, DATE, DOUBLE, INT, columns
from roomtide.storage.tables import ByPeriod, Table
from roomtide.storage.warehouse import Warehouse
from roomtide.streaming.runner import computed_once, start

_RANKED_DAY_SCHEMA = columns(
    day_rank=INT, noted_date=DATE, avg_temp=DOUBLE, n_readings=BIGINT
)

DAILY_STATS = Table(
    "daily_stats",
    columns(columns(noted_date=DATE), PARTIAL_STATS_SCHEMA),
    ByPeriod("noted_date"),
)
LIVE_RANKING_TABLES = {
    kind: Table(f"live_{kind}_days", _RANKED_DAY_SCHEMA)
    for kind in ("hottest", "coldest")
}

_SECONDS_PER_DAY = 24 * 60 * 60
# Only daily aggregates are shuffled, and each state partition writes a file per batch.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def _upsert_days(stored: DataFrame, changed: DataFrame) -> DataFrame:
    return stored.join(changed, "noted_date", "left_anti").unionByName(changed)


def maintain_daily_stats(
    readings: DataFrame,
    warehouse: Warehouse,
    watermark_days: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the days changed by each micro-batch into ``daily_stats``.

    If ``watermark_days`` is set, days that far behind the latest date are evicted from state and
    their late readings are dropped. The watermark is disabled by default because one far-future
    date would make all valid readings late.
    """

    @computed_once
    def write_batch(changed: DataFrame, batch_id: str) -> None:
        warehouse[DAILY_STATS].merge(changed, _upsert_days, batch_id)

    dated_df = readings.filter(col("noted_date").isNotNull())
    if watermark_days is None:
        grouped_by_day = dated_df.groupBy("noted_date")
    else:
        midnight = timestamp_seconds(
            unix_date("noted_date").cast("bigint") * _SECONDS_PER_DAY
        )
        grouped_by_day = (
            dated_df.withColumn("midnight", midnight)
            .withWatermark("midnight", f"{watermark_days} days")
            .groupBy(window("midnight", "1 day"), "noted_date")
        )
    stats_df = grouped_by_day.agg(*partial_stats_aggs()).drop("window")
    warehouse[DAILY_STATS].ensure()
    return start(
        stats_df,
        warehouse,
        DAILY_STATS.name,
        write_batch,
        every,
        "update",
        _SMALL_STATE_SETTINGS,
    )


def get_recent_stats(
    warehouse: Warehouse, days: int = RECENT_DAYS, as_of: date | None = None
) -> DataFrame:
    """Summarise recent ``daily_stats`` per day (scope ``day``) and overall (scope ``recent``)."""
    daily_df = warehouse[DAILY_STATS].read(since=days_before(days, as_of))
    stats_by_scope = {
        "day": summarise_days(daily_df, ["noted_date"]),
        "recent": summarise_days(daily_df),
    }
    return union_labelled(stats_by_scope, "scope")


def maintain_extreme_days(
    readings: DataFrame,
    warehouse: Warehouse,
    k: int = TOP_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the hottest and coldest day rankings after each batch, including late readings."""

    @computed_once
    def write_batch(all_days_df: DataFrame, _: str) -> None:
        ranked_df = rank_extreme_days(all_days_df, k)
        for kind, table in LIVE_RANKING_TABLES.items():
            warehouse[table].replace(ranked_df.filter(col("kind") == kind))

    for table in LIVE_RANKING_TABLES.values():
        warehouse[table].ensure()
    means_df = daily_mean(readings)
    return start(
        means_df,
        warehouse,
        "live_rankings",
        write_batch,
        every,
        "complete",
        _SMALL_STATE_SETTINGS,
    )


def get_live_extreme_days(warehouse: Warehouse) -> DataFrame:
    """Return the union of the live hottest and coldest day rankings, labelled by ``kind``."""
    rankings = {
        kind: warehouse[table].read() for kind, table in LIVE_RANKING_TABLES.items()
    }
    return union_labelled(rankings, "kind")
