"""Per-key time series operators: as-of joins, gap detection, gap filling and consecutive runs.

Windows here process at most one row per key and day or time bucket, so their size is bounded by
the time range rather than by a key's data volume.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    lead,
    lit,
    make_dt_interval,
    sequence,
    struct,
    unix_date,
    when,
)

from roomtide.functions.columns import alias_columns
from roomtide.functions.dates import epoch_minute, timestamp_literal
from roomtide.operators.lookups import lookup_join


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_minutes: int,
) -> DataFrame:
    """Add ``match``: the key's latest ``right_df`` row at most ``tolerance_minutes`` earlier.

    ``right_df`` may have at most one row per key and minute. Time is split into buckets as long as
    the tolerance, and each bucket collects its own points and those of the previous bucket. Each
    left row therefore joins to one short array, and a hot key is spread across its buckets.
    """
    bucket = floor(epoch_minute(time_col) / max(tolerance_minutes, 1))
    point = struct(
        time_col, *(name for name in right_df.columns if name not in (*keys, time_col))
    )
    buckets_df = (
        right_df.select(
            *keys, *alias_columns(point=point, _slot=explode(array(bucket, bucket + 1)))
        )
        .groupBy(*keys, "_slot")
        .agg(collect_list("point").alias("_points"))
    )
    earliest = col(time_col) - make_dt_interval(mins=lit(tolerance_minutes))
    candidates = F.filter(
        "_points", lambda x: x[time_col].between(earliest, col(time_col))
    )
    joined_df = lookup_join(
        left_df.withColumn("_slot", bucket), buckets_df, [*keys, "_slot"]
    )
    return joined_df.select(*left_df.columns, array_max(candidates).alias("match"))


def find_time_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    threshold_minutes: int,
    end_time: datetime,
) -> DataFrame:
    """Return each key's gaps over the threshold as ``silent_from``, ``silent_to``, ``gap_minutes``.

    A gap still open at ``end_time`` has a null ``silent_to``. No qualifying gap fits inside a time
    bucket as long as the threshold, so only each bucket's first and last timestamps are kept.
    """
    buckets_df = df.groupBy(
        *keys, floor(epoch_minute(time_col) / threshold_minutes).alias("slot")
    ).agg(*alias_columns(first=F.min(time_col), silent_from=F.max(time_col)))
    next_timestamp = lead("first").over(Window.partitionBy(*keys).orderBy("slot"))
    gap_end = coalesce("silent_to", timestamp_literal(end_time))
    return (
        buckets_df.select(*keys, "silent_from", next_timestamp.alias("silent_to"))
        .withColumn("gap_minutes", epoch_minute(gap_end) - epoch_minute("silent_from"))
        .filter(col("gap_minutes") > threshold_minutes)
    )


def fill_gaps(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Add rows, flagged as ``filled``, for gaps of up to ``max_gap_days`` missing days.

    ``value_col`` is linearly interpolated; other columns are forward-filled.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    days_to_next = col("_span")
    offset = col("_step")
    offsets = sequence(
        lit(0), when(days_to_next <= max_gap_days + 1, days_to_next - 1).otherwise(0)
    )
    interpolated = (
        col(value_col) + (col("_next") - col(value_col)) * offset / days_to_next
    )
    return (
        daily_df.withColumns(
            {
                "_span": datediff(lead(date_col).over(window), date_col),
                "_next": lead(value_col).over(window),
            }
        )
        .withColumn("_step", explode(offsets))
        .withColumns(
            {
                date_col: date_add(date_col, offset),
                value_col: when(offset > 0, interpolated).otherwise(col(value_col)),
                "filled": offset > 0,
            }
        )
        .drop("_span", "_next", "_step")
    )


def label_consecutive_runs(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a ``run`` ID for each sequence of consecutive days within a key (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return daily_df.withColumn("run", unix_date(date_col) - row_number)
