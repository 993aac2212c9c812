"""Daily time series analyses per room, based on stored readings.

Every analysis first aggregates the readings to one row per room and day, so window partition size
is bounded by the number of days, regardless of how many readings a room has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, unix_date, when

from roomtide.functions.columns import alias_columns
from roomtide.functions.numbers import is_finite
from roomtide.operators.filters import RECENT_DAYS
from roomtide.operators.ranking import TIE_DECIMALS, TOP_DAYS, rank_extreme_days
from roomtide.operators.series import fill_gaps, label_consecutive_runs
from roomtide.operators.stats import (
    merge_stats_aggs,
    daily_mean,
    report_metric_columns,
    partial_stats_aggs,
)

ROOM_KEYS = ["location"]
# The longest gap to fill, and the minimum mean temperature of a warm day.
MAX_GAP_DAYS = 7
WARM_TEMP_THRESHOLD = 24.0


def find_extreme_days_per_room(history: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Return each room's ``k`` hottest and coldest days."""
    return rank_extreme_days(daily_mean(history, ROOM_KEYS), k, ROOM_KEYS)


def fill_daily_gaps(history: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Return each room's daily means with short gaps filled. Filled rows have ``n_readings`` of 0."""
    series = fill_gaps(
        daily_mean(history, ROOM_KEYS),
        ROOM_KEYS,
        "noted_date",
        "avg_temp",
        max_gap_days,
    )
    n_readings = when(col("filled"), 0).otherwise(col("n_readings"))
    return series.withColumn("n_readings", n_readings)


def compute_rolling_metrics(
    history: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute report metrics per room and day, over that day and the preceding ``lookback_days``."""
    readings = history.dropna(subset=[*ROOM_KEYS, "noted_date"]).filter(
        is_finite("temp")
    )
    window = (
        Window.partitionBy(*ROOM_KEYS)
        .orderBy(unix_date("noted_date"))
        .rangeBetween(-lookback_days, 0)
    )
    n_days = count("*").over(window).alias("n_days")
    return (
        readings.groupBy(*ROOM_KEYS, "noted_date")
        .agg(*partial_stats_aggs())
        .select(*ROOM_KEYS, "noted_date", *merge_stats_aggs(window), n_days)
        .select(*ROOM_KEYS, "noted_date", *report_metric_columns(), "n_days")
    )


def find_warm_spells(
    history: DataFrame, temp_threshold: float = WARM_TEMP_THRESHOLD
) -> DataFrame:
    """Return each room's runs of consecutive warm days, with the peak day and temperature."""
    warm_days = daily_mean(history, ROOM_KEYS).filter(col("avg_temp") >= temp_threshold)
    temp_desc_key = struct(-F.round("avg_temp", TIE_DECIMALS), "noted_date")
    return (
        label_consecutive_runs(warm_days, ROOM_KEYS, "noted_date")
        .groupBy(*ROOM_KEYS, "run")
        .agg(
            *alias_columns(
                first_day=F.min("noted_date"),
                last_day=F.max("noted_date"),
                n_days=count("*"),
                peak_temp=F.max("avg_temp"),
                peak_day=min_by("noted_date", temp_desc_key),
            )
        )
        .drop("run")
    )
