"""Adjust daily mean temperatures for the mix of rooms that reported on each day.

Each temperature is modelled as a day effect plus a room effect, and the two are fitted alternately
(backfitting). The fit uses only counts and sums per room and day, which stay partitioned by room
throughout, so each iteration shuffles only one partial sum per task and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from roomtide.functions.columns import alias_columns
from roomtide.functions.numbers import is_finite
from roomtide.storage.scratch import cached, eager_checkpoint

ITERATIONS = 10
# Broadcast the day effects if there are at most this many days.
MAX_BROADCAST_DAYS = 200_000


def compute_adjusted_daily_temps(
    history: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each day's ``n_readings``, raw ``avg_temp`` and fitted effect ``adjusted_temp``."""
    count, total = col("count"), col("total")
    room_day_totals = (
        history.dropna(subset=["location", "noted_date"])
        .filter(is_finite("temp"))
        .groupBy("location", "noted_date")
        .agg(*alias_columns(count=F.count("*"), total=F.sum("temp")))
    )
    room_window = Window.partitionBy("location")
    room_effect = F.sum(total - count * col("adjusted_temp")).over(room_window) / F.sum(
        count
    ).over(room_window)
    daily_aggs = alias_columns(
        n_readings=F.sum(count),
        avg_temp=F.sum(total) / F.sum(count),
        adjusted_temp=F.sum(total - count * col("offset")) / F.sum(count),
    )

    with cached(
        room_day_totals.repartition("location").sortWithinPartitions("location")
    ) as cached_totals:
        daily_df = (
            cached_totals.withColumn("offset", lit(0.0))
            .groupBy("noted_date")
            .agg(*daily_aggs)
        )
        can_broadcast = daily_df.count() <= MAX_BROADCAST_DAYS
        for _ in range(iterations - 1):
            day_effects = daily_df.select("noted_date", "adjusted_temp")
            joined_df = cached_totals.join(
                broadcast(day_effects) if can_broadcast else day_effects, "noted_date"
            )
            daily_df = (
                joined_df.withColumn("offset", room_effect)
                .groupBy("noted_date")
                .agg(*daily_aggs)
            )
        return eager_checkpoint(daily_df)
