"""Cluster rooms by their daily temperature profile, independent of mean temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour, when

from roomtide.functions.columns import alias_columns
from roomtide.models.kmeans import kmeans
from roomtide.operators.quantiles import grouped_quantiles
from roomtide.operators.ranking import TIE_DECIMALS
from roomtide.operators.readings import (
    filter_indoor_readings,
    filter_valid_room_and_time,
)
from roomtide.storage.scratch import eager_checkpoint

# Equal-length parts of the day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
DEFAULT_NUM_CLUSTERS = 4


def cluster_heating_profiles(
    readings: DataFrame, k: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return each room's median indoor temperature per day part and its cluster assignment.

    Rooms are clustered on their mean-centred medians. Rooms missing a day part are excluded.
    """
    day_part = floor(hour("noted_at") * len(DAY_PARTS) / 24)
    indoor_readings = filter_valid_room_and_time(
        filter_indoor_readings(readings)
    ).withColumn("part", day_part)
    medians = grouped_quantiles(
        indoor_readings, ["room_id", "part"], "temp", {"median": 0.5}
    )
    pivot_aggs = {
        name: F.max(when(col("part") == index, col("median")))
        for index, name in enumerate(DAY_PARTS)
    }
    profiles = (
        medians.groupBy("room_id")
        .agg(*alias_columns(**pivot_aggs))
        .dropna(subset=DAY_PARTS)
    )

    profile_mean = sum(map(col, DAY_PARTS)) / len(DAY_PARTS)
    features = {
        f"{name}_shape": F.round(col(name) - profile_mean, TIE_DECIMALS)
        for name in DAY_PARTS
    }
    return kmeans(
        eager_checkpoint(profiles.withColumns(features)), list(features), k
    ).drop(*features)
