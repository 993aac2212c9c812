"""Minute-level time series analyses of raw readings per room."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from roomtide.functions.columns import alias_columns
from roomtide.functions.dates import parse_timestamp
from roomtide.operators.readings import (
    is_indoor,
    is_outdoor,
    drop_future_readings,
    filter_indoor_outdoor_readings,
    filter_valid_room_and_time,
)
from roomtide.operators.series import asof_join, find_time_gaps

# The maximum age of an outdoor reading in the as-of join, and the gap threshold for an outage.
OUTDOOR_TOLERANCE_MINUTES = 60
OUTAGE_MINUTES = 24 * 60


def reading_times(readings: DataFrame) -> DataFrame:
    """Return each reading's time as a raw string, timestamp, date and ISO date string."""
    day = col("noted_at").cast("date")
    return readings.select(
        "id", "noted_date", parse_timestamp("noted_date").alias("noted_at")
    ).withColumns({"noted_day": day, "day_text": day.cast("string")})


def with_outdoor_temp(
    readings: DataFrame, tolerance_minutes: int = OUTDOOR_TOLERANCE_MINUTES
) -> DataFrame:
    """As-of join each indoor reading to its room's latest outdoor timestamp and mean temperature."""
    valid_readings = filter_valid_room_and_time(
        filter_indoor_outdoor_readings(readings)
    )
    indoor = valid_readings.filter(is_indoor()).select(
        "id", "room_id", "noted_at", "temp"
    )
    outdoor = (
        valid_readings.filter(is_outdoor())
        .groupBy("room_id", "noted_at")
        .agg(avg("temp").alias("temp"))
    )
    joined = asof_join(indoor, outdoor, ["room_id"], "noted_at", tolerance_minutes)
    return joined.select(
        *indoor.columns,
        *alias_columns(outdoor_at="match.noted_at", outdoor_temp="match.temp")
    )


def detect_outages(
    readings: DataFrame, as_of: datetime, threshold_minutes: int = OUTAGE_MINUTES
) -> DataFrame:
    """Find gaps longer than ``threshold_minutes`` in each room's readings, up to ``as_of``."""
    valid_readings = drop_future_readings(filter_valid_room_and_time(readings))
    return find_time_gaps(
        valid_readings, ["room_id"], "noted_at", threshold_minutes, as_of
    )
