"""Cleaning steps shared by all jobs that process raw readings.

A raw reading has ``id``, ``room_id``, ``noted_date`` (day-first string), ``temp`` and ``out_in``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roomtide.functions.dates import DAY_FIRST, parse_date, parse_timestamp
from roomtide.functions.numbers import is_finite
from roomtide.functions.text import equals_ignore_case
from roomtide.operators.filters import filter_ignore_case, trim_percentiles
from roomtide.operators.shaping import with_columns_once

# The ``out_in`` values for a room's two probes, matched case-insensitively.
INDOOR = "in"
OUTDOOR = "out"


def is_indoor() -> Column:
    """Return whether a reading comes from the indoor probe."""
    return equals_ignore_case("out_in", INDOOR)


def is_outdoor() -> Column:
    """Return whether a reading comes from the outdoor probe."""
    return equals_ignore_case("out_in", OUTDOOR)


def normalised_side() -> Column:
    """Normalise ``out_in`` to ``in`` or ``out``, or null if it is missing or invalid."""
    return when(is_indoor(), INDOOR).when(is_outdoor(), OUTDOOR)


def noted_day(text: Column | str = "noted_date") -> Column:
    """Parse a reading's timestamp string to a date, or null if it is invalid."""
    return parse_date(text, DAY_FIRST)


def filter_indoor_readings(readings: DataFrame) -> DataFrame:
    """Keep indoor readings with a finite temperature."""
    return filter_ignore_case(readings, "out_in", INDOOR).filter(is_finite("temp"))


def filter_indoor_outdoor_readings(readings: DataFrame) -> DataFrame:
    """Keep indoor and outdoor readings with a finite temperature."""
    return readings.filter((is_indoor() | is_outdoor()) & is_finite("temp"))


def trim_indoor_readings(readings: DataFrame) -> DataFrame:
    """Keep indoor readings within the percentile bounds of all indoor readings, dated or not."""
    return trim_percentiles(filter_indoor_readings(readings), "temp")


def parse_noted_date(readings: DataFrame) -> DataFrame:
    """Replace the ``noted_date`` string with its parsed date."""
    parsed_df = with_columns_once(readings, _day=noted_day())
    return parsed_df.withColumn("noted_date", col("_day")).drop("_day")


def sum_by_day(readings: DataFrame, **exprs: Column) -> DataFrame:
    """Sum each expression per day over the readings with a valid timestamp.

    Many rooms log in the same minute. Pre-aggregating by the raw timestamp string parses each
    distinct string only once, which is about three times as fast on large inputs.
    """
    sums = (F.sum(expr).alias(name) for name, expr in exprs.items())
    partial_sums_df = parse_noted_date(
        readings.groupBy("noted_date").agg(*sums)
    ).dropna(subset="noted_date")
    return partial_sums_df.groupBy("noted_date").agg(
        *(F.sum(name).alias(name) for name in exprs)
    )


def filter_valid_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid timestamp, which is added as ``noted_at``."""
    parsed_df = with_columns_once(readings, noted_at=parse_timestamp("noted_date"))
    return parsed_df.filter(col("noted_at").isNotNull())


def filter_valid_room_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a ``room_id`` and a valid timestamp, which is added as ``noted_at``."""
    return filter_valid_time(readings.filter(col("room_id").isNotNull()))


def drop_future_readings(timestamped_readings: DataFrame) -> DataFrame:
    """Drop readings whose ``noted_at`` is later than ``landed_at`` because of clock skew."""
    return timestamped_readings.filter(col("noted_at") <= col("landed_at"))
