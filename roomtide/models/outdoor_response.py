"""Estimate the sensitivity of each room's indoor temperature to the outdoor temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from roomtide.functions.columns import alias_columns
from roomtide.operators.quantiles import grouped_quantiles
from roomtide.operators.readings import (
    is_indoor,
    filter_indoor_outdoor_readings,
    parse_noted_date,
)

MIN_DAYS = 3


def fit_outdoor_regression(readings: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Fit a least-squares regression of indoor on outdoor daily medians for each room.

    Medians make the fit robust to sensor faults. A room needs at least ``min_days`` days with both
    medians, and at least two distinct outdoor medians.
    """
    room_day_keys = ["room_id", "noted_date"]
    valid_readings = parse_noted_date(filter_indoor_outdoor_readings(readings)).dropna(
        subset=room_day_keys
    )
    medians = grouped_quantiles(
        valid_readings.withColumn("indoor", is_indoor()),
        [*room_day_keys, "indoor"],
        "temp",
        {"median": 0.5},
    )
    indoor, median = col("indoor"), col("median")
    paired_medians = medians.groupBy(*room_day_keys).agg(
        *alias_columns(y=F.max(when(indoor, median)), x=F.max(when(~indoor, median)))
    )
    return (
        paired_medians.dropna(subset=["x", "y"])
        .groupBy("room_id")
        .agg(
            *alias_columns(
                n_days=count("*"),
                slope=regr_slope("y", "x"),
                intercept=regr_intercept("y", "x"),
                varies=F.min("x") < F.max("x"),
            )
        )
        .filter((col("n_days") >= min_days) & col("varies"))
        .drop("varies")
    )
