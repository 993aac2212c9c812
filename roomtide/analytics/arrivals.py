"""Ingestion metrics for raw readings: duplicates, arrival lag and room name variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    datediff,
    lit,
    lower,
    min_by,
    struct,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    trunc,
    when,
    xxhash64,
)

from roomtide.functions.columns import alias_columns
from roomtide.functions.numbers import is_finite
from roomtide.operators.lookups import lookup_join
from roomtide.operators.readings import drop_future_readings, filter_valid_time
from roomtide.operators.sketches import group_for_partial_merge

# Log2 of the theta sketch's nominal entries; 14 gives a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14


def _with_arrival_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "month_start", trunc(F.col("landed_at").cast("date"), "month")
    )


def estimate_distinct_arrivals(
    readings: DataFrame, lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES
) -> DataFrame:
    """Count rows and estimate distinct ids and rooms per arrival month, plus an ``all`` total.

    The total is the union of the monthly theta sketches. The sketches are exact until they reach
    capacity, and are unaffected by row order or duplicates.
    """
    distinct_cols = {"n_ids": "id", "n_rooms": "room_id"}
    # Hash the values first because theta sketches ignore empty strings.
    hashes = {
        name: when(F.col(col).isNotNull(), xxhash64(col))
        for name, col in distinct_cols.items()
    }
    sketches = group_for_partial_merge(
        _with_arrival_month(readings), ["month_start"]
    ).agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(hashed, lg_nom_entries).alias(name)
            for name, hashed in hashes.items()
        ),
    )
    estimates = sketches.rollup("month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            theta_sketch_estimate(theta_union_agg(name, lg_nom_entries)).alias(name)
            for name in distinct_cols
        ),
    )
    month = substring_index(F.col("month_start").cast("string"), "-", 2)
    month_label = coalesce(month, lit("all")).alias("landed_month")
    return estimates.select(month_label, "n_rows", *distinct_cols)


def compute_arrival_lag_distribution(readings: DataFrame) -> DataFrame:
    """Count readings by arrival month and lag in calendar days from ``noted_at`` to ``landed_at``.

    ``share_covered`` is the cumulative fraction captured by a lookback of ``days_late`` days.
    """
    days_late = datediff(
        F.col("landed_at").cast("date"), F.col("noted_at").cast("date")
    )
    month_window = Window.partitionBy("month_start")
    total = F.sum("n_readings")
    return (
        _with_arrival_month(drop_future_readings(filter_valid_time(readings)))
        .groupBy("month_start", days_late.alias("days_late"))
        .agg(count("*").alias("n_readings"))
        .withColumn(
            "share_covered",
            total.over(month_window.orderBy("days_late")) / total.over(month_window),
        )
    )


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Return ids delivered with conflicting finite temperatures, with their min and max values."""
    return (
        readings.filter(F.col("id").isNotNull() & is_finite("temp"))
        .groupBy("id")
        .agg(
            *alias_columns(
                n_deliveries=count("*"),
                min_temp=F.min("temp"),
                max_temp=F.max("temp"),
                first_landed=F.min("landed_at"),
                last_landed=F.max("landed_at"),
            )
        )
        .filter(F.col("min_temp") < F.col("max_temp"))
    )


def find_room_name_variants(readings: DataFrame) -> DataFrame:
    """Find room names that differ from the most common spelling only in case or surrounding spaces."""
    name_counts = (
        readings.filter(F.col("room_id").isNotNull())
        .groupBy("room_id")
        .agg(count("*").alias("n_rows"))
        .withColumn("folded", lower(trim("room_id")))
    )
    canonical_name = min_by("room_id", struct(-F.col("n_rows"), "room_id")).alias(
        "usual_name"
    )
    return (
        lookup_join(
            name_counts, name_counts.groupBy("folded").agg(canonical_name), ["folded"]
        )
        .filter(F.col("room_id") != F.col("usual_name"))
        .select("room_id", "usual_name", "n_rows")
    )
