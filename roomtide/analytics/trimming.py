"""Impact of percentile trimming on raw readings, and alternative outlier removal methods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from roomtide.functions.columns import alias_columns
from roomtide.functions.dates import timestamp_literal
from roomtide.functions.numbers import finite_or_null
from roomtide.operators.clipping import sigma_clip
from roomtide.operators.filters import (
    TRIM_LOWER,
    TRIM_UPPER,
    Bounds,
    compute_percentile_bounds,
)
from roomtide.operators.quantiles import attach_group_quantiles, quantiles_by_label
from roomtide.operators.ranking import TOP_DAYS, rank_extreme_days
from roomtide.operators.readings import (
    filter_indoor_readings,
    is_indoor,
    is_outdoor,
    trim_indoor_readings,
    noted_day,
    normalised_side,
    filter_indoor_outdoor_readings,
    sum_by_day,
)
from roomtide.operators.shaping import with_columns_once, create_small_df
from roomtide.operators.sketches import build_quantile_sketches, quantile_from_sketch
from roomtide.schemas import BIGINT, DOUBLE, INT, TEXT, columns

PERCENTILES = (0, 1, 5, 25, 50, 75, 95, 99, 100)
# This quantile sketch size gives a rank error of about 0.03%.
SKETCH_SIZE = 10_000


def _bounds_to_literals(bounds: Bounds) -> tuple[Column, Column]:
    return lit(bounds.low).cast("double"), lit(bounds.high).cast("double")


def find_extreme_indoor_days(readings: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Return the ``k`` hottest and coldest days by mean indoor temperature after trimming."""
    daily_totals = sum_by_day(
        trim_indoor_readings(readings), total=col("temp"), n=lit(1)
    )
    return rank_extreme_days(
        daily_totals.select("noted_date", try_divide("total", "n").alias("avg_temp")), k
    )


def compute_percentiles_by_side(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact temperature percentiles for indoor, outdoor and all readings."""
    labelled = readings.select(
        "temp", explode(array(normalised_side(), lit("all"))).alias("side")
    )
    quantiles_by_side = quantiles_by_label(
        labelled.dropna(subset="side"),
        col("side"),
        "temp",
        [pct / 100 for pct in percentiles],
    )
    rows = [
        (side, pct, quantiles.count, temp)
        for side, quantiles in sorted(quantiles_by_side.items())
        for pct, temp in zip(percentiles, quantiles.values)
    ]
    schema = columns(side=TEXT, pct=INT, n_values=BIGINT, temp=DOUBLE)
    return create_small_df(readings.sparkSession, schema, rows)


def find_trimmed_outliers(readings: DataFrame) -> DataFrame:
    """Return indoor readings removed by trimming, with the violated ``bound`` and its ``side``."""
    indoor = filter_indoor_readings(readings)
    low, high = _bounds_to_literals(compute_percentile_bounds(indoor, "temp"))
    is_low = col("temp") < low
    is_high = col("temp") > high
    return indoor.filter(is_low | is_high).select(
        "id",
        "room_id",
        "noted_date",
        "temp",
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, low).otherwise(high).alias("bound"),
    )


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute daily counts and means for indoor (before and after trimming) and outdoor readings."""
    bounds = compute_percentile_bounds(filter_indoor_readings(readings), "temp")
    conditions = {
        "indoor": is_indoor(),
        "kept": is_indoor() & bounds.contain("temp"),
        "outdoor": is_outdoor(),
    }
    counts = {
        f"n_{category}": condition.cast("int")
        for category, condition in conditions.items()
    }
    totals = {
        category: when(condition, col("temp"))
        for category, condition in conditions.items()
    }
    means = (
        try_divide(category, f"n_{category}").alias(f"avg_{category}")
        for category in conditions
    )
    daily_totals = sum_by_day(
        filter_indoor_outdoor_readings(readings), **counts, **totals
    )
    return daily_totals.select("noted_date", *counts, *means)


def compute_cleaning_funnel(readings: DataFrame) -> DataFrame:
    """Count, per room, the raw readings dropped at each cleaning step and those retained."""
    low, high = _bounds_to_literals(
        compute_percentile_bounds(filter_indoor_readings(readings), "temp")
    )
    steps = {
        "n_outdoor": is_outdoor(),
        "n_bad_flag": normalised_side().isNull(),
        "n_no_temp": finite_or_null("temp").isNull(),
        "n_low": col("temp") < low,
        "n_high": col("temp") > high,
        "n_kept_undated": noted_day().isNull(),
        "n_kept_dated": lit(True),
    }
    first_matching_step = coalesce(
        *(when(condition, index) for index, condition in enumerate(steps.values()))
    )
    counts = (
        count_if(col("step") == index).alias(name) for index, name in enumerate(steps)
    )
    return (
        with_columns_once(readings, step=first_matching_step)
        .groupBy("room_id")
        .agg(count("*").alias("n_rows"), *counts)
    )


def trim_per_room(readings: DataFrame) -> DataFrame:
    """Trim by per-room percentiles, and also count each room's readings within the global bounds."""
    indoor = filter_indoor_readings(readings)
    global_bounds = compute_percentile_bounds(indoor, "temp")
    probabilities = {"p5": TRIM_LOWER, "p95": TRIM_UPPER}
    inlier_temp = when(col("value").between(col("p5"), col("p95")), col("value"))
    return (
        attach_group_quantiles(indoor, ["room_id"], "temp", probabilities)
        .groupBy("room_id")
        .agg(
            *alias_columns(
                n_readings=count("*"),
                p5=F.min("p5"),
                p95=F.min("p95"),
                n_kept=count(inlier_temp),
                avg_temp=avg(inlier_temp),
                n_kept_global=count_if(global_bounds.contain("value")),
            )
        )
    )


def sigma_clip_per_room(readings: DataFrame) -> DataFrame:
    """Summarize each room's indoor readings after iterating 3-sigma clipping to convergence."""
    valid_readings = filter_indoor_readings(readings).filter(col("room_id").isNotNull())
    return sigma_clip(valid_readings, ["room_id"], "temp").select(
        "room_id",
        *alias_columns(
            n_readings="n_values",
            n_kept="n_kept",
            n_rounds="n_passes",
            avg_temp="mean",
            min_temp="low",
            max_temp="high",
        ),
    )


def approximate_trim(readings: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimate trim bounds with a single-pass quantile sketch, then compute exact stats within them."""
    indoor = filter_indoor_readings(readings)
    approx_quantiles = build_quantile_sketches(indoor, "temp", sketch_size).select(
        "n_values", quantile_from_sketch(TRIM_LOWER), quantile_from_sketch(TRIM_UPPER)
    )
    n_readings, *estimates = approx_quantiles.first() or [0]
    bounds = Bounds(*estimates)
    low, high = _bounds_to_literals(bounds)
    summary = indoor.filter(bounds.contain("temp")).agg(
        *alias_columns(
            n_readings=lit(n_readings).cast("bigint"),
            p5=low,
            p95=high,
            n_kept=count("*"),
            avg_temp=avg("temp"),
        )
    )
    return summary.filter(col("n_readings") > 0)


def detect_refresh_changes(readings: DataFrame, last_refresh: date) -> DataFrame:
    """Diff the current trimmed readings against the result as of ``last_refresh``.

    Returns ``new`` readings, plus existing ones ``dropped`` or ``admitted`` because the percentile
    bounds shifted.
    """
    indoor = filter_indoor_readings(readings)
    landed_before_refresh = col("landed_at") < timestamp_literal(last_refresh)
    was_included = landed_before_refresh & compute_percentile_bounds(
        indoor.filter(landed_before_refresh), "temp"
    ).contain("temp")
    is_included = compute_percentile_bounds(indoor, "temp").contain("temp")
    change_kind = (
        when(was_included, "dropped")
        .when(landed_before_refresh, "admitted")
        .otherwise("new")
    )
    return indoor.filter(was_included != is_included).select(
        "id",
        "room_id",
        "noted_date",
        "temp",
        "landed_at",
        change_kind.alias("change_kind"),
    )
