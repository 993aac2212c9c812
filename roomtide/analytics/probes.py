"""Detect faults in individual probes that percentile trimming and sigma clipping miss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
)

from roomtide.functions.columns import alias_columns
from roomtide.functions.dates import epoch_minute
from roomtide.operators.readings import (
    normalised_side,
    filter_indoor_outdoor_readings,
    filter_valid_room_and_time,
)

MAX_GAP_MINUTES = 60
MIN_STUCK_MINUTES = 180
_PROBE_KEYS = ("room_id", "side")
_RUN_COLUMNS = (
    "started_at",
    "ended_at",
    "duration_minutes",
    "temp",
    "n_times",
    "n_readings",
)


def detect_stuck_runs(
    readings: DataFrame,
    max_gap: int = MAX_GAP_MINUTES,
    min_duration: int = MIN_STUCK_MINUTES,
) -> DataFrame:
    """Find runs of at least ``min_duration`` minutes in which a probe reported a constant value.

    A run ends at a gap of more than ``max_gap`` minutes or at a timestamp with conflicting values.
    Readings are aggregated to one row per minute and merged into runs within each day first, so the
    window over a probe's full history holds only a few runs per day, regardless of data volume.
    """
    has_single_value = F.min("temp") == F.max("temp")
    minute_readings = (
        filter_valid_room_and_time(filter_indoor_outdoor_readings(readings))
        .groupBy(
            "room_id", *alias_columns(side=normalised_side(), started_at="noted_at")
        )
        .agg(
            *alias_columns(
                temp=when(has_single_value, F.min("temp") + 0.0), n_readings=count("*")
            )
        )
        .withColumns(
            {"ended_at": col("started_at"), "day": col("started_at").cast("date")}
        )
        .withColumns({"n_times": lit(1), "opens": lit(True), "closes": lit(True)})
    )
    duration = epoch_minute("ended_at") - epoch_minute("started_at")
    daily_runs = _merge_adjacent_runs(minute_readings, [*_PROBE_KEYS, "day"], max_gap)
    candidate_runs = daily_runs.filter(
        col("opens") | col("closes") | (duration >= min_duration)
    )
    return (
        _merge_adjacent_runs(candidate_runs, _PROBE_KEYS, max_gap)
        .withColumn("duration_minutes", duration)
        .filter(col("temp").isNotNull() & (col("duration_minutes") >= min_duration))
        .select(*_PROBE_KEYS, *_RUN_COLUMNS)
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge adjacent runs that have the same value.

    ``opens`` and ``closes`` flag whether a run can be merged at its start and end, respectively.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous = lag(struct("temp", "ended_at", "closes")).over(window)
    runs_with_previous = runs.withColumns(
        {"previous": previous, "is_last": lead("started_at").over(window).isNull()}
    )
    is_continuation = (
        col("opens")
        & col("previous.closes")
        & (col("temp") == col("previous.temp"))
        & (epoch_minute("started_at") - epoch_minute("previous.ended_at") <= max_gap)
    )
    return (
        runs_with_previous.withColumn(
            "run", count_if(~is_continuation.eqNullSafe(True)).over(window)
        )
        .groupBy(*keys, "run")
        .agg(
            *alias_columns(
                started_at=F.min("started_at"),
                ended_at=F.max("ended_at"),
                temp=F.min("temp"),
                n_times=F.sum("n_times"),
                n_readings=F.sum("n_readings"),
                opens=bool_or(col("previous").isNull()),
                closes=bool_or("is_last"),
            )
        )
    )
