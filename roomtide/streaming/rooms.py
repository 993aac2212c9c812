"""Per-room aggregates maintained incrementally from the stream of raw readings.

Late data can update any room or hour, so Spark's state store would grow without bound. The target
table holds the state instead: each micro-batch is aggregated and merged into it exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.columns import alias_columns, make_struct
from roomtide.functions.dates import floor_to_hour
from roomtide.operators.ranking import first_k_rows
from roomtide.operators.readings import (
    filter_indoor_readings,
    is_indoor,
    is_outdoor,
    drop_future_readings,
    filter_indoor_outdoor_readings,
    filter_valid_room_and_time,
)
from roomtide.operators.shaping import union_all
from roomtide.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, columns
from roomtide.storage.scratch import cached
from roomtide.storage.tables import ByHash, ByPeriod, Table
from roomtide.storage.warehouse import Warehouse
from roomtide.streaming.runner import start

ROOM_STATE = Table(
    "room_state",
    columns(
        room_id=TEXT,
        last_at=TIMESTAMP,
        temp=DOUBLE,
        previous_at=TIMESTAMP,
        previous_temp=DOUBLE,
        n_readings=BIGINT,
    ),
    ByHash(("room_id",)),
)
_HOUR_KEY = columns(room_id=TEXT, hour_start=TIMESTAMP)
_HOUR_SUMS = columns(
    n_indoor=BIGINT, n_outdoor=BIGINT, sum_indoor=DOUBLE, sum_outdoor=DOUBLE
)
ROOM_HOURS = Table(
    "room_hours", columns(_HOUR_KEY, _HOUR_SUMS), ByPeriod("hour_start", "day")
)


def _merge_room_state(stored: DataFrame, points: DataFrame) -> DataFrame:
    """Merge a batch's points into the stored state, keeping each room's two latest timestamps."""
    stored_points = array(
        make_struct(at="last_at", temp="temp", n="n_readings"),
        make_struct(at="previous_at", temp="previous_temp", n=lit(0).cast("bigint")),
    )
    points = (
        stored.select("room_id", inline(stored_points))
        .dropna(subset="at")
        .unionByName(points)
    )
    deduplicated = points.groupBy("room_id", "at").agg(F.max("temp").alias("temp"))
    latest = first_k_rows(deduplicated, [desc("at")], 2, ["room_id"])

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(when(col("rank") == rank, col(col_name)))

    return (
        union_all([latest, points.select("room_id", "n")])
        .groupBy("room_id")
        .agg(
            *alias_columns(
                last_at=value_at_rank(1, "at"),
                temp=value_at_rank(1, "temp"),
                previous_at=value_at_rank(2, "at"),
                previous_temp=value_at_rank(2, "temp"),
                n_readings=F.sum("n"),
            )
        )
    )


def maintain_room_state(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each room's latest and previous indoor temperature in ``room_state``.

    Late readings never overwrite newer ones. Readings dated after their arrival time are dropped.
    """

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        points = batch.groupBy("room_id", "at").agg(
            *alias_columns(temp=F.max("temp"), n=count("*"))
        )
        with cached(points):
            warehouse[ROOM_STATE].merge(points, _merge_room_state, batch_id)

    valid_readings = drop_future_readings(
        filter_valid_room_and_time(filter_indoor_readings(readings))
    )
    warehouse[ROOM_STATE].ensure()
    projected = valid_readings.select("room_id", col("noted_at").alias("at"), "temp")
    return start(projected, warehouse, ROOM_STATE.name, write_batch, every)


def _merge_hourly_sums(stored: DataFrame, hours: DataFrame) -> DataFrame:
    sums = (F.sum(col_name).alias(col_name) for col_name in _HOUR_SUMS.names)
    return stored.unionByName(hours).groupBy(*_HOUR_KEY.names).agg(*sums)


def maintain_room_hours(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain indoor and outdoor counts and sums per room and clock hour in ``room_hours``."""

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        hours = batch.groupBy(*_HOUR_KEY.names).agg(
            *alias_columns(n_indoor=count("indoor"), n_outdoor=count("outdoor")),
            *alias_columns(sum_indoor=F.sum("indoor"), sum_outdoor=F.sum("outdoor")),
        )
        with cached(hours):
            warehouse[ROOM_HOURS].merge(hours, _merge_hourly_sums, batch_id)

    projected = filter_valid_room_and_time(
        filter_indoor_outdoor_readings(readings)
    ).select(
        "room_id",
        *alias_columns(
            hour_start=floor_to_hour("noted_at"),
            indoor=when(is_indoor(), col("temp")),
            outdoor=when(is_outdoor(), col("temp")),
        ),
    )
    warehouse[ROOM_HOURS].ensure()
    return start(projected, warehouse, ROOM_HOURS.name, write_batch, every)


def get_hourly_means(warehouse: Warehouse) -> DataFrame:
    """Return indoor and outdoor counts and means per room and hour from ``room_hours``."""
    return (
        warehouse[ROOM_HOURS]
        .read()
        .select(
            *_HOUR_KEY.names,
            "n_indoor",
            "n_outdoor",
            try_divide("sum_indoor", "n_indoor").alias("avg_indoor"),
            try_divide("sum_outdoor", "n_outdoor").alias("avg_outdoor"),
        )
    )
