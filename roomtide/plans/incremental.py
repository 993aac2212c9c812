"""Incremental jobs that merge new readings or edits into existing tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from roomtide.functions.columns import alias_columns
from roomtide.operators.conform import add_load_timestamp
from roomtide.operators.filters import (
    RECENT_DAYS,
    filter_recent_days,
    filter_time_range,
)
from roomtide.operators.lookups import salted_join
from roomtide.operators.ranking import latest_per_key
from roomtide.operators.stats import (
    PARTIAL_STATS_SCHEMA,
    merge_stats_aggs,
    report_metric_columns,
    partial_stats_aggs,
)
from roomtide.schemas import (
    BIGINT,
    DATE,
    INT,
    READING_CORRECTIONS_SCHEMA,
    READING_HISTORY_SCHEMA,
    SENSOR_READINGS_SCHEMA,
    TEXT,
    columns,
)
from roomtide.storage.tables import ByPeriod, Table, quarantine_table
from roomtide.storage.warehouse import Warehouse

READINGS_LATEST = Table(
    "readings_latest", SENSOR_READINGS_SCHEMA, ByPeriod("landed_at", "day")
)
READINGS_WITHOUT_ID = quarantine_table(READINGS_LATEST.name, SENSOR_READINGS_SCHEMA)
READINGS_CORRECTED = Table(
    "readings_corrected", columns(READING_HISTORY_SCHEMA, n_edits=BIGINT)
)
UNMATCHED_EDITS = quarantine_table(
    READINGS_CORRECTED.name, READING_CORRECTIONS_SCHEMA, layout=None
)
READINGS_MIRROR = Table(
    "readings_mirror",
    columns(READING_HISTORY_SCHEMA, last_synced=DATE),
    ByPeriod("noted_date", "day"),
)
ROOM_DAILY_STATS = Table(
    "room_daily_stats",
    columns(
        columns(location=TEXT, noted_date=DATE),
        PARTIAL_STATS_SCHEMA,
        last_increment=INT,
    ),
    ByPeriod("noted_date", "day"),
)

# Sort order for picking a reading's latest version. Columns after the first are only
# tie-breakers that keep the result deterministic.
_VERSION_ORDER = ("landed_at", "temp", "room_id", "noted_date", "out_in")


def upsert_readings(
    batch: DataFrame, warehouse: Warehouse, loaded_at: datetime, batch_id: str
) -> None:
    """Upsert raw readings into ``readings_latest``, keeping the latest version of each id.

    The upsert is idempotent, and batches may arrive in any order. Readings without an id are
    quarantined. Only the daily partitions that gain or lose a reading are rewritten.
    """

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_per_key(existing.unionByName(incoming), ["id"], _VERSION_ORDER)

    batch = batch.select(*SENSOR_READINGS_SCHEMA.names)
    has_id = col("id").isNotNull()
    null_id_rows = batch.filter(~has_id).withColumn("reason", lit("no_id"))
    warehouse[READINGS_WITHOUT_ID].append(
        add_load_timestamp(null_id_rows, loaded_at), batch_id
    )
    warehouse[READINGS_LATEST].merge(
        batch.filter(has_id), merge_latest, moving_key=["id"]
    )


def apply_edits(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply manual edits, using the latest non-null value for each column.

    Withdrawn rows are dropped regardless of later edits. ``n_edits`` counts a row's edits, which
    are aggregated to one row per id before the join.
    """

    def latest_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), struct("edited_at", "edit_id")))

    edits_by_id = edits.groupBy("id").agg(
        *alias_columns(
            new_date=latest_non_null("noted_date"),
            new_temp=latest_non_null("temp"),
            withdrawn=bool_or("withdrawn"),
            n_edits=count("*"),
        )
    )
    return (
        history.select(*READING_HISTORY_SCHEMA.names)
        .join(edits_by_id, "id", "left")
        .filter(~col("withdrawn").eqNullSafe(True))
        .withColumns(
            {
                "noted_date": coalesce("new_date", "noted_date"),
                "temp": coalesce("new_temp", "temp"),
                "n_edits": zeroifnull("n_edits"),
            }
        )
        .select(*READINGS_CORRECTED.schema.names)
    )


def apply_corrections(
    history: DataFrame, edits: DataFrame, warehouse: Warehouse, loaded_at: datetime
) -> None:
    """Rebuild ``readings_corrected`` by applying all edits, and quarantine unmatched edits."""
    unknown_ids = edits.select("id").distinct().join(history, "id", "left_anti")
    unmatched = salted_join(
        edits, unknown_ids, ["id"], salt_by=["edit_id"], how="left_semi"
    )
    reason = when(col("id").isNull(), "no_id").otherwise("unknown_id")
    warehouse[UNMATCHED_EDITS].replace(
        add_load_timestamp(unmatched.withColumn("reason", reason), loaded_at)
    )
    warehouse[READINGS_CORRECTED].replace(apply_edits(history, edits))


def seed_mirror(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``readings_mirror`` with a full copy of the history."""
    null_date = lit(None).cast("date")
    warehouse[READINGS_MIRROR].replace(history.withColumn("last_synced", null_date))


def sync_mirror(
    history: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    lookback_days: int = RECENT_DAYS,
) -> None:
    """Upsert the recent rows loaded up to ``run_date`` into ``readings_mirror``, by id.

    Successive extracts overlap; only the daily partitions in the current extract are rewritten.
    This assumes an append-only history, so that an existing row never changes its date.
    """

    def merge_last_synced(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_per_key(existing.unionByName(incoming), ["id"], ["last_synced"])

    loaded = filter_time_range(history, "loaded_at", end=run_date + timedelta(days=1))
    extract = filter_recent_days(loaded, "noted_date", lookback_days, run_date).select(
        *READING_HISTORY_SCHEMA.names, lit(run_date).alias("last_synced")
    )
    warehouse[READINGS_MIRROR].merge(extract, merge_last_synced)


def _merge_increment(history: DataFrame, warehouse: Warehouse, increment: dict) -> None:
    keys = ["location", "noted_date"]

    def merge_stats(existing: DataFrame, readings: DataFrame) -> DataFrame:
        partial_stats = readings.groupBy(*keys).agg(
            *partial_stats_aggs(), lit(increment["number"]).alias("last_increment")
        )
        last_increment = F.max("last_increment").alias("last_increment")
        return (
            existing.unionByName(partial_stats)
            .groupBy(*keys)
            .agg(*merge_stats_aggs(), last_increment)
        )

    start, end = (
        bound and datetime.fromisoformat(bound) for bound in increment["range"]
    )
    readings = filter_time_range(history, "loaded_at", start, end).dropna(subset=keys)
    warehouse[ROOM_DAILY_STATS].merge(
        readings, merge_stats, f"increment-{increment['number']}"
    )


def refresh_daily_stats(
    history: DataFrame, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Update ``room_daily_stats`` with the rows loaded since the last refresh and before ``until``.

    By default, all new rows are included. Each increment's range is checkpointed before the merge,
    so an interrupted refresh resumes with the same rows and never double-counts them.
    """
    warehouse[ROOM_DAILY_STATS].ensure()
    increments = warehouse.ledger("daily_stats_increments")
    increment_no, start = 1, None
    if last_increment := increments.last():
        _merge_increment(history, warehouse, last_increment)
        increment_no = last_increment["number"] + 1
        start = last_increment["range"][1]

    if until is None:
        new_rows = filter_time_range(
            history, "loaded_at", start and datetime.fromisoformat(start)
        )
        (max_loaded_at,) = new_rows.agg(F.max("loaded_at")).first()
        until = max_loaded_at and max_loaded_at + timedelta(microseconds=1)
    if until and (start is None or until > datetime.fromisoformat(start)):
        increment = {"number": increment_no, "range": [start, until.isoformat()]}
        increments.append(increment)
        _merge_increment(history, warehouse, increment)


def read_daily_stats(warehouse: Warehouse) -> DataFrame:
    """Return the report metrics per room and day, with the last increment that updated them."""
    stats = warehouse[ROOM_DAILY_STATS].read()
    return stats.select(
        "location", "noted_date", *report_metric_columns(), "last_increment"
    )
