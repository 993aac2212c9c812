"""Append-only, exactly-once streaming ingestion of documents, CSV files and raw readings."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.columns import alias_columns
from roomtide.functions.dates import utc_now
from roomtide.operators.filters import Bounds, compute_percentile_bounds
from roomtide.operators.readings import filter_indoor_readings
from roomtide.plans.foods import FOODS, load_foods
from roomtide.plans.pets import PETS, load_pets
from roomtide.plans.reading_loads import READINGS_RAW, load_sensor_csv
from roomtide.plans.sensor_refresh import (
    STORED_READING_SCHEMA,
    select_valid_readings,
    validate_readings,
    select_rejected_readings,
)
from roomtide.schemas import (
    RAW_READING_SCHEMA,
    SENSOR_READINGS_SCHEMA,
    TIMESTAMP,
    columns,
)
from roomtide.storage.tables import ByLoad, Table, quarantine_table
from roomtide.storage.warehouse import Warehouse
from roomtide.streaming.runner import start

READINGS_LIVE = Table(
    "readings_live", columns(STORED_READING_SCHEMA, landed_at=TIMESTAMP), ByLoad()
)
READINGS_LIVE_QUARANTINE = quarantine_table(READINGS_LIVE.name, SENSOR_READINGS_SCHEMA)
READINGS_DISTINCT = Table("readings_distinct", RAW_READING_SCHEMA, ByLoad())

# Use RocksDB to keep unbounded state on executor disks instead of the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Clock = Callable[[], datetime]
BatchLoader = Callable[[DataFrame, Warehouse, datetime, str], None]


def _start_ingest(
    load_batch: BatchLoader,
    table: Table,
    stream_df: DataFrame,
    warehouse: Warehouse,
    clock: Clock,
    every: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        load_batch(batch_df, warehouse, clock(), batch_id)

    warehouse[table].ensure()
    return start(stream_df, warehouse, table.name, write_batch, every)


def ingest_pets(
    documents: DataFrame,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of pet documents using ``load_pets``."""
    return _start_ingest(load_pets, PETS, documents, warehouse, clock, every)


def ingest_foods(
    documents: DataFrame,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of food catalogues using ``load_foods``."""
    return _start_ingest(load_foods, FOODS, documents, warehouse, clock, every)


def ingest_sensor_csv(
    files: DataFrame,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of sensor CSV exports using ``load_sensor_csv``."""
    return _start_ingest(load_sensor_csv, READINGS_RAW, files, warehouse, clock, every)


def clean_readings(
    readings: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Append indoor readings within the historical percentile bounds to ``readings_live``.

    The bounds are computed on the first run and persisted, so filtering stays consistent across
    restarts even if ``history`` has grown.
    """
    ledger = warehouse.ledger(READINGS_LIVE.name)
    if ledger.get("bounds") is None:
        ledger.put("bounds", compute_percentile_bounds(history, "temp")._asdict())
    filtered_df = filter_indoor_readings(readings).filter(
        Bounds(**ledger.get("bounds")).contain("temp")
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        validated_df = validate_readings(batch_df)
        warehouse[READINGS_LIVE_QUARANTINE].append(
            select_rejected_readings(validated_df, clock()), batch_id
        )
        warehouse[READINGS_LIVE].append(select_valid_readings(validated_df), batch_id)

    warehouse[READINGS_LIVE].ensure()
    return start(filtered_df, warehouse, READINGS_LIVE.name, write_batch, every)


def drop_redeliveries(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate readings into ``readings_distinct``, regardless of how late duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a reading to one task, whereas an
    aggregation combines them map-side. A reading is new if it was first and last seen in the same
    micro-batch.
    """
    batch_time = col("batch_time")
    new_readings_df = (
        readings.withColumn("batch_time", current_timestamp())
        .groupBy(*RAW_READING_SCHEMA.names)
        .agg(*alias_columns(first_seen=F.min(batch_time), last_seen=F.max(batch_time)))
        .filter(col("first_seen") == col("last_seen"))
    )
    table = warehouse[READINGS_DISTINCT]
    table.ensure()
    name = READINGS_DISTINCT.name
    return start(
        new_readings_df,
        warehouse,
        name,
        table.append,
        every,
        "update",
        _ROCKSDB_STATE_STORE_CONF,
    )
