"""Pipelines that load sensor readings into tables without outlier trimming."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from roomtide.operators.conform import add_load_timestamp
from roomtide.operators.numbering import assign_ids
from roomtide.operators.readings import is_indoor
from roomtide.operators.shaping import repartition_small_input
from roomtide.plans.sensor_refresh import (
    STORED_READING_SCHEMA,
    select_valid_readings,
    validate_readings,
    refresh_sensor_tables,
    select_rejected_readings,
)
from roomtide.schemas import (
    BIGINT,
    RAW_READING_SCHEMA,
    READING_HISTORY_SCHEMA,
    TEXT,
    TIMESTAMP,
    columns,
)
from roomtide.sources.csv_files import parse_sensor_csv
from roomtide.storage.scratch import staging, stored
from roomtide.storage.tables import ByLoad, Table, quarantine_table
from roomtide.storage.warehouse import Warehouse

_CSV_RECORD_KEY_SCHEMA = columns(file_id=BIGINT, record_no=BIGINT)
READINGS_RAW = Table(
    "readings_raw",
    columns(_CSV_RECORD_KEY_SCHEMA, RAW_READING_SCHEMA, loaded_at=TIMESTAMP),
    ByLoad(),
)
UNREADABLE_CSV = quarantine_table(
    "sensor_files", columns(_CSV_RECORD_KEY_SCHEMA, header_line=TEXT, record=TEXT)
)
READINGS_TYPED = Table(
    "readings_typed", columns(STORED_READING_SCHEMA, loaded_at=TIMESTAMP), ByLoad()
)
INVALID_READINGS = quarantine_table(READINGS_TYPED.name, RAW_READING_SCHEMA)
READING_LOG = Table("reading_log", READING_HISTORY_SCHEMA, ByLoad())

# Sort order for assigning surrogate keys to new readings.
ARRIVAL_ORDER = ("landed_at", "id", "room_id", "noted_date", "out_in", "temp")


class InvalidReadingsError(ValueError):
    """Raised when a reading fails schema validation during a strict load."""


@contextmanager
def _staged_csv_readings(
    files: DataFrame,
    wanted: Column,
    warehouse: Warehouse,
    loaded_at: datetime,
    load_id: str | None,
) -> Iterator[DataFrame]:
    """Parse the files once, quarantine parse failures and yield the records matching ``wanted``."""
    is_rejected = col("reason").isNotNull()
    parsed = (
        parse_sensor_csv(
            repartition_small_input(files.select("file_id", "body"), "file_id")
        )
        .filter(is_rejected | (col("record").isNotNull() & wanted))
        .withColumns(
            {name: when(is_rejected, col(name)) for name in ("header_line", "record")}
        )
        .select(
            *_CSV_RECORD_KEY_SCHEMA.names,
            *RAW_READING_SCHEMA.names,
            "header_line",
            "record",
            "reason",
        )
    )
    with staging(warehouse.spark) as stage:
        staged = add_load_timestamp(stage(parsed), loaded_at)
        warehouse[UNREADABLE_CSV].append(staged.filter(is_rejected), load_id)
        yield staged.filter(~is_rejected)


def load_sensor_csv(
    files: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime,
    load_id: str | None = None,
) -> None:
    """Append the records of CSV files (``file_id``, ``body``) to ``readings_raw``."""
    with _staged_csv_readings(
        files, lit(True), warehouse, loaded_at, load_id
    ) as readings:
        warehouse[READINGS_RAW].append(readings, load_id)


def refresh_from_csv(
    files: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime,
    load_id: str | None = None,
) -> dict[str, int]:
    """Run the daily sensor job directly from CSV files and return the row count per table."""
    with _staged_csv_readings(
        files, is_indoor(), warehouse, loaded_at, load_id
    ) as readings:
        return refresh_sensor_tables(readings, warehouse, loaded_at)


def load_typed_readings(
    readings: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime,
    load_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append valid readings to ``readings_typed`` and quarantine invalid ones.

    With ``strict``, any invalid reading fails the load before anything is written. Returns every
    reading with ``accepted`` and ``failed_columns``.
    """
    validated = stored(
        validate_readings(readings.select(*RAW_READING_SCHEMA.names), strict_dates=True)
    )
    rejected = select_rejected_readings(validated, loaded_at)
    if strict and (first_rejected := rejected.first()):
        raise InvalidReadingsError(
            f"reading {first_rejected.id!r} {first_rejected.reason}"
        )
    warehouse[INVALID_READINGS].append(rejected, load_id)
    warehouse[READINGS_TYPED].append(
        add_load_timestamp(select_valid_readings(validated), loaded_at), load_id
    )
    is_accepted = col("failed_columns").isNull().alias("accepted")
    return validated.select(*STORED_READING_SCHEMA.names, is_accepted, "failed_columns")


def append_readings(
    readings: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime,
    load_id: str | None = None,
) -> None:
    """Append keyed readings to ``reading_log`` with one load timestamp, without deduplicating."""
    warehouse[READING_LOG].append(add_load_timestamp(readings, loaded_at), load_id)


def assign_new_reading_ids(
    readings: DataFrame, existing_readings: DataFrame
) -> DataFrame:
    """Add a sequential ``new_id`` in arrival order, starting after the maximum existing ``id``."""
    (max_id,) = existing_readings.agg(F.max("id")).first()
    sort_order = [col(name).asc_nulls_last() for name in ARRIVAL_ORDER]
    return assign_ids(readings, "new_id", sort_order, start=(max_id or 0) + 1)
