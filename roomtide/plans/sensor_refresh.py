"""The daily sensor job: clean the indoor readings, rank the days and overwrite three tables.

The percentile bounds depend on all readings, so the tables need a full refresh. Each is written
once to staging, then all are published together. A run that fails before publishing leaves the
existing tables unchanged.
"""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, when
from pyspark.sql.types import VarcharType

from roomtide.functions.columns import alias_columns
from roomtide.functions.numbers import finite_or_null
from roomtide.functions.text import exceeds_length
from roomtide.operators.conform import (
    check_schema,
    conform_schema,
    require_columns,
    add_load_timestamp,
)
from roomtide.operators.numbering import assign_ids_and_count
from roomtide.operators.ranking import TOP_DAYS, rank_extreme_days
from roomtide.operators.readings import (
    trim_indoor_readings,
    noted_day,
    parse_noted_date,
)
from roomtide.operators.shaping import create_small_df, union_all
from roomtide.operators.stats import audit_row_counts, daily_mean
from roomtide.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    RAW_READING_SCHEMA,
    TIMESTAMP,
    columns,
)
from roomtide.session import temporary_settings
from roomtide.storage.scratch import staging
from roomtide.storage.tables import ByPeriod, Table, quarantine_table
from roomtide.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Column types and length limits for stored readings.
STORED_READING_SCHEMA = columns(
    device_id=VarcharType(100),
    temp=DOUBLE,
    noted_date=DATE,
    location=VarcharType(255),
    out_in=VarcharType(10),
)
RANKED_DAY_SCHEMA = columns(
    id=BIGINT, noted_date=DATE, avg_temp=DOUBLE, loaded_at=TIMESTAMP
)

READINGS_CLEAN = Table(
    "readings_clean",
    columns(columns(id=BIGINT), STORED_READING_SCHEMA, loaded_at=TIMESTAMP),
    ByPeriod("noted_date"),
)
RANKING_TABLES = {
    kind: Table(f"{kind}_days", RANKED_DAY_SCHEMA) for kind in ("hottest", "coldest")
}
SENSOR_TABLES = (READINGS_CLEAN, *RANKING_TABLES.values())
OVERLONG_READINGS = quarantine_table(
    READINGS_CLEAN.name, RAW_READING_SCHEMA, layout=None
)


def validate_readings(readings: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Rename, cast and validate raw readings against the target schema; see ``check_schema``.

    Invalid rows keep their original columns in the ``raw`` struct. An unparseable date becomes
    null, and fails validation only with ``strict_dates``.
    """
    require_columns(readings, RAW_READING_SCHEMA.names)
    renamed = readings.select(
        *alias_columns(
            device_id="id",
            temp=finite_or_null("temp"),
            noted_date="noted_date" if strict_dates else noted_day(),
            location="room_id",
            out_in="out_in",
        ),
        *(name for name in readings.columns if name not in RAW_READING_SCHEMA.names),
        struct(*readings.columns).alias("raw"),
    )
    validated = check_schema(renamed, STORED_READING_SCHEMA, {"noted_date": noted_day})
    return validated.withColumn(
        "raw", when(col("failed_columns").isNotNull(), col("raw"))
    )


def select_valid_readings(validated: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_readings``."""
    return validated.filter(col("failed_columns").isNull())


def select_rejected_readings(validated: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return the rows that failed ``validate_readings``, with raw values and a ``reason``."""
    reason = concat(lit("does not fit: "), "failed_columns").alias("reason")
    rejected = validated.filter(col("failed_columns").isNotNull())
    return add_load_timestamp(rejected.select("raw.*", reason), loaded_at)


def refresh_sensor_tables(
    readings: DataFrame, warehouse: Warehouse, loaded_at: datetime, k: int = TOP_DAYS
) -> dict[str, int]:
    """Rebuild ``readings_clean``, ``hottest_days`` and ``coldest_days``.

    Returns the row count of each table and of the quarantine table. A reading that passes trimming
    but exceeds the id or room length limit is quarantined, yet still counts towards the daily mean.
    A run that fails during validation or writing changes nothing.
    """
    spark = warehouse.spark
    trimmed = trim_indoor_readings(conform_schema(readings, RAW_READING_SCHEMA))
    is_overlong = _is_overlong()
    # Both passes must use the same file splits, even if the executor count changes between them.
    conf_key = "spark.sql.files.minPartitionNum"
    fixed_split_conf = {
        conf_key: spark.conf.get(conf_key, str(spark.sparkContext.defaultParallelism))
    }

    with warehouse.together() as txn:
        with temporary_settings(spark, fixed_split_conf), staging(spark) as stage:
            numbered, expected_count = assign_ids_and_count(
                trimmed.filter(~is_overlong), stage, "number"
            )
            clean = validate_readings(numbered).withColumnRenamed("number", "id")
            txn[READINGS_CLEAN].replace(add_load_timestamp(clean, loaded_at))
        txn[OVERLONG_READINGS].replace(
            select_rejected_readings(
                validate_readings(trimmed.filter(is_overlong)), loaded_at
            )
        )

        staged_readings = [
            txn[READINGS_CLEAN].staged(),
            parse_noted_date(txn[OVERLONG_READINGS].staged()),
        ]
        daily_means = daily_mean(
            union_all([df.select("noted_date", "temp") for df in staged_readings])
        )
        ranked_days = rank_extreme_days(daily_means, k).collect()
        for kind, table in RANKING_TABLES.items():
            matching_days = (day for day in ranked_days if day.kind == kind)
            rows = [
                (day.day_rank, day.noted_date, day.avg_temp, loaded_at)
                for day in matching_days
            ]
            txn[table].replace(
                create_small_df(spark, RANKED_DAY_SCHEMA, rows).coalesce(1)
            )

        staged_tables = {
            t.name: txn[t].staged() for t in (*SENSOR_TABLES, OVERLONG_READINGS)
        }
        row_counts = dict(audit_row_counts(staged_tables).collect())
        if row_counts[READINGS_CLEAN.name] != expected_count:
            raise RuntimeError("the readings changed during the refresh")
    log.info("refreshed the sensor tables: %s", row_counts)
    return row_counts


def _is_overlong() -> Column:
    column_mapping = {"id": "device_id", "room_id": "location"}
    id_too_long, room_too_long = (
        exceeds_length(
            source_column, STORED_READING_SCHEMA[target_column].dataType.length
        )
        for source_column, target_column in column_mapping.items()
    )
    return (id_too_long | room_too_long).eqNullSafe(True)


def read_clean_readings(
    warehouse: Warehouse, since: date | None = None
) -> DataFrame | None:
    """Return the readings from the last successful refresh, or None if none was ever attempted."""
    table = warehouse[READINGS_CLEAN]
    return table.read(since) if table.exists() else None
