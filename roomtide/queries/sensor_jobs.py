"""Jobs that validate and load sensor data. Each returns its stored output or audit results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomtide.analytics import deliveries
from roomtide.functions.dates import days_before, end_of_day
from roomtide.operators.filters import RECENT_DAYS
from roomtide.operators.shaping import union_labelled
from roomtide.operators.stats import summary_stats
from roomtide.plans.payloads import (
    HANDOVER_PAYLOADS,
    READINGS_PER_PART,
    store_handover_payloads,
)
from roomtide.plans.reading_loads import (
    load_typed_readings,
    assign_new_reading_ids,
    refresh_from_csv,
)
from roomtide.plans.sensor_refresh import (
    OVERLONG_READINGS,
    RANKING_TABLES,
    READINGS_CLEAN,
    SENSOR_TABLES,
    read_clean_readings,
    refresh_sensor_tables,
)
from roomtide.queries.common import CLEANING_SQL, RECENT_FROM, RUN_DATE, SUMMARY_SQL
from roomtide.sources.tables import read_table
from roomtide.storage.warehouse import Warehouse


def sensor_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily sensor job on the landed readings and return the union of its three tables."""
    warehouse = Warehouse(spark, output_dir)
    readings = read_table(spark, data_dir, "sensor_readings")
    refresh_sensor_tables(readings, warehouse, end_of_day(run_date))
    stored_tables = {
        table.name: warehouse[table].read().withColumnRenamed("avg_temp", "temp")
        for table in SENSOR_TABLES
    }
    return union_labelled(stored_tables, "table_name")


def sensor_csv_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily sensor job on the landed CSV files and return the stored day rankings."""
    warehouse = Warehouse(spark, output_dir)
    files = read_table(spark, data_dir, "sensor_files")
    row_counts = refresh_from_csv(files, warehouse, end_of_day(run_date))
    n_kept = row_counts[READINGS_CLEAN.name] + row_counts[OVERLONG_READINGS.name]
    rankings = {kind: warehouse[table].read() for kind, table in RANKING_TABLES.items()}
    return union_labelled(rankings, "kind").select(
        "kind",
        col("id").cast("int").alias("day_rank"),
        "noted_date",
        "avg_temp",
        lit(n_kept).cast("bigint").alias("n_kept"),
    )


def refresh_then_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the sensor tables and, on success, return full and recent summary statistics."""
    warehouse = Warehouse(spark, output_dir)
    readings = read_table(spark, data_dir, "sensor_readings")
    refresh_sensor_tables(readings, warehouse, end_of_day(run_date))
    scopes = {"full": None, "recent": days_before(RECENT_DAYS, run_date)}
    summaries = {
        scope: summary_stats(read_clean_readings(warehouse, since))
        for scope, since in scopes.items()
    }
    return union_labelled(summaries, "scope")


REFRESH_THEN_REPORT_SQL = f"""{CLEANING_SQL}
SELECT scope, {SUMMARY_SQL}
FROM clean, (VALUES ('full'), ('recent')) AS scopes(scope)
WHERE scope = 'full' OR noted_date >= DATE '{RECENT_FROM}'
GROUP BY scope"""


def refresh_handover_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    part_size: int = READINGS_PER_PART,
) -> DataFrame:
    """Run the daily sensor job and store its full output as JSON payloads of bounded size."""
    warehouse = Warehouse(spark, output_dir)
    readings = read_table(spark, data_dir, "sensor_readings")
    refresh_sensor_tables(readings, warehouse, end_of_day(run_date))
    store_handover_payloads(warehouse, part_size)
    return warehouse[HANDOVER_PAYLOADS].read()


def readings_schema_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Load readings that match the table schema, quarantine the rest and return per-row status."""
    readings = read_table(spark, data_dir, "sensor_readings")
    warehouse = Warehouse(spark, output_dir)
    return load_typed_readings(readings, warehouse, end_of_day(run_date), strict=strict)


READINGS_SCHEMA_QUARANTINE_SQL = f"""{CLEANING_SQL},
checked AS (
    SELECT *, length(rtrim(id, ' ')) > 100 AS long_id,
        length(rtrim(room_id, ' ')) > 255 AS long_room,
        length(rtrim(out_in, ' ')) > 10 AS long_flag,
        nullif(concat_ws(',', if(long_id, 'device_id', NULL), if(long_room, 'location', NULL),
            if(noted_date IS NOT NULL AND noted_day IS NULL, 'noted_date', NULL),
            if(long_flag, 'out_in', NULL)), '') AS failed_columns
    FROM raw)
SELECT if(long_id, id, left(id, 100)) AS device_id, if(isfinite(temp), temp, NULL) AS temp,
    noted_day AS noted_date, if(long_room, room_id, left(room_id, 255)) AS location,
    if(long_flag, out_in, left(out_in, 10)) AS out_in,
    failed_columns IS NULL AS accepted, failed_columns
FROM checked"""


def assign_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to new readings, continuing after the stored table's maximum id."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return assign_new_reading_ids(
        readings, read_table(spark, data_dir, "reading_history")
    )


ASSIGN_READING_IDS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM reading_history)
    + row_number() OVER (ORDER BY landed_at, id, room_id, noted_date, out_in, temp) AS new_id, *
FROM sensor_readings"""


def sensor_csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed CSV files for bad headers, ragged records, bad temperatures and duplicates."""
    return deliveries.audit_csv_files(read_table(spark, data_dir, "sensor_files"))


def csv_column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types each CSV file would get without a declared schema."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "sensor_files"))
