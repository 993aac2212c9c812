"""Extracts of the rows that the jobs and reports process, for downstream use."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.functions.columns import alias_columns
from roomtide.operators.filters import RECENT_DAYS, filter_recent_days
from roomtide.operators.json_rows import explode_json_array
from roomtide.operators.ranking import newest_first_order
from roomtide.operators.readings import trim_indoor_readings, noted_day
from roomtide.operators.shaping import repartition_small_input
from roomtide.operators.stats import audit_row_counts
from roomtide.plans.pets import PET, PETS_KEY, typed_pet
from roomtide.plans.reports import REPORT_COLUMNS
from roomtide.queries.common import CLEANING_SQL, RECENT_FROM, RUN_DATE
from roomtide.schemas import INPUT_TABLE_SCHEMAS
from roomtide.sources.tables import read_table


def trimmed_indoor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily job's trimmed readings with target column names, without writing them."""
    return trim_indoor_readings(read_table(spark, data_dir, "sensor_readings")).select(
        *alias_columns(
            device_id="id", temp="temp", noted_date=noted_day(), location="room_id"
        ),
        "out_in",
    )


TRIMMED_INDOOR_READINGS_SQL = f"""{CLEANING_SQL}
SELECT id AS device_id, temp, noted_day AS noted_date, room_id AS location, out_in FROM kept"""


def full_history_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report columns of all stored readings, newest first."""
    history = read_table(spark, data_dir, "reading_history")
    return history.orderBy(*newest_first_order()).select(*REPORT_COLUMNS.names)


FULL_HISTORY_EXTRACT_SQL = """
SELECT * EXCLUDE (id) FROM reading_history ORDER BY noted_date DESC NULLS FIRST, device_id, id"""


def recent_readings_extract(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return the report columns of the readings dated ``days`` days ago or later, newest first."""
    history = read_table(spark, data_dir, "reading_history")
    recent = filter_recent_days(history, "noted_date", days, run_date)
    return recent.orderBy(*newest_first_order()).select(*REPORT_COLUMNS.names)


RECENT_READINGS_EXTRACT_SQL = f"""
SELECT * EXCLUDE (id) FROM reading_history WHERE noted_date >= DATE '{RECENT_FROM}'
ORDER BY noted_date DESC, device_id, id"""


def pets_lenient_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pets from all parseable documents, even rejected ones; invalid years become null."""
    documents = repartition_small_input(
        read_table(spark, data_dir, "pet_documents"), "doc_id"
    )
    pets = explode_json_array(documents, "body", PETS_KEY, PET)
    return pets.withColumn("pet", typed_pet(col("element"))).select(
        "doc_id", "pos", "pet.*"
    )


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every input table, for reconciliation with the load audit."""
    return audit_row_counts(
        {name: read_table(spark, data_dir, name) for name in INPUT_TABLE_SCHEMAS}
    )


INPUT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in INPUT_TABLE_SCHEMAS
)
