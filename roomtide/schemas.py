"""Input table schemas, and the type aliases and helpers used to declare all schemas."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


def varchar_to_string(schema: StructType) -> StructType:
    """Convert ``varchar(n)`` columns to the plain string type used by DataFrames and files."""
    return columns(
        **{
            f.name: TEXT if isinstance(f.dataType, VarcharType) else f.dataType
            for f in schema
        }
    )


RAW_READING_SCHEMA = columns(
    id=TEXT, room_id=TEXT, noted_date=TEXT, temp=DOUBLE, out_in=TEXT
)
READING_SCHEMA = columns(
    device_id=TEXT, temp=DOUBLE, noted_date=DATE, location=TEXT, out_in=TEXT
)

SENSOR_READINGS_SCHEMA = columns(RAW_READING_SCHEMA, landed_at=TIMESTAMP)
SENSOR_FILES_SCHEMA = columns(
    file_id=BIGINT, file_name=TEXT, landed_at=TIMESTAMP, body=TEXT
)
READING_HISTORY_SCHEMA = columns(
    columns(id=BIGINT), READING_SCHEMA, loaded_at=TIMESTAMP
)
READING_CORRECTIONS_SCHEMA = columns(
    edit_id=BIGINT,
    id=BIGINT,
    edited_at=TIMESTAMP,
    noted_date=DATE,
    temp=DOUBLE,
    withdrawn=BOOLEAN,
)
FEED_SOURCES_SCHEMA = columns(source_id=BIGINT, url=TEXT, doc_format=TEXT)
DOCUMENTS_SCHEMA = columns(
    doc_id=BIGINT, source_id=BIGINT, fetched_at=TIMESTAMP, body=TEXT
)
LOAD_PAYLOADS_SCHEMA = columns(payload_id=BIGINT, sent_at=TIMESTAMP, body=TEXT)
EXTRACT_PAYLOADS_SCHEMA = columns(extract_id=BIGINT, sent_at=TIMESTAMP, body=TEXT)
PROBE_LOGS_SCHEMA = columns(
    log_no=BIGINT,
    room_id=TEXT,
    noted_date=TEXT,
    temp=DOUBLE,
    out_in=TEXT,
    landed_at=TIMESTAMP,
)
QUARANTINE_REPAIRS_SCHEMA = columns(
    columns(repair_id=BIGINT, pet_doc_id=BIGINT, food_doc_id=BIGINT),
    columns(file_id=BIGINT, record_no=BIGINT, mended_at=TIMESTAMP, body=TEXT),
)

INPUT_TABLE_SCHEMAS = {
    "sensor_readings": SENSOR_READINGS_SCHEMA,
    "sensor_files": SENSOR_FILES_SCHEMA,
    "reading_history": READING_HISTORY_SCHEMA,
    "reading_corrections": READING_CORRECTIONS_SCHEMA,
    "feed_sources": FEED_SOURCES_SCHEMA,
    "pet_documents": DOCUMENTS_SCHEMA,
    "food_documents": DOCUMENTS_SCHEMA,
    "load_payloads": LOAD_PAYLOADS_SCHEMA,
    "extract_payloads": EXTRACT_PAYLOADS_SCHEMA,
    "probe_logs": PROBE_LOGS_SCHEMA,
    "quarantine_repairs": QUARANTINE_REPAIRS_SCHEMA,
}
