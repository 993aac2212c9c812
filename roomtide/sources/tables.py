"""Read input tables."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roomtide.operators.conform import conform_schema
from roomtide.schemas import INPUT_TABLE_SCHEMAS
from roomtide.session import configure_session

_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    The file schema is validated rather than overridden: a missing column would otherwise be read
    as all nulls, and a refresh would empty its tables instead of failing.
    """
    df = configure_session(spark).read.parquet(table_path(data_dir, name))
    return conform_schema(df, INPUT_TABLE_SCHEMAS[name])


def scan_table(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame | None:
    """Read the requested columns that exist in a Parquet table, or None if the table is missing."""
    try:
        df = configure_session(spark).read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in _MISSING_TABLE_ERRORS:
            return None
        raise
    existing_columns = set(df.columns)
    return df.select(*(name for name in column_names if name in existing_columns))
