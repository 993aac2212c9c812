"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roomtide.operators.shaping import create_small_df
from roomtide.schemas import INPUT_TABLE_SCHEMAS
from roomtide.storage.warehouse import StoredTable


class QueryResult(NamedTuple):
    """A query's column names and rows."""

    columns: list[str]
    rows: list[tuple]


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_df(spark, schema, list(rows))


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value, preserving input order."""
    inputs = create_df(spark, f"value {dtype}", [(value,) for value in values])
    return [result for (result,) in inputs.select(function(col("value"))).collect()]


def list_data_files(table: StoredTable) -> set[Path]:
    """Return a table's Parquet file paths. Every write generates new file names."""
    return set(Path(table.folder.path).rglob("*.parquet"))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> QueryResult:
    """Run SQL against the input tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return QueryResult(result.columns, result.fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(v) else round(v, 7) for v in row if isinstance(v, float)
    ]
    return non_floats, floats, [isinstance(v, float) and math.isnan(v) for v in row]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order, with a tolerance of 1e-9 for doubles."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: QueryResult, sql: str, data_dir: str) -> None:
    """Assert that a result has the same columns and rows as the reference SQL query."""
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.columns
    assert_rows_equal(result.rows, expected.rows)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
