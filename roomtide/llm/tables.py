"""Helpers for reading corpus tables and joining or filtering their rows by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, lit, make_valid_utf8

from roomtide.functions.columns import ColumnOrName, as_column
from roomtide.operators.lookups import measured
from roomtide.session import configure_session
from roomtide.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``labels`` from a directory of Parquet tables."""
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def sanitize_text(col: ColumnOrName = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(col).cast("string")), lit(""))


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, how: str, key: str | list[str] = "doc_id"
) -> DataFrame:
    """Join a wide DataFrame to a narrow, materialized lookup table by id.

    The lookup table's size is measured first. If it is small, it is broadcast to avoid shuffling
    ``df``; otherwise both sides are shuffled on the join key.
    """
    measured_lookup = measured(lookup_df)
    return df.join(
        lookup_df.limit(0) if measured_lookup is None else measured_lookup, key, how
    )


def in_fold(fold: int, n_folds: int, key: str = "doc_id") -> Column:
    """Check whether a row's id hashes to ``fold`` out of ``n_folds``. Null ids are in no fold."""
    return (crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(fold)
