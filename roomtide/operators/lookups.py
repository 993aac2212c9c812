"""Lookup joins for large DataFrames whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)

from roomtide.schemas import BINARY, TEXT
from roomtide.storage.scratch import eager_checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
NUM_SALT_BUCKETS = 16
# Keys with more rows than this are split across multiple tasks.
HOT_KEY_ROW_THRESHOLD = 5000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits hot
    keys across tasks. Skew splitting only applies when both sides come directly from a shuffle.
    Null-safe join keys guarantee that, even if the lookup was just grouped by the same keys.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    num_buckets: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Run a salted ``lookup_join``, for known key skew and a lookup much smaller than ``rows``.

    Each key's rows are hashed into ``num_buckets`` buckets by the ``salt_by`` columns, and the
    lookup is replicated for each bucket. AQE further splits partitions that are still too large.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(*salt_by), lit(num_buckets)))
    replicated_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def measured(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame | None:
    """Return a materialized lookup with a broadcast hint if it is small enough, or None if empty.

    The size is estimated here because Spark does not know a checkpoint's size, and would shuffle
    the other side of the join before finding it out.
    """
    string_sizes = [
        octet_length(f.name) for f in lookup.schema if f.dataType in (TEXT, BINARY)
    ]
    array_sizes = [
        8 * array_size(name)
        for name, dtype in lookup.dtypes
        if dtype == "array<bigint>"
    ]
    fixed_size = lit(8 * len(lookup.columns)).cast("bigint")
    row_bytes = sum(map(zeroifnull, string_sizes + array_sizes), fixed_size)
    (total_bytes,) = lookup.agg(F.sum(row_bytes)).first()
    if total_bytes is None:
        return None
    return broadcast(lookup) if total_bytes <= max_bytes else lookup


def measured_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a materialized lookup, broadcasting it if small enough and salting otherwise."""
    measured_df = measured(lookup, max_bytes)
    if measured_df is lookup:
        return salted_join(rows, lookup, keys, salt_by)
    return lookup_join(
        rows, lookup.limit(0) if measured_df is None else measured_df, keys
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], more_than: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame | None:
    """Return keys with over ``more_than`` rows as a ``measured`` lookup, or None if none exist."""
    counts_df = df.groupBy(*keys).count()
    return measured(
        eager_checkpoint(counts_df.filter(col("count") > more_than).drop("count"))
    )
