"""Top-k selection. Each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, row_number

from roomtide.functions.columns import ColumnOrName, as_column

# Default row limits for day rankings and report previews.
TOP_DAYS = 5
PREVIEW_ROWS = 5
# Round means to this many decimals so that ties do not depend on summation order.
TIE_DECIMALS = 9


def first_k_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    keys: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows in the given order, overall or per key, ranked from 1."""
    if keys:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn(rank_col, (monotonically_increasing_id() + 1).cast("int"))


def top_k(
    df: DataFrame,
    by: ColumnOrName,
    tie_break: str,
    k: int = TOP_DAYS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` rows with the highest ``by``, adding ``rank``; ties sort by ``tie_break``."""
    return first_k_rows(df, [as_column(by).desc_nulls_last(), tie_break], k, keys)


def bottom_k(
    df: DataFrame,
    by: ColumnOrName,
    tie_break: str,
    k: int = TOP_DAYS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` rows with the lowest ``by``, adding ``rank``; ties sort by ``tie_break``."""
    return first_k_rows(df, [as_column(by).asc_nulls_last(), tie_break], k, keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest version; nulls rank lowest and NaN highest."""
    order_by = [col(name).desc_nulls_last() for name in version_cols]
    return first_k_rows(df, order_by, 1, keys, "_rank").drop("_rank")


def rank_extreme_days(
    daily_df: DataFrame, k: int = TOP_DAYS, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` hottest and coldest days by ``avg_temp``, overall or per key.

    Adds ``kind`` and ``day_rank``. Both rankings break ties by the earlier ``noted_date``.
    """
    rounded_mean = F.round("avg_temp", TIE_DECIMALS)
    hottest_df = top_k(daily_df, rounded_mean, "noted_date", k, keys).withColumn(
        "kind", lit("hottest")
    )
    coldest_df = bottom_k(daily_df, rounded_mean, "noted_date", k, keys).withColumn(
        "kind", lit("coldest")
    )
    non_key_cols = [name for name in daily_df.columns if name not in keys]
    return hottest_df.unionByName(coldest_df).select(
        *keys, "kind", col("rank").alias("day_rank"), *non_key_cols
    )


def newest_first_order(tie_break: Sequence[str] = ("device_id", "id")) -> list[Column]:
    """Return the sort order for reports and exports: date descending, with null dates first."""
    tie_break_order = [col(name).asc_nulls_last() for name in tie_break]
    return [col("noted_date").desc_nulls_first(), *tie_break_order]


def preview_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows without a full sort, prepending a ``preview_rank`` column."""
    return first_k_rows(df, order_by, n, rank_col="preview_rank").select(
        "preview_rank", *df.columns
    )
