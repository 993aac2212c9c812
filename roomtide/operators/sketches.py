"""Approximate aggregations using fixed-size, mergeable sketches.

Every task builds one sketch per group, and a very large input has hundreds of thousands of tasks.
Sketches are therefore merged in two stages: within a few hundred buckets, then across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from roomtide.functions.columns import alias_columns
from roomtide.functions.numbers import is_finite

NUM_MERGE_BUCKETS = 256


def group_for_partial_merge(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group by ``keys`` and a bucket derived from the partition id, for the first merge stage."""
    return df.withColumn("_lane", spark_partition_id() % NUM_MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )


def build_quantile_sketches(
    df: DataFrame, col: str, size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each key's finite values into a count, ``n_values``, and a KLL ``sketch``.

    Keys with no finite values are omitted. A sketch retains about ``3 * size`` values, and its
    normalised rank error is at most about ``3 / size``.
    """
    aggs = alias_columns(n_values=count("*"), sketch=kll_sketch_agg_double(col, size))
    partial_sketches = group_for_partial_merge(df.filter(is_finite(col)), keys).agg(
        *aggs
    )
    return merge_quantile_sketches(partial_sketches, size, keys)


def merge_quantile_sketches(
    sketches: DataFrame, size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge rows produced by ``build_quantile_sketches`` into one per key."""
    aggs = alias_columns(
        n_values=F.sum("n_values"), sketch=kll_merge_agg_double("sketch", size)
    )
    return sketches.groupBy(*keys).agg(*aggs).filter(F.col("n_values") > 0)


def quantile_from_sketch(prob: float) -> Column:
    """Estimate a quantile from the ``sketch`` column. The result is always one of the input values."""
    return kll_sketch_get_quantile_double("sketch", lit(float(prob)))


def find_frequent_items(df: DataFrame, col: str, min_support: float) -> DataFrame:
    """Find the values whose relative frequency is at least ``min_support``.

    False positives are possible, but none has a frequency below ``min_support / 2``. ``n_total``
    is exact, and the error in ``n_rows`` is less than ``min_support * n_total / 20``.
    """
    k = lit(round(2 / min_support))
    max_items_tracked = lit(round(100 / min_support))
    partial_sketches = group_for_partial_merge(df).agg(
        count("*").alias("n_total"),
        call_function("approx_top_k_accumulate", F.col(col), max_items_tracked).alias(
            "sketch"
        ),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(*alias_columns(n_total=F.sum("n_total"), sketch=merged_sketch))
        .select(inline(top_items).alias(col, "n_rows"), "n_total")
        .filter(F.col("n_rows") >= F.col("n_total") * (0.75 * min_support))
    )
