"""Iterative sigma clipping per group.

Clipping only removes values from the tails, so a group's retained values always form a contiguous
range. Duplicate values are first aggregated into counts, which is enough to make most sensors'
groups small.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    stddev_samp,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type

from roomtide.functions.columns import alias_columns
from roomtide.functions.numbers import is_finite
from roomtide.operators.lookups import find_hot_keys, lookup_join, measured
from roomtide.schemas import BIGINT, DOUBLE, INT, columns
from roomtide.storage.scratch import eager_checkpoint

SIGMAS = 3.0
# Keep values this close to the threshold so floating-point error does not affect the result.
TOLERANCE = 1e-9
# Groups with up to this many distinct values are clipped to convergence in a single task.
MAX_VALUES_PER_TASK = 100_000

CLIP_RESULT_SCHEMA = columns(
    n_values=BIGINT, n_kept=BIGINT, n_passes=INT, mean=DOUBLE, low=DOUBLE, high=DOUBLE
)


def _clip(values: np.ndarray, weights: np.ndarray, sigmas: float) -> tuple:
    n_values, n_passes = int(weights.sum()), 0
    while True:
        n_kept = int(weights.sum())
        mean = float(np.average(values, weights=weights))
        distance = np.abs(values - mean)
        stddev = np.sqrt((weights * distance**2).sum() / max(n_kept - 1, 1))
        is_outlier = distance - sigmas * stddev > TOLERANCE
        if not is_outlier.any():
            return (
                n_values,
                n_kept,
                n_passes,
                mean,
                float(values.min()),
                float(values.max()),
            )
        values = values[~is_outlier]
        weights = weights[~is_outlier]
        n_passes = n_passes + 1


def _clip_small_groups(
    counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    result_type = to_arrow_type(CLIP_RESULT_SCHEMA)

    def clip_groups(values: pa.Array, weights: pa.Array) -> pa.Array:
        groups = zip(
            values.to_numpy(zero_copy_only=False),
            weights.to_numpy(zero_copy_only=False),
        )
        return pa.array([_clip(*group, sigmas) for group in groups], result_type)

    sorted_values = sort_array(collect_list(struct("value", "weight")))
    clip_result = arrow_udf(clip_groups, CLIP_RESULT_SCHEMA)(
        "ordered.value", "ordered.weight"
    )
    grouped_df = counts.groupBy(*keys).agg(sorted_values.alias("ordered"))
    return grouped_df.select(*keys, clip_result.alias("clipped")).select(
        *keys, "clipped.*"
    )


def _clip_large_groups(
    values: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Clip large groups with one distributed aggregation per pass until all have converged."""
    value, mean, low, high, max_distance = map(
        F.col, ("value", "mean", "low", "high", "reach")
    )
    stats_aggs = alias_columns(
        n_kept=count("*"),
        mean=avg(value),
        low=F.min(value),
        high=F.max(value),
        reach=sigmas * zeroifnull(stddev_samp(value)) + TOLERANCE,
    )
    has_converged = greatest(high - mean, mean - low) <= max_distance

    initial_cols = {"n_values": F.col("n_kept"), "n_passes": lit(0)}
    group_stats = eager_checkpoint(
        values.groupBy(*keys).agg(*stats_aggs).withColumns(initial_cols)
    )
    while (
        unconverged_groups := measured(group_stats.where(~has_converged))
    ) is not None:
        updated_stats = (
            lookup_join(values, unconverged_groups, keys, "inner")
            .where(value.between(low, high) & (F.abs(value - mean) <= max_distance))
            .groupBy(*keys, "n_values", (F.col("n_passes") + 1).alias("n_passes"))
            .agg(*stats_aggs)
        )
        group_stats = eager_checkpoint(
            group_stats.where(has_converged).unionByName(updated_stats)
        )
    return group_stats.select(*keys, *CLIP_RESULT_SCHEMA.names)


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    sigmas: float = SIGMAS,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` sample standard deviations from the mean.

    Stops when no outliers remain and returns one row per group: ``n_values`` counts the finite
    input values, ``n_kept`` the retained values, and ``n_passes`` the passes that removed at least
    one value. ``mean``, ``low`` and ``high`` summarize the retained values.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    values = df.where(is_finite(col)).select(
        *keys, F.col(col).cast("double").alias("value")
    )
    counts = values.groupBy(*keys, "value").agg(count("*").alias("weight"))
    hot_keys = find_hot_keys(counts, keys, more_than=max_values_per_task)
    if hot_keys is None:
        return _clip_small_groups(counts, keys, sigmas)
    small_group_counts = lookup_join(counts, hot_keys, keys, "left_anti")
    large_group_values = eager_checkpoint(
        lookup_join(values, hot_keys, keys, "left_semi")
    )
    return _clip_small_groups(small_group_counts, keys, sigmas).unionByName(
        _clip_large_groups(large_group_values, keys, sigmas)
    )
