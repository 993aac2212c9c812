"""Exact, linearly interpolated quantiles without a global sort.

Spark's ``percentile`` collects every distinct value of a group in one task. This module finds the
target ranks by iterative histogram refinement instead: count the values in a few thousand ordered
bins, keep the bins that contain a target rank, and split those again. Each pass is a partial
aggregation whose shuffle does not grow with the input, and narrows the search range by a factor
of a few thousand.

Quantile ``q`` of ``n`` values is at the zero-based position ``(n - 1) * q``. Null, NaN and
infinite values are excluded.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    collect_list,
    explode,
    floor,
    get,
    lit,
    signum,
    sort_array,
    try_divide,
    when,
)

from roomtide.functions.columns import alias_columns
from roomtide.functions.numbers import is_finite, in_range
from roomtide.operators.lookups import lookup_join, measured
from roomtide.storage.scratch import eager_checkpoint

# The number of bins that each pass splits a range into.
NUM_BINS = 4096
# The magnitude that the first pass resolves best. Other magnitudes only cost an extra pass.
TYPICAL_MAGNITUDE = 32.0
# Groups up to this size are sorted as a single array; larger ones use histogram refinement.
MAX_SORTED_GROUP_SIZE = 100_000


class Quantiles(NamedTuple):
    """The number of values, and their quantiles in the requested order."""

    count: int
    values: list[float]


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


def _to_fractions(probs: Sequence[float]) -> list[Fraction]:
    """Convert probabilities to fractions (0.05 to 1/20) so that integer positions stay exact."""
    if not probs or not all(0 <= prob <= 1 for prob in probs):
        raise ValueError(f"quantiles must lie between 0 and 1, got {list(probs)}")
    return [Fraction(prob).limit_denominator(10**6) for prob in probs]


def _initial_bin(value: Column) -> Column:
    """Map doubles to ``2 * NUM_BINS`` order-preserving bins without knowing their range."""
    scaled_magnitude = 1 - TYPICAL_MAGNITUDE / (F.abs(value) + TYPICAL_MAGNITUDE)
    return signum(value) * floor(scaled_magnitude * NUM_BINS)


def _refined_bin(value: Column, low: Column | float, high: Column | float) -> Column:
    return floor(try_divide(value - low, lit(high - low)) * NUM_BINS).cast("double")


def _bin_summary_aggs() -> list[Column]:
    return alias_columns(low=F.min("value"), high=F.max("value"), size=F.count("*"))


class _Histogram:
    """One group's values summarized as sorted, non-overlapping bins."""

    def __init__(self, bins: list[_Bin]) -> None:
        self.cells = sorted(bins)
        self.starts = [0, *accumulate(bin_.size for bin_ in self.cells)]
        self.count = self.starts[-1]

    def at(self, rank: int) -> float | _Bin:
        """Return the value at ``rank`` if resolved, otherwise the bin that contains it."""
        index = bisect_right(self.starts, rank) - 1
        bin_ = self.cells[index]
        if rank == self.starts[index] or bin_.low == bin_.high:
            return bin_.low
        return bin_.high if rank == self.starts[index + 1] - 1 else bin_

    def neighbours(self, fraction: Fraction) -> tuple[float | _Bin, float | _Bin]:
        position = (self.count - 1) * fraction
        return self.at(math.floor(position)), self.at(math.ceil(position))

    def open_cells(self, fractions: list[Fraction]) -> set[_Bin]:
        bounds = (
            bound for fraction in fractions for bound in self.neighbours(fraction)
        )
        return {bound for bound in bounds if isinstance(bound, _Bin)}

    def quantile(self, fraction: Fraction) -> float:
        lower_value, upper_value = self.neighbours(fraction)
        return lower_value + (upper_value - lower_value) * float(
            (self.count - 1) * fraction % 1
        )


def _collect_bins(values_df: DataFrame, bin_id: Column) -> dict[Hashable, list[_Bin]]:
    bins_df = values_df.groupBy("group", bin_id.alias("cell")).agg(*_bin_summary_aggs())
    bins_by_group = defaultdict(list)
    for group, *summary in bins_df.drop("cell").collect():
        bins_by_group[group].append(_Bin(*summary))
    return bins_by_group


def _split_bins(
    values_df: DataFrame, parent_bins: list[tuple[Hashable, _Bin]]
) -> dict[Hashable, list[_Bin]]:
    value = F.col("value")
    conditions, bin_ids = [], []
    for index, (group, parent) in enumerate(parent_bins):
        child_bin_id = (
            value
            if parent.size <= NUM_BINS
            else _refined_bin(value, parent.low, parent.high)
        )
        conditions.append(
            F.col("group").eqNullSafe(group) & in_range(value, parent.low, parent.high)
        )
        bin_ids.append(when(conditions[-1], array(lit(float(index)), child_bin_id)))
    return _collect_bins(values_df.filter(reduce(or_, conditions)), coalesce(*bin_ids))


def quantiles_by_label(
    df: DataFrame, label: Column, col: str, probs: Sequence[float]
) -> dict[Hashable, Quantiles]:
    """Compute quantiles for a small set of labels, sharing each pass across all of them.

    ``label`` must come from a short, fixed list; use ``grouped_quantiles`` for arbitrary keys.
    The input is scanned several times, so stage it first if it is expensive to compute.
    """
    fractions = _to_fractions(probs)
    values_df = df.filter(is_finite(col)).select(
        *alias_columns(group=label, value=F.col(col).cast("double"))
    )
    bins_by_group = _collect_bins(values_df, _initial_bin(F.col("value")))
    while True:
        histograms = {group: _Histogram(bins) for group, bins in bins_by_group.items()}
        parent_bins = [
            (g, b) for g, hist in histograms.items() for b in hist.open_cells(fractions)
        ]
        if not parent_bins:
            return {
                group: Quantiles(hist.count, [hist.quantile(f) for f in fractions])
                for group, hist in histograms.items()
            }
        for group, parent in parent_bins:
            bins_by_group[group].remove(parent)
        for group, child_bins in _split_bins(values_df, parent_bins).items():
            bins_by_group[group] += child_bins


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float]
) -> list[float] | None:
    """Return the quantiles of an entire column, or None if it has no finite values."""
    quantiles = quantiles_by_label(df, lit("all"), col, probs)
    return quantiles["all"].values if quantiles else None


def _quantile_position(
    count: Column, fraction: Fraction
) -> tuple[Column, Column, Column]:
    """Return a quantile's lower rank, upper rank and interpolation weight."""
    scaled = (count - 1) * fraction.numerator
    remainder = scaled % fraction.denominator
    lower = call_function("div", scaled, lit(fraction.denominator))
    return lower, lower + (remainder > 0).cast("int"), remainder / fraction.denominator


def _sort_based_quantiles(
    values_df: DataFrame, keys: Sequence[str], fractions: dict[str, Fraction]
) -> DataFrame:
    groups_df = values_df.groupBy(*keys).agg(
        *alias_columns(n_values=F.count("*"), ordered=sort_array(collect_list("value")))
    )
    quantiles = {}
    for name, fraction in fractions.items():
        *ranks, weight = _quantile_position(F.col("n_values"), fraction)
        lower_value, upper_value = (get("ordered", rank.cast("int")) for rank in ranks)
        quantiles[name] = lower_value + (upper_value - lower_value) * weight
    return groups_df.withColumns(quantiles)


def _histogram_based_quantiles(
    values_df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    fractions: dict[str, Fraction],
) -> DataFrame:
    """Refine the histograms of all groups at once, tracking unresolved bins in a DataFrame."""
    value, low, high, size, start = map(
        F.col, ("value", "low", "high", "size", "start")
    )
    positions = {
        name: _quantile_position(F.col("n_values"), fraction)
        for name, fraction in fractions.items()
    }

    def contains_rank(rank: Column) -> Column:
        return rank.between(start, start + size - 1)

    has_target_rank = reduce(
        or_,
        (
            contains_rank(lower) | contains_rank(upper)
            for lower, upper, _ in positions.values()
        ),
    )
    child_bin_id = (
        when(size <= NUM_BINS, value)
        .when(is_finite(high - low), _refined_bin(value, low, high))
        .otherwise(_initial_bin(value))
        .alias("cell")
    )
    parent_window = Window.partitionBy(*keys, "start").orderBy("cell")

    bins_df = groups_df.withColumns({"n_values": size, "start": lit(0).cast("bigint")})
    while (unresolved_df := measured(bins_df.filter(low < high))) is not None:
        child_bins_df = (
            lookup_join(values_df, unresolved_df, keys, "inner")
            .filter(value.between(low, high))
            .groupBy(*keys, "n_values", "start", child_bin_id)
            .agg(*_bin_summary_aggs())
            .withColumn("start", start + F.sum(size).over(parent_window) - size)
        )
        resolved_df = bins_df.filter(low == high)
        bins_df = eager_checkpoint(
            resolved_df.unionByName(child_bins_df.filter(has_target_rank).drop("cell"))
        )

    quantiles = {}
    for name, (*ranks, weight) in positions.items():
        lower_value, upper_value = (
            F.max(when(contains_rank(rank), low)) for rank in ranks
        )
        quantiles[name] = lower_value + (upper_value - lower_value) * weight
    return bins_df.groupBy(*keys, "n_values").agg(*alias_columns(**quantiles))


def _compute_quantiles_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    probs: dict[str, float],
    max_sorted_group: int,
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Return the quantiles of the small groups, and the quantiles and values of any large ones."""
    fractions = dict(zip(probs, _to_fractions(list(probs.values()))))
    values_df = df.filter(is_finite(col)).select(
        *keys, F.col(col).cast("double").alias("value")
    )
    group_stats_df = values_df.groupBy(*keys).agg(*_bin_summary_aggs())
    large_groups_df = eager_checkpoint(
        group_stats_df.filter(F.col("size") > max_sorted_group)
    )
    large_keys_df = measured(large_groups_df.select(*keys))
    if large_keys_df is None:
        return _sort_based_quantiles(values_df, keys, fractions), None, None
    small_df = _sort_based_quantiles(
        lookup_join(values_df, large_keys_df, keys, "left_anti"), keys, fractions
    )
    large_values_df = eager_checkpoint(
        lookup_join(values_df, large_keys_df, keys, "left_semi")
    )
    return (
        small_df,
        _histogram_based_quantiles(large_values_df, large_groups_df, keys, fractions),
        large_values_df,
    )


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    probs: dict[str, float],
    max_sorted_group: int = MAX_SORTED_GROUP_SIZE,
) -> DataFrame:
    """Return one row per group with ``n_values`` and a column for each named quantile.

    Supports any number of groups of any size. Group sizes are computed first, and no task holds
    more than ``max_sorted_group`` values of a single group.
    """
    small_df, large_df, _ = _compute_quantiles_by_group_size(
        df, keys, col, probs, max_sorted_group
    )
    small_df = small_df.drop("ordered")
    return small_df if large_df is None else small_df.unionByName(large_df)


def attach_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    probs: dict[str, float],
    max_sorted_group: int = MAX_SORTED_GROUP_SIZE,
) -> DataFrame:
    """Return every finite ``value`` with the ``grouped_quantiles`` columns of its group.

    Small groups are exploded from their sorted arrays, so only the few large groups need a join.
    """
    small_df, large_df, large_values_df = _compute_quantiles_by_group_size(
        df, keys, col, probs, max_sorted_group
    )
    small_df = small_df.withColumn("value", explode("ordered")).drop("ordered")
    if large_df is None:
        return small_df
    return small_df.unionByName(
        lookup_join(large_values_df, measured(large_df), keys, "inner")
    )
