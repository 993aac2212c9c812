"""Skew-tolerant ``lag``, ``lead`` and ``row_number`` for keys too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from roomtide.functions.columns import alias_columns
from roomtide.operators.lookups import lookup_join
from roomtide.storage.scratch import eager_checkpoint


def add_position_and_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys_df: DataFrame | None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and its previous and next rows.

    ``previous`` and ``next`` are structs of the ``order_by`` and ``extra_cols`` columns, or null
    if there is no such row. Rows with the same key that tie on ``order_by`` must be identical.

    Most keys use a regular window. Those in ``hot_keys_df``, as returned by ``find_hot_keys``, are
    evenly range-partitioned instead, and the results are merged using one summary row per range.
    """
    row_struct = struct(*order_by, *extra_cols)

    def build_window_columns(*partition_cols: str) -> list[Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return alias_columns(
            position=row_number().over(window).cast("bigint"),
            previous=lag(row_struct).over(window),
            next=lead(row_struct).over(window),
        )

    if hot_keys_df is None:
        return df.select("*", *build_window_columns(*keys))

    # Range boundaries are sampled, so checkpoint the rows before anything depends on them.
    partitioned_df = lookup_join(df, hot_keys_df, keys, "left_semi").repartitionByRange(
        *keys, *order_by
    )
    hot_df = eager_checkpoint(partitioned_df.withColumn("_range", spark_partition_id()))
    range_keys = [*keys, "_range"]
    range_window = Window.partitionBy(*keys).orderBy("_range")
    boundaries_df = (
        hot_df.groupBy(*range_keys)
        .agg(
            *alias_columns(
                size=count("*"), first=F.min(row_struct), last=F.max(row_struct)
            )
        )
        .select(
            *range_keys,
            *alias_columns(
                _rows_before=F.sum("size").over(range_window) - col("size"),
                _before=lag("last").over(range_window),
                _after=lead("first").over(range_window),
            ),
        )
    )
    merged_df = lookup_join(
        hot_df.select("*", *build_window_columns(*range_keys)),
        boundaries_df,
        range_keys,
    ).select(
        *df.columns,
        *alias_columns(
            position=col("_rows_before") + col("position"),
            previous=coalesce("previous", "_before"),
            next=coalesce("next", "_after"),
        ),
    )
    non_hot_df = lookup_join(df, hot_keys_df, keys, "left_anti")
    return non_hot_df.select("*", *build_window_columns(*keys)).unionByName(merged_df)
