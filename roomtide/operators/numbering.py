"""Assign consecutive row IDs without shuffling all rows to a single partition.

Each task numbers its own rows. The rows are then materialized, so that a task retry cannot
number them differently, and offset by the row count of the preceding blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from roomtide.functions.columns import (
    ColumnOrName,
    alias_columns,
    numeric_array_literal,
)
from roomtide.operators.lookups import MAX_BROADCAST_BYTES, lookup_join
from roomtide.operators.shaping import is_shuffled
from roomtide.storage.scratch import Stage, stored

# ``monotonically_increasing_id`` starts each partition at a multiple of this.
_ROWS_PER_PARTITION = 2**33


def assign_ids_by_block(
    df: DataFrame,
    block: Column,
    id_col: str,
    start: int = 1,
    stage: Stage = stored,
) -> DataFrame:
    """Assign consecutive IDs ordered by ``block``, then by read order within each block.

    A block is a contiguous range of one task's rows, such as a partition or a file split. Only one
    summary row per block is collected to the driver.
    """
    position = monotonically_increasing_id()
    staged_df = stage(df.withColumns({"_block": block, "_position": position}))

    block_stats = (
        staged_df.groupBy("_block")
        .agg(*alias_columns(first=F.min("_position"), size=count("_position")))
        .toArrow()
        .sort_by("_block")
    )
    first_ids = pc.subtract(
        pc.cumulative_sum(block_stats["size"], start=start), block_stats["size"]
    )
    offsets = pa.table(
        {
            "_block": block_stats["_block"],
            "_shift": pc.subtract(first_ids, block_stats["first"]),
        }
    )
    offsets_df = df.sparkSession.createDataFrame(offsets)
    if offsets.nbytes <= MAX_BROADCAST_BYTES:
        offsets_df = broadcast(offsets_df)
    joined_df = lookup_join(staged_df, offsets_df, ["_block"])
    return joined_df.select(
        (col("_position") + col("_shift")).alias(id_col), *df.columns
    )


def assign_ids(
    df: DataFrame,
    id_col: str = "id",
    order_by: Sequence[ColumnOrName] = (),
    start: int = 1,
    stage: Stage = stored,
) -> DataFrame:
    """Prepend a column of consecutive IDs beginning at ``start``.

    Without ``order_by``, the order is unspecified and rows are not shuffled. With it, there is one
    range shuffle, in which tied rows are distributed by their source partition.
    """
    if order_by:
        partitioned_df = df.withColumn("_origin", spark_partition_id())
        partitioned_df = partitioned_df.repartitionByRange(*order_by, "_origin")
        df = partitioned_df.sortWithinPartitions(*order_by).drop("_origin")
    return assign_ids_by_block(df, spark_partition_id(), id_col, start, stage)


def assign_ids_and_count(
    df: DataFrame, stage: Stage, id_col: str = "id"
) -> tuple[DataFrame, int]:
    """Assign IDs from 1 in unspecified order, and return the result with its row count.

    A narrow pass counts the rows in each partition. Files are read in a deterministic order, so
    task retries produce the same IDs without materializing the rows. Only shuffled input, whose
    order may vary, is staged first. A partition that exceeds its count fails the job rather than
    producing duplicate IDs.
    """
    df = stage(df) if is_shuffled(df) else df
    partition_id = spark_partition_id()
    counts = dict(
        df.select(partition_id.alias("partition"))
        .groupBy("partition")
        .count()
        .collect()
    )
    partition_sizes = [
        counts.get(index, 0) for index in range(max(counts, default=0) + 1)
    ]
    offsets = numeric_array_literal([0, *accumulate(partition_sizes)], "bigint")

    local_index = col("_position") % _ROWS_PER_PARTITION
    is_in_bounds = local_index < get(
        numeric_array_literal(partition_sizes, "bigint"), partition_id
    )
    row_index = when(is_in_bounds, offsets[partition_id] + local_index)
    row_index = row_index.otherwise(
        raise_error("the input changed while its rows were being numbered")
    )
    indexed_df = df.withColumn("_position", monotonically_increasing_id())
    return indexed_df.select((row_index + 1).alias(id_col), *df.columns), sum(
        partition_sizes
    )
