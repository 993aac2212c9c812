"""Range partitioning of documents by id into shards of roughly equal size.

Shard boundaries depend only on the documents, not on input partitioning or random sampling,
so task retries and reruns produce the same shards.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, pmod, when, xxhash64

from roomtide.functions.columns import numeric_array_literal
from roomtide.storage.scratch import cached

# Beyond this shard count, shard size grows instead. This bounds the sample collected to the driver.
MAX_SHARDS = 2**17
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ShardBoundaries:
    """Consecutive ``doc_id`` ranges, each defined by the highest id it contains."""

    last_ids: list[int]

    def __len__(self) -> int:
        return max(len(self.last_ids), 1)

    def number(self, doc_id: Column) -> Column:
        """Find the shard number for an id by binary search. Null ids map to the first shard."""
        last_ids = numeric_array_literal(self.last_ids, "bigint")
        steps = [2**power for power in reversed(range(len(self).bit_length()))]

        def advance(shard: Column, step: Column) -> Column:
            return when(
                get(last_ids, shard + step - 1) < doc_id, shard + step
            ).otherwise(shard)

        return aggregate(numeric_array_literal(steps, "int"), lit(0), advance)

    def arrange(self, docs: DataFrame, tie_break: str) -> DataFrame:
        """Add a ``shard`` column and repartition to one partition per shard, sorted by id."""
        return (
            docs.withColumn("shard", self.number(col("doc_id")))
            .repartitionById(len(self), "shard")
            .sortWithinPartitions("doc_id", tie_break)
        )


def plan_shards(docs: DataFrame, weight: Column, target_weight: int) -> ShardBoundaries:
    """Compute id ranges that each have a total document weight of about ``target_weight``.

    Documents are sampled by id hash with probability proportional to their weight, and every 32nd
    sampled id becomes a shard's upper bound.
    """
    with cached(docs.select("doc_id", weight.alias("weight")).dropna()) as weights:
        total_weight, max_id = weights.agg(F.sum("weight"), F.max("doc_id")).first()
        if max_id is None:
            return ShardBoundaries([])
        sample_interval = (
            max(target_weight, total_weight // MAX_SHARDS) // _SAMPLES_PER_SHARD + 1
        )
        sampled = weights.filter(
            pmod(xxhash64("doc_id"), lit(sample_interval)) < col("weight")
        )
        sampled_ids = np.sort(
            sampled.select("doc_id").distinct().toArrow()["doc_id"].to_numpy()
        )
    return ShardBoundaries(
        sorted(
            {
                *sampled_ids[_SAMPLES_PER_SHARD - 1 :: _SAMPLES_PER_SHARD].tolist(),
                max_id,
            }
        )
    )
