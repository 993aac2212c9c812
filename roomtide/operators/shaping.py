"""General DataFrame helpers, mostly for controlling query execution and partitioning."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.functions.columns import make_struct

# An input with up to this many bytes per core is cheap to shuffle.
SMALL_BYTES_PER_CORE = 16 * 2**20


def with_columns_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add expensive columns, such as parsed documents, so that they are evaluated only once.

    After ``withColumn``, predicate pushdown inlines a column's expression into every filter that
    references it. Spark cannot push such a filter through a generator.
    """
    return df.select("*", inline(array(make_struct(**cols))))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (on-disk size for files) without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_shuffled(df: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle, which can make row order vary."""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths to Python."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``uri`` of each input file, built entirely in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def repartition_small_input(
    df: DataFrame, *keys: str, bytes_per_task: int = 16 * 2**10
) -> DataFrame:
    """Repartition a small input with few files to parallelise an expensive per-row step.

    Any other input already has enough partitions and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // bytes_per_task)
    if size_bytes > num_cores * SMALL_BYTES_PER_CORE or num_partitions <= max(
        count_input_files(df), 1
    ):
        return df
    return df.repartition(num_partitions, *keys)


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Partition rows by ``key``, splitting skewed keys across several partitions.

    Small inputs are repartitioned explicitly, as Spark would coalesce them into one partition.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) <= num_cores * SMALL_BYTES_PER_CORE
    return df.repartition(num_cores, key) if is_small else df.hint("rebalance", key)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with ``union_all``, prepending a ``label_col`` column with each one's name."""
    return union_all(
        [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from local rows, using Arrow to bypass Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
