"""Storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roomtide.storage.folders import Folder, hadoop_path

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="roomtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


class ScratchFolder:
    """A temporary directory whose unique name makes it safe to delete."""

    def __init__(self, parent: Folder) -> None:
        self.name = f"scratch-{uuid4().hex}"
        self.folder = parent / self.name

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, path = hadoop_path(self.folder.spark, self.folder.path)
        fs.delete(path, True)


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage, for results that outlive the caller."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def _materialise_to_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` like ``eager_checkpoint``, but as Parquet to allow column pruning."""
    return _materialise_to_parquet(df, new_scratch_path(df.sparkSession, "stored"))


@contextmanager
def staging(spark: SparkSession, compression: str | None = None) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    Subsequent reads benefit from column pruning. The files are deleted when the context exits.
    """
    scratch = ScratchFolder(Folder(spark, get_scratch_root(spark)))
    try:
        yield lambda df: _materialise_to_parquet(
            df, (scratch.folder / uuid4().hex).path, compression
        )
    finally:
        scratch.discard()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. It must be deterministic, as lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
