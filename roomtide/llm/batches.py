"""Utilities for running NumPy code on Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**21

T = TypeVar("T")


class BroadcastModel(Generic[T]):
    """A model that is broadcast once per executor and deserialized once per Python worker."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> T:
        """The deserialized model, cached for later tasks in the same process."""
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning zero for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``numpy.unique`` for integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_values`` for each target, returning indices and a match mask."""
    if not len(sorted_values):
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets


def unpack_binary(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into one NumPy array and the offsets of each value."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``items`` into a binary value; the inverse of ``unpack_binary``."""
    byte_offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``items``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def to_signed_hash_lists(hash_arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert each array of 64-bit hashes to a list of signed longs, as Spark stores them."""
    lengths = np.array([len(hashes) for hashes in hash_arrays])
    return to_list_array(
        np.concatenate(hash_arrays).view(np.int64), lengths_to_offsets(lengths)
    )


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding eight-byte window as a big-endian integer."""
    return np.ndarray((max(len(data) - 7, 0),), ">u8", data, strides=(1,))


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices that exceed ``chunk_bytes`` by at most one value."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
        yield values[start:end]


def iter_spans(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group segments into ``(start, end)`` spans of fewer than ``2 * size`` items.

    Only segments longer than ``size`` are split, at multiples of ``size`` from their own start, so
    that a segment's sum does not depend on its neighbours.
    """
    long_segments = np.flatnonzero(np.diff(offsets) > size)
    split_points = (
        np.arange(*offsets[segment : segment + 2], size) for segment in long_segments
    )
    candidates = distinct(np.concatenate([offsets, *split_points]))
    boundaries = candidates[np.diff(candidates // size, prepend=-1) > 0]
    return pairwise(distinct(np.append(boundaries, offsets[-1])).tolist())


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    col: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a string or binary column in chunks to bound memory usage.

    The UDF is marked non-deterministic only to stop Spark from inlining it into every filter and
    expression that uses its result, which would evaluate it several times.
    """

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(values, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(col)
