"""Document fingerprinting with threshold-scaled sketches (FracMinHash).

A sketch contains every hash of a text's 16-byte shingles that falls in the lowest ``1 / scale`` of
the hash range. It grows with the text, and a given shingle is sampled in all texts or in none. The
sketch of several texts is therefore the union of their sketches, and the fraction of one sketch
found in another is an unbiased estimate of containment, even for texts of very different sizes.

A short text may have too few hashes below the threshold to distinguish it, or none. Its sketch
falls back to its ``MIN_HASHES`` lowest hashes (bottom-k). The extra hashes are used only for
Jaccard similarity; containment ignores them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from roomtide.functions.columns import ColumnOrName, bind, alias_columns
from roomtide.llm.batches import (
    distinct,
    eight_byte_windows,
    to_signed_hash_lists,
    map_chunks,
    unpack_binary,
)
from roomtide.llm.hashing import chain, mix64
from roomtide.llm.tables import sanitize_text
from roomtide.operators.lookups import lookup_join

SCALE = 32
SHINGLE_BYTES = 16
MIN_HASHES = 16
# Hashing makes many passes over 64-bit values, and is fastest when they fit in the CPU cache.
_CHUNK_BYTES = 2**16
_SIGN_BIT = -(2**63)


def sketch(text: ColumnOrName, scale: int = SCALE) -> Column:
    """Compute the sketch of a whole text, as distinct hashes in ascending unsigned order.

    A text shorter than a shingle counts as one shingle. Only null or empty text has an empty sketch.
    """
    return map_chunks(
        lambda texts: sketch_texts(texts, scale), "array<long>", sanitize_text(text)
    )


def sketch_texts(texts: pa.Array, scale: int) -> pa.Array:
    """Compute the ``sketch`` of each text in an Arrow array."""
    padded = pc.if_else(
        pc.equal(texts, ""), texts, pc.ascii_rpad(texts, SHINGLE_BYTES, "\0")
    )
    data, offsets = unpack_binary(padded)
    threshold = np.uint64(_sampling_threshold(scale))
    position_chunks = [np.zeros(0, np.int64)]
    hash_chunks = [np.zeros(0, np.uint64)]
    for start, hashes in _iter_shingle_hashes(data):
        sampled_indices = np.flatnonzero(hashes <= threshold)
        position_chunks.append(start + sampled_indices)
        hash_chunks.append(hashes[sampled_indices])

    # Exclude shingles that span the boundary between two texts.
    starts, hashes = np.concatenate(position_chunks), np.concatenate(hash_chunks)
    bounds = np.searchsorted(starts, [offsets[:-1], offsets[1:] - SHINGLE_BYTES + 1])
    sketches = [distinct(hashes[first:end]) for first, end in bounds.T.tolist()]
    for row, sampled in enumerate(sketches):
        if len(sampled) < MIN_HASHES:
            sketches[row] = _get_bottom_k_hashes(data[offsets[row] : offsets[row + 1]])
    return to_signed_hash_lists(sketches)


def serialize_sketch(hashes: ColumnOrName, scale: int = SCALE) -> Column:
    """Serialize a sketch as its scale, a colon, and comma-separated hexadecimal hashes."""
    return concat(
        lit(f"{scale}:"), array_join(transform(hashes, lambda h: F.hex(h)), ",")
    )


def merge(left: ColumnOrName, right: ColumnOrName, scale: int = SCALE) -> Column:
    """Merge two sketches built at ``scale`` into the sketch of the union of their shingles."""
    sorted_hashes = sort_array(transform(array_union(left, right), _flip_sign_bit))
    return F.filter(
        transform(sorted_hashes, _flip_sign_bit),
        lambda one, i: (i < MIN_HASHES) | _is_sampled(one, scale),
    )


def estimate_containment(
    query: ColumnOrName, reference: ColumnOrName, scale: int = SCALE
) -> Column:
    """Estimate the fraction of ``query``'s shingles in ``reference``; null if none were sampled."""
    return bind(
        _filter_sampled_hashes(query, scale),
        lambda hashes: try_divide(
            size(array_intersect(hashes, reference)), size(hashes)
        ),
    )


def estimate_jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, scale: int = SCALE
) -> Column:
    """Estimate Jaccard similarity as the fraction of the merged sketch present in both inputs.

    Returns 1 for identical sketches, including empty ones.
    """

    def compute_similarity(merged: Column) -> Column:
        intersection = array_intersect(array_intersect(left, right), merged)
        return when(size(merged) == 0, 1.0).otherwise(size(intersection) / size(merged))

    return bind(merge(left, right, scale), compute_similarity)


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str] = (), scale: int = SCALE
) -> DataFrame:
    """Union the ``sketch`` column within each group, as one row of ``keys`` and ``hash`` per hash.

    Using rows instead of arrays keeps groups of any size distributed across tasks. Extra hashes
    from the bottom-k fallback for short texts are excluded.
    """
    hashes = explode(_filter_sampled_hashes("sketch", scale))
    return sketches.select(*keys, hashes.alias("hash")).distinct()


def estimate_corpus_containment(
    sketches: DataFrame, corpus: DataFrame, scale: int = SCALE
) -> DataFrame:
    """For each ``doc_id``, return the fraction of its ``sketch`` found in any sketch of ``corpus``.

    Rows that share an id are aggregated together, and a text with no sampled shingles yields null.
    """
    sampled = _filter_sampled_hashes("sketch", scale)
    hashes = sketches.select("doc_id", explode_outer(sampled).alias("hash"))
    corpus_hashes = merge_sketches_by_group(corpus, scale=scale).withColumn(
        "found", lit(True)
    )
    return (
        lookup_join(hashes, corpus_hashes, ["hash"])
        .groupBy("doc_id")
        .agg(*alias_columns(containment=try_divide(count("found"), count("hash"))))
    )


def _sampling_threshold(scale: int) -> int:
    return (2**64 - 1) // scale


def _iter_shingle_hashes(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and shingle hashes of each chunk of ``data``."""
    for start in range(0, len(data) - SHINGLE_BYTES + 1, _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + SHINGLE_BYTES - 1]
        half_shingles = eight_byte_windows(chunk).astype(np.uint64)
        yield start, chain(mix64(half_shingles[:-8]), half_shingles[8:])


def _get_bottom_k_hashes(text_bytes: np.ndarray) -> np.ndarray:
    bottom_k = np.zeros(0, np.uint64)
    for _, hashes in _iter_shingle_hashes(text_bytes):
        bottom_k = distinct(np.concatenate([bottom_k, hashes]))[:MIN_HASHES]
    return bottom_k


def _flip_sign_bit(one: Column) -> Column:
    """Flip the sign bit so that Spark's signed longs sort in unsigned order."""
    return one.bitwiseXOR(lit(_SIGN_BIT))


def _is_sampled(one: Column, scale: int) -> Column:
    return _flip_sign_bit(one) <= _sampling_threshold(scale) + _SIGN_BIT


def _filter_sampled_hashes(hashes: ColumnOrName, scale: int) -> Column:
    return F.filter(hashes, lambda one: _is_sampled(one, scale))
