"""Platform-independent 64-bit hashing of words and word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roomtide.llm.batches import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on every input bit."""
    mixed = values + _GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the prefix hash ``first`` with the next value ``second``. Order matters."""
    return mix64(first * _GOLDEN_RATIO + second)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string, using dictionary encoding to hash duplicates only once."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts with ``split_words`` and return the word hashes and per-text offsets."""
    words, offsets = split_words(texts)
    return hash_strings(words), offsets
