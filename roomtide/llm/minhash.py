"""Shingle sets and their circulant MinHash signatures (C-MinHash; Li and Li, 2022).

Standard MinHash needs one permutation per signature value, whereas C-MinHash needs two in total.
The first maps a set to positions on a ring, and value ``k`` is the minimum of the second at those
positions after a circular shift by ``k``. The hash values of one shingle are therefore consecutive
entries of a single lookup table.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from roomtide.llm.batches import distinct, to_signed_hash_lists, lengths_to_offsets
from roomtide.llm.hashing import chain, hash_words

SUMMARY_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
_SHINGLE_BATCH_SIZE = 256


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    words, offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    pad_lengths = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
    n_windows = max(len(words) - width + 1, 0)
    shingles = reduce(
        chain, (words[shift : shift + n_windows] for shift in range(width))
    )
    return [
        distinct(shingles[start : max(end - width + 1, start)])
        for start, end in pairwise(lengths_to_offsets(n_words + pad_lengths).tolist())
    ]


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * rows`` on a ring of ``2 ** ring_bits`` positions.

    Sets with Jaccard similarity ``s`` share no LSH band with probability
    ``(1 - s ** rows) ** bands``. With the defaults, this false negative rate is below one in a
    million at 0.75, and one in a billion at 0.8.
    """

    shingle_words: int = 5
    bands: int = 53
    rows: int = 5
    ring_bits: int = 22
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and the circulant permutation."""
        rng = np.random.RandomState(self.seed)
        return tuple(
            rng.permutation(2**self.ring_bits).astype(np.uint32) for _ in range(2)
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        """Lookup table of the circulant permutation's values, indexed by position and shift."""
        ring = self.permutations[1]
        length = self.bands * self.rows
        return sliding_window_view(np.concatenate([ring, ring[: length - 1]]), length)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        positions = self.permutations[0][shingles >> np.uint64(64 - self.ring_bits)]
        batch_starts = range(0, len(positions), _SHINGLE_BATCH_SIZE)
        batch_mins = (
            self._shifts[positions[n : n + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for n in batch_starts
        )
        return reduce(np.minimum, batch_mins)

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set digest and one LSH bucket per band.

        The result matches ``SUMMARY_SCHEMA``.
        """
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        signatures = np.zeros((len(shingle_sets), self.rows, self.bands), np.uint64)
        for row, shingles in enumerate(shingle_sets):
            if len(shingles):
                signatures[row].flat = self.signature(shingles)
        band_ids = np.arange(self.bands, dtype=np.uint64)
        buckets = reduce(chain, signatures.swapaxes(0, 1), band_ids)
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in shingle_sets]),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            "buckets": to_signed_hash_lists(buckets),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))
