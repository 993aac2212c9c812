"""Encode text as token ids using a ``tokenizers`` vocabulary file.

Token ids are passed between Spark and Python in *packed* form: one binary value per text, containing
little-endian unsigned 32-bit integers that ``numpy.frombuffer`` can read directly.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roomtide.llm.batches import to_list_array, lengths_to_offsets
from roomtide.llm.hashing import split_words

TOKEN_ID = np.dtype("<u4")
CACHED_PIECES = 600_000
# Each call rehashes the cached pieces, so encoders use larger chunks to amortize that cost.
ENCODER_CHUNK_BYTES = 5 * 2**20
_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's  a\ttest ,\r\nisn 't it ?\x0b12 3\x0c. . e ́ ΟΔΟΣ Α \n"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class PieceCache:
    """Caches the token ids of distinct text pieces, evicting the least frequently used."""

    def __init__(
        self, encode_fn: Callable[[list], pa.Array], capacity: int = CACHED_PIECES
    ) -> None:
        self._encode = encode_fn
        self._capacity = capacity
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all pieces and each piece's offset into them."""
        dict_array = pieces.dictionary_encode()
        cached_pieces = self._pieces.cast(pieces.type)
        # Probing the distinct input pieces with the cache needs a smaller hash table than the reverse.
        matches = pc.index_in(cached_pieces, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_pieces) + np.arange(
            len(cache_misses)
        )

        new_ids = self._encode(cache_misses.to_numpy(zero_copy_only=False).tolist())
        ids = pa.concat_arrays([self._ids, new_ids])
        use_counts = np.pad(self._uses, (0, len(cache_misses)))
        use_counts[cache_indices] += np.bincount(dict_array.indices.to_numpy())
        self._remember(pa.concat_arrays([cached_pieces, cache_misses]), ids, use_counts)
        encoded = ids.take(cache_indices).take(dict_array.indices)
        pa.default_memory_pool().release_unused()
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    def _remember(
        self, pieces: pa.Array, ids: pa.Array, use_counts: np.ndarray
    ) -> None:
        if len(pieces) > self._capacity:
            top_indices = np.sort(
                np.argsort(use_counts, kind="stable")[-self._capacity :]
            )
            pieces = pieces.take(top_indices)
            ids = ids.take(top_indices)
            use_counts = use_counts[top_indices]
        self._pieces, self._ids, self._uses = pieces, ids, use_counts


class TextEncoder:
    """Encodes texts with ``tokenizers``, without adding special tokens or truncating.

    If the tokenizer discards whitespace, encoding word by word gives the same ids as encoding the
    full text. In that case only uncached words are tokenized, which is several times faster.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(self.tokenizer.get_vocab().values()) + 1

    @cached_property
    def _words(self) -> PieceCache | None:
        added_tokens = [
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        ]
        per_word_ids = list(
            chain.from_iterable(map(self._ids_of, _SPACING_PROBE.split()))
        )
        if per_word_ids != self._ids_of(_SPACING_PROBE) or any(
            t.split() != [t] for t in added_tokens
        ):
            return None
        return PieceCache(self._encode_words)

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids = [np.zeros(0, TOKEN_ID)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN_ID))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, with ``end_id`` appended to each text."""
        if self._words is None:
            ids_per_text = [
                np.array(self._ids_of(text), TOKEN_ID) for text in texts.to_pylist()
            ]
            ids = np.concatenate(ids_per_text)
            offsets = lengths_to_offsets(np.array([len(x) for x in ids_per_text]))
        else:
            words, word_offsets = split_words(texts)
            ids, token_offsets = self._words.encode(words)
            offsets = token_offsets[word_offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
