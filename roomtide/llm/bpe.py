"""Byte-level BPE encoding and decoding, with texts split at guaranteed token boundaries.

A merge can join two adjacent bytes only if some token in the vocabulary contains that pair, so
every other pair is a token boundary. Each distinct fragment between boundaries is encoded once,
independently of the others, and the resulting token ids are concatenated.

The ids match those of the ``tokenizers`` library for the same vocabulary file, and use the packed
binary format described in ``tokenizing``.
"""

import heapq
import json
import re
import sys
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Regex, normalizers

from roomtide.functions.columns import ColumnOrName, as_column
from roomtide.llm.batches import (
    BroadcastModel,
    lengths_to_offsets,
    pack_binary,
    map_chunks,
    unpack_binary,
)
from roomtide.llm.tables import sanitize_text
from roomtide.llm.tokenizing import TOKEN_ID, PieceCache

# Bytes that a byte-level vocabulary maps to their own code point; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_CHUNK_BYTES = 2**22


class BytePairCodec:
    """Column functions that encode and decode with one byte-level BPE vocabulary file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._vocabulary = BroadcastModel(spark, Vocabulary(path))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as packed token ids. Null or empty text produces no tokens.

        Special tokens that appear in the text are encoded as such; none are added automatically.
        """
        vocabulary = self._vocabulary
        return map_chunks(
            lambda texts: vocabulary.value.encode(texts),
            "binary",
            sanitize_text(text),
            _CHUNK_BYTES,
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode packed token ids, including special tokens. Null decodes to an empty string.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        vocabulary = self._vocabulary
        return map_chunks(
            lambda packed: vocabulary.value.decode(packed), "string", as_column(ids)
        )


class Vocabulary:
    """Tokens and merge rules from a vocabulary file, for encoding and decoding Arrow arrays."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        merges = config["model"]["merges"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        unprintable = sorted({*range(256)} - {*_PRINTABLE_BYTES})
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(unprintable)}
        tokens = {
            token.translate(byte_decoder).encode("latin-1"): n
            for token, n in ids.items()
        }
        self._special = {token.encode(): n for token, n in special_tokens.items()}
        self._byte_ids = [tokens[bytes([byte])] for byte in range(256)]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }

        self.forces_cut = np.ones((256, 256), bool)
        for pair in set(chain.from_iterable(map(pairwise, tokens))):
            self.forces_cut[pair] = False

        id_to_token = {
            n: token for token, n in chain(tokens.items(), self._special.items())
        }
        # Append an empty token as the fallback for unknown ids.
        self._tokens = pa.array(
            [id_to_token.get(n, b"") for n in range(max(id_to_token) + 2)], pa.binary()
        )
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._word_pattern = _word_pattern()

    @cached_property
    def _fragments(self) -> PieceCache:
        ids_type = pa.list_(pa.uint32())
        return PieceCache(
            lambda uncached: pa.array(map(self.merge, uncached), ids_type), 300_000
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = unpack_binary(texts)
        boundaries = self.cuts(texts)
        ids, id_offsets = self._fragments.encode(pack_binary(data, boundaries))
        return pack_binary(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def cuts(self, texts: pa.Array) -> np.ndarray:
        """Return the byte offsets in the concatenated texts that no token can span.

        These are the boundaries between unmergeable byte pairs and between pre-tokenized words,
        since merges only apply within a word. Special tokens are never split.
        """
        data, offsets = unpack_binary(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.forces_cut[data[:-1], data[1:]]
        for text, start in zip(texts.to_pylist(), offsets.tolist(), strict=False):
            for index, part in enumerate(self._special_pattern.split(text)):
                words = [part] if index % 2 else self._word_pattern.findall(part)
                sizes = map(len, words if part.isascii() else map(str.encode, words))
                word_offsets = start + lengths_to_offsets(
                    np.fromiter(sizes, np.int64, len(words))
                )
                if index % 2:
                    is_boundary[start : word_offsets[-1]] = False
                is_boundary[word_offsets] = True
                start = word_offsets[-1]
        return np.flatnonzero(is_boundary)

    def merge(self, fragment: bytes) -> list[int]:
        """Encode one fragment by applying merges in rank order, leftmost first on ties.

        A heap over a linked list keeps this fast for fragments of any length.
        """
        if fragment in self._special:
            return [self._special[fragment]]
        merges = self._merges
        ids: list[int | None] = [self._byte_ids[byte] for byte in fragment]
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        # The trailing sentinel is the neighbour of both the last and the first token.
        ids.append(None)
        next_pos = [*range(1, len(ids) + 1)]
        prev_pos = [*range(-1, len(ids) - 1)]
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_pos[left]
            if merges.get((ids[left], ids[right])) is not merge:
                continue
            ids[left], ids[right] = merge[1], None
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            if merge := merges.get((ids[prev_pos[left]], ids[left])):
                heapq.heappush(heap, (merge, prev_pos[left]))
            if merge := merges.get((ids[left], ids[next_pos[left]])):
                heapq.heappush(heap, (merge, left))
        return [token for token in ids if token is not None]

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each value of packed token ids to text."""
        ids, offsets = unpack_binary(packed, TOKEN_ID)
        data, byte_offsets = unpack_binary(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        byte_strings = pack_binary(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError("the vocabulary is not plain byte-level BPE")


def _word_pattern() -> re.Pattern:
    """Build the byte-level pre-tokenizer regex that splits text into words."""
    letter, number, space = map(_get_code_points, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"{_CONTRACTIONS}| ?{_build_char_run_pattern(letter)}| ?{_build_char_run_pattern(number)}"
        f"| ?[^{_format_regex_ranges(space)}{_format_regex_ranges(letter)}{_format_regex_ranges(number)}]+"
        f"|[{_format_regex_ranges(space)}]+(?![^{_format_regex_ranges(space)}])|[{_format_regex_ranges(space)}]+"
    )


def _get_code_points(unicode_class: str) -> np.ndarray:
    """Return a class's code points according to ``tokenizers``, which has its own Unicode version."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    class_chars = normalizers.Replace(Regex(f"[^{unicode_class}]+"), "").normalize_str(
        all_chars
    )
    return np.frombuffer(class_chars.encode("utf-32-le"), "<u4")


def _format_regex_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def _build_char_run_pattern(code_points: np.ndarray) -> str:
    """Build a regex for a run of these characters. A lookahead guards slow ranges above U+FFFF."""
    bmp = _format_regex_ranges(code_points[code_points <= 0xFFFF])
    non_bmp = _format_regex_ranges(code_points[code_points > 0xFFFF])
    return f"(?:[{bmp}]+|(?=[^\\x00-\\uffff])[{non_bmp}])+"
