"""Order-preserving packing of documents into training sequences, with optimal split points.

The token ids of all documents form one stream in ascending ``doc_id`` order. A sequence may end at
a document boundary at no cost, or at a sentence boundary with a penalty for the context that the
rest of the document loses. Dynamic programming finds the splits that minimize padding plus
penalties. Each shard is packed by its own task, adding about half a sequence of padding per shard.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, zeroifnull
from tokenizers import decoders

from roomtide.llm.batches import (
    BroadcastModel,
    iter_chunks,
    distinct,
    lengths_to_offsets,
    pack_binary,
)
from roomtide.llm.shards import plan_shards
from roomtide.llm.tables import sanitize_text
from roomtide.llm.tokenizing import ENCODER_CHUNK_BYTES, TextEncoder

END_ID = 2
SHARD_BYTES = 2**23
# A task packs its buffer once it reaches this many tokens, which bounds memory use on large shards.
_RUN_TOKENS = 2**23
# A sequence id is the shard number times this value, plus the sequence's index within the shard.
_SEQUENCES_PER_SHARD = 2**32
# A sentence-ending token: terminal punctuation, then optional quotes, brackets and word-end marker.
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)\]]*(</w>)?$""")
_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class SplitCosts:
    """Maximum sequence length and penalties for splitting a document, measured in padding tokens.

    A sentence is split only if it exceeds the maximum sequence length.
    """

    max_tokens: int = 4096
    between_sentences: int = 32
    inside_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    costs: SplitCosts = SplitCosts(),
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack the documents, appending ``end_id`` to each, and return one row per piece.

    A piece holds the packed ``ids`` from ``start`` to ``start + length`` of its document's
    ``doc_tokens``, and begins at ``offset`` in the sequence ``sequence_id``. Sequence ids increase
    with ``doc_id``, with gaps between shards.

    A null or empty text yields a piece containing only the end id. Each row is a separate document:
    null ids sort first, and duplicate ids are ordered by text. Empty input yields no pieces.
    """
    encoder = TextEncoder(tokenizer_path)
    sentence_end_mask = build_sentence_end_mask(encoder, end_id)
    broadcast_encoder = BroadcastModel(docs.sparkSession, encoder)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for shard, doc_ids, ids, offsets in _iter_encoded_runs(
            batches, broadcast_encoder.value, end_id
        ):
            sentence_ends = np.flatnonzero(sentence_end_mask[ids]) + 1
            splits = find_optimal_splits(
                *find_candidate_splits(offsets, sentence_ends, costs), costs.max_tokens
            )
            yield _pieces(
                doc_ids,
                ids,
                offsets,
                splits,
                shard * _SEQUENCES_PER_SHARD + n_sequences,
            )
            n_sequences += len(splits) - 1

    shards = plan_shards(docs, zeroifnull(octet_length("text")) + 1, shard_bytes)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return shards.arrange(texts, tie_break="text").mapInArrow(pack_shard, _PIECES)


def build_sentence_end_mask(encoder: TextEncoder, end_id: int) -> np.ndarray:
    """Return a boolean mask of sentence-ending tokens, indexed by token id."""
    mask = np.zeros(max(encoder.vocabulary_size, end_id + 1), bool)
    decoder = decoders.ByteLevel()
    for token, token_id in encoder.tokenizer.get_vocab().items():
        mask[token_id] = _SENTENCE_END.search(decoder.decode([token])) is not None
    return mask


def find_candidate_splits(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, costs: SplitCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions, ascending from 0, and the penalty for each."""
    boundaries = _merge_positions(doc_offsets, sentence_ends)
    stride = max(costs.max_tokens // 64, 1)
    long_spans = np.flatnonzero(np.diff(boundaries) > costs.max_tokens)
    positions = _merge_positions(
        boundaries, *(np.arange(*boundaries[i : i + 2], stride) for i in long_spans)
    )
    penalties = np.full(len(positions), costs.inside_sentence)
    penalties[np.searchsorted(positions, sentence_ends)] = costs.between_sentences
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions, penalties


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, max_tokens: int
) -> np.ndarray:
    """Select the splits, from the first position to the last, that minimize padding plus penalties.

    Padding is ``max_tokens`` per sequence minus the total token count, which is fixed. The cost of
    a split is therefore ``max_tokens`` plus its penalty plus the minimum cost in the preceding
    window of ``max_tokens``. A monotonic deque tracks that minimum, so the search takes linear
    time. Ties go to the latest predecessor, so earlier sequences are fuller.
    """
    position_list = positions.tolist()
    penalty_list = penalties.tolist()
    predecessors = [0] * len(position_list)
    min_queue = deque([(0, position_list[0], 0)])
    for i in range(1, len(position_list)):
        while position_list[i] - min_queue[0][1] > max_tokens:
            min_queue.popleft()
        cost, _, predecessors[i] = min_queue[0]
        cost += max_tokens + penalty_list[i]
        while min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, position_list[i], i))

    split_indices = [len(position_list) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return positions[split_indices[::-1]]


def _merge_positions(*positions: np.ndarray) -> np.ndarray:
    return distinct(np.concatenate(positions))


def _iter_encoded_runs(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    while True:
        doc_ids, ids, lengths = [], [], []
        for batch in batches:
            shard = batch["shard"][0].as_py()
            doc_ids += batch["doc_id"].to_pylist()
            for texts in iter_chunks(batch["text"], ENCODER_CHUNK_BYTES):
                encoded, offsets = encoder.encode(texts, end_id)
                ids.append(encoded)
                lengths.append(np.diff(offsets))
            if sum(map(len, ids)) >= _RUN_TOKENS:
                break
        if not ids:
            return
        offsets = lengths_to_offsets(np.concatenate(lengths))
        yield shard, pa.array(doc_ids, pa.int64()), np.concatenate(ids), offsets


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    boundaries = _merge_positions(offsets, splits)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(splits, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": pack_binary(ids, boundaries),
        }
    )
