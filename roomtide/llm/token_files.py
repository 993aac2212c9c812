"""Store a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Each token id is replaced by its frequency rank in the corpus, so the 256 most frequent tokens take
one data byte in the variable-length ``vbyte`` encoding. An output directory contains:

* ``ranks``: a Parquet table of ``rank``, ``token_id`` and ``count``; the lower id wins ties.
* ``shard-NNNNNN.tokens``: a magic number followed by blocks of complete documents. Each block has a
  header, document ids, null flags and lengths, followed by the control bytes and the data bytes.
* ``manifest``: a Parquet table of the shard files and their starting token offsets. It is written
  last, so incomplete output cannot be read.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roomtide.llm import vbyte
from roomtide.llm.batches import (
    BroadcastModel,
    iter_chunks,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from roomtide.llm.shards import plan_shards
from roomtide.llm.tables import sanitize_text
from roomtide.llm.task_files import create_output_dir, open_file, whole_file
from roomtide.llm.tokenizing import ENCODER_CHUNK_BYTES, TOKEN_ID, TextEncoder
from roomtide.storage.folders import Folder
from roomtide.storage.scratch import staging

END_ID = 1
SHARD_TOKENS = 2**23
_MAGIC = b"RTTOKEN1"
_BLOCK_BYTES = 2**19
# Document count, token count, body size in bytes, and CRC-32 of the body.
_BLOCK_HEADER = "<IQQI"
_BLOCK_HEADER_BYTES = struct.calcsize(_BLOCK_HEADER)

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the corpus to a new directory.

    Null or empty text is stored as just ``end_id``. Every row is treated as a document: null ids
    sort first, and rows with duplicate ids are ordered by content. Empty input produces a directory
    that reads back as empty. Only per-token-id and per-file counts are collected to the driver.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    uri = create_output_dir(spark, path)
    encoder = TextEncoder(tokenizer_path)
    vocab_size = max(encoder.vocabulary_size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)

    with staging(spark, compression="zstd") as stage:
        tokens = stage(
            _tokenize(docs, BroadcastModel(spark, encoder), end_id, id_dtype)
        )
        counts = _count_ids(tokens, id_dtype, vocab_size)
        rank_to_id = np.argsort(-counts, kind="stable")
        shard_plan = plan_shards(tokens, col("n_tokens"), shard_tokens)
        sharded_df = shard_plan.arrange(tokens.drop("n_tokens"), tie_break="ids")
        files = _write_shards(
            sharded_df, id_dtype, np.argsort(rank_to_id).astype(TOKEN_ID), uri
        )

    ranks = pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": rank_to_id,
            "count": counts[rank_to_id],
        }
    )
    start_offsets = pa.array(lengths_to_offsets(files["n_tokens"].to_numpy())[:-1])
    for name, table in (
        ("ranks", ranks),
        ("manifest", files.append_column("start", start_offsets)),
    ):
        spark.createDataFrame(table).coalesce(1).write.parquet((folder / name).path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``.

    ``start`` is the document's token offset in the corpus. A corrupt or truncated file fails the read.
    """
    folder = Folder(spark, path)
    uri = folder.uri()
    manifest = spark.read.parquet((folder / "manifest").path)
    ranks = spark.read.parquet((folder / "ranks").path).toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype(TOKEN_ID)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset = entry["start"]
            with open_file(f"{uri}/{entry['file']}") as stream:
                for doc_ids, offsets, token_ranks in _read_blocks(
                    stream, entry["file"]
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": token_offset + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": pack_binary(rank_to_id.take(token_ranks), offsets),
                        }
                    )
                    token_offset += len(token_ranks)
            if token_offset != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold what the manifest says"
                )

    files = manifest.repartitionById(max(manifest.count(), 1), "shard")
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    docs: DataFrame, encoder: BroadcastModel[TextEncoder], end_id: int, dtype: np.dtype
) -> DataFrame:
    def tokenize_partition(batches: Batches) -> Batches:
        for doc_ids, texts in _iter_column_chunks(batches, "text", ENCODER_CHUNK_BYTES):
            token_ids, offsets = encoder.value.encode(texts, end_id)
            packed_ids = pack_binary(token_ids.astype(dtype), offsets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": np.diff(offsets), "ids": packed_ids}
            )

    text_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return text_df.mapInArrow(
        tokenize_partition, "doc_id long, n_tokens long, ids binary"
    )


def _count_ids(tokens: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["ids"]):
                counts += np.bincount(
                    unpack_binary(chunk, dtype)[0], minlength=vocab_size
                )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "n": counts[seen_ids]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "token_id long, n long"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_shards(
    sharded_df: DataFrame, dtype: np.dtype, id_to_rank: np.ndarray, uri: str
) -> pa.Table:
    def write_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = first_batch["shard"][:1]
        filename = f"shard-{shard[0].as_py():06d}.tokens"
        n_docs = 0
        n_tokens = 0
        with whole_file(uri, filename) as stream:
            stream.write(_MAGIC)
            for doc_ids, packed_ids in _iter_column_chunks(
                chain([first_batch], batches), "ids", _BLOCK_BYTES
            ):
                token_ids, offsets = unpack_binary(packed_ids, dtype)
                stream.write(
                    _encode_block(doc_ids, offsets, id_to_rank.take(token_ids))
                )
                n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
        yield pa.record_batch(
            {
                "shard": shard,
                "file": [filename],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    files = sharded_df.mapInArrow(
        write_partition, "shard int, file string, n_docs long, n_tokens long"
    )
    return files.toArrow().sort_by("shard")


def _iter_column_chunks(
    batches: Batches, column: str, chunk_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        row_offset = 0
        for chunk in iter_chunks(batch[column], chunk_bytes):
            yield batch["doc_id"][row_offset : row_offset + len(chunk)], chunk
            row_offset += len(chunk)


def _encode_block(
    doc_ids: pa.Array, offsets: np.ndarray, token_ranks: np.ndarray
) -> bytes:
    sections = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        np.diff(offsets).astype("<u4"),
        *vbyte.encode(token_ranks),
    )
    body = b"".join(section.tobytes() for section in sections)
    return (
        struct.pack(
            _BLOCK_HEADER, len(doc_ids), len(token_ranks), len(body), zlib.crc32(body)
        )
        + body
    )


def _read_blocks(
    stream: BinaryIO, filename: str
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError(f"{filename} is not a token file")
    while len(header := stream.read(_BLOCK_HEADER_BYTES)) == _BLOCK_HEADER_BYTES:
        n_docs, n_tokens, n_bytes, checksum = struct.unpack(_BLOCK_HEADER, header)
        body = stream.read(n_bytes)
        if zlib.crc32(body) != checksum:
            raise ValueError(f"{filename} has a damaged block")
        section_ends = np.cumsum(
            [8 * n_docs, n_docs, 4 * n_docs, vbyte.count_control_bytes(n_tokens)]
        )
        doc_ids, null_mask, lengths, control, data = np.split(
            np.frombuffer(body, np.uint8), section_ends
        )
        yield (
            pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool)),
            lengths_to_offsets(lengths.view("<u4")),
            vbyte.decode(control, data, n_tokens),
        )
