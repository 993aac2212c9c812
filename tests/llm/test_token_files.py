from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from roomtide.llm import vbyte
from roomtide.llm.token_files import read_token_files, write_token_files
from roomtide.llm.tokenizing import PieceCache, TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    create_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)

TOKEN_IDS = st.sampled_from(
    [0, 255, 256, 65535, 65536, 2**24, 2**32 - 1]
) | st.integers(0, 2**32 - 1)


@pytest.fixture(scope="module")
def encoder():
    encoder = TextEncoder(get_tokenizer_path(WORD_BPE))
    encoder.encode(pa.array(["warm"]), 1)
    return encoder


@given(st.lists(TOKEN_IDS))
def test_vbyte_round_trips_with_minimal_bytes(values):
    control, data = vbyte.encode(np.array(values, np.uint32))
    assert len(data) == sum(max((value.bit_length() + 7) // 8, 1) for value in values)
    assert vbyte.decode(control, data, len(values)).tolist() == values


def test_vbyte_separates_control_and_data_bytes():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11100100, 0]
    assert data.tolist() == list(range(1, 12))


@given(
    st.lists(
        st.text() | st.text(" \t\n'sSe\u0301\u03a3.1\u00a0"), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), 1)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_full_cache_retains_most_frequent_pieces():
    cache_misses = []

    def fake_encode(pieces):
        cache_misses.extend(pieces)
        return pa.array([[len(piece)] for piece in pieces], pa.list_(pa.uint32()))

    cache = PieceCache(fake_encode, capacity=1)
    for _ in range(2):
        assert cache.encode(pa.array(["a", "bb", "bb"]))[0].tolist() == [1, 2, 2]
    assert cache_misses == ["a", "bb", "a"]


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, vocabulary):
    rows = make_edge_case_rows() + [(1000 - i, generate_text(i, 60)) for i in range(80)]
    output_dir = tmp_path / "token files"
    write_token_files(
        create_df(spark, rows),
        str(output_dir),
        get_tokenizer_path(vocabulary),
        shard_tokens=900,
    )
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = [
        ids + [1]
        for ids in encode_with_reference_tokenizer(
            vocabulary, [text for _, text in rows]
        )
    ]
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in actual
    ) == Counter(
        (doc_id, *ids) for (doc_id, _), ids in zip(rows, expected, strict=True)
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(list(output_dir.glob("*.tokens"))) > 2

    token_counts = Counter(chain.from_iterable(expected))
    ranks = (
        spark.read.parquet(str(output_dir / "ranks"))
        .orderBy("rank")
        .take(len(token_counts))
    )
    assert [row.token_id for row in ranks] == sorted(
        token_counts, key=lambda token_id: (-token_counts[token_id], token_id)
    )


def test_token_files_are_independent_of_partitioning(spark, tmp_path):
    docs_df = create_df(spark, [(i, generate_text(i, 40)) for i in range(100)])
    for name, df in (("one", docs_df.coalesce(1)), ("many", docs_df.repartition(5))):
        write_token_files(
            df, str(tmp_path / name), get_tokenizer_path(WORD_BPE), shard_tokens=900
        )
    single_partition_files, multi_partition_files = (
        {path.name: path.read_bytes() for path in (tmp_path / name).glob("*.tokens")}
        for name in ("one", "many")
    )
    assert single_partition_files == multi_partition_files


def test_empty_dataset_round_trips_and_is_not_overwritten(spark, tmp_path):
    write_token_files(create_df(spark, []), str(tmp_path), get_tokenizer_path(WORD_BPE))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            create_df(spark, [(1, "a")]), str(tmp_path), get_tokenizer_path(WORD_BPE)
        )


def test_read_raises_on_corrupt_file(spark, tmp_path):
    write_token_files(
        create_df(spark, [(1, generate_text(1, 50))]),
        str(tmp_path),
        get_tokenizer_path(WORD_BPE),
    )
    (path,) = tmp_path.glob("*.tokens")
    valid_bytes = path.read_bytes()
    # Simulate corruption by overwriting the last byte or truncating the file.
    for corrupt_bytes, error_pattern in (
        (valid_bytes[:-1] + b"\xff", "damaged block"),
        (valid_bytes[:10], "manifest"),
    ):
        path.write_bytes(corrupt_bytes)
        with pytest.raises(PythonException, match=error_pattern):
            read_token_files(spark, str(tmp_path)).collect()
