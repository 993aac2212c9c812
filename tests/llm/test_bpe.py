from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm.bpe import BytePairCodec, Vocabulary
from roomtide.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    create_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    unpack_token_ids,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0'sdaé日0=.",
    "ll",
    " the",
    "<|endoftext|>",
    "<|",
    "\U00020000",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_encode_matches_reference_tokenizer_and_round_trips(vocabulary, library, texts):
    packed_ids = vocabulary.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [unpack_token_ids(ids) for ids in packed_ids.to_pylist()] == expected
    assert vocabulary.decode(packed_ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_splits_words_at_byte_pairs_absent_from_vocabulary(vocabulary):
    assert not vocabulary.forces_cut[ord("t"), ord("h")]
    assert vocabulary.forces_cut[ord("q"), "日".encode()[0]]
    assert vocabulary.cuts(pa.array(["theq日"])).tolist()[:2] == [0, 4]


def test_handles_edge_case_rows_and_empty_input(spark):
    codec = BytePairCodec(spark, get_tokenizer_path(BYTE_BPE))
    rows = make_edge_case_rows()
    encoded_df = create_df(spark, rows).withColumn("ids", codec.encode("text"))
    actual = encoded_df.select("doc_id", "ids", codec.decode("ids")).collect()
    expected = encode_with_reference_tokenizer(BYTE_BPE, [text for _, text in rows])
    assert Counter(
        (doc_id, text, *unpack_token_ids(ids)) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, text or "", *ids)
        for (doc_id, text), ids in zip(rows, expected, strict=True)
    )
    assert create_df(spark, []).select(codec.encode("text")).collect() == []
    assert (
        create_df(spark, [(None,)], "none binary")
        .select(codec.decode("none"))
        .first()[0]
        == ""
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(get_tokenizer_path(WORD_BPE))
