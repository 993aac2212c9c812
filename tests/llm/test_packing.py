from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roomtide.llm import packing
from roomtide.llm.packing import (
    SplitCosts,
    find_candidate_splits,
    find_optimal_splits,
    pack_documents,
)
from roomtide.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    WORD_BPE,
    create_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)


def collect_packed_pieces(docs_df, **options):
    pieces = pack_documents(docs_df, get_tokenizer_path(WORD_BPE), **options).collect()
    return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))


def get_sequence_lengths(pieces):
    lengths = []
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        sequence_pieces = list(group)
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        lengths.append(total)
    return lengths


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_optimal_split_cost_matches_naive_dynamic_programming(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in steps)], strict=True)
    )
    min_costs = {0: 0}
    for end in positions[1:]:
        candidate_costs = (
            cost + 10 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 10
        )
        min_costs[end] = penalties[end] + min(candidate_costs)

    splits = find_optimal_splits(
        np.array(positions), np.array(list(penalties.values())), 10
    ).tolist()
    assert (splits[0], splits[-1], max(np.diff(splits)) <= 10) == (
        0,
        positions[-1],
        True,
    )
    assert (
        sum(10 - (end - start) + penalties[end] for start, end in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_allows_mid_sentence_splits_only_for_oversized_sentences():
    positions, penalties = find_candidate_splits(
        np.array([0, 5, 9]), np.array([3, 5]), SplitCosts(3, 1, 7)
    )
    assert positions.tolist() == [0, 3, 5, 6, 7, 8, 9]
    assert penalties.tolist() == [0, 1, 0, 7, 7, 7, 0]


def test_packs_each_token_exactly_once_in_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "_RUN_TOKENS", 1000)
    rows = make_edge_case_rows() + [
        (1000 - i, generate_text(i, 3 * i)) for i in range(90)
    ]
    pieces = collect_packed_pieces(
        create_df(spark, rows), costs=SplitCosts(128, 4, 16), shard_bytes=10_000
    )
    assert max(get_sequence_lengths(pieces)) <= 128
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 2

    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        assert piece.length == len(unpack_token_ids(piece.ids)) > 0
        reconstructed[-1][2].extend(unpack_token_ids(piece.ids))
    expected = encode_with_reference_tokenizer(WORD_BPE, [text for _, text in rows])
    assert [doc_id for doc_id, _, _ in reconstructed] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert Counter(
        (doc_id, n_tokens, *ids) for doc_id, n_tokens, ids in reconstructed
    ) == Counter(
        (doc_id, len(ids) + 1, *ids, 2)
        for (doc_id, _), ids in zip(rows, expected, strict=True)
    )


def test_splits_at_sentence_boundaries_with_low_padding_regardless_of_partitioning(
    spark,
):
    docs_df = create_df(
        spark, [(i, generate_text(i, 50 + i * 37 % 900)) for i in range(300)]
    )
    pieces = collect_packed_pieces(docs_df)
    (period_token_id,) = encode_with_reference_tokenizer(WORD_BPE, ["."])[0]
    assert {unpack_token_ids(piece.ids)[-1] for piece in pieces} == {period_token_id, 2}
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 4096
    assert len(lengths) <= 1.01 * sum(lengths) / 4096 + 1
    assert collect_packed_pieces(docs_df.repartition(7)) == pieces


def test_handles_empty_input_and_null_ids(spark):
    assert collect_packed_pieces(create_df(spark, [])) == []
    assert [
        piece[:4] for piece in collect_packed_pieces(create_df(spark, [(None, None)]))
    ] == [(None, 0, 1, 1)]
