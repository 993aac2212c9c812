import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from roomtide.llm.components import connected_components
from roomtide.llm.minhash import CirculantMinHash
from roomtide.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from roomtide.storage.scratch import staging
from tests.llm.corpus import (
    create_df,
    cluster_by_all_pairs,
    make_edge_case_rows,
    generate_text,
    get_word_shingles,
    find_connected_components,
)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(["edit", "change", f"w{rng.random()}"])
    return " ".join(words)


def generate_edge_case_texts():
    """Generate near-threshold duplicates, a transitive chain, shared prefixes and exact ties."""
    rng = random.Random(3)
    base_text = generate_text(1, 90)
    shared_prefix = generate_text(2, 60)
    unique_words = [f"w{i}" for i in range(400)]
    return [
        *(apply_random_edits(base_text, rng, rng.randint(1, 4)) for _ in range(150)),
        *(f"{shared_prefix} {generate_text(100 + i, 8 + i % 25)}" for i in range(100)),
        *(" ".join(unique_words[i : i + 60]) for i in range(100, 300, 7)),
        *(" ".join(unique_words[:n]) for n in (7, 8, 10)),
        *[
            generate_text(4, 40),
            generate_text(4, 40).upper(),
            generate_text(4, 40).replace(" ", "\n "),
        ]
        * 20,
        *(generate_text(1000 + i, 30) for i in range(30)),
        "É b",
        "é B",
        "É B",
    ]


def assert_same_as_all_pairs(spark, rows, **options):
    expected_groups = cluster_by_all_pairs(rows)
    actual = group_near_duplicates(create_df(spark, rows), **options).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            doc_id,
            len(get_word_shingles(text)),
            expected_groups[doc_id],
            expected_groups[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )


def test_signature_is_minimum_per_circular_shift():
    minhash = CirculantMinHash(bands=4, rows=3, ring_bits=10)
    members = np.random.default_rng(0).choice(1024, 300, replace=False)
    initial_perm, circulant_perm = minhash.permutations
    assert sorted(initial_perm) == sorted(circulant_perm) == list(range(1024))
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[members]].min()
        for shift in range(12)
    ]
    assert (
        minhash.signature(members.astype(np.uint64) << np.uint64(54)).tolist()
        == expected
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    minhash = CirculantMinHash()
    matches = minhash.signature(hashes[:350]) == minhash.signature(hashes[50:])
    assert matches.mean() == pytest.approx(0.75, abs=0.08)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((999, node) for node in range(100, 200)),
        (5, 5),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with staging(spark) as stage:
        actual = connected_components(spark.createDataFrame(edges), stage).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_groups_match_all_pairs_comparison(spark, either_join):
    texts = generate_edge_case_texts()
    doc_ids = random.Random(0).sample(range(1000, 9000), len(texts))
    assert_same_as_all_pairs(
        spark, make_edge_case_rows() + list(zip(doc_ids, texts, strict=True))
    )


def test_duplicate_id_merges_groups_of_both_texts(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    assert_same_as_all_pairs(
        spark, [(1, text_a), (9, text_a), (9, text_b + " more"), (2, text_b)]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (6, "other"),
        (None, text),
        (None, text),
    ]
    docs_df = create_df(
        spark, [*expected, (1, text), (2, text), (3, text + " more")]
    ).select("kept", "*")
    docs_df = docs_df.toDF("first", *docs_df.columns[1:])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_df(spark, [])).collect() == []
