import pyarrow as pa
import pytest

from roomtide.llm import sketches
from roomtide.llm.sketches import sketch, sketch_texts
from tests.llm.corpus import create_df, make_edge_case_rows, generate_text

BOOK = generate_text(1, 60_000)
PASSAGE = BOOK[5000:13_000] + generate_text(2, 1600)


def get_byte_shingles(text):
    data = text.encode()
    return {data[i : i + 16] for i in range(len(data) - 15)}


def compare_sketches(spark, text_a, text_b, expr):
    pair_df = create_df(spark, [(text_a, text_b)], "a string, b string")
    return (
        pair_df.select(sketch("a").alias("a"), sketch("b").alias("b"))
        .select(expr)
        .first()[0]
    )


def test_sketch_contains_all_shingle_hashes_below_threshold():
    (all_hashes,) = sketch_texts(pa.array([PASSAGE]), 1).to_pylist()
    assert len(all_hashes) == len(get_byte_shingles(PASSAGE))
    _, sampled_hashes, _ = sketch_texts(
        pa.array(["before", PASSAGE, "after"]), 32
    ).to_pylist()
    assert sampled_hashes == [value for value in all_hashes if 0 <= value < 2**59]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 32, rel=0.15)


def test_estimates_are_accurate_for_very_different_text_lengths(spark):
    passage_shingles = get_byte_shingles(PASSAGE)
    book_shingles = get_byte_shingles(BOOK)
    containment = compare_sketches(
        spark, PASSAGE, BOOK, sketches.estimate_containment("a", "b")
    )
    assert containment == pytest.approx(
        len(passage_shingles & book_shingles) / len(passage_shingles), abs=0.06
    )
    similarity = compare_sketches(
        spark, PASSAGE, BOOK, sketches.estimate_jaccard_similarity("a", "b")
    )
    assert similarity == pytest.approx(
        len(passage_shingles & book_shingles) / len(passage_shingles | book_shingles),
        abs=0.01,
    )
    assert (
        compare_sketches(
            spark, BOOK[900:2000], BOOK, sketches.estimate_containment("a", "b")
        )
        == 1
    )


def test_merged_sketches_match_full_text_sketch(spark):
    merged = compare_sketches(spark, BOOK[:9015], BOOK[9000:], sketches.merge("a", "b"))
    assert [merged] == sketch_texts(pa.array([BOOK]), sketches.SCALE).to_pylist()


def test_falls_back_to_lowest_hashes_when_no_shingle_is_sampled():
    texts = pa.array(
        [*(f"a note, number {i**9}" for i in range(200)), "ab" * 100_000 + "c"]
    )
    full_sketches, sampled_sketches = (
        sketch_texts(texts, scale).to_pylist() for scale in (1, 2**20)
    )
    assert sampled_sketches == [
        hashes[: sketches.MIN_HASHES] for hashes in full_sketches
    ]


def test_unrelated_short_texts_have_zero_similarity(spark):
    jaccard_expr = sketches.estimate_jaccard_similarity("a", "b")
    assert (
        compare_sketches(spark, "yes", "no", jaccard_expr)
        == compare_sketches(spark, "yes", None, jaccard_expr)
        == 0
    )
    assert compare_sketches(spark, "yes", "yes", jaccard_expr) == 1
    assert (
        compare_sketches(spark, "yes", BOOK, sketches.estimate_containment("a", "b"))
        is None
    )


def test_jaccard_similarity_is_exact_for_very_short_texts(spark):
    text_a, text_b = BOOK[:24], BOOK[:20] + "1234"
    similarity = compare_sketches(
        spark, text_a, text_b, sketches.estimate_jaccard_similarity("a", "b")
    )
    shingles_a = get_byte_shingles(text_a)
    shingles_b = get_byte_shingles(text_b)
    assert similarity == len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


@pytest.mark.parametrize("end", [28, 90, 9000])
def test_merged_sketches_with_fallback_hashes_match_full_text_sketch(spark, end):
    merged = compare_sketches(spark, BOOK[:25], BOOK[10:end], sketches.merge("a", "b"))
    assert [merged] == sketch_texts(pa.array([BOOK[:end]]), sketches.SCALE).to_pylist()


def test_estimates_corpus_containment(spark):
    corpus_df = create_df(
        spark, [(1, BOOK[:9015]), (2, BOOK[9000:]), (2, BOOK[9000:]), (3, None)]
    )
    texts = [BOOK[8000:10_000], generate_text(3, 500, "zu qa xo"), None, "yes"]
    queries_df = create_df(spark, enumerate(texts, 1))
    sketched_dfs = (
        df.withColumn("sketch", sketch("text")) for df in (queries_df, corpus_df)
    )
    containment_df = sketches.estimate_corpus_containment(*sketched_dfs)
    assert dict(containment_df.collect()) == {1: 1, 2: 0, 3: None, 4: None}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    sketched_df = create_df(spark, rows + rows[::-1]).withColumn(
        "hashes", sketch("text", 1)
    )
    distinct_rows = (
        sketched_df.select("text", sketches.serialize_sketch("hashes", 1))
        .distinct()
        .collect()
    )
    sketch_by_text = dict(distinct_rows)
    assert (
        len(distinct_rows)
        == len(sketch_by_text)
        == len(set(sketch_by_text.values())) + 1
    )
    assert sketch_by_text[None] == sketch_by_text[""] == "1:"
    assert (
        compare_sketches(
            spark, None, "", sketches.estimate_jaccard_similarity("a", "b")
        )
        == 1
    )
    assert (
        compare_sketches(
            spark, None, BOOK, sketches.estimate_jaccard_similarity("a", "b")
        )
        == 0
    )
    assert (
        compare_sketches(spark, None, BOOK, sketches.estimate_containment("a", "b"))
        is None
    )
    assert create_df(spark, []).select(sketch("text")).collect() == []
