import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from roomtide.llm.quality import (
    drop_low_quality,
    fit_ratio_model,
    score_quality,
    ngram_buckets,
)
from tests.llm.corpus import create_df, make_edge_case_rows, generate_text, split_words

CLEAN_DOCS = [(i, generate_text(i, 120)) for i in range(200)]
# Synthetic low-quality documents: prose with symbols inserted between words.
LOW_QUALITY_DOCS = [
    (200 + i, generate_text(i, 120).replace(" ", (" | ", "### ", "!! ")[i % 3]))
    for i in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_ratio_model(
        create_df(spark, CLEAN_DOCS[:80]),
        create_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS),
    )


def compute_base_counts(text):
    words = split_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 2 * n_repeated_words > len(words),
    )


def test_base_counts_match_reference_implementation(spark, model):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "é#\t", "\n", " \n", "\r\n", "c"]
    unique_words = [f"w{i}" for i in range(100)]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)]
    texts += [" ".join(unique_words[: 100 - n] + unique_words[:n]) for n in (25, 26)]
    texts += ["a " * n for n in (3, 4, 8, 16, 17)] + [generate_text(0, 70_000)]
    rows = make_edge_case_rows() + list(enumerate(texts, 1000))
    scored_rows = score_quality(create_df(spark, rows), model).collect()
    assert Counter(row[:7] for row in scored_rows) == Counter(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in scored_rows if row.base_failed)


def test_scores_are_mean_multinomial_log_likelihood_ratios(spark):
    raw_df = create_df(spark, CLEAN_DOCS[:20] + LOW_QUALITY_DOCS[:5] + [(999, None)])
    model = fit_ratio_model(
        raw_df.where("doc_id < 10"), raw_df, buckets=64, pseudo_count=1
    )
    buckets_by_doc = dict(
        raw_df.fillna("").select("doc_id", ngram_buckets(col("text"), 64)).collect()
    )
    assert (
        len(buckets_by_doc[0]) == 2 * len(re.findall(r"\w+|\.", CLEAN_DOCS[0][1])) - 1
    )

    trusted_counts = Counter(
        bucket for doc_id in range(10) for bucket in buckets_by_doc[doc_id]
    )
    raw_counts = Counter(
        bucket for doc_buckets in buckets_by_doc.values() for bucket in doc_buckets
    )
    scale = raw_counts.total() / trusted_counts.total()
    for row in score_quality(raw_df, model).collect():
        log_ratios = [
            math.log((trusted_counts[bucket] + 1) / (trusted_counts.total() + 64))
            - math.log((raw_counts[bucket] + scale) / (raw_counts.total() + 64 * scale))
            for bucket in buckets_by_doc[row.doc_id]
        ]
        assert row.score == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=1e-5
        )


def test_drops_low_quality_docs_missed_by_base_rules_and_keeps_unlabelled_prose(
    spark, model
):
    docs_df = create_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS)
    scored_rows = score_quality(docs_df, model).collect()
    assert sum(not row.base_failed for row in scored_rows) >= 220
    assert sorted(row.doc_id for row in scored_rows if row.kept) == list(range(200))
    assert (
        sorted(drop_low_quality(docs_df, model).collect())
        == sorted(docs_df.collect())[:200]
    )


def test_empty_trusted_set_falls_back_to_base_rules_and_min_score_is_inclusive(spark):
    docs_df = create_df(spark, [CLEAN_DOCS[0], (1, None)])
    empty_df = create_df(spark, [])
    for model in (
        fit_ratio_model(empty_df, docs_df),
        fit_ratio_model(empty_df, empty_df),
    ):
        scored_df = score_quality(docs_df, model, min_score=0).orderBy("doc_id")
        assert [(row.kept, row.score) for row in scored_df.collect()] == [
            (True, 0),
            (False, 0),
        ]
    assert score_quality(empty_df, model).count() == 0


def test_scoring_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, model, capsys):
    score_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), model
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
