"""Tests for the toxicity classifier, using synthetic insults."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm.ftrl import FtrlLearner, prior_log_odds
from roomtide.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    extract_text_features,
)
from tests.llm.corpus import create_df, make_edge_case_rows, generate_text

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def labelled(n):
    """Build a row with a toxic unigram, bigram or skip-gram; clean rows omit or reverse it."""
    rng, is_toxic = random.Random(n), n % 2
    words = generate_text(n, rng.randint(10, 60)).split()
    phrase = [["Grobnik!"], ["go", "away"], ["you", f"w{n}", "fool"]][n % 3]
    if is_toxic or n % 3:
        words.insert(
            rng.randrange(len(words)), " ".join(phrase if is_toxic else phrase[::-1])
        )
    return n, " ".join(words), is_toxic


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [
        (None, None, 0),
        (1, "no label", None),
        (2, "odd label", 7),
        *[labelled(1)] * 50,
    ]
    return create_df(
        spark, [*map(labelled, range(900)), *edge_case_rows], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(training)


def test_ftrl_updates_match_published_algorithm():
    learner = FtrlLearner(alpha=0.5, l1=0.3, l2=0.1, epochs=2)
    rng = np.random.default_rng(5)
    examples = [(rng.choice(8, 3, replace=False), rng.random(3)) for _ in range(30)]
    labels = rng.integers(0, 2, 30)
    z = [0.0] * 8
    n = [0.0] * 8
    intercept = prior_log_odds(labels)
    n_intercept = 0.0

    def compute_weight(i):
        soft_thresholded = 0 if abs(z[i]) <= 0.3 else math.copysign(0.3, z[i]) - z[i]
        return soft_thresholded / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    shuffle_rng = np.random.default_rng(learner.seed)
    for row_index in [*shuffle_rng.permutation(30), *shuffle_rng.permutation(30)]:
        features = list(zip(*examples[row_index], strict=True))
        error = (
            1
            / (
                1
                + math.exp(-intercept - sum(compute_weight(i) * x for i, x in features))
            )
            - labels[row_index]
        )
        for i, x in features:
            gradient = error * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
        n_intercept += error**2
        intercept -= 0.5 / (1 + math.sqrt(n_intercept)) * error

    weights, fitted_intercept = learner.fit(examples, labels, 8)
    assert [*weights, fitted_intercept] == pytest.approx(
        [*map(compute_weight, range(8)), intercept]
    )


def test_extracts_unigrams_bigrams_and_skip_grams_per_text():
    row_indices, features, _ = extract_text_features(
        pa.array(["a b c d", "", "A, b!", "a"])
    )
    assert Counter(row_indices.tolist()) == {0: 4 + 3 + 2, 2: 2 + 1, 3: 1}
    assert set(features[row_indices == 2]) < set(features[row_indices == 0])


def test_sparse_model_classifies_held_out_texts(spark, model):
    held_out_df = create_df(spark, map(labelled, range(1000, 1300)), LABELLED_SCHEMA)
    scored_rows = score_toxicity(held_out_df, model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored_rows) >= 294
    assert len(model.weights) < 500
    filtered_df = drop_toxic(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        r.doc_id for r in scored_rows if not r.predicted
    }


def test_inflected_forms_share_stem_features():
    row_indices, features, _ = extract_text_features(
        pa.array(["gröbnik", "GRÖBNIKS", "gröbel", "grö"])
    )
    singular, plural, same_prefix, short_word = (
        set(features[row_indices == i]) for i in range(4)
    )
    assert [
        len(singular & other) for other in (singular, plural, same_prefix, short_word)
    ] == [3, 2, 1, 0]


def test_detects_unseen_inflection_of_insult(model):
    texts = [
        generate_text(seed, 30) + suffix
        for seed in range(20)
        for suffix in ("", " grobniks" * 2)
    ]
    assert [p >= 0.5 for p in model.probabilities(pa.array(texts)).to_pylist()] == [
        0,
        1,
    ] * 20


def test_learns_rare_insults(spark):
    rng = random.Random(1)
    insults = ["".join(rng.choices("bcfgjqwxz", k=7)) for _ in range(40)]

    def make_example(n):
        is_toxic = int(n % 8 == 0)
        return (
            n,
            " ".join([generate_text(n, 150), *rng.sample(insults, 4 * is_toxic)]),
            is_toxic,
        )

    fitted_model = fit_toxicity_model(
        create_df(spark, map(make_example, range(400)), LABELLED_SCHEMA)
    )
    _, texts, labels = zip(*map(make_example, range(400, 800)), strict=True)
    predictions = fitted_model.probabilities(pa.array(texts)).to_numpy() >= 0.5
    assert (predictions != labels).sum() <= 4


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("n_examples", [1, 20])
def test_model_trained_on_single_class_predicts_that_class(spark, label, n_examples):
    training_df = create_df(
        spark,
        [(i, generate_text(i, 30), label) for i in range(n_examples)],
        LABELLED_SCHEMA,
    )
    probabilities = fit_toxicity_model(training_df).probabilities(
        pa.array(["", generate_text(99, 30)])
    )
    assert [p >= 0.5 for p in probabilities.to_pylist()] == [label, label]


def test_detects_toxicity_at_end_of_long_text(model):
    long_text = generate_text(0, 5000)
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, long_text + " grobnik" * 99])
    ).to_pylist()
    assert toxic_score > max(clean_score, 0.5)


@pytest.mark.parametrize("n_words", [2000, 20_001])
def test_detects_toxic_passage_at_any_position_in_long_text(model, n_words):
    words = generate_text(0, n_words).split()
    passage = "go away, grobnik, you old fool"
    positions = [0, 197, 298, n_words // 2, n_words]
    texts = [" ".join([*words[:pos], passage, *words[pos:]]) for pos in positions]
    repeated_text = f"{generate_text(1, 300)} {passage} " * 100
    probabilities = model.probabilities(
        pa.array([" ".join(words), "", *texts, repeated_text])
    ).to_pylist()
    assert [p >= 0.5 for p in probabilities] == [False] * 2 + [True] * 6


def test_score_is_max_over_full_text_and_sliding_windows():
    _, feature, _ = extract_text_features(pa.array(["zub"]))
    single_feature_model = ToxicityModel(feature, np.ones(1), -2.0)
    rng = random.Random(2)
    lengths = [0, 1, 199, 200, 201, 300, 301, 401, 1234, 5000] * 3
    word_lists = [rng.choices(["zub", "ka"], [1, 80], k=n) for n in lengths]

    def compute_probability(words):
        term_count = words.count("zub")
        feature_value = term_count and (1 + math.log(term_count)) * math.sqrt(
            100 / max(len(words), 100)
        )
        return 1 / (1 + math.exp(2 - feature_value))

    def iter_windows(words):
        yield words
        for stride in (100, 200, 400, 800, 1600):
            yield from (
                words[start : start + 2 * stride]
                for start in range(0, len(words) - stride, stride)
            )

    scores = single_feature_model.probabilities(
        pa.array([" ".join(words) for words in word_lists])
    ).to_pylist()
    assert scores == pytest.approx(
        [max(map(compute_probability, iter_windows(words))) for words in word_lists]
    )


def test_bounded_training_sample_is_independent_of_partitioning(training):
    single_partition_model, multi_partition_model = (
        fit_toxicity_model(
            training.repartition(n_partitions), max_examples=200, max_bytes=30_000
        )
        for n_partitions in (1, 5)
    )
    assert (
        single_partition_model.weights.tolist()
        == multi_partition_model.weights.tolist()
        != []
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = make_edge_case_rows()
    scored_rows = score_toxicity(create_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )

    untrained_model = fit_toxicity_model(create_df(spark, [], LABELLED_SCHEMA))
    assert drop_toxic(create_df(spark, rows), untrained_model).count() == len(rows)
    assert score_toxicity(create_df(spark, []), model).collect() == []
