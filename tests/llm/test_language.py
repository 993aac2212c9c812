import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm import language
from roomtide.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_rows,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, two of which share an alphabet.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "ak ol im ner ut", "cc": "жа ло ми 日 本"}
TRAINING_ROWS = [
    (i, generate_text(i, 80, syllables), lang)
    for i in range(15)
    for lang, syllables in SYLLABLES.items()
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, "text without a language", None),
        (2, None, "aa"),
        (None, "", "zz"),
    ]
    return fit_language_model(
        create_df(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def stored_model(spark):
    return fit_language_model(
        create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_counts=100
    )


def iter_byte_contexts(text, order=4):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield padded[pos], [
            padded[pos - length : pos] for length in range(order, -1, -1)
        ]


def compute_code_length(training_texts, text):
    counts = defaultdict(Counter)
    for training_text in training_texts:
        for byte, contexts in iter_byte_contexts(training_text):
            for context in contexts:
                counts[context][byte] += 1
    bits = 0
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for context in contexts:
            candidate_counts = {
                b: count for b, count in counts[context].items() if b not in excluded
            }
            if candidate_counts:
                total = sum(candidate_counts.values()) + len(candidate_counts)
                bits -= math.log2(
                    candidate_counts.get(byte, len(candidate_counts)) / total
                )
            if byte in candidate_counts:
                break
            excluded |= candidate_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("bytes_at_a_time", [3, 40, 2**21])
def test_code_lengths_match_reference_implementation(
    model, monkeypatch, bytes_at_a_time
):
    monkeypatch.setattr(language, "CHUNK_BYTES", bytes_at_a_time)
    texts = [
        *EDGE_CASE_TEXTS[1:12],
        *(generate_text(99, 30, syllables) for syllables in SYLLABLES.values()),
    ]
    expected = [
        [
            compute_code_length(
                [t for _, t, label in TRAINING_ROWS if label == lang], text
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_probabilities_sum_to_one_for_in_memory_and_stored_models(
    spark, model, stored_model
):
    contexts = [
        int.from_bytes(context) for context in (b"kalo", b"n. k", b"????", b"??ka")
    ]
    ngrams = np.array([context * 256 + np.arange(256) for context in contexts])
    ngrams_df = spark.createDataFrame(pa.table({"gram": ngrams.ravel()}))
    stored_bits = dict(stored_model.bits(ngrams_df).collect())
    for context_ngrams in ngrams:
        for bits in (
            model.trees["aa"].bits(context_ngrams),
            np.array([stored_bits[g][0] for g in context_ngrams]),
        ):
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_retains_rare_ngrams_in_large_corpus(spark):
    corpus = {
        lang: [generate_text(1, 70_000, syllables), f"quiz {lang}"]
        for lang, syllables in SYLLABLES.items()
    }
    assert all(
        len(training_texts[0].encode()) > 350_000 for training_texts in corpus.values()
    )
    training_df = create_df(
        spark,
        [(0, text, lang) for lang in corpus for text in corpus[lang]],
        LABELLED_SCHEMA,
    )
    texts = ["quiz aa", "kalo quiz, ner? 日本"]
    expected = np.array(
        [
            [
                compute_code_length(training_texts, text)
                for training_texts in corpus.values()
            ]
            for text in texts
        ]
    )
    assert fit_language_model(training_df).code_lengths(
        pa.array(texts)
    ) == pytest.approx(expected)

    indexed_df = create_df(spark, enumerate(texts), "row long, text string")
    code_lengths_df = fit_language_model(training_df, max_counts=100).code_lengths(
        indexed_df
    )
    assert np.array(
        [bits for _, bits in sorted(code_lengths_df.collect())]
    ) == pytest.approx(expected)


def test_stored_model_predictions_match_in_memory_model(
    spark, model, stored_model, either_join
):
    docs_df = create_df(
        spark,
        make_edge_case_rows()
        + [(7, generate_text(7, 2, syllables)) for syllables in SYLLABLES.values()],
    )
    in_memory_rows, stored_rows = (
        identify_languages(docs_df, language_model)
        .orderBy("doc_id", "lang_pred", "score")
        .collect()
        for language_model in (model, stored_model)
    )
    assert [row[:2] for row in stored_rows] == [row[:2] for row in in_memory_rows]
    assert [row.score for row in stored_rows] == pytest.approx(
        [row.score for row in in_memory_rows]
    )


def test_identifies_language_of_short_unseen_texts(spark, model):
    langs = list(SYLLABLES) * 30
    docs_df = create_df(
        spark,
        [
            (i, generate_text(500 + i, 6, SYLLABLES[lang]))
            for i, lang in enumerate(langs)
        ],
    )
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == langs
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_rows()
    predictions = identify_languages(create_df(spark, rows), model).collect()
    assert Counter(
        (r.doc_id, r.lang_pred != "und", r.score > 0) for r in predictions
    ) == Counter(
        (doc_id, *[any(map(str.isalpha, text or ""))] * 2) for doc_id, text in rows
    )


def test_handles_ties_and_empty_input(spark, model):
    docs_df = create_df(spark, [(1, "same", "y"), (2, "same", "x")], LABELLED_SCHEMA)
    assert identify_languages(docs_df, fit_language_model(docs_df)).first()[1:] == (
        "x",
        0.5,
    )
    stored_predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df, max_counts=0)
    )
    assert stored_predictions_df.first()[1:] == ("x", 0.5)
    assert identify_languages(docs_df, fit_language_model(docs_df.limit(0))).first()[
        1:
    ] == ("und", 0)
    assert identify_languages(create_df(spark, []), model).collect() == []
