from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from roomtide.llm import queries
from roomtide.llm.tables import read_corpus_table
from roomtide.storage.scratch import staging
from tests.llm.corpus import (
    WORD_BPE,
    create_df,
    encode_with_reference_tokenizer,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_corpus(spark, corpus_dir, documents, labels):
    create_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The low-quality texts and the insult are synthetic.
    clean = {i: generate_text(i, 100) for i in range(150)}
    low_quality = {
        200 + i: generate_text(i, 100).replace(" ", "### ") for i in range(20)
    } | {290: None, 291: ""}
    toxic = {300 + i: generate_text(300 + i, 100) + " grobnik" * 2 for i in range(60)}
    duplicates = {400: clean[0], 401: clean[1] + " more", 402: clean[1] + " less"}
    documents = [
        (doc_id, text, None)
        for doc_id, text in (clean | low_quality | toxic | duplicates).items()
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id, _, _ in documents
        if doc_id % 3
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents + documents[:2], [*labels, (None, None, None)]
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    columns = docs_df.columns
    remaining_ids = {doc_id for doc_id, _, _ in documents}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    with staging(spark) as stage:
        for (_, apply_filter), removed_docs in zip(
            filter_stages, (low_quality, toxic, duplicates), strict=True
        ):
            docs_df = stage(apply_filter(spark, docs_df, corpus_dir))
            remaining_ids -= removed_docs.keys()
            assert (docs_df.columns, {row.doc_id for row in docs_df.collect()}) == (
                columns,
                remaining_ids,
            )
        token_counts = dict(
            pack(spark, docs_df, corpus_dir).groupBy("doc_id").sum("length").collect()
        )
    expected = encode_with_reference_tokenizer(WORD_BPE, clean.values())
    assert token_counts == {
        doc_id: len(ids) + 1 for doc_id, ids in zip(clean, expected, strict=True)
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_archived_pages_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    actual = queries.archived_pages(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize(
    ("query", "table", "right", "least"),
    [
        (queries.document_toxicity, "labels", "predicted = toxic", 0.985),
        (queries.document_languages, "documents", "lang_pred = lang", 0.97),
    ],
)
def test_held_out_accuracy_on_largest_sample(
    spark, sample_dir, query, table, right, least
):
    corpus_dir = sample_dir.replace("sf0.001", "sf0.1")
    ground_truth_df = read_corpus_table(spark, corpus_dir, table)
    predictions_df = (
        query(spark, corpus_dir).filter("held_out").join(ground_truth_df, "doc_id")
    )
    assert predictions_df.selectExpr(f"avg(int({right}))").first()[0] >= least
