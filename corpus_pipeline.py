"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing ``documents`` and ``labels``. All stages but the last only
filter rows and leave the columns unchanged. See each operator's docstring for how it handles nulls,
empty text and duplicate rows. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roomtide.llm.near_duplicates import drop_near_duplicates
from roomtide.llm.quality import drop_low_quality
from roomtide.llm.queries import (
    build_packing_report,
    train_quality_model,
    train_toxicity_model,
)
from roomtide.llm.tables import read_corpus_table
from roomtide.llm.toxicity import drop_toxic
from roomtide.session import build_session, configure_session
from roomtide.storage.scratch import staging, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or classified as low quality."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Null text is treated as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per segment with its ids."""
    configure_session(spark)
    return build_packing_report(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage_fn) = STAGES
    with staging(spark) as materialize:
        for _, stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stored(final_stage_fn(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
