"""Predefined corpus queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains ``documents``, ``pages`` and ``labels`` as ``<name>.parquet``. Vocabulary
files are read from ``TOKENIZER_DIR``. Files are written to ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Large values are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from roomtide.functions.columns import alias_columns
from roomtide.llm.bpe import BytePairCodec
from roomtide.llm.language import fit_language_model, identify_languages
from roomtide.llm.near_duplicates import group_near_duplicates
from roomtide.llm.packing import pack_documents
from roomtide.llm.quality import RatioModel, fit_ratio_model, score_quality
from roomtide.llm.tables import in_fold, join_by_id, read_corpus_table
from roomtide.llm.token_files import read_token_files, write_token_files
from roomtide.llm.tokenizing import TOKEN_ID, get_tokenizer_path
from roomtide.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from roomtide.llm.urls import UrlRule, fit_url_model, classify_urls, label_by_host_words
from roomtide.llm.warc import read_archives, write_archives
from roomtide.storage.scratch import new_scratch_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
# The fold held out from each model's training data, and the total number of folds.
TOXICITY_HOLDOUT_FOLD = (0, 5)
LANGUAGE_HOLDOUT_FOLD = (2, 4)
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def train_quality_model(docs: DataFrame, data_dir: str) -> RatioModel:
    """Fit a quality model on ``docs``, using those marked good in ``labels`` as the trusted set."""
    positive_labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        col("quality") == 1
    )
    return fit_ratio_model(
        join_by_id(docs, positive_labels.select("doc_id"), "semi"), docs
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled ``documents``, excluding the held-out fold."""
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT_FOLD)
    )
    return fit_toxicity_model(
        join_by_id(texts, labels.select("doc_id", "toxic"), "inner")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and return each document's location."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_path, get_tokenizer_path(WORD_VOCABULARY_FILE))
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read back and report each record and any corruption."""
    output_path = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_path)
    return read_archives(spark, output_path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "damage",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, NULL::VARCHAR AS damage
FROM referring"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and flag whether it passes quality checks."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the byte-level vocabulary."""
    codec = BytePairCodec(spark, get_tokenizer_path(BYTE_VOCABULARY_FILE))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        *alias_columns(
            n_tokens=(length("ids") / TOKEN_ID.itemsize).cast("long"),
            ids_sha256=sha2("ids", 256),
            decoded_sha256=sha2(codec.decode("ids"), 256),
        ),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, and flag those in the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag those in the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT_FOLD)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens, and return the location of each piece."""
    return build_packing_report(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` using the word vocabulary, and add a checksum of each piece's token ids."""
    return pack_documents(docs, get_tokenizer_path(WORD_VOCABULARY_FILE)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its group of exact and near duplicates."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by ``URL_RULES``, falling back to a weakly supervised tree model."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, fit_url_model(label_by_host_words(pages)), URL_RULES)
