"""Write and read web pages as WARC archives, with payload deduplication and corruption recovery."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    regexp_extract,
    sha2,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from roomtide.functions.columns import alias_columns
from roomtide.llm.batches import CHUNK_BYTES
from roomtide.llm.task_files import create_output_dir, open_file, whole_file
from roomtide.llm.warc_records import (
    MAX_RECORD_BYTES,
    CorruptRange,
    WarcRecord,
    format_record,
    recover_records,
)
from roomtide.operators.lookups import measured_join
from roomtide.schemas import BIGINT, BINARY, TEXT, columns
from roomtide.storage.scratch import staging

MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 3
ARCHIVE_ENTRY_SCHEMA = columns(
    archive=TEXT,
    offset=BIGINT,
    length=BIGINT,
    record_type=TEXT,
    damage=TEXT,
    record_id=TEXT,
    captured_at=TEXT,
    url=TEXT,
    page_id=BIGINT,
    refers_to=BIGINT,
    payload_bytes=BIGINT,
    stated_digest=TEXT,
    payload=BINARY,
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_ENTRY_OVERHEAD_BYTES = 512


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int | None = GZIP_LEVEL,
) -> int:
    """Write one record per row to a new directory, one archive per task, and return the record count.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest non-null ``page_id`` become response
    records and the rest become revisit records that refer to them. The header for a null ``url`` or
    ``page_id`` is omitted, and invalid URI characters are percent-encoded. Empty input produces no
    archives. ``captured_at`` is in UTC and defaults to the current time. ``gzip_level=None`` writes
    uncompressed archives.
    """
    spark = pages.sparkSession
    output_dir = create_output_dir(spark, path)
    warc_date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    suffix = "warc" if gzip_level is None else "warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        first_row, n_written = next(rows, None), 0
        if first_row is not None:
            with whole_file(
                output_dir, f"pages-{TaskContext.get().partitionId():06d}.{suffix}"
            ) as stream:
                for page in chain([first_row], rows):
                    stream.write(
                        format_record(*_build_page_record(page, warc_date), gzip_level)
                    )
                    n_written += 1
        yield pa.record_batch({"written": [n_written]})

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    ).withColumn("digest", sha2("payload", 256))
    with staging(spark) as stage:
        originals = stage(_find_duplicate_payloads(payloads, min_revisit_bytes))
        joined_df = measured_join(payloads, originals, ["digest"], salt_by=["page_id"])
        counts = joined_df.mapInArrow(write_partition, "written long")
        return counts.agg(zeroifnull(F.sum("written"))).first()[0]


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a directory of uncompressed or gzipped archives, recovering records after corrupt data.

    Returns one row per valid record and one per corrupt byte range. Corrupt ranges populate only
    ``archive``, ``offset``, ``length`` and the reason in ``damage``. Revisit records have no
    ``payload``; their ``payload_bytes`` and SHA-256 ``payload_digest`` come from the headers and
    describe the original payload. Each archive is streamed by a single task.
    """
    schema = to_arrow_schema(ARCHIVE_ENTRY_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for archive_path in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with open_file(archive_path) as stream:
                for item in recover_records(stream, max_record_bytes):
                    entries.append(_entry(archive_path, item))
                    buffered_bytes += _ENTRY_OVERHEAD_BYTES + len(
                        entries[-1].get("payload") or b""
                    )
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(entries, schema)
                        entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc*", recursiveFileLookup=True
    )
    entries = files.select(col("_metadata.file_path").alias("archive")).mapInArrow(
        read_partition, ARCHIVE_ENTRY_SCHEMA
    )
    header_digest = nullif(
        regexp_extract("stated_digest", "^sha256:([0-9a-f]{64})$", 1), lit("")
    )
    return entries.withColumn(
        "payload_digest", coalesce(sha2("payload", 256), header_digest)
    )


def recover_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read archives once into a new Parquet table; return valid records and quarantined byte ranges."""
    entries = read_archives(spark, path).withColumn(
        "quarantined", col("damage").isNotNull()
    )
    entries.write.partitionBy("quarantined").parquet(output_path)
    table = spark.read.schema(entries.schema).parquet(output_path)
    return (
        table.where(~col("quarantined")).drop("quarantined", "damage"),
        table.where("quarantined").select("archive", "offset", "length", "damage"),
    )


def _find_duplicate_payloads(payloads: DataFrame, min_bytes: int) -> DataFrame:
    return (
        payloads.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(*alias_columns(original=F.min("page_id"), copies=count("*")))
        .where(col("copies") > 1)
        .drop("copies")
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _build_page_record(page: dict, warc_date: str) -> tuple[dict[str, object], bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    if page["original"] in (None, page["page_id"]):
        return fields, http_headers + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(page["original"], page["digest"]),
        "Refers-To-Page-ID": page["original"],
    }
    return fields | revisit_fields, http_headers


def _entry(archive_path: str, item: WarcRecord | CorruptRange) -> dict[str, object]:
    location = {
        "archive": archive_path,
        "offset": item.start,
        "length": item.end - item.start,
    }
    if isinstance(item, CorruptRange):
        return location | {"damage": item.reason}

    fields = item.fields
    http_headers = b""
    payload = item.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = item.block.partition(b"\r\n\r\n")
    payload_size = len(payload)
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_headers)
        payload = None
        payload_size = _parse_long(length_match and length_match[1].decode())
    return location | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "captured_at": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "payload_bytes": payload_size,
        "stated_digest": fields.get("warc-payload-digest"),
        "payload": payload,
    }


def _parse_long(text: str | None) -> int | None:
    is_valid = (
        text and re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None
