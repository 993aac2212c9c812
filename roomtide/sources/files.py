"""Read directories of CSV, JSON and XML files.

``scan_csv``, ``scan_json`` and ``scan_xml`` use Spark's built-in readers, for well-formed files
that should load in full or not at all. ``read_documents`` returns each file's full text, for
jobs that accept or reject files individually.
"""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomtide.functions.columns import alias_columns
from roomtide.functions.csv import missing_to_null
from roomtide.functions.python import map_documents
from roomtide.functions.xml import TEXT_KEY
from roomtide.operators.conform import conform_schema, require_columns
from roomtide.operators.shaping import (
    count_input_files,
    estimate_size_bytes,
    list_input_files,
    create_small_df,
)
from roomtide.schemas import BINARY, TEXT, columns
from roomtide.session import configure_session
from roomtide.storage.folders import hadoop_path

# Target input size and file count per task when reading a directory of documents.
BYTES_PER_TASK = 64 * 2**20
FILES_PER_TASK = 2000
_SUCCESS_MARKER = "_SUCCESS"


def _coalesce_files(files: DataFrame) -> DataFrame:
    """Coalesce small files into fewer partitions; by default Spark creates one per 32 files."""
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(files) // BYTES_PER_TASK,
        count_input_files(files) // FILES_PER_TASK,
    )
    return files.coalesce(num_partitions)


def _coalesce_small_files(files: DataFrame) -> DataFrame:
    """Coalesce only the small files in a ``binaryFile`` DataFrame.

    Spark orders files by size, so coalescing all of them would put the largest in a single task.
    """
    is_large = col("_metadata.file_size") > BYTES_PER_TASK // FILES_PER_TASK
    large, small = (
        files.filter(cond).select("path", "content") for cond in (is_large, ~is_large)
    )
    return large.union(_coalesce_files(small))


def as_documents(files: DataFrame, id_col: str) -> DataFrame:
    """Convert batch or streaming ``binaryFile`` rows to id, ``path`` and ``body`` columns.

    A numeric file name, such as ``17.json``, provides the id; otherwise it is a hash of the path.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    numeric_id = regexp_extract("path", r"/(-?\d+)\.\w+\z", 1).try_cast("bigint")
    return files.select(
        coalesce(numeric_id, xxhash64("path")).alias(id_col),
        *alias_columns(
            path="path", body=make_valid_utf8(col("content").cast("string"))
        ),
    )


def read_bytes(uri: str) -> bytes:
    """Read a file's contents by URI, for use inside executor tasks."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as stream:
        return stream.read()


def _list_underscore_files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """List the path and URI of each file whose name starts with ``_``, except ``_SUCCESS``."""
    fs, pattern = hadoop_path(spark, f"{path.rstrip('/')}/_*")
    return [
        (status.getPath().toString(), status.getPath().toUri().toASCIIString())
        for status in fs.globStatus(pattern) or ()
        if status.isFile() and status.getPath().getName() != _SUCCESS_MARKER
    ]


def _read_skipped_files(
    files: DataFrame, underscore_files: list[tuple[str, str]]
) -> DataFrame:
    """Read the files Spark's reader skips: empty files and those whose names start with ``_``."""
    spark = files.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    decoded_uri = url_decode(replace("uri", lit("+"), lit("%2B")))
    spark_path = regexp_replace(decoded_uri, r"^(\w+):///", "$1:/")
    # Without the shuffle, Spark would decode all names on one core whenever it plans a job.
    listed = (
        list_input_files(files)
        .repartition(parallelism, "uri")
        .select(spark_path.alias("path"))
    )
    skipped = listed.join(_coalesce_files(files).select("path"), "path", "left_anti")
    skipped = skipped.coalesce(parallelism).withColumn("content", lit(b""))
    if not underscore_files:
        return skipped
    hidden = create_small_df(spark, columns(path=TEXT, uri=TEXT), underscore_files)
    return skipped.union(
        hidden.select("path", map_documents(read_bytes, BINARY, "uri"))
    )


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read a directory into one row per file, including empty files; see ``as_documents``.

    Only ``_SUCCESS`` and dotfiles, such as checksums, are excluded.
    """
    # Both listings scan the whole directory, so run them concurrently.
    with ThreadPoolExecutor(1) as pool:
        underscore_future = pool.submit(_list_underscore_files, spark, path)
        files = configure_session(spark).read.format("binaryFile").load(path)
    skipped = _read_skipped_files(files, underscore_future.result())
    return as_documents(_coalesce_small_files(files).union(skipped), id_col)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share one header; a header mismatch fails the job.

    With a schema, columns are resolved by name (or by their ``header`` name), missing-value markers
    become null and a value of the wrong type fails the job. Without one, types are inferred.
    Large files are split across tasks, unless ``multi_line`` allows line breaks inside quotes.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    if schema is None:
        return reader.csv(path, inferSchema=True, nullValue="NA")
    raw = reader.csv(path)
    header_names = {
        column: (header or {}).get(column, column) for column in schema.names
    }
    require_columns(raw, header_names.values())
    values = {
        column: missing_to_null(raw[f"`{name}`"])
        for column, name in header_names.items()
    }
    return conform_schema(raw.select(*alias_columns(**values)), schema)


def scan_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read each single-line or multiline JSON file as one row. A malformed file fails the job.

    With ``multiLine``, Spark re-reads the file for every number it parses as a string. Using a line
    separator that appears in no file makes each file one record instead, which is parsed in memory
    and, like any row, must stay under 2 GB.
    """
    return _coalesce_files(
        spark.read.json(path, schema, lineSep=f"\x1e{uuid4().hex}", mode="FAILFAST")
    )


def scan_xml(
    spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read one row per ``row_tag`` element, with attributes and element text as sibling fields."""
    options = {
        "rowTag": row_tag,
        "attributePrefix": "",
        "valueTag": TEXT_KEY,
        "mode": "FAILFAST",
    }
    return _coalesce_files(spark.read.load(path, "xml", schema, **options))
