"""Data quality checks on incoming data: CSV audits, schema profiling and source freshness."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    get,
    inline,
    nullif,
    posexplode,
    when,
    zeroifnull,
)

from roomtide.functions.columns import alias_columns
from roomtide.functions.csv import missing_to_null
from roomtide.functions.dates import days_before, timestamp_literal
from roomtide.functions.json import (
    AS_JSON,
    AS_TEXT,
    entries_of,
    count_json_paths,
    json_type,
    combine_readers,
)
from roomtide.functions.numbers import parse_double, parse_integer
from roomtide.functions.text import sha256_digest
from roomtide.functions.xml import count_xml_paths
from roomtide.operators.filters import RECENT_DAYS
from roomtide.operators.json_rows import explode_json_array
from roomtide.operators.lookups import find_hot_keys, salted_join
from roomtide.operators.sequences import add_position_and_neighbours
from roomtide.operators.shaping import (
    with_columns_once,
    repartition_small_input,
    union_labelled,
)
from roomtide.sources.csv_files import parse_sensor_csv, split_csv
from roomtide.storage.scratch import stored


def audit_csv_files(files: DataFrame) -> DataFrame:
    """Report each sensor file's status, malformed record counts and any earlier file it duplicates."""
    n_fields = array_size("fields")
    n_expected = array_size("header")
    counts = {
        "n_records": count("record"),
        "n_short": count_if(n_fields < n_expected),
        "n_surplus": count_if(n_fields > n_expected),
        "n_bad_temp": count_if(col("reason") == "bad_temp"),
    }
    files = files.select("file_id", "body", sha256_digest("body").alias("digest"))
    file_stats = stored(
        parse_sensor_csv(repartition_small_input(files, "file_id"))
        .groupBy("file_id", "digest", "status")
        .agg(
            *alias_columns(
                **{name: when(col("status") == "ok", n) for name, n in counts.items()}
            )
        )
    )
    duplicates = (
        file_stats.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(*alias_columns(original=F.min("file_id"), copies=count("*")))
        .filter(col("copies") > 1)
    )
    return salted_join(file_stats, duplicates, ["digest"], salt_by=["file_id"]).select(
        "file_id", "status", *counts, nullif("original", "file_id").alias("copy_of")
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each CSV file.

    Uses all records except those with more fields than the header.
    """
    cells = split_csv(
        repartition_small_input(files.select("file_id", "body"), "file_id")
    ).select(
        "file_id",
        when(array_size("fields") <= array_size("header"), col("fields")).alias(
            "fields"
        ),
        posexplode(when(col("status") == "ok", col("header"))).alias(
            "pos", "column_name"
        ),
    )
    n_records = count("fields")
    n_values = count("value")
    inferred_type = (
        when(n_records == 0, "string")
        .when(count(parse_integer("value", "bigint")) == n_records, "bigint")
        .when(count(parse_double("value")) == n_values, "double")
        .otherwise("string")
    )
    return (
        with_columns_once(cells, value=missing_to_null(get("fields", "pos")))
        .groupBy("file_id", "pos", "column_name")
        .agg(
            *alias_columns(
                inferred_type=inferred_type,
                n_values=n_values,
                n_missing=n_records - n_values,
            )
        )
    )


def explode_json_array_fields(documents: DataFrame, key: str) -> DataFrame:
    """Return one row per field of each object in a document's ``key`` array. No schema is required."""
    bodies = repartition_small_input(documents.select("doc_id", "body"), "doc_id")
    fields_reader = entries_of(combine_readers(value_text=AS_TEXT, value_json=AS_JSON))
    fields = explode_json_array(bodies, "body", key, fields_reader).select(
        "doc_id", "pos", inline("element").alias("field", "value")
    )
    value_type = json_type("value.value_json").alias("json_type")
    return fields.select("doc_id", "pos", "field", value_type, "value.*")


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last seen timestamps per JSON path and value type."""
    bodies = repartition_small_input(
        documents.select("doc_id", "fetched_at", "body"), "doc_id"
    )
    return (
        bodies.select("fetched_at", inline(count_json_paths("body")))
        .groupBy("path", "json_type")
        .agg(
            *alias_columns(
                n_values=F.sum("n_values"),
                n_documents=count("*"),
                first_seen=F.min("fetched_at"),
                last_seen=F.max("fetched_at"),
            )
        )
    )


def profile_xml_paths(documents: DataFrame) -> DataFrame:
    """Profile the elements at each XML path for nesting, attributes, blanks and repetition."""
    bodies = repartition_small_input(documents.select("doc_id", "body"), "doc_id")
    return (
        bodies.select(inline(count_xml_paths("body")))
        .groupBy("path")
        .agg(
            *alias_columns(
                n_elements=F.sum("n_elements"),
                n_documents=count("*"),
                n_nested=F.sum("n_nested"),
                n_attributed=F.sum("n_attributed"),
                n_blank=F.sum("n_blank"),
                max_repeats=F.max("max_repeats"),
            )
        )
    )


def compute_source_freshness(
    sources: DataFrame,
    documents_by_format: dict[str, DataFrame],
    as_of: date,
    max_age_days: int = RECENT_DAYS,
) -> DataFrame:
    """Report each source's last fetch, last change, unchanged download count and staleness.

    ``documents_by_format`` maps each ``doc_format`` to its downloads. Bodies are hashed first, so
    only their digests are shuffled.
    """
    keys = ["source_id", "doc_format"]
    documents = union_labelled(documents_by_format, "doc_format")
    downloads = documents.filter(col("body").isNotNull()).select(
        *keys, "fetched_at", "doc_id", sha256_digest("body").alias("digest")
    )
    is_unchanged = col("digest").eqNullSafe(col("previous.digest"))
    source_stats = (
        add_position_and_neighbours(
            downloads,
            keys,
            ["fetched_at", "doc_id"],
            find_hot_keys(documents, keys),
            ["digest"],
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                n_downloads=count("*"),
                n_unchanged=count_if(is_unchanged),
                last_fetched=F.max("fetched_at"),
                last_changed=F.max(when(~is_unchanged, col("fetched_at"))),
            )
        )
    )
    is_fresh = col("last_fetched") >= timestamp_literal(
        days_before(max_age_days, as_of)
    )
    return sources.join(source_stats, keys, "left").select(
        "source_id",
        *alias_columns(
            n_downloads=zeroifnull("n_downloads"), n_unchanged=zeroifnull("n_unchanged")
        ),
        "last_fetched",
        "last_changed",
        (~is_fresh.eqNullSafe(True)).alias("stale"),
    )
