"""Read folders of JSON and XML files, one document per file, and quarantine malformed files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, inline, when

from roomtide.functions.json import (
    AS_JSON,
    IS_GIVEN,
    array_of,
    json_type,
    struct_of,
    combine_readers,
)
from roomtide.functions.xml import attribute, child_count, child_text, parse_xml_records
from roomtide.operators.conform import add_load_timestamp
from roomtide.operators.json_rows import with_parsed_document
from roomtide.plans.foods import FOOD_TAG
from roomtide.plans.pets import PETS_KEY
from roomtide.schemas import BIGINT, TEXT, columns
from roomtide.sources.files import read_documents
from roomtide.storage.scratch import stored
from roomtide.storage.tables import quarantine_table
from roomtide.storage.warehouse import Warehouse

MALFORMED_FILES = quarantine_table("document_files", columns(doc_id=BIGINT, path=TEXT))

FOOD_RECORD_FIELDS = {
    "code": attribute("code"),
    "name": child_text("name"),
    "mfr": child_text("mfr"),
    "serving": child_text("serving"),
    "serving_units": attribute("units", of_child="serving"),
    "sodium": child_text("sodium"),
    "n_allergens": child_count("allergen"),
}


class MalformedFileError(ValueError):
    """Raised when a strict scan finds an empty or malformed file."""


def _filter_well_formed(
    files: DataFrame,
    parsed_col: str,
    warehouse: Warehouse,
    loaded_at: datetime,
    strict: bool,
) -> DataFrame:
    """Return the files whose ``parsed_col`` is not null, reading the folder only once.

    The other files are quarantined, or raise ``MalformedFileError`` if ``strict`` is set.
    """
    reason = when(col("body") == "", "empty").when(
        col(parsed_col).isNull(), "malformed"
    )
    files = stored(files.withColumn("reason", reason).drop("body"))
    malformed = files.filter(col("reason").isNotNull())
    if strict and (first_malformed := malformed.first()):
        raise MalformedFileError(f"{first_malformed.path} is not well-formed")
    warehouse[MALFORMED_FILES].append(add_load_timestamp(malformed, loaded_at))
    return files.filter(col("reason").isNull()).drop("path", "reason")


def scan_json_folder(
    folder: str, warehouse: Warehouse, loaded_at: datetime, strict: bool = False
) -> DataFrame:
    """Return each well-formed file as a normalised ``document`` with ``root_type`` and ``n_pets``.

    Empty and malformed files are quarantined; with ``strict`` they fail the scan.
    """
    reader = combine_readers(
        text=AS_JSON, root=struct_of({PETS_KEY: array_of(IS_GIVEN)})
    )
    files = with_parsed_document(read_documents(warehouse.spark, folder), reader)
    n_pets = array_size(col("document.root")[PETS_KEY])
    normalised = files.withColumns({"n_pets": n_pets, "document": col("document.text")})
    return _filter_well_formed(
        normalised, "document", warehouse, loaded_at, strict
    ).select("doc_id", json_type("document").alias("root_type"), "n_pets", "document")


def scan_food_folder(
    folder: str, warehouse: Warehouse, loaded_at: datetime, strict: bool = False
) -> DataFrame:
    """Return one row of ``FOOD_RECORD_FIELDS`` per outermost food element in each well-formed file.

    Empty and malformed files are quarantined; with ``strict`` they fail the scan.
    """
    records = parse_xml_records("body", FOOD_TAG, FOOD_RECORD_FIELDS, any_depth=True)
    files = read_documents(warehouse.spark, folder).withColumn("records", records)
    return _filter_well_formed(files, "records", warehouse, loaded_at, strict).select(
        "doc_id", inline("records")
    )
