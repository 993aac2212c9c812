"""Queries that load and analyse the JSON and XML feeds and the load and extract payloads."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import deliveries, nutrition, pets
from roomtide.functions.dates import end_of_day
from roomtide.functions.xml import xml_to_json
from roomtide.operators.filters import filter_time_range
from roomtide.operators.shaping import repartition_small_input, union_labelled
from roomtide.plans import payloads
from roomtide.plans.foods import (
    FOOD_VERSIONS,
    FOODS,
    cast_failures,
    load_foods,
    merge_food_versions,
)
from roomtide.plans.pets import (
    PETS,
    PETS_CURRENT,
    PETS_KEY,
    load_pets,
    upsert_pets,
    validate_pets,
)
from roomtide.queries.common import RECENT_FROM, RUN_DATE
from roomtide.sources.tables import read_table
from roomtide.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def _split_archive_and_current(
    documents: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Split documents into those fetched before the year of ``run_date`` and those fetched since."""
    year_start = date(run_date.year, 1, 1)
    return {
        f"before-{year_start}": filter_time_range(
            documents, "fetched_at", end=year_start
        ),
        f"from-{year_start}": filter_time_range(
            documents, "fetched_at", start=year_start
        ),
    }


def pets_json_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append the pets from valid JSON documents to the pets table, and return that table."""
    warehouse = Warehouse(spark, output_dir)
    load_pets(
        read_table(spark, data_dir, "pet_documents"), warehouse, end_of_day(run_date)
    )
    return warehouse[PETS].read().drop("source_id")


def foods_xml_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append the foods from valid XML catalogues to the foods table, and return that table."""
    warehouse = Warehouse(spark, output_dir)
    load_foods(
        read_table(spark, data_dir, "food_documents"), warehouse, end_of_day(run_date)
    )
    return warehouse[FOODS].read().drop("source_id")


def pets_current_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert earlier years' documents, then this year's, into one current row per pet."""
    warehouse = Warehouse(spark, output_dir)
    documents = read_table(spark, data_dir, "pet_documents")
    for batch in _split_archive_and_current(documents, run_date).values():
        upsert_pets(batch, warehouse)
    return warehouse[PETS_CURRENT].read().drop("pos")


def foods_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Merge earlier years' catalogues, then this year's, into an SCD Type 2 history table."""
    warehouse = Warehouse(spark, output_dir)
    documents = read_table(spark, data_dir, "food_documents")
    for load_id, batch in _split_archive_and_current(documents, run_date).items():
        merge_food_versions(batch, warehouse, load_id)
    return warehouse[FOOD_VERSIONS].read()


def pet_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON document's validation status and any failure details."""
    documents = read_table(spark, data_dir, "pet_documents").select("doc_id", "body")
    validated = validate_pets(repartition_small_input(documents, "doc_id"))
    return validated.select("doc_id", "status", "n_elements", "first_bad_pos")


def food_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numeric food fields that fail a strict cast, so catalogues can be repaired."""
    return cast_failures(read_table(spark, data_dir, "food_documents"))


def xml_to_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each XML document to JSON without a schema; malformed documents become null."""
    documents = read_table(spark, data_dir, "food_documents").select("doc_id", "body")
    return repartition_small_input(documents, "doc_id").select(
        "doc_id", xml_to_json("body").alias("document")
    )


def json_element_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pet and field, including unknown fields, as text and as JSON."""
    return deliveries.explode_json_array_fields(
        read_table(spark, data_dir, "pet_documents"), PETS_KEY
    )


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the paths and types observed in the JSON feed, and when each was seen."""
    return deliveries.profile_json_paths(read_table(spark, data_dir, "pet_documents"))


def xml_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML feed's paths and how their types vary between text, object and list."""
    return deliveries.profile_xml_paths(read_table(spark, data_dir, "food_documents"))


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each source's last download, last change and number of unchanged downloads."""
    documents_by_format = {
        "json": read_table(spark, data_dir, "pet_documents"),
        "xml": read_table(spark, data_dir, "food_documents"),
    }
    return deliveries.compute_source_freshness(
        read_table(spark, data_dir, "feed_sources"), documents_by_format, run_date
    )


SOURCE_FRESHNESS_SQL = f"""
WITH downloads AS (
    SELECT *, coalesce(body = lag(body) OVER (
        PARTITION BY source_id, doc_format ORDER BY fetched_at, doc_id), false) AS unchanged
    FROM (SELECT *, 'json' AS doc_format FROM pet_documents
          UNION ALL SELECT *, 'xml' FROM food_documents)
    WHERE body IS NOT NULL)
SELECT source_id, count(doc_id) AS n_downloads, count(*) FILTER (unchanged) AS n_unchanged,
    max(fetched_at) AS last_fetched, max(fetched_at) FILTER (NOT unchanged) AS last_changed,
    (last_fetched >= DATE '{RECENT_FROM}') IS NOT TRUE AS stale
FROM feed_sources LEFT JOIN downloads USING (source_id, doc_format)
GROUP BY source_id"""


def pet_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates between each source's consecutive pet snapshots."""
    return pets.detect_snapshot_changes(read_table(spark, data_dir, "pet_documents"))


def favourite_foods_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five foods per species across the sources' current pet snapshots."""
    return pets.get_top_foods_by_species(read_table(spark, data_dir, "pet_documents"))


def approx_frequent_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foods that make up at least 1% of all mentions, using bounded memory."""
    return pets.find_frequent_foods(read_table(spark, data_dir, "pet_documents"))


def maker_nutrition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise nutrients per manufacturer across the sources' current catalogues."""
    return nutrition.summarize_by_manufacturer(
        read_table(spark, data_dir, "food_documents")
    )


def food_nutrients_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the foods' JSON vitamin and mineral fields into one row per nutrient."""
    return nutrition.explode_nutrients(read_table(spark, data_dir, "food_documents"))


def pet_food_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sodium of each pet's favourite foods, looked up in the catalogues."""
    pet_documents = read_table(spark, data_dir, "pet_documents")
    return nutrition.compute_sodium_per_pet(
        pet_documents, read_table(spark, data_dir, "food_documents")
    )


def split_load_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Route the three arrays of each load payload to three typed tables, and return their union."""
    warehouse = Warehouse(spark, output_dir)
    raw_payloads = read_table(spark, data_dir, "load_payloads")
    payloads.load_payloads(raw_payloads, warehouse, end_of_day(run_date))
    log.info(
        "payload tables hold %s",
        dict(payloads.load_payloads.audit(warehouse).collect()),
    )
    sections = {
        section: warehouse[table].read().withColumnRenamed("avg_temp", "temp")
        for section, table in payloads.SECTION_TABLES.items()
    }
    return union_labelled(sections, "section").select(
        "payload_id",
        "section",
        "pos",
        "device_id",
        "temp",
        "noted_date",
        "location",
        "out_in",
    )


def bundle_day_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the stored readings into one load payload per room and day."""
    return payloads.bundle_room_days(read_table(spark, data_dir, "reading_history"))


def decode_extract_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Decode extracts into typed readings, quarantining bodies that are not JSON arrays."""
    warehouse = Warehouse(spark, output_dir)
    extracts = read_table(spark, data_dir, "extract_payloads")
    payloads.load_extracts(extracts, warehouse, end_of_day(run_date))
    decoded = warehouse[payloads.EXTRACTED_READINGS].read()
    return decoded.drop("loaded_at").withColumnRenamed("first_loaded_at", "loaded_at")


def guarded_payload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's metrics to two decimal places, or the reason they are unavailable."""
    return payloads.summarise_extracts(read_table(spark, data_dir, "extract_payloads"))
