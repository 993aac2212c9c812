"""Compare queries that have no SQL equivalent with pure-Python reference implementations."""

import json

import pytest

from roomtide.queries.catalog import QUERIES
from roomtide.queries.common import LOADED_AT
from tests.brute_force import csv_files, json_documents, readings, xml_documents
from tests.support import assert_rows_equal, read_table_rows


def make_flat_mapper(expand_row):
    return lambda rows: [result for row in rows for result in expand_row(row)]


def csv_rankings(files):
    records = csv_files.parse_readings(files)
    return [
        (*ranked_day, len(readings.kept(records)))
        for ranked_day in readings.rank_days(records)
    ]


PETS = ["pet_documents"]
FOODS = ["food_documents"]
EXPECTED = {
    "sensor_csv_refresh": (["sensor_files"], csv_rankings),
    "sensor_csv_file_audit": (["sensor_files"], csv_files.audit),
    "csv_column_type_inference": (["sensor_files"], csv_files.column_types),
    "room_sigma_clip": (["sensor_readings"], readings.clipped_rooms),
    "room_adjusted_daily_temps": (["reading_history"], readings.adjusted_days),
    "pets_json_load": (PETS, lambda docs: json_documents.table(docs, LOADED_AT)),
    "pet_document_validation": (
        PETS,
        make_flat_mapper(lambda doc: [(doc["doc_id"], *json_documents.validate(doc))]),
    ),
    "pets_lenient_extract": (
        PETS,
        make_flat_mapper(
            lambda doc: [
                (doc["doc_id"], *row)
                for row in json_documents.parse_pets_leniently(doc)
            ]
        ),
    ),
    "json_element_fields": (PETS, json_documents.element_fields),
    "json_path_profile": (PETS, json_documents.profile),
    "pets_current_upsert": (PETS, json_documents.current_pets),
    "pet_snapshot_changes": (PETS, json_documents.changes),
    "favourite_foods_by_species": (PETS, json_documents.favourite_foods),
    "foods_xml_load": (FOODS, lambda docs: xml_documents.table(docs, LOADED_AT)),
    "food_cast_failures": (FOODS, xml_documents.cast_failures),
    "xml_to_json_documents": (
        FOODS,
        make_flat_mapper(lambda doc: [(doc["doc_id"], xml_documents.as_json(doc))]),
    ),
    "xml_path_profile": (FOODS, xml_documents.profile),
    "food_nutrients_long": (FOODS, xml_documents.nutrients),
    "maker_nutrition_summary": (FOODS, xml_documents.makers),
    "foods_version_history": (FOODS, xml_documents.versions),
    "pet_food_nutrition": (PETS + FOODS, xml_documents.sodium_per_pet),
    "split_load_payloads": (
        ["load_payloads"],
        make_flat_mapper(json_documents.payload_rows),
    ),
    "decode_extract_payloads": (
        ["extract_payloads"],
        make_flat_mapper(json_documents.extract_rows),
    ),
    "guarded_payload_reports": (
        ["extract_payloads"],
        lambda extracts: map(json_documents.extract_report, extracts),
    ),
}


@pytest.fixture(scope="module")
def running(run_ahead):
    return run_ahead(QUERIES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_brute_force(running, data_dir, name):
    tables, compute_expected = EXPECTED[name]
    expected = compute_expected(*(read_table_rows(data_dir, table) for table in tables))
    assert_rows_equal(running[name].result().rows, expected)


def test_sensor_table_refresh_stores_clean_rows_and_rankings_with_sequential_ids(
    spark, data_dir
):
    raw_rows = read_table_rows(data_dir, "sensor_readings")
    stored_rows = QUERIES["sensor_table_refresh"](spark, data_dir).collect()
    clean_rows = [row for row in stored_rows if row.table_name == "readings_clean"]

    assert sorted(row.id for row in clean_rows) == list(range(1, len(clean_rows) + 1))
    assert_rows_equal(
        [row[2:] for row in clean_rows],
        [(*row, LOADED_AT) for row in readings.clean(raw_rows)],
    )
    assert_rows_equal(
        [row for row in stored_rows if row.table_name != "readings_clean"],
        [
            (f"{kind}_days", rank, None, mean, day, None, None, LOADED_AT)
            for kind, rank, day, mean in readings.rank_days(raw_rows)
        ],
    )


def test_bundles_contain_readings_and_rankings_per_room_and_day(spark, data_dir):
    def parse_rounded_json(text):
        return json.loads(text, parse_float=lambda value: round(float(value), 9))

    expected_documents = readings.build_room_day_documents(
        read_table_rows(data_dir, "reading_history")
    )
    bundles = QUERIES["bundle_day_sections"](spark, data_dir).collect()

    assert len(bundles) == len(expected_documents)
    for location, day, *section_lengths, document in bundles:
        expected_document = expected_documents[location, day]
        assert parse_rounded_json(document) == parse_rounded_json(
            json.dumps(expected_document)
        )
        assert section_lengths == [
            len(section) for section in expected_document.values()
        ]
