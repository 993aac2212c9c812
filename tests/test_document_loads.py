"""Tests for document load quarantine, reruns and downloads. Malformed documents are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from roomtide.functions.python import map_documents
from roomtide.plans.feeds import download_and_load, download_sources
from roomtide.plans.inferred_tables import InferredTable
from roomtide.plans.payloads import load_extracts, load_payloads
from roomtide.queries.common import LOADED_AT
from roomtide.schemas import DOCUMENTS_SCHEMA, FEED_SOURCES_SCHEMA, TEXT
from roomtide.sources.downloads import Downloader
from tests.support import assert_rows_equal, create_df


def january_timestamp(day):
    return datetime(2024, 1, day)


def create_documents_df(spark, bodies_by_day):
    rows = [
        (day, 1, january_timestamp(day), body) for day, body in bodies_by_day.items()
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def test_sources_are_downloaded_once_and_validated_independently(
    spark, warehouse, tmp_path
):
    cases = [
        ("json", '{"pets": [{}, {}]}', "loaded", 2),
        ("json", "{}", "loaded", 0),
        ("json", "", "rejected", 0),
        ("xml", "<p><food/></p>", "loaded", 1),
        ("xml", None, "download_failed", 0),
        ("yaml", "pets: []", "rejected", 0),
    ]
    rows = [(n, (tmp_path / str(n)).as_uri(), case[0]) for n, case in enumerate(cases)]
    for n, (_, body, _, _) in enumerate(cases):
        if body is not None:
            (tmp_path / str(n)).write_text(body)
    sources = create_df(spark, FEED_SOURCES_SCHEMA, rows)
    downloader = Downloader(schemes=["file"])

    outcomes = download_and_load(sources, warehouse, LOADED_AT, "tonight", downloader)
    assert_rows_equal(
        outcomes, [(n, fmt, *expected) for n, (fmt, _, *expected) in enumerate(cases)]
    )
    (tmp_path / "1").write_text("changed since")
    rerun_df = download_sources(sources, warehouse, "tonight", downloader)
    assert rerun_df.filter("source_id = 1").first().body == "{}"


def records(table):
    rows = (
        table.read()
        .filter("pos IS NOT NULL")
        .orderBy("load_no", "doc_id", "pos")
        .collect()
    )
    return [row.asDict(recursive=True)["record"] for row in rows]


def test_schema_evolution_preserves_existing_values(spark, warehouse):
    table = InferredTable(warehouse, "things")
    table.load_json(
        create_documents_df(
            spark, {1: '{"Name": "a", "n": 1, "tag": {"k": true}}', 2: "{"}
        )
    )
    initial_schema = "struct<n:bigint,tag:struct<k:boolean>,Name:string>"
    assert table.read().schema["record"].dataType.simpleString() == initial_schema

    table.load_json(
        create_documents_df(
            spark, {3: '[{"name": "b", "n": "many", "tag": [{"j": 2}, null]}]'}
        )
    )
    assert records(table) == [
        {"n": "1", "name": None, "Name_": "a", "tag": [{"j": None, "k": True}]},
        {"n": "many", "name": "b", "Name_": None, "tag": [{"j": 2, "k": None}, None]},
    ]
    assert_rows_equal(
        table.read().filter("pos IS NULL").select("doc_id", "malformed"), [(2, "{")]
    )


def test_mixed_scalars_and_objects_are_inferred_as_struct(spark, warehouse):
    table = InferredTable(warehouse, "things")
    for day, body in enumerate(
        ['{"pet": 7}', '{"pet": {"a": "x"}}', '{"pet": "none"}'], start=1
    ):
        table.load_json(create_documents_df(spark, {day: body}))
    assert [record["pet"] for record in records(table)] == [
        {"_value": "7", "a": None},
        {"_value": None, "a": "x"},
        {"_value": "none", "a": None},
    ]


def test_mixed_single_and_repeated_xml_elements_are_inferred_as_array(spark, warehouse):
    table = InferredTable(warehouse, "catalogues")
    bodies = {
        1: "<p><food>a</food></p>",
        2: "<p><food>b</food><food>c</food></p>",
        3: "{}",
    }
    table.load_xml(create_documents_df(spark, bodies))
    assert records(table) == [{"food": ["a"]}, {"food": ["b", "c"]}]
    assert_rows_equal(table.describe(), [("record.food[]", "string", 3, 2, 1)])


def test_only_objects_with_too_many_keys_are_stored_as_json_strings(spark, warehouse):
    table = InferredTable(warehouse, "things")
    wide_object = {f"k{n}": n for n in range(5001)}
    table.load_json(
        create_documents_df(spark, {1: '{"a": 1}', 2: json.dumps(wide_object)})
    )
    narrow, wide = records(table)
    assert (
        narrow == {"_value": None, "a": 1} and json.loads(wide["_value"]) == wide_object
    )


def test_paths_exceeding_max_columns_are_stored_in_overflow(spark, warehouse):
    table = InferredTable(warehouse, "things", max_columns=3)
    table.load_json(
        create_documents_df(
            spark, {1: '{"a": [{"b": 1}]}', 2: '{"a": [{"b": 2, "c": [3]}]}'}
        )
    )
    table.load_json(create_documents_df(spark, {3: '{"a": [{"b": 0.5}], "d": "new"}'}))
    assert [record["a"] for record in records(table)] == [
        [{"b": 1}],
        [{"b": 2}],
        [{"b": 0.5}],
    ]
    overflows = [row.overflow for row in table.read().orderBy("doc_id").collect()]
    assert overflows == [{}, {'["a",0,"c"]': "[3]"}, {'["d"]': '"new"'}]


def test_schema_inference_preserves_numeric_precision(spark, warehouse):
    table = InferredTable(warehouse, "things")
    document = {
        "id": 2**53 + 1,
        "mixed": [2**53 + 1, 0.5],
        "share": [1, 0.1],
        "vast": 10**40 + 1,
    }
    table.load_json(create_documents_df(spark, {1: json.dumps(document)}))
    assert records(table) == [
        document | {"mixed": [str(2**53 + 1), "0.5"], "vast": str(10**40 + 1)}
    ]


def test_inferred_table_fetches_each_document_once(spark, warehouse):
    fetch_count = spark.sparkContext.accumulator(0)

    def fetch(doc_id):
        fetch_count.add(1)
        return f'{{"n": {doc_id}}}'

    body = map_documents(fetch, TEXT, col("doc_id").cast("string"))
    table = InferredTable(warehouse, "things")
    table.load_json(spark.range(3).toDF("doc_id").withColumn("body", body))
    assert records(table) == [{"n": 0}, {"n": 1}, {"n": 2}]
    assert fetch_count.value == 3


def test_strings_are_stored_consistently_in_scalar_array_and_fallback_fields(
    spark, warehouse
):
    cases = {'"a"': "a", '"Ёж"': "Ёж", '"a\\ud800"': "a?", "-0": "0", "-1200": "-1200"}
    bodies = [f'{{"one": {text}, "many": {text}, "stray": {text}}}' for text in cases]
    bodies.append('{"many": [], "stray": {"k": null}}')
    table = InferredTable(warehouse, "things")
    table.load_json(create_documents_df(spark, dict(enumerate(bodies, start=1))))
    assert records(table)[:-1] == [
        {"one": text, "many": [text], "stray": {"_value": text, "k": None}}
        for text in cases.values()
    ]
