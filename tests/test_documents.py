"""Tests for reading and writing JSON and XML. Malformed documents are synthetic."""

import json
import re
from datetime import date

from pyspark.sql.functions import col, inline, size

from roomtide.functions import json as readers
from roomtide.functions.json import AS_JSON, AS_TEXT, count_json_paths, struct_of
from roomtide.functions.xml import (
    child_text,
    count_xml_paths,
    parse_xml_records,
    xml_to_json,
)
from roomtide.operators.json_rows import (
    explode_json_array,
    with_parsed_document,
)
from roomtide.plans.payloads import bundle_room_days, split_json_sections
from roomtide.sources.tables import read_table
from tests.awkward_tables import PET_BODIES
from tests.brute_force.readings import filter_valid_history
from tests.support import assert_rows_equal, evaluate, create_df, read_table_rows


def read(spark, bodies, reader=AS_JSON):
    documents = with_parsed_document(
        create_df(spark, "n int, body string", enumerate(bodies)), reader
    )
    return [row.document for row in sorted(documents.select("n", "document").collect())]


def test_malformed_json_parses_to_null(spark):
    malformed = [
        "",
        "{} x",
        "{}]",
        "1,2",
        "1]",
        "[1",
        '"a',
        "NaN",
        "01",
        "[1,]",
        "01e1",
        "{'a':1}",
    ]
    assert read(spark, [*malformed, None]) == [None] * (len(malformed) + 1)


def test_json_is_serialized_in_canonical_form(spark):
    cases = {
        '{ "b": 1, "a": 2,\n"b": 3 }': '{"a":2,"b":3}',
        "[1.50, 2.0, 1e3, 25E-1, 1e-7, 1e21, -0]": f"[1.5,2,1000,2.5,0.0000001,{10**21},0]",
        r'["é\/", "1e3,", "\"1e3]", 1e1]': r'["é/","1e3,","\"1e3]",10]',
    }
    assert read(spark, list(cases)) == list(cases.values())


def test_numbers_keep_full_precision(spark):
    cases = {
        "1e50": str(10**50),
        "-1.50e-50": "-0." + "0" * 49 + "15",
        "1e400": str(10**400),
        "7" * 41: "7" * 41,
        "7" * 5000 + ".10": "7" * 5000 + ".1",
        "0e999999999": "0",
        "1e999999999": "1E+999999999",
        "1e" + "9" * 30: "1e" + "9" * 30,
    }
    assert read(spark, list(cases)) == list(cases.values())


def test_parses_large_and_deeply_nested_json(spark):
    nested = ["[" * depth + "]" * depth for depth in (900, 1200, 12_000, 100_000)]
    bodies = [*nested, '"' + "s" * 21_000_000 + '"', '{"' + "k" * 60_000 + '":1}']
    assert read(spark, [*bodies, nested[-1] + "]"]) == [*bodies, None]
    json_types = evaluate(
        spark, lambda text: count_json_paths(text)["json_type"], nested
    )
    assert json_types == [
        ["array"] * 900,
        ["array"] * 1200,
        ["array"] * 12_000,
        ["too_large"],
    ]


def test_jvm_parser_matches_python_parser_unless_fallback_is_needed(spark):
    leaf_readers = {
        n: r for n, r in vars(readers).items() if isinstance(r, readers.JsonReader)
    }
    pet_reader = readers.combine_readers(
        whole=AS_TEXT,
        fields=readers.entries_of(readers.combine_readers(**leaf_readers)),
        picked=struct_of(
            name=readers.combine_readers(**leaf_readers),
            favFoods=readers.array_of(AS_JSON),
        ),
    )
    reader = struct_of(pets=readers.array_of(pet_reader))
    jvm_results = evaluate(
        spark, lambda body: readers.read_in_jvm(body, reader), PET_BODIES
    )
    python_results = evaluate(
        spark, lambda body: readers.read_in_python(body, reader), PET_BODIES
    )
    for body, jvm_result, python_result in zip(
        PET_BODIES, jvm_results, python_results, strict=True
    ):
        is_jvm_supported = not re.search(r"\d[eE]|\d{39}", body or "")
        assert jvm_result == (python_result if is_jvm_supported else None), body


def test_json_null_is_serialized_only_when_read_as_json(spark):
    documents = ['{"a/b": null}', "{}", '{"a/b": "x"}', '{"a/b": [1]}', '{"A/B": 1}']

    def read_field(reader):
        return [
            parsed["a/b"]
            for parsed in read(spark, documents, struct_of({"a/b": reader}))
        ]

    assert read_field(AS_TEXT) == [None, None, "x", "[1]", None]
    assert read_field(AS_JSON) == ["null", None, '"x"', "[1]", None]


def test_only_arrays_are_exploded(spark):
    bodies = [
        '{"k": ["a", null]}',
        '{"k": {"a": 1}}',
        '{"k": null}',
        '{"k": []}',
        "{}",
        "[",
    ]
    documents = create_df(spark, "n int, body string", enumerate(bodies))
    assert_rows_equal(
        explode_json_array(documents, "body", "k", AS_TEXT), [(0, 0, "a"), (0, 1, None)]
    )


def test_readings_round_trip_through_bundles(spark, awkward_dir):
    bundles = bundle_room_days(read_table(spark, awkward_dir, "reading_history"))
    sections = split_json_sections(bundles.select(col("document").alias("body")))
    readings = sections.filter(col("reason").isNull()).select(inline("filtered_data"))
    expected = filter_valid_history(read_table_rows(awkward_dir, "reading_history"))
    assert_rows_equal(
        readings, [[row[name] for name in readings.columns] for row in expected]
    )


XML_TO_JSON_CASES = {
    "<r><a> 007 </a></r>": '{"a":"007"}',
    "<r><b>x</b><a>1</a><B/><a>2</a><a>3</a></r>": '{"B":{},"a":["1","2","3"],"b":"x"}',
    '<r><s units="g">29</s></r>': '{"s":{"units":"g","value":"29"}}',
    '<r><s value="old">new</s></r>': '{"s":{"value":"new"}}',
    '<r><a/><b k="1"> </b></r>': '{"a":{},"b":{"k":"1"}}',
    '<r k="1"><k>2</k></r>': '{"k":["1","2"]}',
    "<r>lost<a>x</a>lost</r>": '{"a":"x"}',
    "<r>it's &amp; <![CDATA[<ok>]]></r>": '"it\'s & <ok>"',
    '<r xmlns:n="urn:x"><n:a>1</n:a></r>': '{"{urn:x}a":"1"}',
    '\N{ZERO WIDTH NO-BREAK SPACE}<?xml version="1.0" encoding="Shift_JIS"?><r>é</r>': '"é"',
    "<r><a></r>": None,
    "<r>\0</r>": None,
    '<!DOCTYPE r [<!ENTITY x SYSTEM "file:///etc/hostname">]><r>&x;</r>': None,
}


def test_xml_to_json_follows_element_structure(spark):
    assert evaluate(spark, xml_to_json, list(XML_TO_JSON_CASES)) == list(
        XML_TO_JSON_CASES.values()
    )


def test_xml_depth_is_unlimited(spark):
    depth = 3000
    nested_xml = "<a>" * (depth + 1) + "x" + "</a>" * (depth + 1)
    assert evaluate(spark, xml_to_json, [nested_xml]) == [
        '{"a":' * depth + '"x"' + "}" * depth
    ]
    assert evaluate(spark, lambda body: size(count_xml_paths(body)), [nested_xml]) == [
        depth
    ]


def test_child_text_ignores_mixed_content_like_xml_to_json(spark):
    body = "<p><food><name>Oat bar<note>x</note></name></food></p>"
    fields = {"name": child_text("name")}
    assert evaluate(
        spark, lambda xml: parse_xml_records(xml, "food", fields), [body]
    ) == [[(None,)]]
