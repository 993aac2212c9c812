"""Tests for numeric, date, text and CSV column functions. Malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import exists, transform, when

from roomtide.functions.casts import cast_strict
from roomtide.functions.csv import csv_fields, split_csv_records, ends_inside_quotes
from roomtide.functions.dates import (
    days_before,
    epoch_minute,
    floor_to_hour,
    parse_timestamp,
)
from roomtide.functions.numbers import finite_or_null, format_fixed
from roomtide.functions.text import (
    equals_ignore_case,
    trim_excess_padding,
    strip_white_space,
)
from roomtide.schemas import BIGINT, DATE, DOUBLE, FLOAT, INT, TIMESTAMP
from tests.awkward_tables import EDGE_CASE_TIMES
from tests.brute_force import csv_files
from tests.brute_force.values import parse_day_first_timestamp
from tests.support import evaluate

STRICT_CAST_CASES = [
    (
        INT,
        {" +007 ": 7, "-2147483648": -(2**31)},
        ["1.5", "1.", "1e2", "2147483648", "", "١"],
    ),
    (BIGINT, {"2147483648": 2**31}, [str(2**63), "1L"]),
    (
        DOUBLE,
        {".5": 0.5, "5.": 5.0, " -1E2 ": -100.0},
        ["1.5f", "1d", "NaN", "inf", "1e999", "."],
    ),
    (FLOAT, {"1.5": 1.5, "0e-99": 0.0}, ["1e50", "1e-50", "0x1p3", "21,5"]),
    (
        DATE,
        {"2024-2-29": date(2024, 2, 29)},
        ["2023-02-29", "2024", "2024-01-01 x", "0000-01-01"],
    ),
    (
        TIMESTAMP,
        {"2023-03-12 02:30:00.5": datetime(2023, 3, 12, 2, 30, 0, 500000)},
        ["2023-03-12"],
    ),
]


@pytest.mark.parametrize(("dtype", "good", "bad"), STRICT_CAST_CASES)
def test_strict_cast_accepts_only_valid_values(spark, dtype, good, bad):
    results = evaluate(
        spark, lambda text: cast_strict(text, dtype, "null"), [*good, *bad, None]
    )
    assert results == [*good.values()] + [None] * (len(bad) + 1)


def test_strict_cast_raises_on_invalid_input_but_not_on_null(spark):
    assert evaluate(spark, lambda text: cast_strict(text, INT), ["1", None]) == [
        1,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="not a valid int: 1.5"):
        evaluate(spark, lambda text: cast_strict(text, INT), ["1.5"])


def test_non_finite_numbers_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 1e308]
    assert evaluate(spark, finite_or_null, values, "double") == [None] * 4 + [1e308]


def test_fixed_format_rounds_like_python(spark):
    values = [n / 1000 for n in range(-3000, 3000)] + [
        21.125,
        2.675,
        1234567.891,
        -0.0,
        1e-9,
    ]
    assert evaluate(spark, format_fixed, values, "double") == [
        f"{value:.2f}" for value in values
    ]


def test_day_first_timestamps_may_be_unpadded_and_must_be_valid(spark):
    texts = [
        "03-11-2023 07:05",
        "3-11-2023 7:5",
        "1-1-0001 0:0",
        "10-10-1582 0:0",
        *EDGE_CASE_TIMES,
    ]
    parsed = evaluate(spark, parse_timestamp, texts)
    assert parsed[:2] == [datetime(2023, 11, 3, 7, 5)] * 2
    assert parsed == [parse_day_first_timestamp(text) for text in texts]


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    times = [datetime(2023, 3, 12, hour, 30, 59) for hour in (1, 2, 3)]
    minutes = evaluate(spark, epoch_minute, times, "timestamp_ntz")
    assert [minute - minutes[0] for minute in minutes] == [0, 60, 120]
    hours = evaluate(spark, floor_to_hour, times, "timestamp_ntz")
    assert hours == [time.replace(minute=0, second=0) for time in times]


def test_days_before_subtracts_from_given_date():
    assert days_before(7, date(2024, 3, 2)) == date(2024, 2, 24)


@pytest.mark.parametrize("word", ["in", "Indoors", "Дом"])
def test_case_is_ignored_but_padding_is_not(spark, word):
    texts = [word.upper(), word.title(), word.lower(), f" {word}", None]
    matches = evaluate(spark, lambda text: equals_ignore_case(text, word), texts)
    assert matches == [True, True, True, False, None]


def test_trims_only_trailing_spaces_beyond_max_length(spark):
    texts = ["🐈🐈🐈", "ab    ", "abcd", "abc\t", None]
    trimmed = evaluate(spark, lambda text: trim_excess_padding(text, 3), texts)
    assert trimmed == ["🐈🐈🐈", "ab ", "abcd", "abc\t", None]


def test_strips_ascii_and_unicode_whitespace(spark):
    assert evaluate(spark, strip_white_space, ["\n\t a b\N{NO-BREAK SPACE}"]) == ["a b"]


def split_in_spark(body):
    records = split_csv_records(body)
    has_unclosed_quote = exists(records, ends_inside_quotes)
    return when(~has_unclosed_quote, transform(records, csv_fields))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('ab,"\r\n ', max_size=14), min_size=150, max_size=150))
def test_csv_regexes_match_reference_parser(spark, bodies):
    assert evaluate(spark, split_in_spark, bodies) == [
        csv_files.split(body) for body in bodies
    ]


def test_csv_regexes_handle_large_fields_and_records(spark):
    quoted = '"' + 'x""\n' * 100_000 + '"'
    wide = ",".join(['"a"'] * 50_000)
    assert evaluate(spark, split_in_spark, [f"{quoted}\n{wide}"]) == [
        [['x"\n' * 100_000], ["a"] * 50_000]
    ]
