"""Tests for the daily sensor job and its reports, using 12 readings that can be verified by hand."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, inline

from roomtide.operators.conform import MissingColumnsError
from roomtide.plans.payloads import (
    HANDOVER_PAYLOADS,
    split_json_sections,
    store_handover_payloads,
)
from roomtide.plans.reading_loads import (
    INVALID_READINGS,
    READING_LOG,
    READINGS_RAW,
    READINGS_TYPED,
    UNREADABLE_CSV,
    InvalidReadingsError,
    append_readings,
    load_sensor_csv,
    load_typed_readings,
    refresh_from_csv,
)
from roomtide.plans.repairs import audit_repairs, replay_repairs
from roomtide.plans.sensor_refresh import (
    OVERLONG_READINGS,
    RANKING_TABLES,
    READINGS_CLEAN,
    SENSOR_TABLES,
    read_clean_readings,
    refresh_sensor_tables,
)
from roomtide.queries.common import LOADED_AT
from roomtide.queries.history import full_history_report
from roomtide.schemas import (
    QUARANTINE_REPAIRS_SCHEMA,
    RAW_READING_SCHEMA,
    READING_HISTORY_SCHEMA,
)
from roomtide.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, create_df, list_data_files

HEADER = "id,room_id/id,noted_date,temp,out/in"
EXPORT_CSV = f"""{HEADER}
r01,Room A,01-03-2024 08:00,10,In
r02,Room A,01-03-2024 09:00,20,In
r03,Room A,01-03-2024 23:59,22,IN
r04,Room B,02-03-2024 00:00,21,in
r05,Room B,3-3-2024 7:05,25,In
r06,Room B,03-03-2024 12:00,27,In
r07,Room A,04-03-2024 12:00,90,In
r08,Room A,04-03-2024 13:00,23,Out
r09,Room A,04-03-2024 14:00,24," In"
r10,Room A,04-03-2024 15:00,,In
r11,Room A,31-02-2024 10:00,24,In
r12,Room A,05-03-2024 10:00,26,
"""


def march_date(day):
    return date(2024, 3, day)


def files(spark, *bodies):
    return create_df(spark, "file_id bigint, body string", enumerate(bodies))


def create_readings_df(spark, *ids, day=1):
    rows = [(id_, "Hall", f"{day}-3-2024 8:00", 21.0, "In") for id_ in ids]
    return create_df(spark, RAW_READING_SCHEMA, rows)


@pytest.fixture(scope="module")
def refreshed(spark):
    warehouse = Warehouse(spark)
    row_counts = refresh_from_csv(files(spark, EXPORT_CSV), warehouse, LOADED_AT)
    assert [row_counts[table.name] for table in SENSOR_TABLES] == [6, 3, 3]
    return warehouse


def test_days_are_ranked_by_trimmed_indoor_mean(refreshed):
    hottest_df, coldest_df = (
        refreshed[table].read().drop("loaded_at") for table in RANKING_TABLES.values()
    )
    assert_rows_equal(
        hottest_df,
        [(1, march_date(3), 26.0), (2, march_date(1), 21.0), (3, march_date(2), 21.0)],
    )
    assert_rows_equal(
        coldest_df,
        [(1, march_date(1), 21.0), (2, march_date(2), 21.0), (3, march_date(3), 26.0)],
    )


def test_overlong_readings_are_quarantined_but_included_in_daily_rankings(
    spark, warehouse
):
    raw_df = create_readings_df(spark, "a", "b").union(
        create_readings_df(spark, "x" * 101, day=2)
    )
    row_counts = refresh_sensor_tables(raw_df, warehouse, LOADED_AT)
    assert list(row_counts.values()) == [2, 2, 2, 1]
    quarantined_df = (
        warehouse[OVERLONG_READINGS].read().select("id", "noted_date", "reason")
    )
    assert_rows_equal(
        quarantined_df, [("x" * 101, "2-3-2024 8:00", "does not fit: device_id")]
    )


def test_invalid_input_leaves_tables_unchanged(spark, refreshed):
    files_before = [list_data_files(refreshed[table]) for table in SENSOR_TABLES]
    with pytest.raises(MissingColumnsError):
        refresh_sensor_tables(
            create_readings_df(spark, "a").drop("temp"), refreshed, LOADED_AT
        )
    with pytest.raises(PySparkException, match="not a valid double"):
        non_numeric_df = create_readings_df(spark, "a").withColumn(
            "temp", col("room_id")
        )
        refresh_sensor_tables(non_numeric_df, refreshed, LOADED_AT)
    assert [
        list_data_files(refreshed[table]) for table in SENSOR_TABLES
    ] == files_before
    assert read_clean_readings(refreshed).count() == 6


def test_many_input_partitions_produce_one_file_per_month_and_sequential_ids(
    spark, warehouse
):
    raw_df = spark.range(0, 600, numPartitions=16).selectExpr(
        "string(id) AS id",
        "'Hall' AS room_id",
        "concat('1-', id % 6 + 1, '-2024 8:00') AS noted_date",
        "21D AS temp",
        "'In' AS out_in",
    )
    refresh_sensor_tables(raw_df, warehouse, LOADED_AT)
    assert len(list_data_files(warehouse[READINGS_CLEAN])) == 6
    assert_rows_equal(
        warehouse[READINGS_CLEAN].read().select("id"), [(n + 1,) for n in range(600)]
    )


def test_unreadable_files_and_records_are_quarantined_with_reason(spark, warehouse):
    # These files are corrupted on purpose.
    bodies = [
        None,
        "id,temp\na,1",
        f'{HEADER}\n"cut',
        HEADER,
        f"{HEADER}\na\nb,,,err\nc,,,,,",
    ]
    load_sensor_csv(files(spark, *bodies), warehouse, LOADED_AT)
    assert_rows_equal(
        warehouse[READINGS_RAW].read(), [(4, 1, "a", None, None, None, None, LOADED_AT)]
    )
    assert_rows_equal(
        warehouse[UNREADABLE_CSV].read().drop("loaded_at"),
        [
            (0, None, None, None, "empty"),
            (1, None, "id,temp", None, "bad_header"),
            (2, None, HEADER, None, "cut_off"),
            (4, 2, HEADER, "b,,,err", "bad_temp"),
            (4, 3, HEADER, "c,,,,,", "surplus_fields"),
        ],
    )


def test_typed_load_quarantines_invalid_rows_or_raises_in_strict_mode(spark, warehouse):
    invalid_row = ("b", "Hall", "31-02-2024 10:00", 1.0, "not recorded")
    raw_df = create_readings_df(spark, "a").union(
        create_df(spark, RAW_READING_SCHEMA, [invalid_row])
    )
    with pytest.raises(InvalidReadingsError, match="noted_date,out_in"):
        load_typed_readings(raw_df, warehouse, LOADED_AT, strict=True)
    assert not warehouse.root.exists()

    load_typed_readings(raw_df, warehouse, LOADED_AT)
    assert_rows_equal(
        warehouse[READINGS_TYPED].read(),
        [("a", 21.0, march_date(1), "Hall", "In", LOADED_AT)],
    )
    reason = "does not fit: noted_date,out_in"
    assert_rows_equal(
        warehouse[INVALID_READINGS].read(), [(*invalid_row, reason, LOADED_AT)]
    )


def test_append_readings_sets_load_timestamp(spark, warehouse):
    row = (1, "a", 21.0, march_date(1), "Hall", "In")
    load_times = [datetime(2024, 4, 1), datetime(2024, 4, 2)]
    for loaded_at in load_times:
        append_readings(
            create_df(spark, READING_HISTORY_SCHEMA, [(*row, LOADED_AT)]),
            warehouse,
            loaded_at,
        )
    assert_rows_equal(
        warehouse[READING_LOG].read(), [(*row, loaded_at) for loaded_at in load_times]
    )


@pytest.mark.parametrize("n_readings", [0, 20, 25])
def test_handover_payload_for_one_room_and_day_is_split_by_part_size(
    spark, warehouse, n_readings
):
    raw_df = create_readings_df(spark, *["same", None] * 20).limit(n_readings)
    refresh_sensor_tables(raw_df, warehouse, LOADED_AT)
    store_handover_payloads(warehouse, part_size=10)
    parts_df = warehouse[HANDOVER_PAYLOADS].read()
    part_sizes = [
        min(10, n_readings - offset) for offset in range(0, n_readings, 10)
    ] or [0]
    day_counts = [min(n_readings, 1), 0, 0]
    expected = [
        (i + 1, len(part_sizes), size, day_counts[i], day_counts[i])
        for i, size in enumerate(part_sizes)
    ]
    assert_rows_equal(parts_df.drop("document"), expected)

    sections_df = split_json_sections(parts_df.select(col("document").alias("body")))
    exploded_df = sections_df.select(inline("filtered_data"))
    assert_rows_equal(
        exploded_df,
        warehouse[READINGS_CLEAN].read().select(*exploded_df.columns).collect(),
    )


def test_repaired_records_and_files_are_loaded_once_and_removed_from_quarantine(
    spark, warehouse
):
    # These files are corrupted on purpose.
    load_sensor_csv(
        files(spark, "", None, f"{HEADER}\na,,,1\nb,,,err"), warehouse, LOADED_AT
    )
    repair_attempts = [
        (0, None, f"{HEADER}\nc,,,2\nd,,,3"),
        (1, None, f"{HEADER}\ne,,,4\nf,,,err"),
        (2, 1, "never damaged,,,9"),
        (2, 2, "b,,,5\ntwo records"),
        (2, 2, "b,,,6"),
        (2, 2, "b,,,7"),
    ]
    repair_rows = [
        (i, None, None, *key, LOADED_AT, body)
        for i, (*key, body) in enumerate(repair_attempts)
    ]
    files_before = list_data_files(warehouse[READINGS_RAW])
    for _ in range(2):
        replay_repairs(
            create_df(spark, QUARANTINE_REPAIRS_SCHEMA, repair_rows),
            warehouse,
            LOADED_AT,
        )

    stored_df = warehouse[READINGS_RAW].read().select("file_id", "record_no", "temp")
    assert_rows_equal(stored_df, [(0, 1, 2.0), (0, 2, 3.0), (2, 1, 1.0), (2, 2, 6.0)])
    assert files_before < list_data_files(warehouse[READINGS_RAW])
    assert_rows_equal(
        warehouse[UNREADABLE_CSV].read().select("file_id", "reason"), [(1, "empty")]
    )
    expected_audit = [(0, None, 0, 2, 5.0), (1, None, None, 0, None), (2, 2, 4, 1, 6.0)]
    assert_rows_equal(audit_repairs(warehouse).drop("feed"), expected_audit)
