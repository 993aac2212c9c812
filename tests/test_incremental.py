"""Tests for upserts, corrections and incremental stats with late, repeated or interrupted loads."""

from datetime import date, datetime

import pytest

from roomtide.plans import incremental
from roomtide.queries.common import LOADED_AT
from roomtide.schemas import (
    READING_CORRECTIONS_SCHEMA,
    READING_HISTORY_SCHEMA,
    SENSOR_READINGS_SCHEMA,
)
from roomtide.storage.folders import Folder
from roomtide.storage.warehouse import StoredTable
from tests.support import assert_rows_equal, create_df, list_data_files

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def nightly_load_time(day):
    return datetime(2024, 6, day, 23)


def create_history_df(spark, *rows):
    """Create one room's reading history from (temp, noted_date, load_day) tuples."""
    history_rows = [
        (id_, "d", temp, day, "Hall", "In", nightly_load_time(load_day))
        for id_, (temp, day, load_day) in enumerate(rows)
    ]
    return create_df(spark, READING_HISTORY_SCHEMA, history_rows)


def test_upsert_does_not_overwrite_newer_reading_with_older_version(spark, warehouse):
    older = ("a", "Hall", "x", 30.0, "In", nightly_load_time(1))
    newer = ("a", "Hall", "x", 20.0, "In", datetime(2024, 7, 1))
    null_id_row = (None, *older[1:])
    for delivery_id, rows in [
        ("2", [newer]),
        ("1", [older, null_id_row]),
        ("1", [older, null_id_row]),
    ]:
        batch_df = create_df(spark, SENSOR_READINGS_SCHEMA, rows)
        incremental.upsert_readings(batch_df, warehouse, LOADED_AT, delivery_id)
    assert_rows_equal(warehouse[incremental.READINGS_LATEST].read(), [newer])
    quarantined = warehouse[incremental.READINGS_WITHOUT_ID].read()
    assert_rows_equal(quarantined, [(*null_id_row, "no_id", LOADED_AT)])


def test_corrections_quarantine_unmatched_edits_and_are_idempotent(spark, warehouse):
    targets = [(0, None), (1, True), (1, False), (99, None), (None, None)]
    rows = [
        (n, id_, nightly_load_time(n + 1), None, 25.0, is_deleted)
        for n, (id_, is_deleted) in enumerate(targets)
    ]
    edits = create_df(spark, READING_CORRECTIONS_SCHEMA, rows)
    history = create_history_df(spark, (20.0, MAY, 1), (20.0, MAY, 1))
    incremental.apply_corrections(history, edits, warehouse, LOADED_AT)

    corrected = warehouse[incremental.READINGS_CORRECTED].read()
    assert_rows_equal(
        corrected, [(0, "d", 25.0, MAY, "Hall", "In", nightly_load_time(1), 1)]
    )
    assert_rows_equal(incremental.apply_edits(corrected, edits), corrected.collect())
    unmatched = (
        warehouse[incremental.UNMATCHED_EDITS].read().select("edit_id", "reason")
    )
    assert_rows_equal(unmatched, [(3, "unknown_id"), (4, "no_id")])


def test_overlapping_and_repeated_syncs_leave_one_row_per_id(spark, warehouse):
    history = create_history_df(spark, (20.0, JUNE, 1), (21.0, MAY, 2), (22.0, JUNE, 9))
    for day in (1, 2, 1):
        incremental.sync_mirror(history, warehouse, date(2024, 6, day))
    mirror = warehouse[incremental.READINGS_MIRROR].read()
    assert_rows_equal(mirror.select("id", "last_synced"), [(0, date(2024, 6, 2))])


@pytest.mark.parametrize("stop_in", [(StoredTable, "_in_layout"), (Folder, "move_to")])
def test_interrupted_refresh_recovers_without_double_counting(
    spark, warehouse, monkeypatch, stop_in
):
    def interrupt(*_):
        raise InterruptedError

    rows = [(10.0, MAY, 1), (20.0, JUNE, 1), (30.0, JUNE, 2), (None, JUNE, 3)]
    table = warehouse[incremental.ROOM_DAILY_STATS]
    incremental.refresh_daily_stats(create_history_df(spark, *rows[:2]), warehouse)
    may_files = {
        file for file in list_data_files(table) if "2024-05" in file.parent.name
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*stop_in, interrupt)
        incremental.refresh_daily_stats(create_history_df(spark, *rows[:3]), warehouse)
    for _ in range(2):
        incremental.refresh_daily_stats(create_history_df(spark, *rows), warehouse)

    assert_rows_equal(
        incremental.read_daily_stats(warehouse),
        [("Hall", MAY, 1, 10.0, 10.0, 10.0, 1), ("Hall", JUNE, 3, 25.0, 20.0, 30.0, 3)],
    )
    assert may_files and may_files < list_data_files(table)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    def upsert_and_list_files(delivery_id, landed_day_by_id):
        rows = [
            (id_, None, None, 1.0, None, datetime(2024, 1, day))
            for id_, day in landed_day_by_id.items()
        ]
        batch_df = create_df(spark, incremental.READINGS_LATEST.schema, rows)
        incremental.upsert_readings(batch_df, warehouse, LOADED_AT, delivery_id)
        return list_data_files(warehouse[incremental.READINGS_LATEST])

    initial_files = upsert_and_list_files(
        "first", {f"r{day}": day for day in range(1, 20)}
    )
    changed_files = initial_files ^ upsert_and_list_files("next", {"r3": 19})
    assert {file.parent.name for file in changed_files} == {
        "period=2024-01-03",
        "period=2024-01-19",
    }
