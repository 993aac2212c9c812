"""Tests for warehouse tables, ledgers, scratch space, databases and exports."""

import json
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock
from xml.etree import ElementTree

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import VarcharType
from roomtide.schemas import BIGINT, DATE, READING_HISTORY_SCHEMA, TEXT, columns
from roomtide.session import temporary_settings
from roomtide.storage import publishing
from roomtide.storage.database import DatabaseTable, create_embedded_database
from roomtide.storage.exports import (
    export_json_lines,
    export_xml,
    read_json_lines,
    read_xml,
)
from roomtide.storage.folders import Folder
from roomtide.storage.scratch import get_scratch_root, staging
from roomtide.storage.tables import ByHash, ByLoad, ByPeriod, Table
from roomtide.storage.warehouse import TableConflict, Warehouse
from tests.support import assert_rows_equal, get_final_plan, create_df, list_data_files

COUNTS_SCHEMA = columns(day=DATE, n=BIGINT)
LOG_TABLE = Table("log", COUNTS_SCHEMA, ByLoad())
MONTHLY_TABLE = Table("monthly", COUNTS_SCHEMA, ByPeriod("day"))
JANUARY = date(2024, 1, 15)
MARCH = date(2024, 3, 15)


def counts(spark, *rows):
    return create_df(spark, COUNTS_SCHEMA, rows)


def add_up(stored, updates):
    return stored.unionByName(updates).groupBy("day").agg(F.sum("n").alias("n"))


@contextmanager
def dying_after_renames(monkeypatch, n_renames):
    original_move_to = Folder.move_to
    allowed_renames = iter(range(n_renames))

    def move_or_raise(folder, target):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_raise)
        yield


def test_ensure_creates_empty_table_and_preserves_existing_rows(spark, warehouse):
    table = warehouse[LOG_TABLE]
    assert not table.exists()
    table.ensure()
    assert table.read().schema == COUNTS_SCHEMA and table.read().isEmpty()
    table.append(counts(spark, (JANUARY, 1)))
    table.ensure()
    assert table.read().count() == 1


def test_replace_does_not_overwrite_non_table_directory(spark, warehouse):
    unrelated_file = Path(warehouse[MONTHLY_TABLE].folder.path) / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(TableConflict, match="belong to no table"):
        warehouse[MONTHLY_TABLE].replace(counts(spark))
    assert unrelated_file.exists()


def test_ensure_rejects_conflicting_table_definition(warehouse):
    warehouse[LOG_TABLE].ensure()
    with pytest.raises(TableConflict, match="was created as"):
        warehouse[Table("log", columns(other=TEXT), ByLoad())].ensure()


def test_append_adds_rows_and_is_idempotent_per_load_id(spark, warehouse):
    table, row = warehouse[LOG_TABLE], (JANUARY, 1)
    for load_id in (None, None, "night 1/2: 100%", "night 1/2: 100%"):
        table.append(counts(spark, row).select("n", "day"), load_id)
    assert_rows_equal(table.read(), [row] * 3)
    assert_rows_equal(table.read(load_id="night 1/2: 100%"), [row])


def test_failed_append_leaves_no_partial_data(spark, warehouse):
    table = warehouse[Table("names", columns(name=VarcharType(3)), ByLoad())]
    with pytest.raises(PySparkException, match="longer than 3"):
        table.append(
            spark.range(0, 1001, numPartitions=4).select(expr("string(id) AS name"))
        )
    assert table.read().isEmpty()


def test_replace_overwrites_all_partitions(spark, warehouse):
    table = warehouse[MONTHLY_TABLE]
    table.replace(counts(spark, (JANUARY, 1), (None, 2)))
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(counts(spark, (MARCH, 3)))
    assert_rows_equal(table.read(), [(MARCH, 3)])
    table.replace(counts(spark))
    assert table.read().isEmpty()


def test_read_since_prunes_older_partitions(spark, warehouse):
    table = warehouse[MONTHLY_TABLE]
    table.replace(
        counts(spark, (JANUARY, 1), (date(2024, 3, 14), 2), (MARCH, 3), (None, 4))
    )
    for file in list_data_files(table):
        if "2024-01" in file.parent.name:
            file.write_bytes(b"deliberately corrupted for this test")
    assert_rows_equal(table.read(since=MARCH), [(MARCH, 3)])


@pytest.mark.parametrize(
    "layout", [ByPeriod("day"), ByPeriod("day", "day"), ByHash(("day",))]
)
def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, warehouse, layout
):
    table = warehouse[Table("totals", COUNTS_SCHEMA, layout)]
    table.merge(counts(spark, (JANUARY, 1)), add_up, "first")
    files_before = list_data_files(table)
    for merge_id in ("second", "third", "second"):
        table.merge(counts(spark, (MARCH, 1), (None, 5)), add_up, merge_id)
    assert_rows_equal(table.read(), [(JANUARY, 1), (MARCH, 2), (None, 10)])
    assert files_before < list_data_files(table)
    assert not list(Path(warehouse.root.path).glob("_stages/*/*"))


@pytest.mark.parametrize("old_day", [JANUARY, None])
def test_merge_moves_row_even_if_old_partition_becomes_empty(spark, warehouse, old_day):
    def upsert(stored, updates):
        return stored.join(updates, "n", "left_anti").unionByName(updates)

    table = warehouse[MONTHLY_TABLE]
    for day in (old_day, MARCH):
        table.merge(counts(spark, (day, 1)), upsert, moving_key=["n"])
    assert_rows_equal(table.read(), [(MARCH, 1)])


@pytest.mark.parametrize("next_merges", [["second", "third"], ["third", "second"]])
def test_merge_recovers_from_interrupted_partition_swap(
    spark, warehouse, monkeypatch, next_merges
):
    table = warehouse[MONTHLY_TABLE]
    table.merge(counts(spark, (JANUARY, 100)), add_up, "first")
    with dying_after_renames(monkeypatch, 0):
        table.merge(counts(spark, (JANUARY, 1)), add_up, "second")
    for merge_id in next_merges:
        table.merge(counts(spark, (JANUARY, 1)), add_up, merge_id)
    assert_rows_equal(table.read(), [(JANUARY, 102)])


@pytest.mark.parametrize("layout", [None, ByLoad()])
def test_rejected_write_preserves_existing_rows(spark, warehouse, layout):
    table = warehouse[Table("names", columns(name=VarcharType(3)), layout)]
    write = (
        table.replace if layout is None else lambda df: table.append(df, "same load")
    )
    write(create_df(spark, "name string", [("old",)]))
    with pytest.raises(PySparkException, match="longer than 3"):
        write(spark.range(0, 1001, numPartitions=4).select(expr("string(id) AS name")))
    assert_rows_equal(table.read(), [("old",)])


@pytest.mark.parametrize("n_renames", range(4))
def test_multi_table_publish_is_atomic_when_interrupted(
    spark, warehouse, monkeypatch, n_renames
):
    tables = [MONTHLY_TABLE, Table("flat", COUNTS_SCHEMA)]
    new_rows = [(JANUARY, 2), (None, 2)]
    for table in tables:
        warehouse[table].replace(counts(spark, (JANUARY, 1), (MARCH, 1)))
    with dying_after_renames(
        monkeypatch, n_renames
    ), warehouse.together() as transaction:
        for table in tables:
            transaction[table].replace(counts(spark, *new_rows))
    for _ in (
        "as the dead writer left them",
        "after the next writer has finished the job",
    ):
        for table in tables:
            assert_rows_equal(warehouse[table].read(), new_rows)
        warehouse[MONTHLY_TABLE].ensure()
    assert_rows_equal(spark.read.parquet(warehouse[tables[1]].folder.path), new_rows)


def test_replace_archives_files_from_previous_run(spark, warehouse, monkeypatch):
    warehouse[MONTHLY_TABLE].replace(counts(spark, (JANUARY, 1)))
    (old_file,) = list_data_files(warehouse[MONTHLY_TABLE])
    monkeypatch.setattr(publishing, "_writes_of_this_run", set())
    warehouse[MONTHLY_TABLE].replace(counts(spark, (JANUARY, 2)))
    assert_rows_equal(warehouse[MONTHLY_TABLE].read(), [(JANUARY, 2)])
    assert list(Path(warehouse.root.path, "_superseded").rglob(old_file.name))


def test_table_keeps_original_bucket_count(spark, warehouse):
    table = Table("totals", COUNTS_SCHEMA, ByHash(("day",)))
    days = [date(2024, 1, n) for n in range(1, 30)]
    for n_buckets in (3, 50):
        stored_table = Warehouse(spark, warehouse.root.path, n_buckets)[table]
        stored_table.merge(counts(spark, *((day, 1) for day in days)), add_up)
    assert len(list_data_files(stored_table)) == 3
    assert_rows_equal(stored_table.read(), [(day, 2) for day in days])


def test_compaction_preserves_rows_and_load_ids(spark, warehouse, monkeypatch):
    table = warehouse[LOG_TABLE]
    load_ids = [f"batch {n}/5" for n in range(5)]
    for n, load_id in enumerate(load_ids[:4]):
        table.append(counts(spark, (JANUARY, n), (JANUARY, n)), load_id)
    with dying_after_renames(monkeypatch, 0):
        table.compact()
    assert table.read().count() == 8
    for n, load_id in enumerate(load_ids):
        table.append(counts(spark, (JANUARY, n), (JANUARY, n)), load_id)
    table.compact()

    (compacted_file,) = Path(warehouse.root.path).rglob("*.parquet")
    assert_rows_equal(table.read(), [(JANUARY, n) for n in range(5)] * 2)
    assert_rows_equal(table.read(load_id=load_ids[1]), [(JANUARY, 1)] * 2)
    table.compact()
    assert list_data_files(table) == {compacted_file} and table.load_ids() == load_ids


def test_replace_together_rejects_tables_from_different_databases(spark):
    tables = [
        DatabaseTable(spark, create_embedded_database(spark), MONTHLY_TABLE)
        for _ in range(2)
    ]
    with pytest.raises(ValueError, match="one database"):
        DatabaseTable.replace_together([(table, counts(spark)) for table in tables])


def test_xml_export_round_trips_blanks_and_special_characters(spark, tmp_path):
    blanks = [None, "", " ", "a ", "a\r\nb", " "]
    texts = [*blanks, "<r>&amp;]]></r>", "\0\x0b￿", "007", "🐈'\""]
    schema = columns(id=BIGINT, text=TEXT)
    export_dir = str(tmp_path / "export")
    export_xml(create_df(spark, schema, enumerate(texts)), export_dir, "all", "r")
    assert_rows_equal(read_xml(spark, export_dir, "r", schema), enumerate(texts))


def test_xml_export_splits_large_partition_into_multiple_files(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    n_rows = 120_000
    export_xml(spark.range(n_rows, numPartitions=1), export_dir, "all", "r")
    xml_roots = [
        ElementTree.parse(file).getroot() for file in tmp_path.glob("export/*.xml")
    ]
    assert sorted(map(len, xml_roots)) == [20_000, 50_000, 50_000]
    round_trip_df = read_xml(spark, export_dir, "r", columns(id=BIGINT))
    assert sorted(round_trip_df.toArrow()["id"].to_pylist()) == [*range(n_rows)]


def test_registered_table_can_be_queried_by_name(spark, warehouse):
    table = warehouse[MONTHLY_TABLE]
    for row in [(JANUARY, 1), (MARCH, 2)]:
        table.replace(counts(spark, row))
        table.register("monthly_counts")
        assert_rows_equal(spark.sql("SELECT day, n FROM monthly_counts"), [row])


def test_ledger_records_are_ordered_and_immutable(warehouse):
    ledger = warehouse.ledger("notes")
    assert ledger.last() is None
    for n in range(12):
        ledger.append({"n": n})
    assert [record["n"] for record in ledger.records()] == list(range(12))
    with pytest.raises(FileExistsError):
        ledger.put(ledger.keys()[0], {})


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with staging(spark) as stage:
        assert stage(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_database_table_replaces_rows_and_pushes_down_filters(spark):
    loaded_at = datetime(2023, 3, 12, 2, 30, 7, 922087)
    # The dummy SQL injection payload verifies that values are never interpreted as SQL.
    old_row = (
        1,
        "'); DROP TABLE readings; --",
        None,
        None,
        "Комната  ",
        None,
        loaded_at,
    )
    new_row = (2, "🐈", 0.1 + 0.2, MARCH, None, "In", loaded_at)
    table = DatabaseTable(
        spark,
        create_embedded_database(spark),
        Table("readings", READING_HISTORY_SCHEMA),
    )
    table.ensure()
    assert table.read(split_by="id").isEmpty()
    table.append(create_df(spark, READING_HISTORY_SCHEMA, [old_row, old_row]))
    table.replace(create_df(spark, READING_HISTORY_SCHEMA, [old_row, new_row]))

    assert sorted(table.read(split_by="id").collect()) == [old_row, new_row]
    recent_df = table.read().filter(col("noted_date") >= JANUARY)
    assert recent_df.collect() == [new_row]
    assert "*GreaterThanOrEqual(noted_date,2024-01-15)" in get_final_plan(recent_df)


def test_json_lines_export_preserves_global_order_across_files_and_splits(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    schema = columns(id=BIGINT)
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "300",
    }
    with temporary_settings(spark, small_partitions_conf):
        export_json_lines(spark.range(500), str(export_dir), ["id"], [desc("id")])
        numbered_df = read_json_lines(spark, str(export_dir), schema)
    part_files = sorted(export_dir.glob("part-*"))
    written_ids = [
        json.loads(line)["id"]
        for file in part_files
        for line in file.read_text().splitlines()
    ]

    assert len(part_files) > 1 and written_ids == list(range(499, -1, -1))
    assert_rows_equal(numbered_df, enumerate(written_ids, start=1))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_json_lines(spark.range(1), str(export_dir), ["id"], ["id"])
