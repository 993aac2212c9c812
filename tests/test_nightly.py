"""Tests for nightly job retries and dependencies, and end-to-end CLI tests."""

from datetime import date, timedelta

import pytest

from roomtide.cli import main
from roomtide.plans.nightly import (
    NIGHTLY_TABLES,
    Job,
    JobsFailedError,
    RunContext,
    run_nightly,
)
from roomtide.plans.sensor_refresh import read_clean_readings
from roomtide.sources.tables import read_table
from roomtide.storage.database import DatabaseTable, create_embedded_database
from roomtide.storage.warehouse import Warehouse
from roomtide.streaming.daily import get_live_extreme_days
from tests.brute_force import readings
from tests.support import assert_rows_equal

RUN_DATE = date(2024, 1, 30)


def make_flaky_job(name, n_failures, after=()):
    """Create a job that fails `n_failures` times before succeeding."""
    failures = iter(range(n_failures))

    def action(context):
        if next(failures, None) is not None:
            raise OSError("made-up outage")

    return Job(name, action, after)


def test_failed_job_is_retried_once_and_rerun_skips_completed_jobs(spark, warehouse):
    jobs = [
        make_flaky_job("down", 2),
        make_flaky_job("dependent", 0, after=("down",)),
        make_flaky_job("flaky", 1),
    ]

    def run_jobs():
        return run_nightly(
            spark, "", warehouse.root.path, RUN_DATE, jobs, retry_delay=timedelta(0)
        )

    with pytest.raises(JobsFailedError, match="down, dependent"):
        run_jobs()
    assert_rows_equal(run_jobs(), [(table.name, 0) for table in NIGHTLY_TABLES])
    outcomes = RunContext("", warehouse, RUN_DATE).outcomes.records()
    assert [f"{record['job']} {record['outcome']}" for record in outcomes] == [
        "down failed",
        "down failed",
        "dependent skipped",
        "flaky failed",
        "flaky succeeded",
        "down succeeded",
        "dependent succeeded",
    ]
    assert outcomes[0]["error"] == "OSError: made-up outage"


@pytest.fixture(scope="module")
def loaded(spark, sample_dir):
    warehouse = Warehouse(spark)
    path_args = ["--input", sample_dir, "--output", warehouse.root.path]
    assert (
        main(["nightly", *path_args, "--run-date", str(RUN_DATE), "--retry-delay", "0"])
        == 0
    )
    return warehouse


def test_nightly_command_exits_nonzero_on_failure(warehouse, tmp_path):
    path_args = ["--input", str(tmp_path / "nowhere"), "--output", warehouse.root.path]
    assert main(["nightly", *path_args, "--jobs", "pets", "--retry-delay", "0"]) == 1


def test_report_command_prints_preview_and_summary_stats(loaded, capsys):
    main(
        [
            "report",
            "--output",
            loaded.root.path,
            "--run-date",
            str(RUN_DATE),
            "--days",
            "7",
        ]
    )
    stdout = capsys.readouterr().out
    assert "preview_rank" in stdout and ", mean " in stdout


def test_publish_command_copies_tables_to_database(spark, loaded, capsys):
    url = create_embedded_database(spark)
    main(["publish", "--output", loaded.root.path, "--url", url])
    for table in NIGHTLY_TABLES:
        assert_rows_equal(
            DatabaseTable(spark, url, table).read(), loaded[table].read().collect()
        )

    reports = []
    for source_args in (["--url", url], ["--output", loaded.root.path]):
        main(["report", *source_args, "--run-date", str(RUN_DATE), "--days", "7"])
        reports.append(capsys.readouterr().out)
    assert reports[0] == reports[1] and ", mean " in reports[0]


@pytest.mark.parametrize("reader", ["csv", "large-csv"])
def test_load_command_ingests_readings_with_either_csv_reader(
    warehouse, tmp_path, reader
):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "id,room_id/id,noted_date,temp,out/in\na,Lab,1-3-2024 8:00,21,In\nb,,,NA,In"
    )
    main(["load", reader, str(csv_path), "--output", warehouse.root.path])
    clean_df = read_clean_readings(warehouse).drop("loaded_at")
    assert_rows_equal(clean_df, [(1, "a", 21.0, date(2024, 3, 1), "Lab", "In")])


def test_stream_command_processes_available_files(
    spark, sample_dir, warehouse, tmp_path
):
    history_df = read_table(spark, sample_dir, "reading_history")
    history_df.write.parquet(str(tmp_path / "reading_history.parquet"))
    main(
        [
            "stream",
            "extreme-days",
            "--input",
            str(tmp_path),
            "--output",
            warehouse.root.path,
        ]
    )
    assert get_live_extreme_days(warehouse).count() == 10


def test_query_command_forwards_run_date(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--input", sample_dir, "--run-date", "2099-01-01", "--save", output_path]
    main(["query", "recent_readings_extract", *options])
    assert spark.read.parquet(output_path).isEmpty()
