"""The command line: nightly runs, file loads, downloads, reports, streams and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.dates import end_of_day, utc_now
from roomtide.plans import nightly
from roomtide.plans.database_sync import database_report, publish_tables
from roomtide.plans.feeds import LOADERS_BY_FORMAT, download_and_load
from roomtide.plans.foods import FOODS
from roomtide.plans.pets import PETS
from roomtide.plans.reading_loads import READINGS_RAW, refresh_from_csv
from roomtide.plans.repairs import audit_repairs, replay_repairs
from roomtide.plans.reports import store_report
from roomtide.plans.sensor_refresh import READINGS_CLEAN, refresh_sensor_tables
from roomtide.queries.catalog import QUERIES
from roomtide.schemas import (
    INPUT_TABLE_SCHEMAS,
    RAW_READING_SCHEMA,
    READING_HISTORY_SCHEMA,
)
from roomtide.session import build_session
from roomtide.sources.csv_files import SENSOR_HEADER
from roomtide.sources.files import scan_csv, read_documents
from roomtide.sources.tables import read_table, table_path
from roomtide.storage.database import DatabaseTable
from roomtide.storage.scratch import staging
from roomtide.storage.tables import Table
from roomtide.storage.warehouse import TARGET_FILE_BYTES, Warehouse
from roomtide.streaming import closing, daily, ingest, rooms
from roomtide.streaming.runner import read_landed_rows

log = logging.getLogger(__name__)

# Maps each stream name to its input table and streaming job.
STREAMS = {
    "pets": ("pet_documents", ingest.ingest_pets),
    "foods": ("food_documents", ingest.ingest_foods),
    "sensor-csv": ("sensor_files", ingest.ingest_sensor_csv),
    "clean-readings": ("sensor_readings", ingest.clean_readings),
    "distinct-readings": ("sensor_readings", ingest.drop_redeliveries),
    "room-state": ("sensor_readings", rooms.maintain_room_state),
    "room-hours": ("sensor_readings", rooms.maintain_room_hours),
    "daily-stats": ("reading_history", daily.maintain_daily_stats),
    "timely-stats": ("reading_history", closing.maintain_timely_stats),
    "extreme-days": ("reading_history", daily.maintain_extreme_days),
}
APPENDED_TABLES = {
    table.name: table
    for table in (
        PETS,
        FOODS,
        READINGS_RAW,
        ingest.READINGS_LIVE,
        ingest.READINGS_DISTINCT,
    )
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the loads and reports for one date, and audit the tables."""
    jobs = [job for job in nightly.JOBS if job.name in args.jobs]
    delay = timedelta(seconds=args.retry_delay)
    _show(
        nightly.run_nightly(
            spark, args.input, args.output, args.run_date, jobs, retry_delay=delay
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load files: CSV refreshes the sensor tables, JSON appends pets and XML appends foods."""
    warehouse = Warehouse(spark, args.output)
    loaded_at = utc_now()
    if args.format == "csv":
        print(
            refresh_from_csv(
                read_documents(spark, args.files, "file_id"), warehouse, loaded_at
            )
        )
    elif args.format == "large-csv":
        readings = scan_csv(spark, args.files, RAW_READING_SCHEMA, SENSOR_HEADER)
        with staging(spark) as stage:
            print(refresh_sensor_tables(stage(readings), warehouse, loaded_at))
    else:
        loader = LOADERS_BY_FORMAT[args.format]
        loader(read_documents(spark, args.files), warehouse, loaded_at)
        _show(loader.audit(warehouse))


def _run_download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download every feed source and append its pets or foods."""
    sources = read_table(spark, args.input, "feed_sources")
    warehouse = Warehouse(spark, args.output)
    loaded_at = end_of_day(args.run_date)
    load_id = f"download-{args.run_date}"
    outcomes = download_and_load(sources, warehouse, loaded_at, load_id)
    _show(outcomes.groupBy("doc_format", "outcome").count())


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the cleaned readings report from a database or warehouse; a warehouse also saves it."""
    if args.url:
        readings = DatabaseTable(
            spark, args.url, Table(args.table, READING_HISTORY_SCHEMA)
        )
        report = database_report(readings, args.days, args.run_date)
    else:
        report = store_report(Warehouse(spark, args.output), args.run_date, args.days)
    if report is None:
        print("There are no readings to report on.")
        return
    _show(report.preview)
    print(report.headline())


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the current sensor tables and any missing loads to a relational database."""
    targets = [
        DatabaseTable(spark, args.url, table) for table in nightly.NIGHTLY_TABLES
    ]
    publish_tables(Warehouse(spark, args.output), *targets)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the quarantined documents, files and records that have been repaired."""
    warehouse = Warehouse(spark, args.output)
    replay_repairs(
        read_table(spark, args.input, "quarantine_repairs"), warehouse, utc_now()
    )
    _show(
        audit_repairs(warehouse)
        .groupBy("feed")
        .agg({"*": "count", "repair_id": "count"})
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small loads into fewer files. Stop the table's stream first."""
    Warehouse(spark, args.output)[APPENDED_TABLES[args.table]].compact(
        args.file_mb * 2**20
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in an input table's directory."""
    table_name, job = STREAMS[args.name]
    options = {"warehouse": Warehouse(spark, args.output), "every": args.every}
    if job is ingest.clean_readings:
        options["history"] = read_table(spark, args.input, "reading_history")
    stream_df = read_landed_rows(
        spark, table_path(args.input, table_name), INPUT_TABLE_SCHEMAS[table_name]
    )
    job(stream_df, **options).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and print its first rows or save the full result."""
    query = QUERIES[args.name]
    use_run_date = args.run_date and "run_date" in inspect.signature(query).parameters
    result = query(
        spark, args.input, **({"run_date": args.run_date} if use_run_date else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def _format_choices_help(choices: Mapping[str, Callable]) -> str:
    """Format help text listing each choice with the first line of its function's docstring."""
    return "\n".join(
        f"{name}\n    {f.__doc__.splitlines()[0]}" for name, f in choices.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="roomtide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, where spark-submit has not chosen one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "--input": {"required": True, "help": "folder of the input tables"},
        "--output": {"required": True, "help": "folder of the warehouse"},
        "--run-date": {
            "type": date.fromisoformat,
            "default": utc_now().date(),
            "help": "the day that counts as today, as YYYY-MM-DD",
        },
    }

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    job_names = [job.name for job in nightly.JOBS]
    command = add_command("nightly", _run_nightly, "--input", "--output", "--run-date")
    command.add_argument("--jobs", nargs="+", choices=job_names, default=job_names)
    command.add_argument(
        "--retry-delay",
        type=float,
        default=nightly.RETRY_DELAY.total_seconds(),
        help="seconds",
    )

    command = add_command("load", _load, "--output")
    command.add_argument(
        "format",
        choices=["csv", "large-csv", *LOADERS_BY_FORMAT],
        help="large-csv splits each file among tasks; it needs one header and one record per line",
    )
    command.add_argument("files", help="a file, folder or glob")

    add_command("download", _run_download, "--input", "--output", "--run-date")

    command = add_command("report", _run_report, "--run-date")
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--output", help=shared_options["--output"]["help"])
    source_group.add_argument("--url", help="JDBC address of a database")
    command.add_argument(
        "--table", default=READINGS_CLEAN.name, help="the database's readings"
    )
    command.add_argument(
        "--days", type=int, help="cover only this many days before the run date"
    )

    command = add_command("publish", _run_publish, "--output")
    command.add_argument("--url", required=True, help="JDBC address of the database")

    add_command("replay", _run_replay, "--input", "--output")

    command = add_command("compact", _run_compact, "--output")
    command.add_argument("table", choices=APPENDED_TABLES)
    command.add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES // 2**20, help="size of a file"
    )

    command = add_command("stream", _stream, "--input", "--output")
    command.epilog = _format_choices_help(
        {name: job for name, (_, job) in STREAMS.items()}
    )
    command.add_argument(
        "name", choices=STREAMS, metavar="name", help="one of the streams below"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    command = add_command("query", _run_query, "--input", "--run-date")
    command.set_defaults(run_date=None)
    command.epilog = _format_choices_help(QUERIES)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    command.add_argument("--save", help="new folder to write the result to, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roomtide").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args)
    except nightly.JobsFailedError as error:
        log.error("%s", error)
        return 1
    return 0
