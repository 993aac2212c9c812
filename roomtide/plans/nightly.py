"""Nightly pipeline: run the three loads, then the two reports, then a row count audit.

It can be called from any scheduler. Job outcomes are recorded in the warehouse, so a rerun for the
same date runs only the jobs that have not yet succeeded.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.dates import end_of_day
from roomtide.operators.filters import RECENT_DAYS
from roomtide.operators.stats import audit_row_counts
from roomtide.plans.foods import FOODS, load_foods
from roomtide.plans.pets import PETS, load_pets
from roomtide.plans.reports import store_report
from roomtide.plans.sensor_refresh import SENSOR_TABLES, refresh_sensor_tables
from roomtide.sources.tables import read_table
from roomtide.storage.folders import Ledger
from roomtide.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

NIGHTLY_TABLES = (*SENSOR_TABLES, PETS, FOODS)
# Maximum number of retries for a failed job, and the delay before each retry.
RETRIES = 1
RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class RunContext:
    """Context shared by all jobs in a nightly run."""

    input_dir: str
    warehouse: Warehouse
    run_date: date

    @property
    def loaded_at(self) -> datetime:
        """The load timestamp of all tables written by this run, stable across retries."""
        return end_of_day(self.run_date)

    @property
    def load_id(self) -> str:
        """The load id of this run's appends, so that a retry overwrites the previous attempt."""
        return f"nightly-{self.run_date}"

    @property
    def outcomes(self) -> Ledger:
        """The ledger of attempts and skips, each with its ``job``, ``outcome`` and any ``error``."""
        return self.warehouse.ledger(f"nightly/{self.run_date}")

    def read(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.warehouse.spark, self.input_dir, name)


@dataclass(frozen=True)
class Job:
    """A named step, skipped if an upstream job in ``after`` failed or was skipped in the same run."""

    name: str
    action: Callable[[RunContext], object]
    after: tuple[str, ...] = ()


def _refresh_sensors(run: RunContext) -> None:
    refresh_sensor_tables(run.read("sensor_readings"), run.warehouse, run.loaded_at)


def _load_pets(run: RunContext) -> None:
    load_pets(run.read("pet_documents"), run.warehouse, run.loaded_at, run.load_id)


def _load_foods(run: RunContext) -> None:
    load_foods(run.read("food_documents"), run.warehouse, run.loaded_at, run.load_id)


def _store_full_report(run: RunContext) -> None:
    store_report(run.warehouse, run.run_date)


def _store_recent_report(run: RunContext) -> None:
    store_report(run.warehouse, run.run_date, RECENT_DAYS)


JOBS = (
    Job("sensors", _refresh_sensors),
    Job("pets", _load_pets),
    Job("foods", _load_foods),
    Job("full_report", _store_full_report, after=("sensors",)),
    Job("recent_report", _store_recent_report, after=("sensors",)),
)


class JobsFailedError(RuntimeError):
    """Raised if any jobs failed or were skipped, after all other jobs have run."""


def _run_with_retries(
    job: Job, run: RunContext, retries: int, retry_delay: timedelta
) -> bool:
    for attempt in range(1, retries + 2):
        if attempt > 1:
            time.sleep(retry_delay.total_seconds())
        entry = {"job": job.name, "attempt": attempt}
        try:
            job.action(run)
        except Exception as error:
            summary = f"{type(error).__name__}: {error}".splitlines()[0]
            log.warning(
                "job %s failed with %s", job.name, summary, exc_info=attempt > retries
            )
            run.outcomes.append({**entry, "outcome": "failed", "error": summary})
        else:
            run.outcomes.append({**entry, "outcome": "succeeded"})
            return True
    return False


def run_nightly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_date: date,
    jobs: Sequence[Job] = JOBS,
    retries: int = RETRIES,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Run ``jobs`` in order and return the row count of each nightly table.

    A job that exhausts its retries blocks only its downstream jobs; ``JobsFailedError`` is raised
    after every job has been run or skipped.
    """
    run = RunContext(input_dir, Warehouse(spark, output_dir), run_date)
    succeeded = {
        entry["job"]
        for entry in run.outcomes.records()
        if entry["outcome"] == "succeeded"
    }
    failed_or_skipped: list[str] = []
    for job in jobs:
        if job.name in succeeded:
            continue
        if set(job.after) & set(failed_or_skipped):
            run.outcomes.append({"job": job.name, "outcome": "skipped"})
            failed_or_skipped.append(job.name)
        elif not _run_with_retries(job, run, retries, retry_delay):
            failed_or_skipped.append(job.name)
    if failed_or_skipped:
        raise JobsFailedError(
            f"these jobs did not succeed for {run_date}: {', '.join(failed_or_skipped)}"
        )

    for table in NIGHTLY_TABLES:
        run.warehouse[table].ensure()
    return audit_row_counts(
        {table.name: run.warehouse[table].read() for table in NIGHTLY_TABLES}
    )
