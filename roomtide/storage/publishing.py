"""Atomic commits of staged files across multiple tables.

New files are staged and published by renaming, so data is written once and a failed write leaves
the tables unchanged. A single ledger record is the commit point. If the process crashes while
renaming, readers use that record to locate the files, and the next writer completes the commit.

Replaced files are deleted only if the current run wrote them. Files from earlier runs are archived
under ``_superseded`` for the warehouse owner to restore or expire.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from roomtide.storage.folders import Folder, Ledger, hadoop_path

# Spark includes the same UUID in the name of every file produced by a write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_writes_of_this_run: set[str] = set()


@dataclass(frozen=True)
class Change:
    """The files or partitions to remove from a table, and the staged ones to add.

    ``notes`` holds ``(ledger name, key, record)`` tuples that are committed with the change.
    """

    table: str
    stage: str
    outgoing: Sequence[str]
    incoming: Sequence[str]
    notes: Sequence[tuple[str, str, dict]] = ()


@dataclass(frozen=True)
class Publisher:
    """Commits staged changes to the tables under a root directory."""

    root: Folder

    def ledger(self, name: str) -> Ledger:
        """Return the progress ledger with the given name."""
        return Ledger(self.root / "_ledgers" / name)

    def stages(self, table: str) -> Folder:
        """Return the table's staging root directory."""
        return self.root / "_stages" / table

    def publish(self, changes: Sequence[Change]) -> None:
        """Atomically commit changes staged by the current run."""
        for change in changes:
            for name in change.incoming[:1]:
                _writes_of_this_run.update(
                    _get_write_ids(self._stage(change) / name) - {None}
                )
        key = uuid4().hex
        self.ledger("publishing").put(
            key, {"changes": [asdict(change) for change in changes]}
        )
        self._finish(key, changes)

    def finish_stopped(self, table: str) -> None:
        """Roll forward any interrupted commits that involve this table."""
        for key, changes in self._stopped(table):
            self._finish(key, changes)

    def whereabouts(self, table: str) -> dict[Folder, list[str]] | None:
        """Return the table's current entries by directory if a commit is incomplete, else None."""
        for _, changes in self._stopped(table):
            (change,) = (change for change in changes if change.table == table)
            table_dir, staging_dir = self.root / table, self._stage(change)
            stale_names = self._stale(change)
            current_names = [
                name for name in table_dir.data_names() if name not in stale_names
            ]
            return {table_dir: current_names, staging_dir: staging_dir.data_names()}
        return None

    def _stage(self, change: Change) -> Folder:
        return self.stages(change.table) / change.stage

    def _stopped(self, table: str) -> list[tuple[str, list[Change]]]:
        ledger = self.ledger("publishing")
        records = {key: ledger.get(key) for key in ledger.keys()}
        return [
            (key, [Change(**change) for change in record["changes"]])
            for key, record in records.items()
            if record and any(change["table"] == table for change in record["changes"])
        ]

    def _stale(self, change: Change) -> set[str]:
        """Return the superseded entries that are still in the table directory."""
        moved_names = set(change.incoming) - set(self._stage(change).data_names())
        return (set(change.outgoing) - moved_names) & set(
            (self.root / change.table).data_names()
        )

    def _finish(self, key: str, changes: Sequence[Change]) -> None:
        for change in changes:
            table_dir = self.root / change.table
            staging_dir = self._stage(change)
            for name in self._stale(change) if change.outgoing else ():
                _delete_or_archive(
                    table_dir / name,
                    self.root / "_superseded" / change.table / key / name,
                )
            for name in staging_dir.data_names():
                (staging_dir / name).move_to(table_dir / name)
            for ledger_name, record_key, record in change.notes:
                if self.ledger(ledger_name).get(record_key) is None:
                    self.ledger(ledger_name).put(record_key, record)
        self.ledger("publishing").hand_over(key, self.ledger("published"))


def _get_write_ids(entry: Folder) -> set[str | None]:
    """Return the Spark write IDs of a file or directory, with None for file names without one."""
    return {match and match[0] for match in map(_WRITE_ID.search, entry.names())}


def _delete_or_archive(entry: Folder, archive: Folder) -> None:
    if (write_ids := _get_write_ids(entry)) and write_ids <= _writes_of_this_run:
        fs, path = hadoop_path(entry.spark, entry.path)
        fs.delete(path, True)
    else:
        entry.move_to(archive)
