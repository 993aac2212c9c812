"""Plain Parquet tables under one root directory, with writes that are safe to retry.

Every write is staged and committed only on success; see ``publishing``. Each table supports one
writer at a time. An in-progress read may fail if its files are replaced.
"""

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from roomtide.operators.conform import conform_schema
from roomtide.operators.lookups import lookup_join
from roomtide.operators.shaping import rebalance_by_key, create_small_df, union_all
from roomtide.schemas import TEXT, varchar_to_string
from roomtide.storage.folders import Folder, Ledger
from roomtide.storage.publishing import Change, Publisher
from roomtide.storage.scratch import ScratchFolder, new_scratch_path
from roomtide.storage.tables import ByHash, ByLoad, ByPeriod, Table

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

NUM_BUCKETS = 64
TARGET_FILE_BYTES = 128 * 2**20
# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Column that preserves each row's original load ID after compaction.
_COMPACTED_LOAD = "folded_load"


class TableConflict(ValueError):
    """The table location contains unmanaged files or a table with a different definition."""


class Warehouse:
    """A directory of tables. ``root`` defaults to a new path in the shared scratch directory.

    Hash-partitioned tables have ``buckets`` partitions, fixed when the table is created.
    Merges rewrite entire partitions, so larger warehouses should use more buckets.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, buckets: int = NUM_BUCKETS
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.buckets = buckets
        self.publisher = Publisher(self.root)
        self._stages: list[ScratchFolder] = []
        self._changes: dict[str, Change] | None = None

    def __getitem__(self, table: Table) -> "StoredTable":
        return StoredTable(self, table)

    def ledger(self, name: str) -> Ledger:
        """Return the progress ledger with the given name."""
        return self.publisher.ledger(name)

    @contextmanager
    def together(self) -> Iterator["Warehouse"]:
        """Yield a transaction whose writes (at most one per table) commit atomically on exit."""
        if self._changes is not None:
            yield self
            return
        transaction = copy.copy(self)
        transaction._stages, transaction._changes = [], {}
        try:
            yield transaction
        except BaseException:
            transaction._discard_stages()
            raise
        if transaction._changes:
            self.publisher.publish(list(transaction._changes.values()))
        transaction._discard_stages()

    def _discard_stages(self) -> None:
        for stage in self._stages:
            stage.discard()


@dataclass(frozen=True)
class StoredTable:
    """A warehouse table. Writes create the table if needed and resolve columns by name."""

    warehouse: Warehouse
    table: Table

    @property
    def folder(self) -> Folder:
        """The table's data directory."""
        return self.warehouse.root / self.table.name

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._definition() is not None

    def ensure(self) -> None:
        """Create the table if needed. Raise on a conflicting definition or unmanaged files."""
        expected = {
            "columns": self.table.schema.simpleString(),
            "layout": repr(self.table.layout),
        }
        existing = self._definition()
        if existing is None:
            if self.folder.names():
                raise TableConflict(
                    f"{self.folder.path} holds files that belong to no table"
                )
            definition = expected | {"buckets": self.warehouse.buckets}
            self.warehouse.ledger("tables").put(self.table.name, definition)
        elif not expected.items() <= existing.items():
            raise TableConflict(
                f"{self.table.name} was created as {existing}, not as {expected}"
            )
        if not self.folder.exists():
            self.folder.create()
        self.warehouse.publisher.finish_stopped(self.table.name)

    def read(self, since: date | None = None, load_id: str | None = None) -> DataFrame:
        """Read the table, optionally filtered to dates on or after ``since`` or to one load."""
        df = self._current_files()
        if since is not None:
            layout = self._layout(ByPeriod)
            df = df.filter(col(layout.field.name) >= layout.start_of(lit(since)))
            df = df.filter(col(layout.column).cast("date") >= since)
        if load_id is not None:
            partition_col = self._layout(ByLoad).field.name
            is_compacted = load_id in self._folded_loads()
            df = df.filter(
                col(_COMPACTED_LOAD if is_compacted else partition_col) == load_id
            )
        return df.select(*self.table.schema.names)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        return self._rows_in(self._folders_of(self._placed(df))).select(
            *self.table.schema.names
        )

    def load_ids(self) -> list[str]:
        """Return the IDs of all appended loads, including compacted ones."""
        self._layout(ByLoad)
        self.ensure()
        return sorted(
            self._entries().keys() - set(self._compactions.keys())
            | self._folded_loads()
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` without affecting other loads. Idempotent for a given ``load_id``."""
        load_id = load_id or uuid4().hex
        df = conform_schema(df, self.table.schema)
        self.ensure()
        if load_id not in self._folded_loads():
            self._write(
                df.withColumn(self._layout(ByLoad).field.name, lit(load_id)), [load_id]
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        df = conform_schema(df, self.table.schema)
        self.ensure()
        self._write(self._in_layout(df), list(self._entries()))

    def staged(self) -> DataFrame:
        """Read the uncommitted rows staged in the current ``Warehouse.together`` transaction."""
        change = self.warehouse._changes[self.table.name]
        staging_dir = self.warehouse.publisher.stages(self.table.name) / change.stage
        return self._read_files(staging_dir).select(*self.table.schema.names)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        merge_id: str | None = None,
        moving_key: Sequence[str] = (),
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        If an update can supersede a row in another partition, pass the join key columns as
        ``moving_key``. Only those columns are scanned to find the additional partitions.

        Each ``merge_id`` is applied at most once, so ``merge_fn`` can safely accumulate totals.
        ``updates_df`` is evaluated more than once.
        """
        self.ensure()
        if merge_id is not None and self.has_merged(merge_id):
            return
        affected_df = self._placed(updates_df)
        if moving_key:
            keys_df = updates_df.select(*moving_key).distinct()
            superseded_df = self._current_files().join(
                keys_df, list(moving_key), "left_semi"
            )
            affected_df = union_all([affected_df, superseded_df])
        if partitions := self._folders_of(affected_df):
            existing_df = self._rows_in(partitions).select(*self.table.schema.names)
            merged_df = conform_schema(
                merge_fn(existing_df, updates_df), self.table.schema
            )
            ledger_records = [] if merge_id is None else [(self._merges, merge_id, {})]
            self._write(self._in_layout(merged_df), partitions, ledger_records)

    def has_merged(self, merge_id: str) -> bool:
        """Complete any interrupted commits, then return whether ``merge_id`` has been applied."""
        self.warehouse.publisher.finish_stopped(self.table.name)
        return self.warehouse.ledger(self._merges).get(merge_id) is not None

    def withdraw(self, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all of its columns, using null-safe equality."""
        self.ensure()
        matched_df = lookup_join(
            self._current_files(), keys_df, keys_df.columns, "left_semi"
        )
        if partitions := self._folders_of(matched_df):
            self._write(
                lookup_join(
                    self._rows_in(partitions), keys_df, keys_df.columns, "anti"
                ),
                partitions,
            )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact load partitions into one, with up to ``ceil(total size / target_bytes)`` files.

        Previously compacted partitions smaller than ``target_bytes`` are included. Does nothing if
        there are no new loads. Compacted loads keep their IDs, and re-appending one is a no-op.
        """
        partition_col = self._layout(ByLoad).field.name
        self.ensure()
        sizes = {
            load_id: (self.folder / name).size()
            for load_id, name in self._entries().items()
        }
        if not (new_loads := sizes.keys() - set(self._compactions.keys())):
            return
        partitions = [
            load_id
            for load_id, size in sizes.items()
            if load_id in new_loads or size < target_bytes
        ]
        compaction_id = f"compacted-{uuid4().hex}"
        compacted_df = self._rows_in(partitions).withColumns(
            {
                _COMPACTED_LOAD: coalesce(_COMPACTED_LOAD, partition_col),
                partition_col: lit(compaction_id),
            }
        )
        num_files = max(
            math.ceil(sum(sizes[load_id] for load_id in partitions) / target_bytes), 1
        )
        ledger_record = (
            f"compactions/{self.table.name}",
            compaction_id,
            {"loads": sorted(new_loads)},
        )
        self._write(compacted_df.coalesce(num_files), partitions, [ledger_record])

    def register(self, catalog_name: str) -> None:
        """Register the table in the session catalog, or refresh it if already registered."""
        self.ensure()
        spark = self.warehouse.spark
        layout = self.table.layout
        partition_clause = f"PARTITIONED BY ({layout.field.name})" if layout else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self._file_schema().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION :location",
            {"name": catalog_name, "location": self.folder.path},
        )
        if layout:
            spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": catalog_name}
            )
        spark.catalog.refreshTable(catalog_name)

    @property
    def _merges(self) -> str:
        return f"applied_merges/{self.table.name}"

    @property
    def _compactions(self) -> Ledger:
        return self.warehouse.ledger(f"compactions/{self.table.name}")

    def _folded_loads(self) -> set[str]:
        return {
            load_id
            for record in self._compactions.records()
            for load_id in record["loads"]
        }

    def _definition(self) -> dict | None:
        return self.warehouse.ledger("tables").get(self.table.name)

    def _layout(self, *layout_types: type) -> ByPeriod | ByHash | ByLoad:
        if not isinstance(self.table.layout, layout_types):
            expected = " or ".join(layout_type.__name__ for layout_type in layout_types)
            raise ValueError(f"{self.table.name} is not laid out {expected}")
        return self.table.layout

    def _file_schema(self) -> StructType:
        schema = varchar_to_string(self.table.schema)
        if isinstance(self.table.layout, ByLoad):
            schema.add(_COMPACTED_LOAD, TEXT)
        return schema.add(self.table.layout.field) if self.table.layout else schema

    def _entries(self) -> dict[str, str]:
        """Map each partition value to its entry name in the table directory."""
        return {
            unquote(name.split("=", 1)[-1]): name for name in self.folder.data_names()
        }

    def _read_files(
        self, folder: Folder, names: Sequence[str] | None = None
    ) -> DataFrame:
        spark = self.warehouse.spark
        schema = self._file_schema()
        paths = (
            [folder.path] if names is None else [(folder / name).path for name in names]
        )
        if not paths:
            return create_small_df(spark, schema)
        return spark.read.schema(schema).option("basePath", folder.path).parquet(*paths)

    def _current_files(self) -> DataFrame:
        locations = self.warehouse.publisher.whereabouts(self.table.name) or {
            self.folder: None
        }
        return union_all(
            [self._read_files(folder, names) for folder, names in locations.items()]
        )

    def _rows_in(self, partitions: Sequence[str]) -> DataFrame:
        self.ensure()
        entries = self._entries()
        return self._read_files(
            self.folder, [entries[p] for p in partitions if p in entries]
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        layout = self._layout(ByPeriod, ByHash)
        if isinstance(layout, ByHash):
            return df.withColumn(
                layout.field.name, layout.value(self._definition()["buckets"])
            )
        return df.withColumn(layout.field.name, layout.value())

    def _in_layout(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid writing one small file per task and partition."""
        if self.table.layout is None:
            return df
        return rebalance_by_key(self._placed(df), self.table.layout.field.name)

    def _folders_of(self, df: DataFrame) -> list[str]:
        partitions_df = df.select(
            col(self.table.layout.field.name).cast("string")
        ).distinct()
        return [
            _NULL_PARTITION if value is None else value
            for (value,) in partitions_df.collect()
        ]

    def _write(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        ledger_records: Sequence[tuple] = (),
    ) -> None:
        """Stage ``df`` to replace the given partitions when the transaction commits."""
        name, layout = self.table.name, self.table.layout
        with self.warehouse.together() as transaction:
            if name in transaction._changes:
                raise ValueError(f"{name} has already been written in this block")
            stage = ScratchFolder(transaction.publisher.stages(name))
            transaction._stages.append(stage)
            df.write.parquet(
                stage.folder.path, partitionBy=layout and layout.field.name
            )

            entries = self._entries()
            incoming = stage.folder.data_names()
            outgoing = [entries.pop(value) for value in partitions if value in entries]
            if conflicts := set(incoming) & set(entries.values()):
                raise ValueError(
                    f"the rows of {name} would replace unread folders: {conflicts}"
                )
            transaction._changes[name] = Change(
                name, stage.name, outgoing, incoming, ledger_records
            )
