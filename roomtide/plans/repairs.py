"""Replay repairs of quarantined documents, CSV files and CSV records.

A replay atomically appends an item's rows, records its repair and removes it from quarantine. An
interrupted replay therefore changes nothing, and replays are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from roomtide.functions.columns import alias_columns
from roomtide.operators.conform import add_load_timestamp
from roomtide.operators.lookups import lookup_join
from roomtide.operators.ranking import first_k_rows
from roomtide.operators.shaping import union_labelled
from roomtide.plans.documents import DocumentLoad
from roomtide.plans.foods import load_foods
from roomtide.plans.pets import load_pets
from roomtide.plans.reading_loads import READINGS_RAW, UNREADABLE_CSV
from roomtide.schemas import BIGINT, TEXT, TIMESTAMP, columns
from roomtide.sources.csv_files import parse_sensor_csv
from roomtide.storage.scratch import staging
from roomtide.storage.tables import ByLoad, Table
from roomtide.storage.warehouse import Warehouse

# An item is either a whole document or file, identified by its id, or a single record of a file.
_ITEM_KEYS = ["item_id", "item_record"]
_REPAIR_ORDER = ["mended_at", "repair_id"]
RELEASED_ITEMS = Table(
    "released_items",
    columns(
        feed=TEXT,
        item_id=BIGINT,
        item_record=BIGINT,
        repair_id=BIGINT,
        loaded_at=TIMESTAMP,
    ),
    ByLoad(),
)


@dataclass(frozen=True)
class Feed:
    """A typed target table and its quarantine table.

    ``key`` is the item id column in both tables, and ``named_by`` is the matching column in the
    repairs. ``parse`` returns at least one row per repair attempt, flags the rows to load with
    ``is_row`` and reports errors in ``reason``.
    """

    table: Table
    quarantine: Table
    key: str
    named_by: str
    parse: Callable[[DataFrame], DataFrame]
    control_column: str

    def items(self, df: DataFrame, key: str) -> DataFrame:
        """Add the item key columns, ``item_id`` and ``item_record``."""
        has_record_no = "record_no" in self.quarantine.schema.names
        record_no = col("record_no") if has_record_no else lit(None).cast("bigint")
        return df.withColumns({"item_id": col(key), "item_record": record_no})

    def quarantined(self, warehouse: Warehouse) -> DataFrame:
        """Return the quarantined items, deduplicated across loads."""
        warehouse[self.quarantine].ensure()
        items = self.items(warehouse[self.quarantine].read(), self.key).dropna(
            subset="item_id"
        )
        item_metadata = items.drop("body", "record", "record_no", "reason", "loaded_at")
        return item_metadata.dropDuplicates(_ITEM_KEYS)


def _parse_documents(load: DocumentLoad, attempts: DataFrame) -> DataFrame:
    (array_column,) = load.tables
    passthrough_columns = [name for name in attempts.columns if name != "body"]
    exploded = load.parse(attempts).select(
        *passthrough_columns, "reason", posexplode_outer(array_column)
    )
    return exploded.select(
        *passthrough_columns,
        "reason",
        col("pos").isNotNull().alias("is_row"),
        "pos",
        "col.*",
    )


def _parse_csv(attempts: DataFrame) -> DataFrame:
    is_record_repair = col("item_record").isNotNull()
    is_row = col("record").isNotNull()
    body_with_header = concat("header_line", lit("\r\n"), "body")
    body = when(is_record_repair, body_with_header).otherwise(col("body"))
    parsed = parse_sensor_csv(attempts.withColumn("body", body).drop("header_line"))
    record_count_error = when(
        is_record_repair & ~col("record_no").eqNullSafe(1), "not_one_record"
    )
    return parsed.withColumns(
        {
            "reason": coalesce("reason", record_count_error),
            "is_row": is_row,
            "record_no": coalesce("item_record", "record_no"),
        }
    )


def _build_document_feed(
    load: DocumentLoad, repair_key: str, control_column: str
) -> Feed:
    (table,) = load.tables.values()
    parse = partial(_parse_documents, load)
    return Feed(table, load.quarantine, "doc_id", repair_key, parse, control_column)


FEEDS = {
    "pets": _build_document_feed(load_pets, "pet_doc_id", "birth_year"),
    "foods": _build_document_feed(load_foods, "food_doc_id", "sodium"),
    "readings": Feed(
        READINGS_RAW, UNREADABLE_CSV, "file_id", "file_id", _parse_csv, "temp"
    ),
}


def replay_repairs(
    repairs: DataFrame, warehouse: Warehouse, loaded_at: datetime
) -> None:
    """Load the earliest valid repair of each quarantined item and release the item.

    A record-level repair must contain exactly one record, and is parsed with its file's header.
    Repairs of items that are not in quarantine are ignored.
    """
    for name, feed in FEEDS.items():
        feed_repairs = feed.items(repairs, feed.named_by).select(
            *_ITEM_KEYS, *_REPAIR_ORDER, "body"
        )
        attempts = lookup_join(
            feed_repairs, feed.quarantined(warehouse), _ITEM_KEYS, "inner"
        )
        with staging(warehouse.spark) as stage, warehouse.together() as txn:
            parsed = add_load_timestamp(stage(feed.parse(attempts)), loaded_at)
            error_counts = parsed.groupBy(*_ITEM_KEYS, *_REPAIR_ORDER, "loaded_at").agg(
                count("reason").alias("faults")
            )
            earliest_valid = stage(
                first_k_rows(
                    error_counts.filter("faults = 0"), _REPAIR_ORDER, 1, _ITEM_KEYS
                )
            )
            if earliest_valid.isEmpty():
                continue
            txn[feed.table].append(
                parsed.filter("is_row").join(earliest_valid, "repair_id", "semi")
            )
            txn[RELEASED_ITEMS].append(earliest_valid.withColumn("feed", lit(name)))
            released_keys = earliest_valid.select(*_ITEM_KEYS).toDF(
                feed.key, "record_no"
            )
            key_columns = [
                key
                for key in released_keys.columns
                if key in feed.quarantine.schema.names
            ]
            txn[feed.quarantine].withdraw(released_keys.select(*key_columns))


def audit_repairs(warehouse: Warehouse) -> DataFrame:
    """Return the applied repair and stored row count for every quarantined or released item.

    ``control_total`` sums the birth years, sodium or temperatures of the stored rows.
    """
    warehouse[RELEASED_ITEMS].ensure()
    audits = {}
    for name, feed in FEEDS.items():
        released = warehouse[RELEASED_ITEMS].read().filter(col("feed") == name)
        quarantined = feed.quarantined(warehouse).select(
            *_ITEM_KEYS, lit(None).cast("bigint")
        )
        items = released.select(*_ITEM_KEYS, "repair_id").union(quarantined)

        warehouse[feed.table].ensure()
        # Each stored record contributes to both the record-level and file-level totals.
        stored = feed.items(warehouse[feed.table].read(), feed.key).join(
            items, "item_id", "semi"
        )
        rollup_levels = explode(array_distinct(array("item_record", lit(None))))
        totals = (
            stored.withColumn("item_record", rollup_levels)
            .groupBy(*_ITEM_KEYS)
            .agg(
                *alias_columns(
                    n=count("*"),
                    control_total=F.sum(feed.control_column).cast("double"),
                )
            )
        )
        audits[name] = lookup_join(items, totals, _ITEM_KEYS).select(
            "item_id",
            *alias_columns(
                record_no="item_record", repair_id="repair_id", n_rows=zeroifnull("n")
            ),
            "control_total",
        )
    return union_labelled(audits, "feed")
