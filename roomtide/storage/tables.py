"""Table definitions: name, schema and partitioning strategy."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructField, StructType

from roomtide.schemas import DATE, INT, TEXT, TIMESTAMP, columns


@dataclass(frozen=True)
class ByPeriod:
    """Partition by period of a date or timestamp column, so reads can prune older partitions."""

    column: str
    period: Literal["day", "week", "month"] = "month"

    field = StructField("period", DATE)

    def start_of(self, time_col: Column) -> Column:
        """Truncate ``time_col`` to the first day of its period."""
        day = time_col.cast("date")
        return day if self.period == "day" else trunc(day, self.period)

    def value(self) -> Column:
        """Return the partition value expression."""
        return self.start_of(col(self.column))


@dataclass(frozen=True)
class ByHash:
    """Partition by the hash of a non-temporal key, using the warehouse's bucket count."""

    key: tuple[str, ...]

    field = StructField("bucket", INT)

    def value(self, num_buckets: int) -> Column:
        """Return the partition value expression."""
        return pmod(xxhash64(*self.key), lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class ByLoad:
    """Partition by load ID, so rerunning a load overwrites its rows instead of duplicating them."""

    field = StructField("load_id", TEXT)


@dataclass(frozen=True)
class Table:
    """The name, schema and optional partition layout of a table."""

    name: str
    schema: StructType
    layout: ByPeriod | ByHash | ByLoad | None = None


def quarantine_table(
    name: str, raw_schema: StructType, layout: ByLoad | None = ByLoad()
) -> Table:
    """Define the quarantine table for ``name``, holding raw rejected rows and rejection reasons."""
    return Table(
        f"{name}_quarantine",
        columns(raw_schema, reason=TEXT, loaded_at=TIMESTAMP),
        layout,
    )
