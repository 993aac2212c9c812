"""Read and write relational database tables through Spark's JDBC source.

Values are bound as statement parameters, never interpolated into SQL. Rows are validated against
the table's types and lengths before the database is modified. Each table supports one writer at
a time.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import VarcharType

from roomtide.operators.conform import conform_schema
from roomtide.operators.shaping import create_small_df
from roomtide.schemas import TEXT, columns, varchar_to_string
from roomtide.storage.scratch import new_scratch_path, staging
from roomtide.storage.tables import Table

# Session config key for the JDBC URL to use when none is passed.
DATABASE_URL_SETTING = "spark.roomtide.database.url"


def resolve_database_url(spark: SparkSession, url: str | None = None) -> str:
    """Return ``url``, falling back to the session's JDBC URL and then a new embedded database."""
    return (
        url
        or spark.conf.get(DATABASE_URL_SETTING, None)
        or create_embedded_database(spark)
    )


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database for local development.

    It runs in-process, so cluster executors cannot access it. Data is stored in the session's
    shared scratch directory if that is a local path, and in memory otherwise.
    """
    null_log_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_log_method
    )
    scratch_uri = urlsplit(new_scratch_path(spark, "database"))
    subprotocol = "directory" if scratch_uri.scheme in ("", "file") else "memory"
    return f"jdbc:derby:{subprotocol}:{scratch_uri.path};create=true"


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed over JDBC. ``options``, such as ``user``, are passed through to Spark."""

    spark: SparkSession
    url: str = field(repr=False)
    table: Table
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def ensure(self) -> None:
        """Create the table if it does not exist."""
        empty_df = create_small_df(self.spark, varchar_to_string(self.table.schema))
        self._writer(empty_df).mode("ignore").save()

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        with self._connection() as (connection, options):
            return self._jdbc_class("JdbcUtils").tableExists(connection, options)

    def load_ids(self) -> set[str]:
        """Return the ids of the loads already appended."""
        load_log = self._loads
        return (
            {row.load_id for row in load_log.read().collect()}
            if load_log.exists()
            else set()
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows atomically. Idempotent for a given ``load_id``.

        Executors write to the staging table ``<name>_incoming``. A single transaction then copies
        its rows to the target table and records the id in ``<name>_loads``.
        """
        self.ensure()
        if load_id in self.load_ids():
            return
        self._incoming.replace(df)
        self._loads.ensure()
        with self._connection() as (connection, _):
            self._insert_incoming(connection)
            statement = connection.prepareStatement(
                f"INSERT INTO {self._loads.table.name} VALUES (?)"
            )
            statement.setString(1, load_id or uuid4().hex)
            statement.executeUpdate()
            connection.commit()
        self._incoming.refill(df.limit(0))

    @staticmethod
    def replace_together(
        replacements: Sequence[tuple["DatabaseTable", DataFrame]],
    ) -> None:
        """Atomically overwrite several tables in the same database.

        Executors write to each table's ``<name>_incoming`` staging table while the old rows stay
        readable. A single transaction then replaces the contents of all target tables.
        """
        if not replacements:
            return
        tables = [table for table, _ in replacements]
        if len({table.url for table in tables}) > 1:
            raise ValueError("tables that change together must be in one database")
        for table, df in replacements:
            table.ensure()
            table._incoming.replace(df)
        with tables[0]._connection() as (connection, _):
            for table in tables:
                connection.createStatement().executeUpdate(
                    f"DELETE FROM {table.table.name}"
                )
                table._insert_incoming(connection)
            connection.commit()
        for table, df in replacements:
            table._incoming.refill(df.limit(0))

    def replace(self, df: DataFrame, max_attempts: int = 2) -> None:
        """Overwrite the table with ``df``, preserving its definition, indexes and grants.

        If an executor is lost just after committing, its rows are inserted twice, so the row count
        is verified and the load is retried on a mismatch. The table is incomplete during the load;
        ``replace_together`` avoids that at the cost of a second copy.
        """
        with staging(self.spark) as stage:
            validated_df = stage(conform_schema(df, self.table.schema))
            expected_count = validated_df.count()
            self.ensure()
            for _ in range(max_attempts):
                self.refill(validated_df)
                if self.count() == expected_count:
                    return
        raise RuntimeError(
            f"{self.table.name} does not hold the {expected_count} rows written to it"
        )

    def refill(self, df: DataFrame) -> None:
        """Truncate the table and insert ``df``, using one transaction per partition."""
        self._writer(df).option("truncate", True).mode("overwrite").save()

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return self._ask("COUNT(*) AS n")[0]

    def read(self, split_by: str | None = None) -> DataFrame:
        """Read the table. Filters and projections on the result are pushed down to the database.

        Set ``split_by`` to a numeric or date column to read range partitions in parallel.
        """
        reader = self._reader().option("dbtable", self.table.name)
        if split_by is not None:
            column = self._quoted(self.table.schema[split_by].name)
            lower_bound, upper_bound = self._ask(
                f"MIN({column}) AS low, MAX({column}) AS high"
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                )
        return conform_schema(reader.load(), varchar_to_string(self.table.schema))

    @property
    def _incoming(self) -> "DatabaseTable":
        return replace(
            self, table=Table(f"{self.table.name}_incoming", self.table.schema)
        )

    def _insert_incoming(self, connection: JavaObject) -> None:
        column_list = ", ".join(map(self._quoted, self.table.schema.names))
        select_sql = f"SELECT {column_list} FROM {self._incoming.table.name}"
        insert_sql = f"INSERT INTO {self.table.name} ({column_list}) {select_sql}"
        connection.createStatement().executeUpdate(insert_sql)

    @property
    def _loads(self) -> "DatabaseTable":
        return replace(
            self, table=Table(f"{self.table.name}_loads", columns(load_id=TEXT))
        )

    @property
    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _jdbc_class(self, name: str) -> JavaObject:
        return getattr(
            self.spark._jvm, f"org.apache.spark.sql.execution.datasources.jdbc.{name}"
        )

    @contextmanager
    def _connection(self) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Yield a Spark-configured connection and its options; roll back any uncommitted work."""
        settings = {"url": self.url, "dbtable": self.table.name, **self.options}
        scala_map = self.spark._jvm.PythonUtils.toScalaMap(
            {k: str(v) for k, v in settings.items()}
        )
        options = self._jdbc_class("JdbcOptionsInWrite")(scala_map)
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection, options
        finally:
            connection.rollback()
            connection.close()

    def _quoted(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def _ask(self, aggregates: str) -> tuple:
        query = f"SELECT {aggregates} FROM {self.table.name}"
        return tuple(self._reader().option("query", query).load().first())

    def _reader(self) -> DataFrameReader:
        defaults = {"url": self.url, "preferTimestampNTZ": True, "fetchsize": 10_000}
        return self.spark.read.format("jdbc").options(**{**defaults, **self.options})

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        defaults = {
            "url": self.url,
            "dbtable": self.table.name,
            "numPartitions": self.connections,
            "batchsize": 10_000,
        }
        varchar_fields = [
            f for f in self.table.schema if isinstance(f.dataType, VarcharType)
        ]
        # Spark binds null strings as CLOBs on Derby, which rejects them for VARCHAR columns.
        if varchar_fields and not self.url.startswith("jdbc:derby:"):
            column_defs = (
                f"{f.name} {f.dataType.simpleString()}" for f in varchar_fields
            )
            defaults["createTableColumnTypes"] = ", ".join(column_defs)
        writer = conform_schema(df, self.table.schema).write.format("jdbc")
        return writer.options(**{**defaults, **self.options})
