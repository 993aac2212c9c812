"""Nested document tables with schema inference and schema evolution.

Each load is a Parquet folder written with the schema known at the time. A ledger stores the
profiles, and older loads are converted to the latest schema on read, so no data is rewritten.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from roomtide.functions import json_values
from roomtide.functions.columns import alias_columns
from roomtide.functions.python import map_documents
from roomtide.functions.xml import xml_to_json
from roomtide.operators.inference import MAX_COLUMNS, Profile, Shape, profile_documents
from roomtide.operators.shaping import (
    with_columns_once,
    repartition_small_input,
    union_all,
)
from roomtide.schemas import BIGINT, BOOLEAN, INT, TEXT, columns
from roomtide.storage.folders import Ledger
from roomtide.storage.scratch import cached
from roomtide.storage.warehouse import Warehouse


@dataclass(frozen=True)
class InferredTable:
    """A table with one row per document: ``doc_id``, ``pos``, a nested ``record`` and ``overflow``.

    A document whose root is an array produces one row per element. A malformed document produces
    one row with a null ``pos`` and its raw text in ``malformed``.
    """

    warehouse: Warehouse
    name: str
    max_columns: int = MAX_COLUMNS

    def load_json(self, documents: DataFrame) -> None:
        """Append JSON documents (``doc_id``, ``body``), widening the schema as needed."""
        json_df = repartition_small_input(documents, "doc_id").select(
            "doc_id", *alias_columns(json="body")
        )
        with cached(json_df) as cached_df:
            self._load(cached_df.withColumn("body", col("json")))

    def load_xml(self, documents: DataFrame) -> None:
        """Convert XML documents with ``xml_to_json`` and append them, widening the schema as needed."""
        json_df = with_columns_once(
            repartition_small_input(documents, "doc_id"), json=xml_to_json("body")
        )
        malformed_body = when(col("json").isNull(), col("body")).alias("body")
        with cached(json_df.select("doc_id", "json", malformed_body)) as cached_df:
            self._load(cached_df)

    def read(self) -> DataFrame:
        """Read all loads in the latest schema, adding a 1-based ``load_no``."""
        loads = [
            (entry["folder"], Shape.of(_profile_from_metadata(entry)))
            for entry in self._loads.records()
        ]
        if not loads:
            raise LookupError(f"nothing has been loaded into {self.name}")
        dfs, (_, latest_shape) = [], loads[-1]
        for load_no, (folder, shape) in enumerate(loads, start=1):
            schema = columns(
                columns(doc_id=BIGINT, pos=INT), _row_schema(shape), malformed=TEXT
            )
            df = self.warehouse.spark.read.schema(schema).parquet(self._path(folder))
            widened = latest_shape.widen_item(col("record"), shape)
            dfs.append(df.withColumns({"record": widened, "load_no": lit(load_no)}))
        return union_all(dfs)

    def describe(self) -> DataFrame:
        """Return the JSON type, counts and first load of each populated leaf path in ``record``."""
        shape = Shape.of(_profile_from_metadata(self._loads.last()))
        paths, dtypes, values = zip(
            *shape.leaves(array("record"), "record"), strict=True
        )
        json_types = [
            {TEXT: "string", BOOLEAN: "boolean"}.get(dtype, "number")
            for dtype in dtypes
        ]
        return (
            self.read()
            .select("load_no", posexplode(array(*map(size, values))).alias("leaf", "n"))
            .filter(col("n") > 0)
            .groupBy("leaf")
            .agg(
                *alias_columns(
                    n_values=F.sum("n"),
                    n_records=count("*"),
                    first_load=F.min("load_no"),
                )
            )
            .select(
                *alias_columns(
                    path=lit([*paths])[col("leaf")],
                    json_type=lit(json_types)[col("leaf")],
                ),
                *("n_values", "n_records", "first_load"),
            )
        )

    @property
    def _loads(self) -> Ledger:
        return self.warehouse.ledger(f"inferred/{self.name}")

    def _path(self, folder: str) -> str:
        return (self.warehouse.root / self.name / folder).path

    def _load(self, documents: DataFrame) -> None:
        previous_profile = _profile_from_metadata(self._loads.last())
        profile = profile_documents(
            documents, "json", previous_profile, self.max_columns
        )
        shape = Shape.of(profile)

        def parse_rows(text: str) -> list[tuple] | None:
            if (root := json_values.parse(text)) is json_values.ABSENT:
                return None
            items = [
                (item, {}) for item in (root if isinstance(root, list) else [root])
            ]
            return [
                (shape.convert_item(item, (), overflow), [*overflow.items()])
                for item, overflow in items
            ]

        parsed_rows = map_documents(parse_rows, ArrayType(_row_schema(shape)), "json")
        exploded = with_columns_once(documents, rows=parsed_rows).select(
            "doc_id",
            posexplode_outer("rows").alias("pos", "row"),
            when(col("rows").isNull(), col("body")).alias("malformed"),
        )
        folder = f"load-{uuid4().hex}"
        exploded.select("doc_id", "pos", "row.*", "malformed").write.parquet(
            self._path(folder)
        )
        self._loads.append({"folder": folder, "profile": sorted(profile)})


def _row_schema(shape: Shape) -> StructType:
    return columns(record=shape.item_type, overflow=MapType(TEXT, TEXT))


def _profile_from_metadata(metadata: dict | None) -> Profile:
    return (
        {(tuple(path), kind) for path, kind in metadata["profile"]}
        if metadata
        else set()
    )
