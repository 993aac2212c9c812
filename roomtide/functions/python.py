"""Single entry point for processing documents with Python UDFs."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roomtide.functions.columns import ColumnOrName


def map_documents(
    func: Callable[[str], Any], return_type: DataType, col: ColumnOrName
) -> Column:
    """Apply ``func`` to every non-null string in a column, one Arrow batch at a time."""
    arrow_type = to_arrow_type(return_type)

    def read_documents(batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if doc is None else func(doc) for doc in batch.to_pylist()],
            arrow_type,
        )

    return arrow_udf(read_documents, return_type)(col)
