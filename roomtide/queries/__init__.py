"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that persist tables write them
to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, a ``<QUERY>_SQL`` constant next to it holds the reference
DuckDB SQL, over views named after the input tables. The tests compare each query with its SQL.
"""
