"""Connected components of an edge list, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from roomtide.functions.columns import alias_columns
from roomtide.operators.lookups import lookup_join
from roomtide.storage.scratch import Stage


def connected_components(edge_list: DataFrame, stage: Stage) -> DataFrame:
    """Label each ``doc_id`` in a two-column edge list with its ``component``.

    A component is identified by its smallest id, which gets no row of its own. In each iteration a
    vertex's parent is its smallest neighbour. The vertex then points to its grandparent, and its
    other edges are rewired to the parents of their endpoints, so paths shrink geometrically.
    Adjacency lists are never collected, and each iteration is materialized to truncate the lineage.
    """
    edges = _orient_edges(edge_list.toDF("high", "low"))
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        with_parents = lookup_join(
            edges, parents.toDF("high", "parent"), ["high"], "inner"
        )
        with_parents = lookup_join(
            with_parents, parents.toDF("low", "above_low"), ["low"]
        )
        is_parent_edge = col("low") == col("parent")
        rewired = with_parents.select(
            *alias_columns(
                high=when(is_parent_edge, col("high")).otherwise(col("parent")),
                low=coalesce("above_low", "low"),
                moved=~is_parent_edge | col("above_low").isNotNull(),
            )
        )
        next_edges = stage(
            _orient_edges(rewired)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.toDF("doc_id", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"high": greatest("high", "low"), "low": least("high", "low")}
    return edges.filter(col("high") != col("low")).withColumns(endpoints)
