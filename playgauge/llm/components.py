"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from playgauge.llm.corpus import join_large_table, store
from playgauge.sources.scratch import release_tables


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``raw_edges`` has two columns of the same orderable type. In each iteration, a node takes its smallest neighbour
    as its parent, its other edges are rewired to their endpoints' parents, and it shortcuts to its grandparent (Liu
    and Tarjan, 2019). Even a long path becomes a star in a few iterations, and no task has to hold a whole component.
    """
    edges = store(_canonicalize_edges(raw_edges.toDF("one", "other")))
    while True:
        parents = store(edges.groupBy("node").agg(F.min("lower").alias("root")))
        with_node_parent = join_large_table(edges, parents, "node")
        with_both_parents = join_large_table(
            with_node_parent, parents.toDF("lower", "above"), "lower", "left"
        )
        is_parent_edge = col("lower") == col("root")
        rewired = with_both_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("root")).alias("one"),
            coalesce("above", "lower").alias("other"),
            (~is_parent_edge | col("above").isNotNull()).alias("changed"),
        )
        prev_edges = edges
        edges = store(_canonicalize_edges(rewired))
        release_tables(prev_edges)
        if edges.where("changed").isEmpty():
            release_tables(edges)
            return parents
        release_tables(parents)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.withColumns(
        {"node": greatest("one", "other"), "lower": least("one", "other")}
    )
    return ordered.where("node != lower").drop("one", "other").distinct()
