"""Iterative graph algorithms. The iteration count is logarithmic in path length, and each iteration is materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from nestegg.operators.frames import alias_columns, union_by_name
from nestegg.operators.joins import lookup_join
from nestegg.session import materialize, materialize_if_large


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column edge list ``pairs`` with its ``component``, the smallest connected node.

    The smallest node of each component is omitted. Uses the alternating large-star/small-star algorithm
    from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    src, dst = map(col, pairs.columns)
    edges = pairs.filter(src != dst).select(
        *alias_columns(high=greatest(src, dst), low=least(src, dst))
    )
    while not _is_star_forest(edges := materialize(edges.distinct(), "edges")):
        edges = _small_star(materialize_if_large(_large_star(edges), "edges"))
    return edges.toDF("node", "component")


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and depth (``steps``) of each ``node`` in a forest of (node, parent) edges.

    Roots have no parent edge and are omitted. Pointer jumping doubles the distance covered on each iteration.
    """
    pending_paths = edges.toDF("node", "root").withColumns(
        {"steps": lit(1), "arrived": lit(False)}
    )
    resolved_dfs = [pending_paths.limit(0)]
    while not pending_paths.isEmpty():
        next_hops = union_by_name([pending_paths, *resolved_dfs]).toDF(
            "root", "next_root", "more_steps", "next_arrived"
        )
        extended_paths = lookup_join(pending_paths, next_hops, "root").select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("steps") + coalesce("more_steps", lit(0))).alias("steps"),
            coalesce("next_arrived", lit(True)).alias("arrived"),
        )
        extended_paths = materialize(extended_paths, "paths")
        resolved_dfs.append(extended_paths.filter("arrived"))
        pending_paths = extended_paths.filter(~col("arrived"))
    return union_by_name(resolved_dfs).drop("arrived")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return lookup_join(edges, _get_min_neighbours(edges), "high").select(
        *alias_columns(high=new_high, low=col("lowest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(degree=count("*"), lower_neighbours=F.sum("is_high"))
    )
    return degrees.filter((col("lower_neighbours") > 0) & (col("degree") > 1)).isEmpty()
