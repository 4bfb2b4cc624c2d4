"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain converges in a number of
steps logarithmic in its length, and a node's neighbours are never collected into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
)

from starload.operators.joins import join_lookup
from starload.scratch import Iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``parent``, the minimum node in its component.

    The minimum node itself has no output row.
    """
    src_column, dst_column = edges.columns
    state = Iteration()
    parent_edges = state.advance(
        _to_parent_edges(
            edges.select(
                greatest(src_column, dst_column), least(src_column, dst_column)
            )
        )
    )
    while not _is_star_forest(parent_edges):
        parent_edges = state.advance(_large_star(parent_edges))
        parent_edges = state.advance(_small_star(parent_edges))
    return parent_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    joined_edges = join_lookup(edges, min_parents, ["parent"], spread_by="node")
    return joined_edges.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined_edges = join_lookup(edges, min_parents, ["node"], spread_by="parent")
    return _to_parent_edges(joined_edges.select("parent", "lowest").union(min_parents))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), count_if(col("side") == 0).alias("parents")
    )
    return degrees.filter("parents > 0 AND links > 1").isEmpty()


def _to_parent_edges(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("node", "parent").filter(col("node") > col("parent")).distinct()
