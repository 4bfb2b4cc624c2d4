"""Aggregate task-local links into per-row link counts and connected components, without materializing all pairs.

Exact duplicates are first collapsed into one *node*. A task that finds links between nodes emits only two values per
node: the number of rows it is linked to in that task, and the *root* (minimum node) of its local component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    lit,
    size,
    struct,
)

from starload.operators.components import connected_components
from starload.operators.joins import join_lookup
from starload.scratch import materialize, staged

Pairs = tuple[np.ndarray, np.ndarray]

LINK_SUMMARY_SCHEMA = "node struct<id: bigint, digest: binary>, n_links bigint, root struct<id: bigint, digest: binary>"

_BRIDGES_PER_TASK = 100_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within a ``with`` block, so each write's shuffle files are deleted when it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def deduplicate_by_digest(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with its minimum ``id``, row count (``copies``) and payload."""
    payload_aggs = (first(name, ignorenulls=True).alias(name) for name in payload_cols)
    return (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"), *payload_aggs)
        .select(struct("id", "digest").alias("node"), "copies", *payload_cols)
    )


def summarize_links(members: pa.Table, links: Iterable[Pairs]) -> pa.Table:
    """Aggregate links between rows of ``members`` into at most one ``LINK_SUMMARY_SCHEMA`` row per member."""
    nodes = members["node"].combine_chunks()
    copies = members["copies"].to_numpy()
    n_links = np.zeros(len(members), np.int64)
    union_find = _UnionFind(nodes)
    for left, right in links:
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.connect(left, right)
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": nodes.take(linked),
            "n_links": n_links[linked],
            "root": union_find.roots(linked),
        }
    )


def label_components(
    df: DataFrame, nodes: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``df`` and drop ``digest``. Rows with a null digest are singletons."""
    duplicate_links = nodes.select("node", (col("copies") - 1).alias("n_links"))
    bridge_metrics = Observation()
    summary = (
        link_summaries.unionByName(duplicate_links, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"), collect_set("root").alias("roots"))
        .withColumn("lowest", coalesce(array_min("roots"), "node"))
    )
    with staged(
        summary.observe(bridge_metrics, count_if(size("roots") > 1).alias("count"))
    ) as summary:
        if bridge_metrics.get["count"]:
            summary = _merge_local_components(summary, bridge_metrics.get["count"])
        labels = summary.select(
            "node.digest", "n_links", col("lowest.id").alias("component_id")
        )
        null_digest_rows = df.filter("digest IS NULL").withColumns(
            {"n_links": lit(0), "component_id": col("id")}
        )
        labelled_rows = join_lookup(
            df.filter("digest IS NOT NULL"),
            labels,
            ["digest"],
            spread_by="id",
            narrow=True,
        )
        return materialize(labelled_rows.unionByName(null_digest_rows).drop("digest"))


def _merge_local_components(summary: DataFrame, n_bridges: int) -> DataFrame:
    """Merge local components that share a node (a *bridge*), iterating only over the much smaller graph of roots."""
    edges = (
        summary.filter(size("roots") > 1)
        .select(explode("roots").alias("node"), "lowest")
        .distinct()
    )
    star_edges = edges.coalesce(ceil(n_bridges / _BRIDGES_PER_TASK)).mapInArrow(
        _contract_edges, edges.schema
    )
    parents = connected_components(star_edges).toDF("lowest", "parent")
    joined = join_lookup(summary, parents, ["lowest"], spread_by="node")
    return joined.withColumn("lowest", coalesce("parent", "lowest"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with star graphs of the same connectivity, to reduce the number of iterations."""
    for edges in batches:
        endpoints = pa.concat_arrays(edges.columns)
        union_find = _UnionFind(endpoints)
        indices = np.arange(len(endpoints))
        union_find.connect(*np.split(indices, 2))
        yield pa.record_batch(
            [endpoints, union_find.roots(indices)], edges.column_names
        )


class _UnionFind:
    """Vectorized union-find over an array of nodes. Each component's root is its minimum node."""

    def __init__(self, nodes: pa.StructArray) -> None:
        id_ranks, digest_ranks = (
            pc.rank(field, tiebreaker="dense").to_numpy() for field in nodes.flatten()
        )
        _, unique_indices, self._ranks = np.unique(
            id_ranks * (len(nodes) + 1) + digest_ranks,
            return_index=True,
            return_inverse=True,
        )
        self._nodes = nodes.take(unique_indices)
        self._roots = np.arange(len(unique_indices))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._ranks[left]
        right = self._ranks[right]
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
        self._roots = roots

    def roots(self, indices: np.ndarray) -> pa.StructArray:
        return self._nodes.take(self._roots[self._ranks[indices]])
