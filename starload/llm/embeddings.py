"""Exact near-duplicate detection on embeddings using cover trees.

The top level of the tree is distributed across the cluster. Each vector is assigned to the cell of its nearest pivot
(its *primary* cell) and *replicated* to every other cell whose boundary is within half the distance threshold. If two
linked vectors are in different cells, at least one is that close to the boundary between them, so no pair is missed.
Large cells are split into tiles. Each task joins a cover tree over a tile of primary vectors (the *build* side) with
cover trees over a tile of the cell's primary and replicated vectors (the *probe* side).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from starload.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from starload.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    find_pairs_within_distance,
    distance_to_cosine,
    cosine_to_distance,
)
from starload.llm.links import (
    LINK_SUMMARY_SCHEMA,
    Pairs,
    deduplicate_by_digest,
    label_components,
    shuffles_released,
    summarize_links,
)
from starload.operators.joins import join_lookup, spread
from starload.scratch import staged

MIN_COSINE = 0.95
CELL_VECTORS = 2048
MAX_PIVOTS = 2**14
MAX_PIVOT_VALUES = 2**23

_VECTORS_PER_STEP = 512
_PROBE_TO_BUILD_RATIO = 8


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_vectors: int = CELL_VECTORS,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``min_cosine``.

    Returns, for each input row, ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether the two ids are equal). One pivot is sampled per
    ``cell_vectors`` vectors, capped at ``MAX_PIVOTS`` pivots and ``MAX_PIVOT_VALUES`` total elements. The choice of
    pivots affects performance only, never the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are pairs
    with different dimensions. A row with a null id has no links, has a null component and is kept. Rows that share an
    id are treated as separate vectors. Other columns are ignored, and empty input produces an empty result.
    """
    distance = cosine_to_distance(min_cosine)
    rows = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        "embedding",
        _vector_digest().alias("digest"),
    )
    with shuffles_released(rows.sparkSession), staged(
        deduplicate_by_digest(rows, "embedding")
    ) as nodes:
        pivots = _sample_pivots(nodes, cell_vectors, distance)
        assign_cells_udf = arrow_udf(
            lambda vectors: _assign_cells(vectors, pivots, distance), "array<int>"
        )
        with staged(
            nodes.withColumns(
                {"cells": assign_cells_udf("embedding"), "length": size("embedding")}
            )
        ) as assigned_nodes:
            group_keys = ["length", "cell", "resident_tile", "comer_tile"]
            tile_pairs = spread(
                _build_tile_pairs(assigned_nodes, cell_vectors), *group_keys
            ).groupBy(*group_keys)
            link_summaries = tile_pairs.applyInArrow(
                lambda group: summarize_links(group, _links(group, min_cosine)),
                LINK_SUMMARY_SCHEMA,
            )
            labelled = label_components(rows.drop("embedding"), nodes, link_summaries)
    is_representative = col("id").eqNullSafe(col("component_id"))
    return labelled.select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null if the row has a null id or an invalid vector."""
    is_valid = (
        col("vec_id").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < float("inf"))
        & exists("embedding", lambda value: value != 0)
    )
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), "embedding")), 16, "0") for seed in range(2)
    )
    return when(is_valid, unhex(concat(*hex_hashes)))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two to avoid overflow and underflow when squared."""
    values = np.asarray(
        pc.list_flatten(vectors).cast(pa.float64(), safe=False)
    ).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sample_pivots(nodes: DataFrame, cell_vectors: int, distance: float) -> np.ndarray:
    """Sample unit-length pivots of the most common dimension, no two of which are within ``distance``."""
    dim_counts = nodes.groupBy(size("embedding").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    sample_size = min(
        ceil(n_vectors / cell_vectors), MAX_PIVOTS, MAX_PIVOT_VALUES // dim
    )
    if sample_size < 2:
        return np.empty((0, dim))
    sample_key = pmod(xxhash64("node"), lit(n_vectors))
    sample = (
        nodes.filter((size("embedding") == dim) & (sample_key < 2 * sample_size + 32))
        .orderBy(sample_key, "node")
        .limit(sample_size)
    )
    pivots = _l2_normalize(
        _to_scaled_matrix(sample.select("embedding").toArrow()["embedding"])
    )
    n_selected = 0
    for candidate in pivots:
        if (
            pivots[:n_selected] @ candidate
            < distance_to_cosine(distance + ROUNDING_TOLERANCE**0.5)
        ).all():
            pivots[n_selected], n_selected = candidate, n_selected + 1
    return pivots[:n_selected]


def _assign_cells(vectors: pa.Array, pivots: np.ndarray, distance: float) -> pa.Array:
    """Return each vector's primary cell, then its replica cells. Vectors of other dimensions get only cell 0."""
    primary_cells = np.zeros(len(vectors), np.int64)
    replica_rows = []
    replica_cells = []
    eligible_rows = np.flatnonzero(
        (pc.list_value_length(vectors).to_numpy() == pivots.shape[1])
        & (len(pivots) > 1)
    )
    for start in range(0, len(eligible_rows), _VECTORS_PER_STEP):
        batch = eligible_rows[start : start + _VECTORS_PER_STEP]
        cosines = _l2_normalize(_to_scaled_matrix(vectors.take(batch))) @ pivots.T
        primary_cells[batch] = nearest_pivots = cosines.argmax(axis=1)
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * pivots[nearest_pivots] @ pivots.T, 0)
        )
        near_boundary = cosines.max(
            axis=1, keepdims=True
        ) - cosines <= pivot_distances * (distance / 2 + ROUNDING_TOLERANCE)
        near_boundary[np.arange(len(batch)), nearest_pivots] = False
        row, cell = near_boundary.nonzero()
        replica_rows.append(batch[row])
        replica_cells.append(cell)
    vector_indices = np.concatenate([np.arange(len(vectors)), *replica_rows])
    cells = np.concatenate([primary_cells, *replica_cells])
    offsets = lengths_to_offsets(np.bincount(vector_indices)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, cells[np.argsort(vector_indices, kind="stable")].astype(np.int32)
    )


def _build_tile_pairs(assigned_nodes: DataFrame, cell_vectors: int) -> DataFrame:
    """Pair each of a cell's build tiles (primary vectors) with each probe tile (primary and replicated vectors)."""
    entries = assigned_nodes.select("*", posexplode("cells").alias("rank", "cell"))
    tile_counts = entries.groupBy("length", "cell").agg(
        F.ceil(count_if(col("rank") == 0) / (1.5 * cell_vectors)).alias(
            "resident_tiles"
        ),
        F.ceil(count("*") / (_PROBE_TO_BUILD_RATIO * cell_vectors)).alias(
            "comer_tiles"
        ),
    )
    join_sides = when(col("rank") == 0, array(lit(False), lit(True))).otherwise(
        array(lit(False))
    )
    is_build = col("resides")
    tile_hash = xxhash64("node", "cell")
    other_tile = col("other_tile")
    n_other_tiles = when(is_build, col("comer_tiles")).otherwise(col("resident_tiles"))
    return (
        join_lookup(
            entries, tile_counts, ["length", "cell"], spread_by="node", narrow=True
        )
        .withColumn("resides", explode(join_sides))
        .withColumn("other_tile", explode(sequence(lit(0), n_other_tiles - 1)))
        .select(
            *("node", "copies", "embedding", "length", "cell", "resides"),
            when(is_build, col("cells"))
            .otherwise(F.slice("cells", 1, 1))
            .alias("cells"),
            when(is_build, pmod(tile_hash, "resident_tiles"))
            .otherwise(other_tile)
            .alias("resident_tile"),
            when(is_build, other_tile)
            .otherwise(pmod(tile_hash, "comer_tiles"))
            .alias("comer_tile"),
        )
    )


def _links(group: pa.Table, min_cosine: float) -> Iterator[Pairs]:
    """Yield the links between one task's probe and build rows, excluding those reported by another task."""
    is_build = group["resides"].to_numpy()
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(~is_build)
    if not len(build_rows):
        return
    vectors = _to_scaled_matrix(group["embedding"])
    distance = cosine_to_distance(min_cosine)
    norms = np.linalg.norm(vectors, axis=1)
    min_scale = distance / 2 + ROUNDING_TOLERANCE
    tree = CoverTree(_l2_normalize(vectors[build_rows]), min_scale)
    deduplicator = _PairDeduplicator(group)
    for start in range(0, len(probe_rows), _VECTORS_PER_STEP):
        batch = probe_rows[start : start + _VECTORS_PER_STEP]
        for left, right in find_pairs_within_distance(
            CoverTree(_l2_normalize(vectors[batch]), min_scale), tree, distance
        ):
            left, right = deduplicator.reported_here(batch[left], build_rows[right])
            (unique_left, rows), (unique_right, columns) = (
                np.unique(side, return_inverse=True) for side in (left, right)
            )
            is_linked = (vectors[unique_left] @ vectors[unique_right].T)[
                rows, columns
            ] / (norms[left] * norms[right]) >= min_cosine
            yield left[is_linked], right[is_linked]


class _PairDeduplicator:
    """Deduplicates pairs that can be found twice, once with each vector on the probe side."""

    def __init__(self, group: pa.Table) -> None:
        cells = group["cells"].combine_chunks()
        flat_cells = cells.flatten().to_numpy()
        lengths = cells.value_lengths().to_numpy()
        self._cell = group["cell"][0].as_py()
        self._homes = flat_cells[lengths_to_offsets(lengths)[:-1]]
        self._visits = lengths_to_parent_indices(lengths) * MAX_PIVOTS + flat_cells
        self._ranks = np.asarray(
            pc.rank(pc.struct_field(group["node"], "digest"), tiebreaker="dense")
        )

    def reported_here(self, probe_rows: np.ndarray, build_rows: np.ndarray) -> Pairs:
        """Return the pairs that this task should report.

        Pairs with the same primary cell are reported in digest order. Vectors replicated to each other's primary
        cells are reported in the cell with the lower id.
        """
        primary_cells = self._homes[probe_rows]
        should_report = (primary_cells != self._cell) | (
            self._ranks[probe_rows] < self._ranks[build_rows]
        )
        if (in_lower_cell := primary_cells < self._cell).any():
            should_report[in_lower_cell] = ~np.isin(
                build_rows[in_lower_cell] * MAX_PIVOTS + primary_cells[in_lower_cell],
                self._visits,
            )
        return probe_rows[should_report], build_rows[should_report]
