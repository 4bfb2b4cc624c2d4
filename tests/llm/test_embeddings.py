from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import lit

from starload.llm.cover_tree import CoverTree, find_pairs_within_distance
from starload.llm.embeddings import embedding_components
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.llm.graphs import compute_degrees_and_components
from tests.support.results import sort_rows, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_unit_vectors(seed, count, dim):
    points = np.random.default_rng(seed).normal(size=(count, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force(rows):
    def normalize(vector):
        is_valid = (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )
        return [value / math.hypot(*vector) for value in vector] if is_valid else []

    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = [normalize(vector) for _, vector in rows]

    def has_edge(i, j):
        return (
            len(unit_vectors[i]) == len(unit_vectors[j])
            and math.sumprod(unit_vectors[i], unit_vectors[j]) >= 0.95
        )

    results = zip(ids, compute_degrees_and_components(ids, has_edge), strict=True)
    return sort_rows(
        (vec_id, n_links, component, vec_id == component)
        for vec_id, (n_links, component) in results
    )


def test_each_point_has_one_leaf_within_all_ancestor_radii():
    tree = CoverTree(generate_unit_vectors(1, 400, 3), finest=0.05)

    def collect_leaves(node):
        leaves = (
            [leaf for child in tree.children[node] for leaf in collect_leaves(child)]
            if node in tree.children
            else [node]
        )
        assert (
            np.linalg.norm(tree.points[leaves] - tree.centres[node], axis=1).max()
            <= tree.radii[node] + 1e-7
        )
        return leaves

    assert sorted(collect_leaves(tree.root)) == list(range(400))
    assert tree.radii[tree.children[tree.root]].max() <= 1


def test_dual_tree_traversal_finds_each_pair_within_distance_once():
    left = generate_unit_vectors(2, 300, 4)
    right = np.repeat(generate_unit_vectors(3, 200, 4), 2, axis=0)
    batches = find_pairs_within_distance(
        CoverTree(left, 0.1), CoverTree(right, 0.1), 0.3
    )
    expected = np.argwhere(
        np.linalg.norm(left[:, None] - right, axis=2) <= 0.3
    ).tolist()
    assert (
        sorted(list(pair) for batch in batches for pair in zip(*batch, strict=True))
        == expected
    )


def test_components_match_brute_force_across_cells_and_tiles(spark):
    rng = np.random.default_rng(4)
    scattered = generate_unit_vectors(5, 400, 5) * rng.uniform(0.1, 9, (400, 1))
    clustered = 1 + rng.normal(0, 0.2, (200, 5))
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1.0, None, 1, 1, 1],
        [math.nan] * 5,
        [math.inf] * 5,
    ]
    edge_cases += [[1e300] * 5, [1e-300] * 5]
    vectors = [
        *scattered.tolist(),
        *clustered.tolist(),
        *[[1.0] * 5] * 50,
        [1.0, 1.0],
        [2.0, 2.1],
        [1.0, -1.0],
        *edge_cases,
    ]
    vectors = [
        vector and [None if value is None else float(value) for value in vector]
        for vector in vectors
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    rows += [rows[0], (rows[1][0], [1.0] * 5), (None, [1.0] * 5)]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0))
    )
    assert collect_tuples(
        embedding_components(embeddings_df, cell_vectors=20)
    ) == brute_force(rows)


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (2, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (3, [19.0, -6.0, -1.0, -1.0, -1.000001]),
    ]
    result_df = embedding_components(spark.createDataFrame(rows, SCHEMA))
    assert collect_tuples(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_empty_result(spark):
    assert embedding_components(spark.createDataFrame([], SCHEMA)).isEmpty()
