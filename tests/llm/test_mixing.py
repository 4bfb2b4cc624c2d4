from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm.mixing import SmoothedTarget, mix_documents, rake, sample_mixture
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
)
from tests.support.results import collect_tuples, values
from tests.support.sessions import NO_BROADCAST_CONF, configured


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one source has half the rows and language is correlated with source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "greatest(id % 6 - 2, 0) AS source",
        "CASE WHEN id % 6 < 3 AND id % 5 > 0 OR id % 7 < 2 THEN 'en' END AS lang",
        "int(id % 11 < 4) AS topic",
        "id % 13 + 1 AS size",
    )


def compute_weighted_shares(df, group_col, weight_col):
    totals = dict(collect_tuples(df.groupBy(group_col).agg(F.sum(weight_col))))
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_weights_match_reference_raking_and_sample_meets_target_marginals(skewed):
    targets = {
        "source": SmoothedTarget(0.0),
        "lang": {"en": 3, None: 2, "absent": 9},
        "topic": {0: 1, 1: 1},
    }
    cells_df = rake(skewed, targets, "size", keep_share=0.2, tolerance=0.001)

    cell_rows = sorted(
        (row.cell.source, row.cell.lang is None, row.cell.topic, *row[1:])
        for row in cells_df.collect()
    )
    tokens, probabilities = np.array(cell_rows)[:, 3:].T.reshape(2, 4, 2, 2)
    fitted = tokens / tokens.sum()
    marginals = {(1, 2): 0.25, (0, 2): np.array([[[0.6], [0.4]]]), (0, 1): 0.5}
    for _ in range(50):
        for sum_axes, marginal in marginals.items():
            fitted = fitted * marginal / fitted.sum(axis=sum_axes, keepdims=True)
    assert probabilities == pytest.approx(
        0.2 * tokens.sum() * fitted / tokens, rel=0.01
    )

    sample_df = sample_mixture(skewed, cells_df)
    assert compute_weighted_shares(sample_df, "source", "size") == pytest.approx(
        dict.fromkeys(range(4), 0.25), abs=0.02
    )
    assert compute_weighted_shares(sample_df, "lang", "size") == pytest.approx(
        {"en": 0.6, None: 0.4}, abs=0.02
    )
    assert compute_weighted_shares(sample_df, "topic", "size") == pytest.approx(
        {0: 0.5, 1: 0.5}, abs=0.02
    )
    sampled_ids = values(sample_df, "doc_id")
    assert values(sample_mixture(skewed, cells_df, seed=1), "doc_id") != sampled_ids
    with configured(NO_BROADCAST_CONF):
        assert (
            values(sample_mixture(skewed.repartition(3), cells_df), "doc_id")
            == sampled_ids
        )


def test_fully_samples_underrepresented_source_and_drops_unlisted_sources(skewed):
    cells_df = rake(skewed, {"source": {0: 1, 1: 1}}, "size", keep_share=0.5)
    assert dict(
        collect_tuples(cells_df, "cell.source", "probability")
    ) == pytest.approx({0: 0.5, 1: 1, 2: 0, 3: 0}, abs=0.01)


def test_preserves_edge_case_rows_and_input_columns():
    rows = make_edge_case_documents()
    with configured(NO_BROADCAST_CONF):
        mixed_df = mix_documents(
            documents(rows),
            {"source": SmoothedTarget(1.0), "lang": SmoothedTarget(1.0)},
            keep_share=1.0,
        )
        expected = Counter(
            (doc_id, len((text or "").encode().split())) for doc_id, text in rows
        )
        assert Counter(collect_tuples(mixed_df, "doc_id", "n_tokens")) == expected
        assert collect_tuples(
            mixed_df.select(*CONFLICTING_COLUMN_NAMES).distinct()
        ) == [("mine",) * len(CONFLICTING_COLUMN_NAMES)]


def test_rows_with_null_ids_are_sampled_independently():
    docs_df = documents((None, f"text {i}") for i in range(1000))
    assert (
        440
        < mix_documents(
            docs_df, {"source": SmoothedTarget(1.0)}, keep_share=0.5
        ).count()
        < 560
    )


def test_empty_input_returns_empty_sample():
    assert mix_documents(documents([])).isEmpty()
