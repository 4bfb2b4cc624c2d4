from __future__ import annotations

from random import Random

import numpy as np
import pytest

from starload.llm.attention import GatedAttentionNetwork
from starload.llm.quality import encode_passages, score_quality, train_quality_model
from starload.llm.queries import quality_scores, read_corpus_table
from starload.llm.texts import Texts
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support.results import collect_tuples, values

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = GatedAttentionNetwork(3)
    network.weights["output"] = rng.normal(size=len(network.weights["output"]))
    instances = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        scores = network.forward(instances, offsets).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradients(instances, offsets, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_attention_identifies_low_quality_passage_from_document_labels(spark):
    rng = Random(2)

    def make_text(spam_idx):
        return " ".join(
            "BUY!!! " * 64 if i == spam_idx else generate_text(rng, 64)
            for i in range(8)
        )

    rows = [
        (doc_id, make_text(None if doc_id % 2 else rng.randrange(8)))
        for doc_id in range(80)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(80)),
        (0, 0),
        (1, None),
        (None, 1),
        (700, 1),
    ]
    model = train_quality_model(
        documents(rows + rows[:3]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_documents=60,
    )

    features, offsets = encode_passages(Texts.of([make_text(5)]))
    assert (
        model.network.forward(
            (features - model.centre) / model.spread, offsets
        ).attention.argmax()
        == 5
    )
    test_df = documents(
        [(1, make_text(None)), (2, f"{make_text(None)} {make_text(7)}")]
    )
    assert collect_tuples(score_quality(test_df, model), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
    ]

    scores = collect_tuples(
        score_quality(documents(make_edge_case_documents(first_id=0)), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(make_edge_case_documents())
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == pytest.approx(dict(scores)[1])


def test_batch_encoding_matches_individual_encoding():
    texts = [text or "" for _, text in make_edge_case_documents()]
    expected = np.concatenate([encode_passages(Texts.of([text]))[0] for text in texts])
    assert np.array_equal(encode_passages(Texts.of(texts))[0], expected)


def test_empty_tables(spark):
    model = train_quality_model(documents([]), spark.createDataFrame([], LABELS_SCHEMA))
    assert values(score_quality(documents([(1, "ka lo")]), model), "score") == [0.5]
    assert score_quality(documents([]), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pairs = collect_tuples(scored_df.filter("held_out"), "quality", "predicted")
    assert len(pairs) > 50
    assert sum(label == predicted for label, predicted in pairs) >= 0.97 * len(pairs)
