from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from starload.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_COLUMNS,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support.results import collect_tuples, values

BENCHMARK_ITEM = generate_text(Random(1), 30)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a test corpus and return its directory.

    Document IDs: 0-59 are clean, 100-119 are low quality, 200-205 are exact or near duplicates,
    300 contains a benchmark item and 400 contains a synthetic email address.
    """
    rng = Random(2)
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, generate_text(rng, 120)) for doc_id in range(60)]
    rows += [(100 + i, f"{generate_text(rng, 1).upper()}!!! " * 90) for i in range(20)]
    rows += [
        (200 + doc_id, apply_random_edits(rng, text, doc_id % 2))
        for doc_id, text in rows[:6]
    ]
    rows += [
        rows[7],
        (300, f"{generate_text(rng, 90)} {BENCHMARK_ITEM}"),
        (400, f"{generate_text(rng, 120)} me@mail.example"),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(40), *range(100, 112)]]
    documents(rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def materialize_each_stage(spark, docs_df, corpus_dir):
    return [
        docs_df := materialize(stage(spark, docs_df, corpus_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_affects_only_expected_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *stage_dfs, mixed_df = materialize_each_stage(spark, docs_df, corpus_dir)
    assert [values(df, "doc_id") for df in stage_dfs] == [
        sorted([*range(60), 7, *range(200, 206), 300, 400]),
        [*range(60), 300, 400],
        [*range(60), 400],
        [*range(60), 400],
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert collect_tuples(
        stage_dfs[-1].filter("text LIKE '% [EMAIL]' AND n_chars = length(text)"),
        "doc_id",
    ) == [(400,)]
    assert values(stage_dfs[-1].exceptAll(docs_df), "doc_id") == [400]
    assert 10 < mixed_df.count() < 50
    assert mixed_df.select(docs_df.columns).exceptAll(stage_dfs[-1]).isEmpty()


def test_all_stages_handle_edge_case_rows(spark, corpus_dir):
    rows = make_edge_case_documents()
    *_, masked_df, mixed_df = materialize_each_stage(spark, documents(rows), corpus_dir)
    assert values(masked_df, "doc_id") == [
        None,
        None,
        -(2**63),
        *range(9000, 9009),
        9050,
        9050,
    ]
    assert mixed_df.columns == [
        *DOCUMENT_COLUMNS,
        *CONFLICTING_COLUMN_NAMES,
        "topic",
        "n_tokens",
        "probability",
    ]


def test_empty_corpus_returns_empty_result(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
