"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns the input for the next stage. ``sf_dir`` contains the quality
``labels`` and ``benchmark`` tables. Columns a stage does not use pass through, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, length, spark_partition_id

from starload.llm.decontamination import find_benchmark_matches
from starload.llm.jaccard import jaccard_components
from starload.llm.mixing import mix_documents
from starload.llm.pii import default_span_model, mask_personal_data
from starload.llm.quality import MIN_SCORE, train_quality_model
from starload.llm.queries import read_corpus_table
from starload.operators.columns import unique_column_name
from starload.operators.joins import join_lookup
from starload.scratch import Iteration, materialize, scope
from starload.session import session_builder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality classifier score. Null and empty texts are scored too; without labels, all rows are kept."""
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, model.score("text"))
        .filter(col(score_col) >= MIN_SCORE)
        .drop(score_col)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate rows with the same id and text.

    Rows with no words or a null id are not clustered and are kept.
    """
    is_canonical = col("doc_id") == col("component_id")
    id_stats = jaccard_components(docs).filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats = id_stats.agg(
        bool_or(is_canonical).alias("stays"), count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT stays OR rows > 1"))
    unique_docs = _filter_by_doc_id(docs, duplicate_ids, "anti")
    repeated_canonical_ids = duplicate_ids.filter("stays")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        _filter_by_doc_id(docs, repeated_canonical_ids, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for each id contaminated by a benchmark item. Rows without a text or an id are kept."""
    matches = find_benchmark_matches(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _filter_by_doc_id(docs, matches.select("doc_id").distinct(), "anti")


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    masked = docs.withColumn("text", mask_personal_data("text", default_span_model()))
    return masked.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the default targets, adding ``topic``, ``n_tokens`` and ``probability``. Null counts as a source."""
    return mix_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_details),
    ("source_mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the scratch directory before the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    iteration = Iteration()
    for _, stage in STAGES:
        with scope():
            docs = iteration.advance(stage(spark, docs, sf_dir))
    return docs


def _filter_by_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join on ``doc_id``. Skewed or null keys are spread across tasks."""
    return join_lookup(
        docs,
        doc_ids.select("doc_id"),
        ["doc_id"],
        how,
        spread_by=spark_partition_id(),
        narrow=True,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the mixture"
    )
    args = parser.parse_args()
    run(
        session_builder("starload corpus pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)
