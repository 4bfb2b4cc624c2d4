"""Queries that run each operator on a full corpus with default parameters.

A corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starload.llm.decontamination import (
    build_contamination_report,
    find_benchmark_matches,
)
from starload.llm.embeddings import embedding_components
from starload.llm.jaccard import jaccard_components
from starload.llm.language import identify_language, train_language_model
from starload.llm.licenses import scan_licenses, sorted_distinct
from starload.llm.mixing import mix_documents
from starload.llm.pii import default_span_model, find_personal_data
from starload.llm.pii_patterns import PATTERN_KINDS
from starload.llm.quality import score_quality, train_quality_model
from starload.llm.repeats import remove_duplicate_substrings
from starload.llm.token_counts import count_tokens, read_vocabulary
from starload.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a hash of the deduplicated text."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster by Jaccard similarity."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license mentions (the baseline) and labels per document. ``score`` is the max notice containment, or 0."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sorted_distinct("mentions.label"), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents totalling half the tokens, with equal source weights and smoothed language and topic weights."""
    sampled = mix_documents(read_corpus_table(spark, data_dir))
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a hash of the regex matches (the baseline)."""
    detections = find_personal_data(
        read_corpus_table(spark, data_dir), default_span_model()
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words and word pieces, by the default vocabulary."""
    return count_tokens(read_corpus_table(spark, data_dir), read_vocabulary())


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it matches."""
    docs = read_corpus_table(spark, data_dir)
    return build_contamination_report(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark")),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate cluster and flag the representative to keep."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` deterministic folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
