"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, lit, lower, when, xxhash64

from starload.llm.decontamination import (
    build_contamination_report,
    find_benchmark_matches,
    apply_bloom_filter,
    template,
)
from starload.llm.queries import benchmark_decontamination, read_corpus_table
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support.results import collect_tuples, values
from tests.support.sessions import NO_BROADCAST_CONF, configured

SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} buys {} {} of flour at the market and gives half of it to {}. How much flour does {} have in the end?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", 12, "kg", "Mary", "Tom")
SHORT_QUESTION = "why is the evening sky red"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "Ann 1 Bob 2 Cid 3 Dan 4 Eve 5 and so"),
]


def test_template_replaces_numbers_names_and_units_with_placeholders(spark):
    (tokens,) = (
        spark.range(1)
        .select(template(lit("Émile ran 1,200.5 Miles in THE 3km Groß_straße!")))
        .first()
    )
    assert tokens == [
        "<name>",
        "ran",
        "<number>",
        "<unit>",
        "in",
        "the",
        "<number>",
        "<unit>",
        "<name>",
        "strasse",
    ]


@pytest.mark.parametrize("broadcast_windows", [1000, 0])
def test_detects_copies_and_consistent_rewrites(spark, broadcast_windows):
    rewritten = QUESTION_TEMPLATE.format("Zoë", "3.5", "pounds", "Ravi", "Zoë")
    rows = [
        (1, f"{generate_text(Random(1), 20_000)} {ORIGINAL_QUESTION}"),
        (2, ORIGINAL_QUESTION.upper().replace(" ", "!!\n")),
        (3, ORIGINAL_QUESTION.title()),
        (4, rewritten),
        (4, rewritten),
        (5, QUESTION_TEMPLATE.format("Zoë", 3, "g", "Ravi", "Lena")),
        (6, QUESTION_TEMPLATE.format("Zoë", 3, "g", "Zoë", "Zoë")),
        (7, f"Tell me: {SHORT_QUESTION}?"),
        (8, "why is the evening sky"),
        (9, "she was at the market and gives half of it away"),
        (10, "Al 9 Bo 8 Cy 7 Di 6 Ed 5 and so"),
        (None, ORIGINAL_QUESTION),
        *make_edge_case_documents(),
    ]
    docs_df = documents(rows)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA).withColumn(
        "position", lit(0)
    )
    with configured(NO_BROADCAST_CONF):
        matches_df = find_benchmark_matches(
            docs_df, benchmark_df, broadcast_windows=broadcast_windows
        )
        report_df = build_contamination_report(docs_df, matches_df)
        assert report_df.count() == len(rows)
        assert collect_tuples(
            report_df.filter("contaminated"),
            "doc_id",
            "item_ids",
            "coverage",
            "reparameterised",
        ) == [
            *((doc_id, [1], 1.0, doc_id == 4) for doc_id in (1, 2, 3, 4, 4)),
            (7, [2], 1.0, False),
        ]
        plan = matches_df._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == (broadcast_windows > 0)


@pytest.mark.parametrize("broadcast_windows", [1000, 0])
def test_detects_rewrites_of_questions_with_many_placeholders(spark, broadcast_windows):
    items = [
        (1, "Tom runs 12 km in 3 hours. Mary runs 20 km in 4 hours. Who is faster?"),
        (2, "Tom has 5 kg, Mary has 7 kg and Bob has 3 kg. How many kg in all?"),
        (3, "Tom weighs 50 kg, Mary 70 kg, Bob 30 kg. Who weighs most?"),
    ]
    rows = [
        (
            1,
            "Ana runs 15 miles in 5 minutes. Ravi runs 18 miles in 2 minutes. Who is faster?",
        ),
        (2, "Ana has 2 lb, Ravi has 9 lb and Lena has 4 lb. How many lb in all?"),
        (3, "Ana weighs 90 lb, Ravi 80 lb, Lena 60 lb. Who weighs most?"),
        (
            4,
            "Ana runs 15 miles in 5 minutes. Ana runs 18 miles in 2 minutes. Who is faster?",
        ),
        (5, "Ana runs 15 miles in 5 minutes. Ravi runs 18 miles a week."),
    ]
    benchmark_df = spark.createDataFrame(items, SCHEMA)
    matches_df = find_benchmark_matches(
        documents(rows), benchmark_df, broadcast_windows=broadcast_windows
    )
    assert collect_tuples(
        matches_df, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [(n, n, 1.0, True) for n in (1, 2, 3)]


def test_detects_match_when_two_rewrites_share_doc_id(spark):
    rewrites = [
        QUESTION_TEMPLATE.format("Zoë", 3, "g", "Ravi", "Zoë"),
        QUESTION_TEMPLATE.format("Al", 5, "oz", "Bo", "Al"),
    ]
    matches_df = find_benchmark_matches(
        documents((1, text) for text in rewrites),
        spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA),
    )
    assert collect_tuples(matches_df, "doc_id", "item_id", "coverage") == [(1, 1, 1.0)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).withColumn("key", xxhash64("id"))
    retained_ids = values(apply_bloom_filter(df, df.filter("id < 5000"), 5000), "id")
    assert retained_ids[:5000] == list(range(5000))
    assert len(retained_ids) - 5000 < 0.01 * 195_000


def test_salts_skewed_join_keys_when_benchmark_is_not_broadcast(spark):
    docs_df = spark.range(3000).select(
        col("id").alias("doc_id"),
        when(col("id") % 3 == 0, SHORT_QUESTION).alias("text"),
    )
    with configured(NO_BROADCAST_CONF):
        matches_df = find_benchmark_matches(
            docs_df, spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA), broadcast_windows=0
        )
        assert values(matches_df, "doc_id") == list(range(0, 3000, 3))
        assert "_salt" in matches_df._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    assert find_benchmark_matches(
        documents([]), spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)
    ).isEmpty()
    assert find_benchmark_matches(
        documents([(1, ORIGINAL_QUESTION)]), spark.createDataFrame([], SCHEMA)
    ).isEmpty()


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.lower()
        for text in values(read_corpus_table(spark, sample_dir, "benchmark"), "text")
    ]
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir).select("doc_id", lower("text"))
    )
    expected = [doc_id for doc_id, text in rows if any(item in text for item in items)]
    assert expected
    assert (
        values(
            benchmark_decontamination(spark, sample_dir).filter("contaminated"),
            "doc_id",
        )
        == expected
    )
