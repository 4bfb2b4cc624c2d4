from __future__ import annotations

import hashlib
import os
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.queries import read_corpus_table, suffix_array_dedup
from starload.llm.repeats import RoutingConfig, remove_duplicate_substrings
from starload.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support.results import sort_rows, collect_tuples


def brute_force(rows, width=50):
    ranked_docs = [
        (2**63 if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked_docs, key=lambda row: row[0]):
        for i in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[i : i + width], rank)
    for rank, doc_id, data in ranked_docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if min_rank_by_window[data[i : i + width]] < rank:
                removal_mask[i : i + width] = b"\1" * width
        deduplicated = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], deduplicated


def make_corpus_with_repeats():
    rng = Random(1)
    passages = [generate_text(rng, rng.randint(6, 60)) for _ in range(12)]
    texts = [
        " ".join(
            apply_random_edits(
                rng, rng.choice([*passages, generate_text(rng, 20)]), rng.randint(0, 2)
            )
            for _ in range(3)
        )
        for _ in range(150)
    ]
    texts += texts[:20] + ["ab" * 40, "ba" * 26, "é" * 25 + "è", "é" * 30]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        *make_edge_case_documents(),
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"b", b"\xff", b"abc" * 30]), max_size=40
    ).map(b"".join)
)
def test_suffix_array_and_lcp_match_naive_sort(data):
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == expected
    adjacent_pairs = zip([len(data), *expected], expected, strict=False)
    expected_lcp = [
        len(os.path.commonprefix([data[prev:], data[curr:]]))
        for prev, curr in adjacent_pairs
    ]
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_handles_multiple_recursion_levels():
    data = generate_text(Random(2), 1500).encode() * 2
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@pytest.mark.parametrize(
    ("width", "routing"),
    [
        (50, RoutingConfig()),
        (50, RoutingConfig(few=3, many=12)),
        (13, RoutingConfig(1, 40)),
    ],
)
def test_deduplication_matches_brute_force_across_shards(width, routing):
    rows = make_corpus_with_repeats()
    result_df = remove_duplicate_substrings(
        documents(rows), width, block_bytes=40_000, routing=routing
    )
    assert collect_tuples(result_df) == sort_rows(brute_force(rows, width))


def test_returns_result_for_every_row_in_large_duplicate_group():
    base_text = generate_text(Random(5), 20)
    shared_text = generate_text(Random(6), 20)
    rows = [
        (1, shared_text),
        (3, base_text),
        (2, base_text),
        *[
            (2, f"{base_text} {shared_text}"),
            (None, base_text),
            (None, None),
            (None, ""),
        ]
        * 150,
    ]
    assert collect_tuples(
        remove_duplicate_substrings(documents(rows), block_bytes=9000)
    ) == sort_rows(brute_force(rows))


def test_matches_respect_document_boundaries_and_minimum_length():
    first = generate_text(Random(3), 30)[:49]
    second = generate_text(Random(4), 30)[:49]
    rows = [
        (1, first),
        (2, second),
        (3, first + second),
        (4, f"<{(first + second)[10:60]}>"),
    ]
    assert collect_tuples(
        remove_duplicate_substrings(documents(rows)), "doc_id", "removed"
    ) == [(1, []), (2, []), (3, []), (4, [(1, 51)])]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(rows):
    assert collect_tuples(remove_duplicate_substrings(documents(rows))) == sort_rows(
        brute_force(rows)
    )


def test_query_hashes_deduplicated_sample_corpus_with_single_file_scan(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.001")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, deduplicated in brute_force(
            collect_tuples(read_corpus_table(spark, data_dir), "doc_id", "text")
        )
    ]
    result_df = suffix_array_dedup(spark, data_dir)
    assert collect_tuples(result_df) == expected
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
