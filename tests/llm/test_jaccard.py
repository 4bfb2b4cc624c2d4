from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from starload.llm import signature_tree
from starload.llm.arrays import lengths_to_offsets
from starload.llm.jaccard import jaccard_components
from starload.llm.queries import jaccard_join, read_corpus_table
from starload.llm.signature_tree import shared_token_bitmaps, find_similar_pairs
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.graphs import compute_degrees_and_components
from tests.support.results import sort_rows, collect_tuples


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_docs
    ]

    def has_edge(i, j):
        sizes = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        return 2 * sizes[0] >= sizes[1] and is_similar(shingle_sets[i], shingle_sets[j])

    results = zip(
        ids, shingle_sets, compute_degrees_and_components(ids, has_edge), strict=True
    )
    return sort_rows(
        (doc_id, len(shingles), component, n_links)
        for doc_id, shingles, (n_links, component) in results
    )


def find_pairs_with_tree(token_sets, split=None):
    sizes = np.array([len(tokens) for tokens in token_sets])
    bitmaps = shared_token_bitmaps(
        np.array([token for tokens in token_sets for token in tokens]),
        lengths_to_offsets(sizes),
    )
    return sorted(
        pair
        for batch in find_similar_pairs(bitmaps, sizes, 75, split)
        for pair in zip(*batch, strict=True)
    )


@pytest.mark.parametrize("split", [None, 0, 70])
def test_traversal_finds_each_similar_pair_once(split, monkeypatch):
    monkeypatch.setattr(signature_tree, "FAN_OUT", 4)
    rng = Random(1)
    token_sets = [
        set(rng.sample(range(i // 9, i // 9 + 10), rng.randint(1, 10)))
        for i in range(200)
    ]
    pairs = [
        (i, j)
        for i, j in combinations(range(200), 2)
        if split is None or i < split <= j
    ]
    assert find_pairs_with_tree(token_sets, split) == [
        (i, j) for i, j in pairs if is_similar(token_sets[i], token_sets[j])
    ]


def test_traversal_prunes_disjoint_branches(monkeypatch):
    calls = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: calls.append(args) or original_may_link(*args),
    )
    assert (
        len(
            find_pairs_with_tree(
                [set(range(i // 2 * 9, i // 2 * 9 + 9)) for i in range(1024)]
            )
        )
        == 512
    )
    assert len(calls) == 1 + 1024 // signature_tree.FAN_OUT


def test_join_matches_brute_force_with_skewed_groups_across_tiles():
    rng = Random(2)
    base_text = generate_text(rng, 80)
    passage = generate_text(rng, 60)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    unique_words = [f"w{i}" for i in range(16)]
    texts += [" ".join(unique_words[:size]) for size in (16, 13, 12, 5, 4)]
    texts += ["one two", "ONE\ttwo", "one two one", "É", "é"]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        *make_edge_case_documents(),
    ]
    assert collect_tuples(
        jaccard_components(documents(rows), block_bytes=60_000, tile_sets=25)
    ) == brute_force(rows)


def test_link_count_includes_every_row_in_large_duplicate_group():
    text = generate_text(Random(3), 80)
    rows = [
        (1, apply_random_edits(Random(4), text, 1)),
        (3, generate_text(Random(5), 80)),
        *[(2, text), (None, text)] * 60,
    ]
    assert collect_tuples(
        jaccard_components(documents(rows), block_bytes=9000)
    ) == brute_force(rows)


def test_empty_input_returns_empty_result():
    assert jaccard_components(documents([])).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    rows = collect_tuples(read_corpus_table(spark, data_dir), "doc_id", "text")
    assert collect_tuples(jaccard_join(spark, data_dir)) == brute_force(rows)
