from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.queries import read_corpus_table, token_counts
from starload.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support.results import sort_rows, collect_tuples


def count_tokens_greedily(word, vocab, max_token_length=32):
    prefixed_word, start, count = b" " + word, 0, 0
    while start < len(prefixed_word):
        start = next(
            (
                end
                for end in range(
                    min(start + max_token_length, len(prefixed_word)), start, -1
                )
                if prefixed_word[start:end] in vocab
            ),
            None,
        )
        if start is None:
            return 0
        count += 1
    return count


def brute_force(rows, vocab):
    for doc_id, text in rows:
        counts = [
            count_tokens_greedily(word, vocab) for word in (text or "").encode().split()
        ]
        yield doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)


@settings(max_examples=300, deadline=None)
@given(
    st.sets(
        st.tuples(
            st.sampled_from(["", " "]), st.text("ab", min_size=1, max_size=5)
        ).map("".join),
        max_size=25,
    ),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_token_count_matches_greedy_tokenization(vocab, word):
    encoded_vocab = {token.encode() for token in vocab}
    assert LongestMatchAutomaton(encoded_vocab).count(
        word.encode()
    ) == count_tokens_greedily(word.encode(), encoded_vocab)


def test_counts_tokens_in_edge_case_texts_with_wordpiece_vocabulary(tmp_path):
    syllables = "ka lo mi ren tu sha vi do pel kalo a aaa é".split()
    (tmp_path / "vocabulary.txt").write_text(
        "\n".join([*syllables, *(f"##{syllable}" for syllable in syllables)]), "utf-8"
    )
    vocab = read_vocabulary(str(tmp_path / "vocabulary.txt"))
    rows = make_edge_case_documents()
    assert collect_tuples(count_tokens(documents(rows), vocab)) == sort_rows(
        brute_force(rows, set(vocab))
    )
    assert count_tokens(documents([]), vocab).isEmpty()


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the default vocabulary"
)
def test_query_matches_greedy_tokenization_with_default_vocabulary(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    expected = brute_force(
        collect_tuples(read_corpus_table(spark, data_dir), "doc_id", "text"),
        set(read_vocabulary()),
    )
    assert collect_tuples(token_counts(spark, data_dir)) == list(expected)
