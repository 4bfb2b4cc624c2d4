"""Tests for PII detection and masking. All names, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.pii import default_span_model, find_personal_data, mask_personal_data
from starload.llm.pii_examples import generate_synthetic_examples
from starload.llm.pii_patterns import passes_luhn, find_pattern_spans
from starload.llm.queries import personal_data
from starload.llm.semi_crf import Segments, SemiCrf, expected_counts
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support.results import collect_tuples

MODEL_DETECTED_CASES = [
    ("Ring us on (415) 555-0134 today", "phone", "(415) 555-0134"),
    ("café 🙂 202-555-0178.", "phone", "202-555-0178"),
    (
        "write to jane [at] example [dot] org soon",
        "email",
        "jane [at] example [dot] org",
    ),
    ("Her number is 078-05-1120, she said", "ssn", "078-05-1120"),
    ("use password=9f3b7c1e5a2d4086be here", "secret", "9f3b7c1e5a2d4086be"),
    (f'set token = "{"0a1b2c3d4e" * 4}" first', "secret", "0a1b2c3d4e" * 4),
    ("We met Dr. Maria Okonkwo at noon", "name", "Maria Okonkwo"),
    ("We met Maria Okonkwo at noon", "name", "Maria Okonkwo"),
    ("my name is Émeka Adeyemi, hello", "name", "Émeka Adeyemi"),
    ("a letter from John F. Tolvane arrived", "name", "John F. Tolvane"),
    ("write to jane at example dot org soon", "email", "jane at example dot org"),
    ("use api_key=qwhzkplmvbnxtrsd here", "secret", "qwhzkplmvbnxtrsd"),
    ("access_token: kQzRwpLmXvBnTsdYhG", "secret", "kQzRwpLmXvBnTsdYhG"),
]
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "On 2024-03-15 at 14:30 we sold 1,250 units for $19.99 each, up 12%.",
    "The key to a secret garden is a token of trust.",
    "The Secret Service flew to Key West.",
    "Look at the red dot on the map of the United Kingdom.",
    "Order 4111111111111112 ships with build 999.10.300.4 of release 3.11.2",
]


def find_regex_matches(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (0é",
                "b.c",
                "@x.y",
                "1.2",
                "256",
                "0255.",
                "4111111111111111",
                "+12345",
            ]
        )
    )
)
def test_linear_time_search_matches_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == find_regex_matches("".join(parts))


def test_luhn_checksum_and_long_repetitive_input():
    assert [
        passes_luhn(number)
        for number in ("4111111111111111", "378282246310005", "4111111111111112")
    ] == [1, 1, 0]
    assert (
        find_pattern_spans(
            " x ".join(
                fragment * 200_000 for fragment in ("a", "1", "1 ", "a@", "+1", "999.")
            )
        )
        == []
    )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(5)
        for end in range(start + 1, min(start + 3, 5) + 1)
    ]
    scores = rng.normal(-0.5, 1, (len(spans), 2))
    transitions = rng.normal(size=(2, 2))

    def iter_segmentations(min_start):
        yield []
        for start, end in (span for span in spans if span[0] >= min_start):
            yield from (
                [(start, end, kind), *rest]
                for kind in range(2)
                for rest in iter_segmentations(end)
            )

    def score_path(path):
        transition_score = sum(
            transitions[prev[2], curr[2]]
            for prev, curr in pairwise(path)
            if prev[1] == curr[0]
        )
        return transition_score + sum(
            scores[spans.index((start, end)), kind] for start, end, kind in path
        )

    starts, ends = np.array(spans).T
    model = SemiCrf(
        pd.Index(range(len(spans))), np.vstack([scores, [0, 0]]), transitions
    )
    assert model.decode(
        [Segments(starts, ends, np.arange(len(spans))[:, None])]
    ) == max(iter_segmentations(0), key=score_path)

    weighted_paths = [
        (path, np.exp(score_path(path))) for path in iter_segmentations(0)
    ]
    span_weights = [
        [
            sum(weight for path, weight in weighted_paths if (*span, kind) in path)
            for kind in range(2)
        ]
        for span in spans
    ]
    marginals, _ = expected_counts(
        scores, transitions, np.zeros_like(starts), starts, ends - starts
    )
    assert marginals == pytest.approx(
        np.array(span_weights) / sum(weight for _, weight in weighted_paths), abs=1e-4
    )


def test_model_detects_pii_missed_by_patterns_without_false_positives():
    texts = [text for text, _, _ in MODEL_DETECTED_CASES] + NON_PII_TEXTS
    results = collect_tuples(
        find_personal_data(documents(enumerate(texts)), default_span_model())
    )
    entities = [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in results
    ]
    assert entities == [[(kind, value)] for _, kind, value in MODEL_DETECTED_CASES] + [
        []
    ] * len(NON_PII_TEXTS)


def test_held_out_exact_span_precision_and_recall_meet_thresholds():
    texts, spans = zip(*generate_synthetic_examples(1000, seed=1), strict=True)
    true_spans = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    results = collect_tuples(
        find_personal_data(documents(enumerate(texts)), default_span_model())
    )
    detected_spans = {
        (doc_id, *span[:3]): span.by_pattern
        for doc_id, doc_spans in results
        for span in doc_spans
    }
    model_spans = {
        span for span, by_pattern in detected_spans.items() if not by_pattern
    }
    assert len(true_spans & detected_spans.keys()) >= 0.98 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.98 * len(model_spans) > 300


def test_masking_merges_overlapping_spans_and_preserves_non_pii_text():
    rows = [
        (1, "é +1 10.20.30.40 and a@b.example"),
        (2, "x " * 50_000 + "4111 1111 1111 1111"),
        *make_edge_case_documents(),
    ]
    masked_df = documents(rows).withColumn(
        "masked", mask_personal_data("text", default_span_model())
    )
    changed_df = masked_df.where("NOT masked <=> text")
    assert collect_tuples(changed_df, "doc_id", "masked") == [
        (1, "é [PHONE] and [EMAIL]"),
        (2, "x " * 50_000 + "[CARD]"),
    ]
    assert find_personal_data(documents([]), default_span_model()).isEmpty()


def test_query_hashes_pattern_spans_and_lists_all_spans(spark, tmp_path):
    rows = [(1, "🙂 10.0.0.1 or (415) 555-0134 or a@b.example"), (2, None)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "email:32:43,ip:2:10"
    assert collect_tuples(personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},phone:14:28",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
