from __future__ import annotations

import re
from itertools import pairwise
from random import Random

import pytest

from starload.llm.cli import main
from starload.llm.license_templates import PHRASES, TEMPLATES
from starload.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support.results import sort_rows, collect_tuples


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_license_mentions(words):
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (label, i)
        for i in range(len(words))
        for phrase_words, label in phrases
        if words[i : i + len(phrase_words)] == phrase_words
    ]


def find_license_notices(words, percent):
    template_bigrams = [
        set(pairwise(tokenize_words(template.text))) for template in TEMPLATES
    ]
    stride = max(len(tokenize_words(template.text)) for template in TEMPLATES)
    bigrams = list(pairwise(words))
    return [
        (template_idx, start, len(overlap) / len(template))
        for start in range(0, len(bigrams), stride)
        for template_idx, template in enumerate(template_bigrams)
        if 100
        * len(overlap := template.intersection(bigrams[start : start + 2 * stride]))
        >= percent * len(template)
    ]


@pytest.mark.parametrize("percent", [80, 40])
def test_filtered_join_matches_brute_force(percent):
    rng = Random(1)

    def generate_passage():
        notice = apply_random_edits(rng, rng.choice(TEMPLATES).text, rng.randint(0, 3))
        return f"{generate_text(rng, rng.randint(0, 70))} {notice}"

    rows = [
        *enumerate(f"{generate_passage()}\n{generate_passage()}" for _ in range(200)),
        (500, "the MIT"),
        (501, "license"),
        *make_edge_case_documents(),
    ]
    actual = [
        (
            *row[:3],
            [
                (notice.template, notice.first_word, notice.containment)
                for notice in row.notices
            ],
        )
        for row in scan_licenses(documents(rows), min_percent=percent).collect()
    ]
    tokenized_docs = [(doc_id, tokenize_words(text)) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            find_license_mentions(words),
            find_license_notices(words, percent),
        )
        for doc_id, words in tokenized_docs
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_query_returns_mentions_and_best_label_per_license_family(spark, tmp_path):
    lgpl_text = next(
        template.text for template in reversed(TEMPLATES) if template.label == "lgpl"
    )
    rows = [
        (1, "Licensed under CC BY-NC 4.0; see the MIT_License."),
        (2, lgpl_text),
        (3, "cc byé"),
        (4, None),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    main(["license_scan", "--data", str(tmp_path), "--output", str(tmp_path / "found")])
    assert collect_tuples(spark.read.parquet(str(tmp_path / "found"))) == [
        (1, 11, 2, 2, 9, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, len(tokenize_words(lgpl_text)), 0, None, None, "", "lgpl", 1.0),
        (3, 2, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_input_returns_empty_result():
    assert scan_licenses(documents([])).isEmpty()
