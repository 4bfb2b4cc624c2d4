from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
import regex

from starload.llm.language import (
    MAX_BROADCAST_NGRAMS,
    MAX_BROADCAST_WORDS,
    MIN_SHARE,
    identify_language,
    train_language_model,
)
from starload.llm.queries import language_id, read_corpus_table
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support.results import collect_tuples
from tests.support.sessions import NO_BROADCAST_CONF, configured

# Two synthetic languages with overlapping syllables.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "ka lö zu ßt ñi"}
SCHEMA = "lang string, text string"


def extract_char_ngrams(word, n):
    if n == 0:
        return [word]
    padded = word if n == 1 else f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def brute_force_scores(train_rows, text, min_share=MIN_SHARE):
    ngram_counts = {
        n: [
            Counter(
                ngram
                for word in train_text.split()
                for ngram in extract_char_ngrams(word, n)
            )
            for _, train_text in train_rows
        ]
        for n in (0, 4, 3, 2, 1)
    }

    def score_word(word):
        for n, counters in ngram_counts.items():
            if known_ngrams := [
                ngram
                for ngram in extract_char_ngrams(word, n)
                if any(ngram in counter for counter in counters)
            ]:
                unseen_prob = (
                    min(min_share, *(1 / counter.total() for counter in counters)) / 10
                )
                probs = [
                    [
                        counter[ngram] / counter.total() or unseen_prob
                        for ngram in known_ngrams
                    ]
                    for counter in counters
                ]
                return np.log(probs).mean(axis=1)
        return np.zeros(len(train_rows))

    return np.mean(
        [score_word(word) for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())],
        axis=0,
    )


@pytest.mark.parametrize("broadcast_words", [MAX_BROADCAST_WORDS, 60])
def test_scores_match_brute_force_backoff(spark, broadcast_words):
    rng = Random(1)
    train_rows = [
        (lang, generate_text(rng, size, SYLLABLES[lang]))
        for lang, size in (("aa", 90), ("bb", 60))
    ]
    texts = [
        generate_text(rng, 4, f"{SYLLABLES['aa']} {SYLLABLES['bb']} q")
        for _ in range(40)
    ] + ["ZULÖ—ka…1", "qöq", "xx"]
    train_df = spark.createDataFrame(
        [*train_rows, (None, "zu zu"), ("cc", None)], SCHEMA
    )
    with configured(NO_BROADCAST_CONF):
        model = train_language_model(train_df, broadcast_words=broadcast_words)
        predictions = collect_tuples(
            identify_language(documents(enumerate(texts)), model)
        )
    assert (model.rare_words is None) == (broadcast_words == MAX_BROADCAST_WORDS)
    for (_, lang, score), text in zip(predictions, texts, strict=True):
        aa_score, bb_score = brute_force_scores(train_rows, text)
        assert lang == ("aa" if aa_score >= bb_score else "bb")
        assert score == pytest.approx(
            1 / (1 + math.exp(-abs(aa_score - bb_score))), abs=1e-5
        )


@pytest.mark.parametrize(
    "room",
    [(MAX_BROADCAST_WORDS, MAX_BROADCAST_NGRAMS), (MAX_BROADCAST_WORDS, 0), (3, 0)],
)
def test_unseen_words_use_rare_ngrams_whether_broadcast_or_joined(spark, room):
    train_rows = [("aa", "kalo loka " * 600), ("bb", f"{'zu ' * 1000}kaloxi ñu")]
    texts = ["aloxi", "kaloxi zu", "kalox Kalox lokalo", "ñ", "qq", "xixi aloxi ñuzu"]
    with configured(NO_BROADCAST_CONF):
        train_df = spark.createDataFrame(train_rows, SCHEMA)
        model = train_language_model(
            train_df, min_share=0.01, broadcast_words=room[0], broadcast_grams=room[1]
        )
        predictions = collect_tuples(
            identify_language(documents(enumerate(texts)), model)
        )
    assert (model.grams is None) == (room[1] == MAX_BROADCAST_NGRAMS)
    assert predictions[0][1] == "bb"
    for (_, lang, score), text in zip(predictions, texts, strict=True):
        aa_score, bb_score = brute_force_scores(train_rows, text, min_share=0.01)
        assert lang == ("aa" if aa_score >= bb_score else "bb")
        assert score == pytest.approx(
            1 / (1 + math.exp(-abs(aa_score - bb_score))), abs=1e-5
        )


def test_non_broadcast_rare_word_takes_precedence_over_ngrams(spark):
    train_rows = [("aa", "kalo loka " * 500), ("bb", f"{'zu ' * 1000}kaloka")]
    model = train_language_model(
        spark.createDataFrame(train_rows, SCHEMA), min_share=0.01, broadcast_words=3
    )
    assert model.rare_words.count() == 1
    predictions_df = identify_language(
        documents([(1, "Kaloka"), (1, "lokalo"), (None, "zu")]), model
    )
    assert collect_tuples(predictions_df, "doc_id", "lang_pred") == [
        (None, "bb"),
        (1, "aa"),
        (1, "bb"),
    ]


@pytest.mark.parametrize("broadcast_words", [MAX_BROADCAST_WORDS, 0])
def test_only_texts_without_letters_are_undetermined(spark, broadcast_words):
    model = train_language_model(
        spark.createDataFrame([("aa", "ka lo")] * 2, SCHEMA),
        broadcast_words=broadcast_words,
    )
    rows = [*make_edge_case_documents(), (1, "12 – 34 🙂"), (2, "́")]
    expected = Counter(
        (doc_id, "aa" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    )
    assert (
        Counter(
            collect_tuples(
                identify_language(documents(rows), model), "doc_id", "lang_pred"
            )
        )
        == expected
    )


def test_empty_tables(spark):
    model = train_language_model(documents([]))
    assert collect_tuples(identify_language(documents([(1, "ka")]), model)) == [
        (1, "und", 0.0)
    ]
    assert identify_language(documents([]), model).isEmpty()


def test_training_raises_when_model_exceeds_max_entries(spark):
    with pytest.raises(ValueError, match="min_share"):
        train_language_model(
            spark.createDataFrame([("aa", "ka lo")], SCHEMA), max_entries=3
        )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions_df = (
        language_id(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir), "doc_id")
        .filter("held_out")
    )
    pairs = collect_tuples(predictions_df, "lang", "lang_pred")
    assert len(pairs) > 250
    assert sum(lang == predicted for lang, predicted in pairs) >= 0.97 * len(pairs)
