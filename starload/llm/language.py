"""Language identification using whole-word scores, with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A
word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word gets
the mean score of its longest known n-grams. The predicted language is the one with the highest mean word score.

The model retains every training word and n-gram, regardless of frequency. Features within the broadcast limits are
scored during the scan. The rest are stored in tables and joined afterwards to correct the affected word scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    log2,
    make_valid_utf8,
    map_from_arrays,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    rint,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starload.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    factorize,
    pack_binary,
    concat_ranges,
    run_offsets,
    build_struct_array,
)
from starload.llm.links import shuffles_released
from starload.llm.texts import (
    CHUNK_BYTES,
    Texts,
    byte_table,
    chunks,
    select_id_and_text,
    map_texts,
)
from starload.operators.joins import join_lookup
from starload.scratch import materialize, staged

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MIN_SHARE = 5e-6
MAX_LANGUAGES = 2_000
MAX_ENTRIES = 10_000_000
MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_NGRAMS = 1_000_000

_WORD_KIND = 0
_SPACE = ord(" ")
_LETTERS = byte_table(
    byte for byte in range(256) if byte > 127 or bytes([byte]).isalpha()
)
# A feature unseen in a language is scored at this fraction of the minimum retained frequency.
_UNSEEN_DISCOUNT = 0.1
_TRAINING_CHUNK_BYTES = 2**23
# Word scores are quantized to this step so they fit in float32 and sum exactly in any order.
_QUANTIZATION_STEP = 2.0**-18
_LEVELS_PER_DOUBLING = 8
_PARTIAL_SCORES_TYPE = (
    "struct<n_words: bigint, sums: array<double>, unknown: array<bigint>, "
    "unsure: array<struct<feature: bigint, word: string>>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The broadcast part of a model, in CSR layout: feature ``i`` maps to entries ``bounds[i]:bounds[i + 1]``.

    Each entry holds a language and a *gain*: the feature's log frequency in that language minus an unseen feature's.
    """

    languages: tuple[str, ...]
    longest_gram: int
    has_all_grams: bool
    features: pd.Index
    bounds: np.ndarray
    entry_languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def gather(
        cls,
        entries: DataFrame,
        languages: tuple[str, ...],
        longest_gram: int,
        has_all_grams: bool,
    ) -> Lexicon:
        """Build a lexicon by collecting a bounded number of ``(feature, lang, gain)`` rows to the driver."""
        table = entries.toArrow().sort_by("feature")
        features = table["feature"].to_numpy().view(np.uint64)
        lang_indices = (
            pc.index_in(table["lang"], pa.array(languages, pa.string()))
            .to_numpy()
            .astype(np.int16)
        )
        offsets = run_offsets(features)
        gains = table["gain"].to_numpy()
        return cls(
            languages,
            longest_gram,
            has_all_grams,
            pd.Index(features[offsets[:-1]]),
            offsets,
            lang_indices,
            gains,
        )

    def read(self, text: Column | str) -> Column:
        """Score a text, returning a struct of ``n_words``, per-language score ``sums`` and ``unknown`` word hashes.

        ``n_words`` is 0 if the text has no letters. Unknown words whose backoff may need an n-gram missing from this
        lexicon are also listed in ``unsure``, once per chunk.
        """
        # Each distinct word in a chunk has one score per language, so use smaller chunks when there are many languages.
        chunk_bytes = CHUNK_BYTES // (1 + len(self.languages) // 32)
        return map_texts(
            self._read_texts, _PARTIAL_SCORES_TYPE, make_valid_utf8(text), chunk_bytes
        )

    def _read_texts(self, column: pa.Array) -> pa.Array:
        words = _DistinctWords(column)
        row_offsets = np.arange(len(column) + 1, dtype=np.int32)
        scores, is_known, has_missing_ngram = self._word_scores(words)
        sums = np.array(
            [
                np.bincount(words.owners, lang_scores[words.numbers], len(column))
                for lang_scores in scores
            ],
            np.float64,
        )
        has_letter = pc.match_substring_regex(column, r"\pL").fill_null(False)
        unknown = np.flatnonzero(~is_known[words.numbers])
        unknown_offsets = np.searchsorted(words.owners[unknown], row_offsets).astype(
            np.int32
        )
        unresolved = np.flatnonzero(has_missing_ngram & (not self.has_all_grams))
        unresolved = unresolved[np.argsort(words.places[unresolved])]
        unresolved_offsets = np.searchsorted(
            words.owners[words.places[unresolved]], row_offsets
        ).astype(np.int32)
        unresolved_words = build_struct_array(
            feature=words.hashes[unresolved].view(np.int64),
            word=words.spellings(unresolved),
        )
        return build_struct_array(
            n_words=pc.if_else(
                has_letter, np.bincount(words.owners, minlength=len(column)), 0
            ),
            sums=pa.ListArray.from_arrays(
                row_offsets * len(self.languages), sums.T.ravel()
            ),
            unknown=pa.ListArray.from_arrays(
                unknown_offsets, words.hashes[words.numbers[unknown]].view(np.int64)
            ),
            unsure=pa.ListArray.from_arrays(unresolved_offsets, unresolved_words),
        )

    def _word_scores(
        self, words: _DistinctWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return scores by language and distinct word, plus masks of known words and words with a missing n-gram."""
        n_words = len(words.hashes)
        scores, n_known = self._mean_gains(words.hashes, np.arange(n_words), n_words)
        is_known = n_known > 0
        has_missing_ngram = np.zeros(n_words, bool)
        for length in range(self.longest_gram, 0, -1):
            unscored = np.flatnonzero(n_known == 0)
            ngrams, word_indices = _hash_char_ngrams(
                words.code_points(unscored), length
            )
            scores[:, unscored], n_known[unscored] = self._mean_gains(
                ngrams, word_indices, len(unscored)
            )
            has_missing_ngram[unscored] |= n_known[unscored] < np.bincount(
                word_indices, minlength=len(unscored)
            )
        return scores, is_known, has_missing_ngram

    def _mean_gains(
        self, hashes: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean gain of known features by language and word, and the number of known features per word."""
        feature_indices = self.features.get_indexer(hashes)
        feature_indices, word_indices = (
            feature_indices[feature_indices >= 0],
            word_indices[feature_indices >= 0],
        )
        counts = self.bounds[feature_indices + 1] - self.bounds[feature_indices]
        n_known = np.bincount(word_indices, minlength=n_words)
        entries = concat_ranges(self.bounds[feature_indices], counts)
        flat_indices = self.entry_languages[entries].astype(
            np.int64
        ) * n_words + np.repeat(word_indices, counts)
        sums = np.bincount(
            flat_indices, self.gains[entries], len(self.languages) * n_words
        )
        means = sums.reshape(len(self.languages), n_words) / np.maximum(n_known, 1)
        return np.rint(means / _QUANTIZATION_STEP) * _QUANTIZATION_STEP, n_known


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast lexicon plus lookup tables for the features that exceed the broadcast limits.

    ``rare_words`` holds the words excluded from the lexicon, each with a ``correction`` to its backoff score.
    If the lexicon omits any n-grams, ``grams`` holds the full n-gram table with per-language ``gains``.
    """

    lexicon: Lexicon
    rare_words: DataFrame | None = None
    grams: DataFrame | None = None


def train_language_model(
    labelled_docs: DataFrame,
    longest_gram: int = MAX_NGRAM_LENGTH,
    min_share: float = MIN_SHARE,
    max_entries: int = MAX_ENTRIES,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> LanguageModel:
    """Train a model from the word and character n-gram counts of rows with non-null ``text`` and ``lang``.

    All features are retained, so the broadcast limits affect only performance. At most ``broadcast_words``
    (word, language) pairs are collected into the lexicon. If there are more than ``broadcast_grams``
    (n-gram, language) pairs, an n-gram is collected only if its relative frequency among n-grams of the same length
    reaches ``min_share`` in some language. Unseen features are always scored below that frequency.

    Raises ``ValueError`` if the lexicon would exceed ``max_entries`` n-gram entries or ``MAX_LANGUAGES`` languages.
    """
    training_docs = labelled_docs.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    partial_counts = training_docs.mapInArrow(
        partial(_count_features, longest_gram=longest_gram),
        "lang string, kind int, feature bigint, word string, count bigint",
    )
    counts = partial_counts.groupBy("lang", "kind", "feature", "word").agg(
        F.sum("count").alias("count")
    )
    with shuffles_released(training_docs.sparkSession), staged(counts) as counts:
        is_word = col("kind") == _WORD_KIND
        share = col("count") / col("total")
        totals = counts.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
        languages = (
            totals.where(is_word).orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

        totals = totals.withColumn(
            "largest", F.max("total").over(Window.partitionBy("kind"))
        )
        share_floor = least(lit(min_share), 1 / col("largest"))
        gain = (
            rint(log(share / (share_floor * _UNSEEN_DISCOUNT)) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        ).cast("float")
        entries = counts.join(broadcast(totals), ["lang", "kind"]).withColumn(
            "gain", gain
        )
        words, ngrams, ngram_table = (
            entries.where(is_word),
            entries.where(~is_word),
            None,
        )
        if ngrams.count() > min(broadcast_grams, max_entries):
            ngram_table = materialize(
                ngrams.groupBy("feature").agg(
                    _gains_by_language(), F.max(share).alias("share")
                )
            )
            ngrams = ngram_table.where(col("share") >= min_share).select(
                "feature", explode("gains").alias("lang", "gain")
            )
            if ngrams.count() > max_entries:
                raise ValueError(
                    f"The lexicon would have more than {max_entries} n-gram entries; raise min_share"
                )
        return _build_model(
            words,
            ngrams,
            ngram_table,
            tuple(row.lang for row in languages),
            longest_gram,
            broadcast_words,
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language in a single pass over its full text. Returns ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's softmax probability over the mean word scores. Null texts and texts without
    letters get ``und`` and 0, as do all texts if the model is empty. Ties go to the language with the most training
    words. Rows are processed independently, so null and duplicate ids pass through, and empty input produces an empty
    result.
    """
    docs = select_id_and_text(docs)
    languages = list(model.lexicon.languages)
    if not languages:
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    doc_scores = docs.select(
        "doc_id", model.lexicon.read("text").alias("reading")
    ).select("doc_id", "reading.*")
    if model.rare_words is not None or model.grams is not None:
        doc_scores = _apply_corrections(doc_scores, model)
    means = when(
        col("n_words") > 0, transform("sums", lambda total: total / col("n_words"))
    )
    predicted_lang = get(
        lit(languages), array_position("means", col("best")).cast("int") - 1
    )
    softmax_denominator = aggregate(
        "means", lit(0.0), lambda acc, mean: acc + exp(mean - col("best"))
    )
    return (
        doc_scores.withColumn("means", means)
        .withColumn("best", array_max("means"))
        .select(
            "doc_id",
            predicted_lang.alias("lang_pred"),
            (1 / softmax_denominator).alias("score"),
        )
        .fillna({"lang_pred": UNDETERMINED, "score": 0.0})
    )


def _gains_by_language() -> Column:
    return map_from_entries(collect_list(struct("lang", "gain"))).alias("gains")


def _build_model(
    words: DataFrame,
    ngrams: DataFrame,
    ngram_table: DataFrame | None,
    languages: tuple[str, ...],
    longest_gram: int,
    max_word_entries: int,
) -> LanguageModel:
    """Collect the n-grams and the most frequent words, up to ``max_word_entries``, and materialize the other words."""
    level = floor(log2(F.sum("count")) * _LEVELS_PER_DOUBLING).alias("level")
    with staged(
        words.groupBy("feature", "word").agg(_gains_by_language(), level)
    ) as vocabulary:
        cutoff_level = _find_cutoff_level(vocabulary, max_word_entries)
        is_common = col("level") > cutoff_level
        common_words = vocabulary.where(is_common).select(
            "feature", explode("gains").alias("lang", "gain")
        )
        entries = common_words.union(ngrams.select(common_words.columns))
        lexicon = Lexicon.gather(entries, languages, longest_gram, ngram_table is None)
        if cutoff_level < 0:
            return LanguageModel(lexicon, grams=ngram_table)
        return LanguageModel(
            lexicon,
            materialize(_compute_corrections(vocabulary.where(~is_common), lexicon)),
            ngram_table,
        )


def _find_cutoff_level(vocabulary: DataFrame, capacity: int) -> int:
    """Return the highest frequency level at which the cumulative entry count exceeds ``capacity``, or -1 if all fit.

    There are at most 504 levels, so they are safe to collect.
    """
    level_counts = vocabulary.groupBy("level").agg(F.sum(size("gains")))
    for level, n_entries in sorted(level_counts.collect(), reverse=True):
        capacity -= n_entries
        if capacity < 0:
            return level
    return -1


def _compute_corrections(vocabulary: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute per-language corrections (word gain minus backoff score) for words missing from the lexicon."""

    def subtract_backoff(lang: Column, backoff: Column) -> Column:
        return (coalesce(try_element_at("gains", lang), lit(0.0)) - backoff).cast(
            "float"
        )

    correction = zip_with(
        lit(list(lexicon.languages)), "reading.sums", subtract_backoff
    ).alias("correction")
    return vocabulary.withColumn("reading", lexicon.read("word")).select(
        "feature", correction
    )


def _score_oov_words(doc_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute backoff ``gains`` from the full n-gram table for each out-of-vocabulary word in ``unsure``."""
    oov_words = doc_scores.select(inline("unsure")).dropDuplicates(["feature"])
    languages = list(model.lexicon.languages)
    if model.rare_words is not None:
        oov_words = oov_words.join(model.rare_words, "feature", "anti")
    oov_words = materialize(oov_words)
    explode_ngrams = partial(_explode_ngrams, longest_gram=model.lexicon.longest_gram)
    word_ngrams = oov_words.mapInArrow(
        explode_ngrams, "feature bigint, kind int, gram bigint"
    )
    ngram_gains = model.grams.select(col("feature").alias("gram"), "gains")
    means = (
        avg(coalesce(try_element_at("gains", lit(lang)), lit(0.0)))
        for lang in languages
    )
    return (
        join_lookup(word_ngrams, ngram_gains, ["gram"], "inner", spread_by="feature")
        .groupBy("feature", "kind")
        .agg(
            array(
                *(
                    rint(mean / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
                    for mean in means
                )
            ).alias("means")
        )
        .groupBy("feature")
        .agg(map_from_arrays(lit(languages), max_by("means", "kind")).alias("gains"))
        .join(oov_words, "feature")
    )


def _apply_corrections(doc_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the corrections for each row's unknown words to its sums. Only those words are shuffled, never the texts."""
    doc_scores = materialize(
        doc_scores.withColumn("row", monotonically_increasing_id())
    )
    word_corrections = model.rare_words
    n_languages = len(model.lexicon.languages)
    if model.grams is not None:
        oov_corrections = materialize(
            _compute_corrections(_score_oov_words(doc_scores, model), model.lexicon)
        )
        word_corrections = (
            oov_corrections
            if word_corrections is None
            else word_corrections.union(oov_corrections)
        )
    unknown_words = doc_scores.select("row", explode("unknown").alias("feature"))
    totals = array(*(F.sum(get("correction", i)) for i in range(n_languages))).alias(
        "correction"
    )
    row_corrections = (
        join_lookup(
            unknown_words, word_corrections, ["feature"], "inner", spread_by="row"
        )
        .groupBy("row")
        .agg(totals)
    )
    corrected_sums = zip_with(
        "sums", "correction", lambda total, correction: total + correction
    )
    return doc_scores.join(row_corrections, "row", "left").withColumn(
        "sums", coalesce(corrected_sums, "sums")
    )


class _DistinctWords:
    """The distinct words (lowercased runs of letters) in a batch of texts.

    ``numbers`` and ``owners`` map each occurrence to its distinct word index and its text index.
    ``places`` holds the index of one occurrence of each distinct word.
    """

    def __init__(self, column: pa.Array) -> None:
        cleaned = pc.replace_substring_regex(column, r"[^\x00-\x7F\pL\pM]+", " ")
        self._texts = Texts.of(pc.utf8_lower(cleaned))
        words = self._texts.words(_LETTERS)
        hashes = self._texts.hash_words(words)
        self.numbers, unique_indices = factorize(hashes)
        self.owners = words.owners
        self.hashes = hashes[unique_indices]
        self.places = unique_indices
        self._starts = words.starts[unique_indices]
        self._lengths = words.lengths[unique_indices]

    def spellings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        word_bytes = self._texts.data[
            concat_ranges(self._starts[indices], self._lengths[indices])
        ]
        return pack_binary(word_bytes, lengths_to_offsets(self._lengths[indices])).cast(
            pa.string()
        )

    def code_points(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the code points of the selected words, space-separated and padded with a space at each end."""
        lengths = self._lengths[indices] + 1
        word_bytes = self._texts.data.take(
            concat_ranges(self._starts[indices], lengths), mode="clip"
        )
        word_bytes[np.cumsum(lengths) - 1] = _SPACE
        return np.frombuffer(
            f" {word_bytes.tobytes().decode()}".encode("utf-32-le"), np.uint32
        )


def _hash_char_ngrams(
    code_points: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and word index. Spaces are allowed only at the ends of n-grams of length 2 or more."""
    n_windows = max(len(code_points) - length + 1, 0)
    is_space = code_points == _SPACE
    hashes = np.full(n_windows, length, np.uint64)
    crosses_boundary = np.zeros(n_windows, bool)
    for offset in range(length):
        hashes *= GOLDEN_RATIO_64
        hashes += code_points[offset : offset + n_windows]
        if 0 < offset < length - 1 or length == 1:
            crosses_boundary |= is_space[offset : offset + n_windows]
    starts = np.flatnonzero(~crosses_boundary)
    return mix64(hashes[starts]), lengths_to_offsets(is_space)[starts + 1] - 1


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per n-gram of each ``word``, with the word hash as ``feature`` and the n-gram length as ``kind``."""
    for batch in batches:
        for chunk in chunks(batch["word"]):
            words = _DistinctWords(batch["word"][chunk])
            features = words.hashes.view(np.int64)
            code_points = words.code_points(slice(None))
            for length in range(1, longest_gram + 1):
                ngrams, word_indices = _hash_char_ngrams(code_points, length)
                kinds = np.full(len(ngrams), length, np.int32)
                yield pa.record_batch(
                    {
                        "feature": features[word_indices],
                        "kind": kinds,
                        "gram": ngrams.view(np.int64),
                    }
                )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    """Emit partial feature counts per language and chunk. ``kind`` is 0 for words and the length for n-grams."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            column = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunks(column, _TRAINING_CHUNK_BYTES):
                words = _DistinctWords(column[chunk])
                word_counts = np.bincount(words.numbers)
                code_points = words.code_points(slice(None))
                yield _build_counts_batch(
                    lang, _WORD_KIND, words.hashes, word_counts, words.spellings()
                )
                for length in range(1, longest_gram + 1):
                    ngrams, word_indices = _hash_char_ngrams(code_points, length)
                    codes, unique_indices = factorize(ngrams)
                    yield _build_counts_batch(
                        lang,
                        length,
                        ngrams[unique_indices],
                        np.bincount(codes, word_counts[word_indices]),
                    )


def _build_counts_batch(
    lang: pa.Scalar,
    kind: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    words: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(hashes)),
            "kind": np.full(len(hashes), kind, np.int32),
            "feature": hashes.view(np.int64),
            "word": pa.nulls(len(hashes), pa.string()) if words is None else words,
            "count": counts.astype(np.int64),
        }
    )
