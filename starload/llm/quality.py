"""Document quality classification with multiple-instance learning, treating each document as a bag of passages.

Each passage is encoded as character class, repetition and hashed word features. A gated attention network, trained
only on document-level labels, weights the passages and scores their weighted mean, so a low-quality passage can lower
the score of a long document instead of being averaged out.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from starload.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    is_duplicate_in_group,
    unpack_binary,
)
from starload.llm.attention import GatedAttentionNetwork
from starload.llm.texts import (
    NON_SPACE,
    Texts,
    select_id_and_text,
    map_texts,
    hash_word_ngrams,
)

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_BYTES = 2**26
MIN_SCORE = 0.3

# ASCII character classes. Two additional classes cover the remaining ASCII bytes and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "'\"()-",
    "<>[]{}/\\=",
    "#$%&*+@^_`~",
    "|",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_N_STATISTICS = _N_CHAR_CLASSES + 5
_WORD_BUCKETS = 46
_N_FEATURES = _N_STATISTICS + _WORD_BUCKETS
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    network: GatedAttentionNetwork

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full text. Null is scored as an empty string."""
        return map_texts(self._score_texts, "double", text)

    def _score_texts(self, column: pa.Array) -> pa.Array:
        passages, offsets = encode_passages(Texts.of(column))
        return pa.array(
            self.network.forward((passages - self.centre) / self.spread, offsets).scores
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit the model to ``labels`` (``doc_id``, ``quality`` 0 or 1) on a deterministic sample of whole documents.

    The sample is capped at ``max_documents`` documents and ``max_bytes`` of text, and excludes documents larger than
    a quarter of ``max_bytes``. Encoding runs on the executors, so the driver collects features rather than text.
    Rows with a null id, text or label are ignored. Duplicate rows are dropped, and multiple labels for a document
    are averaged. With no training data, every text scores 0.5.
    """
    encoded = map_texts(_pack_passages, "binary", "text").alias("passages")
    sample = _sample_training_data(docs, labels, max_documents, max_bytes).select(
        "lot", "label", encoded
    )
    sample = sample.toArrow().sort_by("lot")
    network = GatedAttentionNetwork(_N_FEATURES)
    mean = np.zeros(_N_FEATURES)
    scale = np.ones(_N_FEATURES)
    if len(sample):
        values, offsets = unpack_binary(sample["passages"], np.float32)
        passages = values.reshape(-1, _N_FEATURES)
        # Leave the small hashed word frequencies unscaled so the model cannot use them to overfit a few labels.
        mean = passages.mean(axis=0, dtype=np.float64)
        scale[:_N_STATISTICS] = (
            passages[:, :_N_STATISTICS].std(axis=0, dtype=np.float64)
            + _MIN_FEATURE_SCALE
        )
        network.fit(
            (passages - mean) / scale,
            offsets // _N_FEATURES,
            sample["label"].to_numpy(),
        )
    return QualityModel(mean, scale, network)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= min_score``) for each row, in a single scan.

    Rows are scored independently, so null and duplicate ids pass through, and an empty input gives an empty result.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def encode_passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and each text's row offsets. A text with no words counts as one passage."""
    words = texts.words(NON_SPACE)
    n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(n_passages)
    text_indices = lengths_to_parent_indices(n_passages)
    word_offsets = (
        words.bounds[text_indices]
        + concat_ranges(0, n_passages)
        * words.counts[text_indices]
        // n_passages[text_indices]
    )
    n_words = np.diff(word_offsets, append=len(words.starts))
    byte_offsets = np.append(words.starts, 0)[word_offsets]
    byte_offsets[offsets[:-1]] = texts.bounds[:-1]
    n_bytes = np.diff(byte_offsets, append=len(texts.raw))

    hashes = texts.lower().hash_words(words)
    passage_indices = lengths_to_parent_indices(n_words)
    bigram_hashes, bigram_starts = hash_word_ngrams(
        hashes, lengths_to_offsets(n_words), 2
    )
    duplicate_selectors = (
        is_duplicate_in_group(hashes, passage_indices),
        bigram_starts[
            is_duplicate_in_group(bigram_hashes, passage_indices[bigram_starts])
        ],
        bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]],
    )
    inverse_word_counts = 1 / np.maximum(n_words, 1)
    features = [
        np.sqrt(
            _class_proportions(
                texts.classify(_BYTE_TO_CHAR_CLASS), n_bytes, _N_CHAR_CLASSES
            )
        ),
        np.log1p(n_words),
        np.log1p(n_bytes * inverse_word_counts),
        *(
            np.bincount(passage_indices[selector], minlength=len(n_words))
            * inverse_word_counts
            for selector in duplicate_selectors
        ),
        _class_proportions(
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.uint8), n_words, _WORD_BUCKETS
        ),
    ]
    return np.column_stack(features).astype(np.float32), offsets


def _class_proportions(
    classes: np.ndarray, sizes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the proportion of each class within consecutive groups of the given sizes."""
    bin_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bin_indices += classes
    return (
        np.bincount(bin_indices, minlength=len(sizes) * n_classes).reshape(
            -1, n_classes
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _pack_passages(column: pa.Array) -> pa.Array:
    passages, offsets = encode_passages(Texts.of(column))
    return pack_binary(passages.ravel(), offsets * _N_FEATURES)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample rows with ``lot``, ``label`` and ``text``. Ids are sampled first so only their texts are shuffled."""
    docs = select_id_and_text(docs)
    size = octet_length("text")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .filter("label IS NOT NULL")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    sample = (
        docs.filter(size <= max_bytes // 4)
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    sample = sample.withColumn("lot", xxhash64("doc_id", "text"))
    sizes = sample.select("lot", size.alias("size")).orderBy("lot").limit(max_documents)
    within_budget = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy("lot"))
    ).filter(col("total") <= max_bytes)
    return sample.join(broadcast(within_budget), "lot", "semi")
