"""License notice detection using an exact set-similarity join between text blocks and templates.

A *token* is a word bigram. Blocks are twice as long as the longest template and overlap by half, so every notice fits
entirely within a block. A block matches a template if it *contains* enough of the template's tokens. The join follows
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): tokens are sorted by ascending corpus
frequency, and prefix, length and positional filters prune only pairs that cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, concat, sort_array

from starload.llm.arrays import (
    build_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    build_struct_array,
)
from starload.llm.license_templates import PHRASES, TEMPLATES, Template
from starload.llm.texts import (
    ALPHANUMERIC,
    Texts,
    chunks,
    select_id_and_text,
    map_texts,
    hash_word_ngrams,
)

MIN_CONTAINMENT_PERCENT = 80

_SCAN_TYPE = (
    "struct<n_words: bigint, mentions: array<struct<label: string, word: bigint>>, notices: array<struct<"
    "label: string, template: bigint, first_word: bigint, containment: double, is_best: boolean>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``mentions`` and ``notices``, and their sorted ``labels`` for each row.

    A mention is an occurrence of a phrase as consecutive words. A notice is a block, identified by its first word's
    position, that contains at least ``min_percent`` of a template. Only the best match per block and template family
    contributes a label. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
    texts are scanned twice (the first pass counts the template tokens) and are never shuffled.

    Null texts are treated as empty, and long texts are not truncated. Rows are processed independently, so null and
    duplicate ids pass through, and empty input produces an empty result.
    """
    docs = select_id_and_text(docs)
    index = TemplateIndex(templates, min_percent, _order_by_frequency(docs, templates))
    scanned = docs.select(
        "doc_id",
        map_texts(partial(_scan_batch, index, dict(phrases)), _SCAN_TYPE, "text").alias(
            "scan"
        ),
    )
    labels = concat(
        "mentions.label", F.filter("notices", lambda notice: notice.is_best).label
    )
    return scanned.select("doc_id", "scan.*").withColumn(
        "labels", sorted_distinct(labels)
    )


def sorted_distinct(values: Column | str) -> Column:
    return sort_array(array_distinct(values))


class _WordHashes:
    """Word hashes and bigram tokens for a batch of texts."""

    def __init__(self, column: pa.Array | list[str]) -> None:
        texts = Texts.of(column).lower()
        words = texts.words(ALPHANUMERIC)
        self.hashes = texts.hash_words(words)
        self.bounds = words.bounds
        self.counts = words.counts
        self.tokens, self.token_words = hash_word_ngrams(self.hashes, self.bounds, 2)

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        return text_indices, word_indices - self.bounds[text_indices]


class TemplateIndex:
    """Templates encoded as sets of token ranks, with an inverted index over their prefixes."""

    def __init__(
        self, templates: Sequence[Template], min_percent: int, ranking: pd.Index
    ) -> None:
        words = _WordHashes([template.text for template in templates])
        if not 0 < min_percent <= 100 or not templates or words.counts.min() < 2:
            raise ValueError(
                "The join needs templates of two words or more, and a percentage above 0"
            )
        self.labels = [template.label for template in templates]
        self.families = pd.factorize(
            np.array([template.family for template in templates])
        )[0]
        self.stride = int(words.counts.max())
        self._ranking = ranking
        self._holds = np.zeros((len(ranking), len(templates)), bool)
        self._holds[
            ranking.get_indexer(words.tokens), words.locate(words.token_words)[0]
        ] = True
        self._sizes = self._holds.sum(axis=0)
        self._needed = (self._sizes * min_percent + 99) // 100
        suffix_lengths = self._sizes - self._holds.cumsum(axis=0)
        ranks, self._posted = (
            self._holds & (suffix_lengths >= self._needed - 1)
        ).nonzero()
        self._posted_after = suffix_lengths[ranks, self._posted]
        self._postings = np.searchsorted(ranks, np.arange(len(ranking) + 1))

    def block_sets(
        self, words: _WordHashes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, sorted token ranks and rank offsets of blocks that contain a template token."""
        ranks = self._ranking.get_indexer(words.tokens)
        word_indices = words.token_words[ranks >= 0]
        ranks = ranks[ranks >= 0]
        _, positions = words.locate(word_indices)
        keys = (word_indices - positions % self.stride) * len(self._ranking) + ranks
        previous_block_keys = keys[positions >= self.stride] - self.stride * len(
            self._ranking
        )
        keys = np.sort(np.concatenate([keys, previous_block_keys]))
        block_starts, ranks = np.divmod(
            keys[run_offsets(keys)[:-1]], len(self._ranking)
        )
        offsets = run_offsets(block_starts)
        return block_starts[offsets[:-1]], ranks, offsets

    def join(
        self, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, template index and containment of each match, ordered by set and then template."""
        sizes = np.diff(offsets)
        set_ids, template_ids = self._candidates(ranks, offsets)
        pair_ids = lengths_to_parent_indices(sizes[set_ids])
        overlap = np.bincount(
            pair_ids,
            self._holds[
                ranks[concat_ranges(offsets[set_ids], sizes[set_ids])],
                template_ids[pair_ids],
            ],
            len(set_ids),
        )
        is_match = overlap >= self._needed[template_ids]
        return (
            set_ids[is_match],
            template_ids[is_match],
            (overlap / self._sizes[template_ids])[is_match],
        )

    def _candidates(
        self, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(offsets)
        n_postings = np.diff(self._postings)[ranks]
        postings = concat_ranges(self._postings[ranks], n_postings)
        probes = lengths_to_parent_indices(n_postings)
        set_ids = lengths_to_parent_indices(sizes)[probes]
        template_ids = self._posted[postings]
        suffix_lengths = offsets[set_ids + 1] - probes - 1
        min_overlap = self._needed[template_ids]
        long_enough = sizes[set_ids] >= min_overlap
        in_prefix = suffix_lengths >= min_overlap - 1
        hits = np.flatnonzero(long_enough & in_prefix)
        pair_keys = set_ids[hits] * len(self._sizes) + template_ids[hits]
        order = np.argsort(pair_keys, kind="stable")
        pair_offsets = run_offsets(pair_keys[order])
        last_hits = hits[order[pair_offsets[1:] - 1]]
        # Positional filter: after the last shared prefix token, any further overlap is bounded by the shorter suffix.
        max_overlap = np.diff(pair_offsets) + np.minimum(
            suffix_lengths[last_hits], self._posted_after[postings[last_hits]]
        )
        last_hits = last_hits[max_overlap >= min_overlap[last_hits]]
        return set_ids[last_hits], template_ids[last_hits]


def _order_by_frequency(docs: DataFrame, templates: Sequence[Template]) -> pd.Index:
    """Return the template tokens by ascending corpus frequency. Only their counts are collected to the driver."""
    tokens = pd.Index(
        np.unique(_WordHashes([template.text for template in templates]).tokens)
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(tokens), np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                token_ids = tokens.get_indexer(_WordHashes(batch["text"][chunk]).tokens)
                counts += np.bincount(token_ids[token_ids >= 0], minlength=len(tokens))
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_tokens, "token bigint, count bigint")
        .groupBy("token")
        .sum("count")
    )
    frequencies = dict(totals.collect())
    return tokens[
        np.argsort(
            [frequencies.get(token_id, 0) for token_id in range(len(tokens))],
            kind="stable",
        )
    ]


def _scan_batch(
    index: TemplateIndex, phrases: dict[str, str], column: pa.Array
) -> pa.Array:
    words = _WordHashes(column)
    return build_struct_array(
        n_words=words.counts,
        mentions=_find_mentions(words, phrases),
        notices=_find_notices(words, index),
    )


def _find_mentions(words: _WordHashes, phrases: dict[str, str]) -> pa.Array:
    phrase_words = _WordHashes(list(phrases))
    matches_by_phrase = []
    for start, end in zip(
        phrase_words.bounds[:-1], phrase_words.bounds[1:], strict=True
    ):
        word_indices = np.flatnonzero(words.hashes == phrase_words.hashes[start])
        text_indices, positions = words.locate(word_indices)
        word_indices = word_indices[
            positions + end - start <= words.counts[text_indices]
        ]
        matches_by_phrase.append(
            word_indices[
                (
                    words.hashes[word_indices[:, None] + np.arange(end - start)]
                    == phrase_words.hashes[start:end]
                ).all(axis=1)
            ]
        )
    word_indices = np.concatenate([np.empty(0, np.int64), *matches_by_phrase])
    order = np.argsort(word_indices, kind="stable")
    text_indices, positions = words.locate(word_indices[order])
    labels = pa.array(phrases.values(), pa.string()).take(
        lengths_to_parent_indices([len(matches) for matches in matches_by_phrase])[
            order
        ]
    )
    return build_list_array(
        text_indices, len(words.counts), label=labels, word=positions
    )


def _find_notices(words: _WordHashes, index: TemplateIndex) -> pa.Array:
    block_starts, ranks, offsets = index.block_sets(words)
    block_ids, template_ids, containment = index.join(ranks, offsets)
    text_indices, positions = words.locate(block_starts[block_ids])
    max_containment = (
        pd.Series(containment)
        .groupby([block_ids, index.families[template_ids]])
        .transform("max")
        .to_numpy()
    )
    return build_list_array(
        text_indices,
        len(words.counts),
        label=pa.array(index.labels).take(template_ids),
        template=template_ids,
        first_word=positions,
        containment=containment,
        is_best=containment == max_containment,
    )
