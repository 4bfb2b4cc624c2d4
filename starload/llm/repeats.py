"""Exact substring deduplication across documents using sharded suffix arrays.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the minimum hash of its byte
n-grams, so identical windows have identical anchors. The job has four stages:

1. Compute each anchor's document frequency. A window whose anchor occurs in only one document cannot be a duplicate.
2. Partition the remaining windows by content, so identical windows land in the same shard.
   Consecutive windows assigned to the same shard are merged into one *segment*.
3. Build a suffix array over each shard's segments. Group adjacent suffixes whose common prefix covers a full window,
   and mark every occurrence outside the group's earliest document as a duplicate.
4. Shuffle the duplicate spans back to their source documents and remove them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starload.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    build_list_array,
    factorize,
    pack_binary,
    concat_ranges,
    is_duplicate_in_group,
    run_offsets,
    find_true_runs,
    unpack_binary,
)
from starload.llm.blocks import Blocks, HashFrequencies, mail, read_hash_frequencies
from starload.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from starload.llm.texts import Texts, sliding_uint64_view

MIN_REPEAT_BYTES = 50

_MAX_DOC_ID = np.iinfo(np.int64).max
_CACHE_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class RoutingConfig:
    """Document frequency thresholds for assigning windows to shards. They affect load balance, never the result.

    Anchors in up to ``few`` documents are routed by ``HashFrequencies.homes``, keeping a copied passage in one segment.
    Up to ``many``, they are routed by anchor hash to reduce skew. Above that, each window is routed by its own hash.
    """

    few: int = 128
    many: int = 20_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    block_bytes: int | None = None,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (``start``,
    exclusive ``end``) and the ``kept`` bytes. ``kept`` is binary because a removal can split a UTF-8 character.

    Matches are computed on the original input and never cross document boundaries. Null text is treated as empty,
    and texts are never truncated. Duplicates within one text, or between rows with the same id, are retained.
    Null ids sort last. Empty input produces an empty result.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must be at least 8 bytes long")
    blocks = Blocks(docs, block_bytes)
    anchor_frequencies_df = blocks.census(
        partial(_anchors_per_document, width=min_bytes)
    )
    segments_df = blocks.each_with(
        anchor_frequencies_df,
        partial(
            _emit_segments, width=min_bytes, n_shards=blocks.count, routing=routing
        ),
        "block int, sender int, doc_id binary, start binary, length binary, is_copy binary, text binary",
    )
    duplicate_spans_df = blocks.each_inbox(
        segments_df,
        partial(_search_shard, width=min_bytes),
        "block int, sender int, start binary, end binary",
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return blocks.each_with(duplicate_spans_df, _remove_duplicate_spans, schema)


@dataclass(frozen=True)
class _Runs:
    """Runs of consecutive windows that have the same key."""

    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray


def _find_anchor_runs(texts: Texts, width: int) -> _Runs:
    anchors = _compute_window_anchors(texts.raw, width)
    window_start_limits = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    for positions in (run_offsets(anchors), texts.bounds, window_start_limits):
        is_boundary[positions] = True
    offsets = np.flatnonzero(is_boundary)
    is_valid = offsets[:-1] < np.repeat(
        window_start_limits, np.diff(np.searchsorted(offsets, texts.bounds))
    )
    starts = offsets[:-1][is_valid]
    return _Runs(starts, np.diff(offsets)[is_valid], mix64(anchors[starts]))


def _compute_window_anchors(raw: bytes, width: int) -> np.ndarray:
    """Return the minimum n-gram hash of each window, where n is about two thirds of the window width."""
    ngram_size = 8 * max(width // 12, 1)
    ngrams_per_window = width - ngram_size + 1
    uint64_view = sliding_uint64_view(raw)
    anchors = np.empty(max(len(raw) - width + 1, 0), np.uint64)
    for chunk_start in range(0, len(anchors), _CACHE_CHUNK_SIZE):
        n_ngrams = (
            min(_CACHE_CHUNK_SIZE, len(anchors) - chunk_start) + ngrams_per_window - 1
        )
        partial_hashes = (
            uint64_view[chunk_start : chunk_start + n_ngrams + ngram_size - 8]
            * GOLDEN_RATIO_64
        )
        partial_hashes ^= partial_hashes >> 32
        hashes = np.zeros(n_ngrams, np.uint64)
        for offset in range(0, ngram_size, 8):
            hashes += partial_hashes[offset : offset + n_ngrams]
            hashes *= GOLDEN_RATIO_64
        n_covered = 1
        while step := min(n_covered, ngrams_per_window - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        anchors[chunk_start : chunk_start + len(hashes)] = hashes
    return anchors


def _drop_consecutive_duplicates(docs: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Drop consecutive duplicate rows. Return the deduplicated table and each input row's index into it."""
    doc_ids = docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    is_first = np.ones(len(docs), bool)
    same_id_rows = np.flatnonzero(doc_ids[1:] == doc_ids[:-1])
    texts, next_texts = (
        docs["text"].take(rows).fill_null("")
        for rows in (same_id_rows, same_id_rows + 1)
    )
    is_first[same_id_rows + 1] = pc.not_equal(texts, next_texts).to_numpy()
    return docs if is_first.all() else docs.filter(is_first), np.cumsum(is_first) - 1


def _anchors_per_document(docs: pa.Table, width: int) -> np.ndarray:
    docs, _ = _drop_consecutive_duplicates(docs)
    texts = Texts.of(docs["text"])
    runs = _find_anchor_runs(texts, width)
    return runs.keys[~is_duplicate_in_group(runs.keys, texts.owner_at(runs.starts))]


def _route_windows(
    texts: Texts,
    runs: _Runs,
    frequencies: HashFrequencies,
    width: int,
    n_shards: int,
    routing: RoutingConfig,
) -> _Runs:
    """Assign candidate duplicate windows to shards and return the maximal same-shard runs, sorted by shard."""
    is_hot_key = frequencies.counts > routing.many
    n_splits = np.where(is_hot_key, runs.n_windows, 1) * (frequencies.counts > 1)
    starts = concat_ranges(runs.starts, n_splits)
    is_hot_window = np.repeat(is_hot_key, n_splits)
    n_windows = np.repeat(np.where(is_hot_key, 1, runs.n_windows), n_splits)
    shard_keys = np.repeat(
        np.where(
            frequencies.counts <= routing.few, mix64(frequencies.homes), runs.keys
        ),
        n_splits,
    )
    shard_keys[is_hot_window] = texts.hash_ranges(
        starts[is_hot_window], np.full(is_hot_window.sum(), width)
    )
    shard_ids = shard_keys % np.uint64(n_shards)

    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (shard_ids[1:] != shard_ids[:-1]) | (
        starts[1:] != (starts + n_windows)[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    order = np.argsort(shard_ids[run_starts], kind="stable")
    return _Runs(
        starts[run_starts][order],
        np.add.reduceat(n_windows, run_starts)[order],
        shard_ids[run_starts][order],
    )


def _deduplicate_segments(
    raw: bytes, starts: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Drop duplicates of an earlier document's segments. Return the rest concatenated, and the duplicate mask."""
    segments = [
        raw[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    ]
    codes, unique_indices = factorize(np.array(segments, object))
    min_doc_ids = np.full(len(unique_indices), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    return b"".join(compress(segments, (~is_duplicate).tolist())), is_duplicate


def _emit_segments(
    docs: pa.Table, inbox: pa.Table, width: int, n_shards: int, routing: RoutingConfig
) -> pa.Table:
    """Emit a block's segments by shard. Duplicates from later documents go to the block's own shard, without text."""
    docs, _ = _drop_consecutive_duplicates(docs)
    texts = Texts.of(docs["text"])
    block_id = docs["block"][0].as_py()
    runs = _find_anchor_runs(texts, width)
    segments = _route_windows(
        texts,
        runs,
        read_hash_frequencies(runs.keys, inbox, n_shards),
        width,
        n_shards,
        routing,
    )
    doc_ids = (
        docs["doc_id"]
        .fill_null(_MAX_DOC_ID)
        .to_numpy()[texts.owner_at(segments.starts)]
    )
    lengths = segments.n_windows + width - 1
    raw, is_duplicate = _deduplicate_segments(
        texts.raw, segments.starts, lengths, doc_ids
    )
    shard_ids = np.where(is_duplicate, block_id, segments.keys)
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    return mail(
        shard_ids[order][offsets[:-1]],
        block_id,
        doc_id=pack_binary(doc_ids[order], offsets),
        start=pack_binary(segments.starts[order].astype(np.uint32), offsets),
        length=pack_binary(lengths[order].astype(np.uint32), offsets),
        is_copy=pack_binary(is_duplicate[order].view(np.uint8), offsets),
        text=pack_binary(
            np.frombuffer(raw, np.uint8),
            lengths_to_offsets((lengths * ~is_duplicate)[order])[offsets],
        ),
    )


def _search_shard(inbox: pa.Table, width: int) -> pa.Table:
    """Find the duplicate spans in a shard's segments and return them as byte offsets into their source blocks."""
    doc_ids, offsets = unpack_binary(inbox["doc_id"], np.int64)
    source_starts, lengths = (
        unpack_binary(inbox[name], np.uint32)[0].astype(np.int64)
        for name in ("start", "length")
    )
    is_duplicate = unpack_binary(inbox["is_copy"], np.uint8)[0].astype(bool)
    ids_with_text = np.flatnonzero(~is_duplicate)
    raw, is_duplicate[ids_with_text] = _deduplicate_segments(
        Texts.of(inbox["text"]).raw,
        lengths_to_offsets(lengths[ids_with_text])[:-1],
        lengths[ids_with_text],
        doc_ids[ids_with_text],
    )
    search_ids = np.flatnonzero(~is_duplicate)
    duplicate_ids = np.flatnonzero(is_duplicate)
    shard = Texts(raw, lengths_to_offsets(lengths[search_ids]))
    run_starts, run_ends = find_true_runs(
        _repeated_windows(shard, doc_ids[search_ids], width)
    )

    run_segments = shard.owner_at(run_starts)
    segment_ids = np.concatenate([search_ids[run_segments], duplicate_ids])
    starts = source_starts[segment_ids] + np.concatenate(
        [run_starts - shard.bounds[run_segments], np.zeros_like(duplicate_ids)]
    )
    ends = starts + np.concatenate(
        [run_ends - run_starts + width - 1, lengths[duplicate_ids]]
    )
    source_blocks = np.repeat(inbox["sender"].to_numpy(), np.diff(offsets))[segment_ids]
    order = np.argsort(source_blocks)
    offsets = run_offsets(source_blocks[order])
    start, end = (
        pack_binary(positions[order].astype(np.uint32), offsets)
        for positions in (starts, ends)
    )
    return mail(
        source_blocks[order][offsets[:-1]],
        inbox["block"][0].as_py(),
        start=start,
        end=end,
    )


def _repeated_windows(shard: Texts, doc_ids: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of positions whose window fits in its segment and also occurs in an earlier document's segment."""
    suffix_array = build_suffix_array(shard.raw)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(shard.raw, suffix_array)[suffix_array] < width
    )
    sentinel_rank = len(doc_ids)
    ranks = np.repeat(
        np.unique(doc_ids, return_inverse=True)[1].astype(np.int32),
        np.diff(shard.bounds),
    )
    ranks[
        concat_ranges(shard.bounds[1:] - width + 1, np.full(len(shard), width - 1))
    ] = sentinel_rank
    min_ranks = np.empty_like(ranks)
    min_ranks[suffix_array] = np.repeat(
        np.minimum.reduceat(ranks[suffix_array], group_starts),
        np.diff(group_starts, append=len(ranks)),
    )
    return (min_ranks < ranks) & (ranks != sentinel_rank)


def _remove_duplicate_spans(docs: pa.Table, inbox: pa.Table) -> pa.Table:
    deduplicated_docs, inverse_indices = _drop_consecutive_duplicates(docs)
    texts = Texts.of(deduplicated_docs["text"])
    starts, ends = (
        np.sort(unpack_binary(inbox[name], np.uint32)[0]).astype(np.int64)
        for name in ("start", "end")
    )
    doc_indices = texts.owner_at(starts)
    # Merge intervals. With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_indices = doc_indices[is_boundary[:-1]]

    span_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.raw)
    )
    kept_bytes = texts.data[
        np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    ]
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.bounds)
    ]
    doc_starts = texts.bounds[doc_indices]
    results = pa.table(
        {
            "n_bytes": np.diff(texts.bounds),
            "removed": build_list_array(
                doc_indices,
                len(texts),
                start=starts - doc_starts,
                end=ends - doc_starts,
            ),
            "kept": pack_binary(kept_bytes, texts.bounds - cumulative_removed),
        }
    )
    return results.take(inverse_indices).add_column(0, "doc_id", docs["doc_id"])
