"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array, for a single shard.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type*
if it sorts before the next suffix in the text, and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type
suffix preceded by an L-type suffix.
"""

from __future__ import annotations

import numpy as np

from starload.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from starload.llm.texts import sliding_uint64_view

_PENDING = -1
# Below this many suffixes, a plain loop is faster than a vectorized operation.
_MIN_VECTORIZED_BATCH = 64
_MAX_BATCH_SIZE = 2**15


def build_suffix_array(raw: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``raw``, in lexicographic order of the suffixes."""
    text = np.zeros(len(raw) + 1, np.int32)
    text[:-1] = np.frombuffer(raw, np.uint8)
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(raw: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its ``suffix_array`` predecessor.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous position, so only the
    remaining (irreducible) positions are compared.
    """
    data = np.frombuffer(raw, np.uint8)
    size = len(raw)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = (predecessors == 0) | (predecessors == size)
    is_irreducible[:1] = True
    is_irreducible[1:] |= data[:-1] != data[predecessors[1:] - 1]
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[positions] = positions + _common_prefix_lengths(
        raw, positions, predecessors[positions].astype(np.int64)
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``text``, which must end with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    buckets = _Buckets(text)
    lms_positions = np.flatnonzero(buckets.smaller[1:] > buckets.smaller[:-1]) + 1

    # Induced sorting from LMS positions in any order sorts the LMS substrings (from one LMS position to the next).
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[buckets.induce(lms_positions)]
    order = order[order >= 0]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of identical symbols takes the type of its last position."""
    offsets = run_offsets(text)
    symbols = text[offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(offsets))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    differs = lengths[1:] != lengths[:-1]
    ties = np.flatnonzero(~differs)
    mismatches = (
        text[concat_ranges(starts[ties], lengths[ties])]
        != text[concat_ranges(starts[ties + 1], lengths[ties])]
    )
    differs[ties] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[ties])[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(differs)
    return ranks


class _Buckets:
    """Suffix array buckets, keyed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        self.smaller = _classify_suffixes(text)
        sizes = np.bincount(
            2 * text + self.smaller, minlength=2 * (int(text.max()) + 1)
        )
        offsets = lengths_to_offsets(sizes)
        self.starts = offsets[:-1:2]
        self.middles = offsets[1::2]
        self.ends = offsets[2::2]
        self.smaller_slots = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self.larger_before, self.smaller_before = np.full((2, len(text)), -1, np.int32)
        self.smaller_before[1:] = (text[:-1] + 1) * self.smaller[:-1] - 1
        self.larger_before[1:] = text[:-1] - self.smaller_before[1:] - 1

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes, then induce L-type suffixes left to right and S-type suffixes right to left."""
        # Position 0 induces nothing, so it is a safe placeholder for the slots that the first pass does not fill.
        slots = np.where(self.smaller_slots, np.int32(0), np.int32(_PENDING))
        _append_to_buckets(
            slots, self.middles.copy(), self.text[lms_positions], lms_positions
        )
        _induce_sort(slots, self.starts.copy(), self.larger_before)
        slots[1:][self.smaller_slots[1:]] = _PENDING
        reversed_slots = slots[::-1].copy()
        _induce_sort(reversed_slots, len(slots) - self.ends, self.smaller_before)
        return reversed_slots[::-1]


def _induce_sort(
    slots: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Run one induced sorting pass: for each suffix ``i``, append ``i - 1`` to bucket ``preceding_symbols[i]``, if any.

    All slots before the first pending one are final, so they can be processed as one batch.
    """
    slots_view = memoryview(slots)
    heads_view = memoryview(heads)
    symbols_view = memoryview(preceding_symbols)
    pos, batch_size = 0, _MAX_BATCH_SIZE
    while pos < len(slots):
        batch = slots[pos : pos + batch_size]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        if len(batch) >= _MIN_VECTORIZED_BATCH:
            symbols = preceding_symbols.take(batch)
            (valid_indices,) = (symbols >= 0).nonzero()
            _append_to_buckets(
                slots, heads, symbols[valid_indices], batch[valid_indices] - 1
            )
            pos += len(batch)
        else:
            for suffix in slots_view[pos : pos + _MIN_VECTORIZED_BATCH]:
                if (symbol := symbols_view[suffix]) >= 0:
                    slots_view[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
            pos += _MIN_VECTORIZED_BATCH
        batch_size = min(4 * (len(batch) + _MIN_VECTORIZED_BATCH), _MAX_BATCH_SIZE)


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append each suffix to its symbol's bucket, preserving input order within each bucket."""
    indices = np.arange(len(symbols))
    sort_keys = symbols.astype(np.int64) << 32 | indices
    sort_keys.sort()
    symbols = sort_keys >> 32
    offsets = run_offsets(symbols)
    buckets = symbols[offsets[:-1]]
    counts = offsets[1:] - offsets[:-1]
    slots[(heads[buckets] - offsets[:-1]).repeat(counts) + indices] = suffixes[
        sort_keys & 0xFFFFFFFF
    ]
    heads[buckets] += counts


def _common_prefix_lengths(
    raw: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing more 8-byte words per iteration as fewer pairs remain."""
    uint64_view = sliding_uint64_view(raw)
    max_lengths = len(raw) - np.maximum(left, right)
    lengths, active_pairs = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(active_pairs):
        n_words = min(max(_MAX_BATCH_SIZE // len(active_pairs), 1), len(raw))
        offsets = lengths[active_pairs, None] + 8 * np.arange(n_words)
        left_words, right_words = (
            uint64_view[np.minimum(starts[active_pairs, None] + offsets, len(raw))]
            for starts in (left, right)
        )
        diffs = left_words ^ right_words
        first_mismatch = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(first_mismatch)), first_mismatch]
        equal_bytes = np.bitwise_count(~first_diff & (first_diff - 1)) // 8
        lengths[active_pairs] += np.where(
            first_diff == 0, 8 * n_words, 8 * first_mismatch + equal_bytes
        )
        active_pairs = active_pairs[
            (first_diff == 0) & (lengths[active_pairs] < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
