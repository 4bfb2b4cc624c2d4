"""Signature trees for an exact Jaccard similarity join within a single task.

Each leaf encodes one set as a bitmap, with a bit per token that occurs in at least two of the task's sets. An internal
node stores the bitwise OR of its children's bitmaps and their minimum and maximum set sizes. A dual-tree traversal
prunes node pairs whose similarity upper bound is below the threshold. For a pair of leaves the bound is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starload.llm.arrays import factorize, lengths_to_parent_indices
from starload.llm.links import Pairs

FAN_OUT = 32


def shared_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitmap row of 64-bit words, omitting tokens that occur in only one set."""
    token_ids, _ = factorize(tokens)
    is_shared = np.bincount(token_ids) > 1
    n_words = int(is_shared.sum()) // 64 + 1
    shared_mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]]
    rows = lengths_to_parent_indices(np.diff(offsets))[shared_mask]
    bitmaps = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        rows * n_words + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, n_words)


@dataclass(frozen=True)
class _Nodes:
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _Nodes:
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return _Nodes(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )

    def children_of(self, parent: int) -> _Nodes:
        rows = slice(parent * FAN_OUT, (parent + 1) * FAN_OUT)
        return _Nodes(self.bitmaps[rows], self.smallest[rows], self.largest[rows])


def find_similar_pairs(
    bitmaps: np.ndarray, sizes: np.ndarray, percent: int, split: int | None = None
) -> Iterator[Pairs]:
    """Yield batches of unique row pairs whose Jaccard similarity is at least ``percent``.

    If ``split`` is set, only join rows ``[:split]`` with rows ``[split:]``. Pruning is best if similar sets are adjacent.
    """
    offset = split or 0
    left = [_Nodes(bitmaps[:split], sizes[:split], sizes[:split])]
    right = [_Nodes(bitmaps[offset:], sizes[offset:], sizes[offset:])]
    if not len(left[0].bitmaps) or not len(right[0].bitmaps):
        return
    while len(left) == 1 or len(left[-1].bitmaps) > 1 or len(right[-1].bitmaps) > 1:
        left.append(left[-1].parents())
        right.append(right[-1].parents())

    stack = [(len(left) - 1, 0, 0)]
    while stack:
        level, left_node, right_node = stack.pop()
        words = np.flatnonzero(
            left[level].bitmaps[left_node] & right[level].bitmaps[right_node]
        )
        is_candidate = _may_link(
            left[level - 1].children_of(left_node),
            right[level - 1].children_of(right_node),
            words,
            percent,
        )
        if split is None and left_node == right_node:
            is_candidate = np.triu(is_candidate, 1 if level == 1 else 0)
        rows, columns = is_candidate.nonzero()
        rows, columns = rows + left_node * FAN_OUT, columns + right_node * FAN_OUT
        if level > 1:
            stack.extend(
                (level - 1, row, column)
                for row, column in zip(rows, columns, strict=True)
            )
        elif len(rows):
            yield rows, columns + offset


def _may_link(
    left: _Nodes, right: _Nodes, words: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of node pairs whose Jaccard similarity upper bound is at least ``percent``."""
    intersection = left.bitmaps[:, None, words] & right.bitmaps[None, :, words]
    max_overlap = np.bitwise_count(intersection).sum(axis=2, dtype=np.int64)
    max_overlap = np.minimum(max_overlap, np.minimum.outer(left.largest, right.largest))
    min_union = (
        np.maximum(left.smallest[:, None], max_overlap)
        + np.maximum(right.smallest, max_overlap)
        - max_overlap
    )
    return 100 * max_overlap >= percent * min_union
