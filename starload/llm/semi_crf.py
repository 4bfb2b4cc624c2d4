"""A semi-Markov conditional random field (semi-CRF), following Sarawagi and Cohen (2004).

A token sequence is segmented into entities of bounded length and single outside (non-entity) tokens. An entity's
score is the sum of its span-level feature weights for its type, plus a transition weight if it directly follows
another entity. Outside tokens score 0.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd

from starload.llm.arrays import lengths_to_parent_indices, concat_ranges

OUTSIDE = -1

_LOG_ZERO = -1e4
_EPOCHS = 3
_BATCH_SIZE = 48
_LEARNING_RATE = 0.5
_MIN_SEQUENCES_PER_FEATURE = 3


@dataclass(frozen=True)
class Segments:
    """Candidate entity spans as token ranges, sorted by ``starts``, each with a row of hashed features."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF model. ``weights`` has a column per type, a row per known feature and a final zero row for unknowns."""

    known: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def rows_of(self, segments: Segments) -> np.ndarray:
        return self.known.get_indexer(segments.features.ravel()).reshape(
            segments.features.shape
        )

    def score(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity type."""
        return sum(self.weights.take(column, axis=0) for column in feature_ids.T)

    def decode(self, candidates: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Return ``(start, end, type)`` for each entity in the best segmentation, using Viterbi decoding.

        Candidates that cannot outscore outside tokens, even with the best transition on both sides, are pruned.
        """
        max_transition_gain = 2 * max(self.transitions.max(), 0)
        transitions = self.transitions.tolist()
        # A path is (score, linked list of entities). `best_closed` is the best path ending strictly before `start`.
        best_closed = (0.0, None)
        end_heap = []
        paths_by_end = {}
        for segments in candidates:
            scores = self.score(self.rows_of(segments))
            viable_indices, labels = (scores + max_transition_gain > 0).nonzero()
            columns = (
                segments.starts[viable_indices],
                segments.ends[viable_indices],
                labels,
                scores[viable_indices, labels],
            )
            for start, end, label, score in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                while end_heap and end_heap[0] < start:
                    best_closed = _best_path(
                        best_closed, *paths_by_end.pop(heappop(end_heap)).values()
                    )
                adjacent_paths = paths_by_end.get(start, {}).items()
                prefix_score, entities = _best_path(
                    best_closed,
                    *(
                        (s + transitions[k][label], path)
                        for k, (s, path) in adjacent_paths
                    ),
                )
                if end not in paths_by_end:
                    heappush(end_heap, end)
                paths_by_label, path = paths_by_end.setdefault(end, {}), (
                    prefix_score + score,
                    ((start, end, label), entities),
                )
                paths_by_label[label] = _best_path(
                    paths_by_label.get(label, path), path
                )
        _, entities = _best_path(
            best_closed,
            *(
                path
                for paths_by_label in paths_by_end.values()
                for path in paths_by_label.values()
            ),
        )
        decoded = []
        while entities:
            entity, entities = entities
            decoded.append(entity)
        return decoded[::-1]


def fit_semi_crf(
    segments: Segments, labels: np.ndarray, n_types: int, offsets: np.ndarray
) -> SemiCrf:
    """Train a semi-CRF by maximising the conditional likelihood with AdaGrad.

    ``labels`` holds each candidate's gold entity type or ``OUTSIDE``, and ``offsets`` delimits each sequence's tokens.
    """
    segment_offsets = np.searchsorted(segments.starts, offsets)
    n_segments = np.diff(segment_offsets)
    vocabulary = _frequent_features(
        segments.features, lengths_to_parent_indices(n_segments)
    )
    model = SemiCrf(
        vocabulary,
        np.zeros((len(vocabulary) + 1, n_types), np.float32),
        np.zeros((n_types, n_types), np.float32),
    )
    feature_ids = model.rows_of(segments)
    rng = np.random.default_rng(0)
    weight_grad_sq_sums = np.ones_like(model.weights)
    transition_grad_sq_sums = np.ones_like(model.transitions)
    order = np.concatenate(
        [rng.permutation(np.flatnonzero(n_segments)) for _ in range(_EPOCHS)]
    )
    for batch_start in range(0, len(order), _BATCH_SIZE):
        batch = order[batch_start : batch_start + _BATCH_SIZE]
        segment_ids = concat_ranges(segment_offsets[batch], n_segments[batch])
        sequence_ids = lengths_to_parent_indices(n_segments[batch])
        starts = segments.starts[segment_ids]
        ends = segments.ends[segment_ids]
        batch_labels = labels[segment_ids]
        score_grads, transition_grads = expected_counts(
            model.score(feature_ids[segment_ids]),
            model.transitions,
            sequence_ids,
            starts - offsets[batch][sequence_ids],
            ends - starts,
        )
        gold = np.flatnonzero(batch_labels != OUTSIDE)
        score_grads[gold, batch_labels[gold]] -= 1
        is_adjacent = (ends[gold[:-1]] == starts[gold[1:]]) & (
            sequence_ids[gold[:-1]] == sequence_ids[gold[1:]]
        )
        np.subtract.at(
            transition_grads,
            (batch_labels[gold[:-1][is_adjacent]], batch_labels[gold[1:][is_adjacent]]),
            1,
        )

        active_rows, active_labels = (np.abs(score_grads) > 1e-4).nonzero()
        weight_ids = (
            feature_ids[segment_ids[active_rows]] * n_types + active_labels[:, None]
        )
        codes, unique_weight_ids = pd.factorize(weight_ids[weight_ids >= 0])
        weight_grads = np.bincount(
            codes,
            np.broadcast_to(
                score_grads[active_rows, active_labels][:, None], weight_ids.shape
            )[weight_ids >= 0],
        )
        _adagrad_update(
            model.weights.ravel(),
            weight_grad_sq_sums.ravel(),
            unique_weight_ids,
            weight_grads,
        )
        _adagrad_update(
            model.transitions, transition_grad_sq_sums, slice(None), transition_grads
        )
    return model


def expected_counts(
    scores: np.ndarray,
    transitions: np.ndarray,
    sequence_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return each candidate's per-type marginals and the expected transition counts."""
    n_tokens = int((starts + lengths).max())
    max_length = int(lengths.max())
    n_labels = len(transitions) + 1
    padded_transitions = np.pad(transitions, (0, 1))[:, :, None]
    lattice = np.full(
        (n_tokens, max_length, n_labels, sequence_ids.max() + 1), _LOG_ZERO, np.float32
    )
    lattice[:, 0, OUTSIDE] = 0
    lattice[starts, lengths - 1, :OUTSIDE, sequence_ids] = scores

    # Forward (alpha) and backward (beta) log scores by position and label, for a segment ending or starting there.
    alpha_end, alpha_start, beta_end, beta_start = np.zeros(
        (4, n_tokens + 1, *lattice.shape[2:]), np.float32
    )
    for pos in range(1, n_tokens + 1):
        lookback = np.arange(min(max_length, pos))
        alpha_end[pos] = _logsumexp(
            alpha_start[pos - 1 - lookback] + lattice[pos - 1 - lookback, lookback], 0
        )
        alpha_start[pos] = _logsumexp(alpha_end[pos][:, None] + padded_transitions, 0)
    for pos in reversed(range(n_tokens)):
        lookahead = min(max_length, n_tokens - pos)
        beta_start[pos] = _logsumexp(
            lattice[pos, :lookahead] + beta_end[pos + 1 : pos + 1 + lookahead], 0
        )
        beta_end[pos] = _logsumexp(padded_transitions + beta_start[pos], 1)

    log_z = alpha_start[n_tokens, OUTSIDE]
    context_scores = (
        alpha_start[starts, :OUTSIDE, sequence_ids]
        + beta_end[starts + lengths, :OUTSIDE, sequence_ids]
    )
    transition_counts = np.exp(
        alpha_end[1:-1, :, None] + padded_transitions + beta_start[1:-1, None] - log_z
    ).sum(axis=(0, 3))
    return (
        np.exp(context_scores + scores - log_z[sequence_ids, None]),
        transition_counts[:OUTSIDE, :OUTSIDE],
    )


def _frequent_features(features: np.ndarray, sequence_ids: np.ndarray) -> pd.Index:
    """Return the features that meet the minimum sequence count. Rarer features would only cause overfitting."""
    frequent = []
    for column in features.T:
        counts = (
            pd.DataFrame({"feature": column, "sequence": sequence_ids})
            .drop_duplicates()["feature"]
            .value_counts()
        )
        frequent.append(counts.index[counts >= _MIN_SEQUENCES_PER_FEATURE].to_numpy())
    return pd.Index(np.concatenate(frequent)).unique()


def _adagrad_update(
    weights: np.ndarray,
    grad_sq_sums: np.ndarray,
    indices: np.ndarray | slice,
    grads: np.ndarray,
) -> None:
    grad_sq_sums[indices] += grads**2
    weights[indices] -= _LEARNING_RATE * grads / np.sqrt(grad_sq_sums[indices])


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis)) + max_values.squeeze(axis)


def _best_path(*paths: tuple) -> tuple:
    return max(paths, key=lambda path: path[0])
