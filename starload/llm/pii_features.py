"""Candidate span generation and span-level feature extraction for PII detection.

A token is an alphanumeric sequence or a single punctuation mark. A candidate has at most ``MAX_SPAN_TOKENS`` tokens.
It either lies within a run of capitalised words or contains a *cue*: a digit, an at sign, a bracketed "at", the word
"dot", an access key prefix, or the word following a trigger word for a name or secret.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np

from starload.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
)
from starload.llm.pii_names import GIVEN_NAMES, PARTICLES
from starload.llm.semi_crf import Segments
from starload.llm.texts import ALPHANUMERIC, Texts, byte_table

MAX_SPAN_TOKENS = 16

# Trigger words that typically precede a person's name or a credential.
TITLES = ("mr", "mrs", "ms", "miss", "dr", "prof")
SECRET_NAMES = ("password", "passwd", "pwd", "token", "secret", "key")
# The four-character prefix of an AWS access key ID.
KEY_PREFIX = "AKIA"

_PUNCTUATION = byte_table(string.punctuation.encode())
_DIGITS = byte_table(string.digits.encode())
_UPPER_CASE = byte_table(string.ascii_uppercase.encode())
_LOWER, _TITLE, _UPPER, _CAMEL, _NUMBER, _MIXED = range(256, 262)
_STARTS_PER_STEP = 4096


class Tokens:
    """Tokens for a batch of texts, with prefix sums for computing any span's features in constant time."""

    def __init__(self, texts: Texts) -> None:
        self.words = words = texts.words(ALPHANUMERIC, _PUNCTUATION)
        self.starts = words.starts
        self.ends = words.starts + words.lengths
        self.owners = words.owners
        starts = self.starts
        ends = self.ends
        lengths = words.lengths
        digit_offsets = np.flatnonzero(texts.classify(_DIGITS))
        is_upper = _uppercase_mask(texts)
        self._digits = np.append(
            np.searchsorted(digit_offsets, starts), len(digit_offsets)
        )
        n_digits = np.diff(self._digits)
        n_upper = np.diff(
            np.searchsorted(np.flatnonzero(is_upper), starts),
            append=int(is_upper.sum()),
        )
        is_punct = texts.classify(_PUNCTUATION)[starts] == 1
        self._kinds = np.select(
            [
                is_punct,
                n_digits == lengths,
                n_digits > 0,
                n_upper == 0,
                n_upper == lengths,
                n_upper == is_upper[starts],
            ],
            [
                texts.data[starts].astype(np.int64),
                _NUMBER,
                _MIXED,
                _LOWER,
                _UPPER,
                _TITLE,
            ],
            _CAMEL,
        )
        self._glued = np.append(
            False, (starts[1:] == ends[:-1]) & (np.diff(self.owners) == 0)
        )[: len(starts)]
        self._hashes = texts.lower().hash_words(words)
        self._prefixes = texts.hash_ranges(
            starts, np.minimum(lengths, 4) * (self._kinds != _NUMBER)
        )
        is_number = self._kinds == _NUMBER
        length_buckets = np.select(
            [is_number, n_digits > 0],
            [np.minimum(lengths, 20), np.digitize(lengths, [5, 8, 16, 28])],
        )
        self._shapes = self._kinds * 32 + length_buckets
        self._word_before = np.maximum.accumulate(
            np.where(is_punct, -1, np.arange(len(starts)))
        )

        digits = texts.data[digit_offsets].astype(np.int64) - ord("0")
        doubled = 2 * digits - 9 * (digits > 4)
        is_even = np.arange(len(digits)) % 2 == 0
        self._luhn = np.array(
            [
                lengths_to_offsets(np.where(is_even == even, doubled, digits))
                for even in (True, False)
            ]
        )
        leading_values = np.append(digits, [0, 0, 0])[
            self._digits[:-1, None] + np.arange(3)
        ] @ [100, 10, 1]
        self._beyond_byte = lengths_to_offsets(
            is_number & ((lengths > 3) | ((lengths == 3) & (leading_values > 255)))
        )
        self._wordy, self._spaces = lengths_to_offsets(
            ~is_punct & (n_digits == 0)
        ), lengths_to_offsets(~self._glued)
        self._at_signs = lengths_to_offsets(
            (self._kinds == ord("@")) | self._is_one_of(["at"])
        )
        self._colons = lengths_to_offsets(self._kinds == ord(":"))
        self._announces = self._is_one_of([*TITLES]) + 2 * self._is_one_of(
            [*SECRET_NAMES]
        )
        self._announcers = lengths_to_offsets(self._announces > 0)
        self._ends_setting = (
            (self._announces > 1) & self._glued & (np.roll(self._kinds, 1) == ord("_"))
        )
        self._is_capitalised = (self._kinds >= _TITLE) & (self._kinds <= _CAMEL)
        self._is_given_name = self._is_capitalised.copy()
        self._is_given_name[self._is_capitalised] = np.isin(
            self._hashes[self._is_capitalised], _hash_word_list(GIVEN_NAMES)
        )
        self._given_names = lengths_to_offsets(self._is_given_name)
        self._is_particle = self._is_one_of(PARTICLES)
        self._particles = lengths_to_offsets(self._is_particle)

        separator_codes = np.where(
            is_punct, self._kinds, np.where(self._is_one_of(["at", "dot"]), 1, 0)
        )
        powers = np.cumprod(np.full(len(starts), GOLDEN_RATIO_64))
        self._inverse_powers = np.cumprod(
            np.full(len(starts), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
        )
        self._patterns = [
            (codes, np.cumsum(combine_hashes(codes, self._glued) * powers))
            for codes in (self._shapes, self._kinds, separator_codes)
        ]

    def candidates(self, is_excluded: np.ndarray) -> Iterator[Segments]:
        """Yield all candidate spans with no excluded token, in bounded batches ordered by start token."""
        indices = np.arange(len(self.starts))
        follows_trigger = self._near(
            self._announces > 0, indices, self._previous_word(indices)
        )
        is_bracketed_at = self._is_one_of(["at"]) & np.isin(
            self._near(self._kinds, indices, indices - 1), list(b"([")
        )
        is_cue = (
            (self._kinds >= _NUMBER)
            | (self._kinds == ord("@"))
            | is_bracketed_at
            | follows_trigger & (self._kinds >= _LOWER)
        )
        is_cue |= (self._prefixes == _hash_word_list([KEY_PREFIX])) | self._is_one_of(
            ["dot"]
        )
        next_cue, next_excluded, run_ends = (
            np.minimum.accumulate(np.where(mask, indices, len(indices))[::-1])[::-1]
            for mask in (is_cue, is_excluded, ~self._continues_run())
        )
        max_ends = np.minimum(
            np.minimum(next_excluded, self.words.bounds[self.owners + 1]),
            indices + MAX_SPAN_TOKENS,
        )
        candidate_starts = np.flatnonzero(
            (next_cue < max_ends) | self._is_capitalised & ~is_excluded
        )
        for offset in range(0, len(candidate_starts), _STARTS_PER_STEP):
            batch = candidate_starts[offset : offset + _STARTS_PER_STEP]
            starts = np.repeat(batch, max_ends[batch] - batch)
            last_indices = concat_ranges(batch, max_ends[batch] - batch)
            in_run = (
                self._is_capitalised[starts]
                & self._is_capitalised[last_indices]
                & (last_indices < run_ends[starts])
            )
            is_candidate = in_run | (last_indices >= next_cue[starts])
            starts = starts[is_candidate]
            ends = last_indices[is_candidate] + 1
            yield Segments(starts, ends, self._features(starts, ends))

    def _continues_run(self) -> np.ndarray:
        """Flag capitalised words and name connectors: particles, hyphens, apostrophes and periods after initials."""
        after_initial = np.roll((self._kinds == _UPPER) & (self.words.lengths == 1), 1)
        is_connector = (
            (self._kinds == ord("-"))
            | (self._kinds == ord("'"))
            | (self._kinds == ord(".")) & after_initial
        )
        return self._is_capitalised | self._is_particle | is_connector & self._glued

    def _features(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        last = end - 1
        n_tokens = end - first
        n_digits = self._digits[end] - self._digits[first]
        parity = self._digits[end] % 2
        checksum = (
            self._luhn[parity, self._digits[end]]
            - self._luhn[parity, self._digits[first]]
        )
        passes_luhn = (checksum % 10 == 0) & (n_digits >= 13)
        n_alpha_tokens, n_at_signs, n_colons, n_invalid_octets = (
            prefix_sums[end] - prefix_sums[first]
            for prefix_sums in (
                self._wordy,
                self._at_signs,
                self._colons,
                self._beyond_byte,
            )
        )
        n_spaces = self._spaces[end] - self._spaces[first + 1]
        shape_hash, kind_hash, separator_hash = (
            combine_hashes(
                codes[first],
                (prefix_hashes[last] - prefix_hashes[first])
                * self._inverse_powers[first],
            )
            for codes, prefix_hashes in self._patterns
        )
        left_context = self._attached(first, -1)
        right_context = self._attached(last, 1)
        prev_word = self._near(self._hashes, first, self._previous_word(first))
        trigger_type = self._near(self._announces, first, self._previous_word(first))
        prev_punct = np.minimum(self._near(self._kinds, first, first - 1), _LOWER)
        next_token = self._near(self._hashes, last, end)
        starts_with_given_name = self._is_given_name[first]
        n_given_names, n_particles = (
            prefix_sums[end] - prefix_sums[first]
            for prefix_sums in (self._given_names, self._particles)
        )
        features = (
            (np.zeros_like(first),),
            (shape_hash,),
            (kind_hash,),
            (separator_hash,),
            (shape_hash, passes_luhn),
            (kind_hash, n_invalid_octets > 0),
            (n_digits, passes_luhn, n_alpha_tokens > 0),
            (n_spaces, n_at_signs, n_alpha_tokens > 0),
            (n_spaces > 0, n_colons, n_tokens),
            (np.minimum(n_alpha_tokens, 3), np.minimum(n_spaces, 3)),
            (self._shapes[first], n_digits // 3),
            (self._shapes[last],),
            (self._prefixes[first], separator_hash),
            (left_context, self._kinds[first]),
            (right_context, self._kinds[last]),
            (self._near(self._kinds, last, end), kind_hash),
            (prev_word, prev_punct),
            (prev_word, kind_hash),
            (trigger_type,),
            (trigger_type, prev_punct, kind_hash),
            (self._announcers[end] > self._announcers[first],),
            (
                self._near(self._ends_setting, first, self._previous_word(first)),
                prev_punct,
                n_tokens,
            ),
            (starts_with_given_name, self._kinds[last]),
            (starts_with_given_name, n_given_names, n_particles, kind_hash),
            (prev_word, self._near(self._hashes, first, first - 2)),
            (next_token, kind_hash),
            (self._hashes[last], separator_hash),
        )
        return np.column_stack(
            [
                combine_hashes(*parts) + np.uint64(index)
                for index, parts in enumerate(features)
            ]
        )

    def _attached(self, boundary: np.ndarray, direction: int) -> np.ndarray:
        """Encode the kinds of up to two tokens adjacent to a span boundary with no whitespace in between."""
        encoded = np.zeros(len(boundary), np.int64)
        is_contiguous = np.ones(len(boundary), bool)
        for offset in (direction, 2 * direction):
            is_contiguous &= self._near(
                self._glued, boundary, boundary + offset + (direction < 0)
            )
            encoded = (
                encoded * 512
                + np.minimum(
                    self._near(self._kinds, boundary, boundary + offset), _LOWER
                )
                * is_contiguous
            )
        return encoded

    def _previous_word(self, indices: np.ndarray) -> np.ndarray:
        return np.where(indices > 0, self._word_before[indices - 1], -1)

    def _near(
        self, values: np.ndarray, indices: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Look up ``values`` at ``neighbours``, returning zero where a neighbour is outside its token's text."""
        in_same_text = (
            (neighbours >= 0)
            & (neighbours < len(values))
            & (self.owners.take(neighbours, mode="clip") == self.owners[indices])
        )
        return values.take(neighbours, mode="clip") * in_same_text

    def _is_one_of(self, words: list[str]) -> np.ndarray:
        return np.isin(self._hashes, _hash_word_list(words))


def _uppercase_mask(texts: Texts) -> np.ndarray:
    """Return a mask with 1 at the first byte of each upper-case letter, in any Unicode script."""
    mask = texts.classify(_UPPER_CASE).copy()
    non_ascii_offsets = np.flatnonzero(texts.data > 127)
    chars = np.frombuffer(
        texts.data[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    mask[non_ascii_offsets[texts.data[non_ascii_offsets] >> 6 == 3]] = (
        np.strings.isupper(chars)
    )
    return mask


def _hash_word_list(words: list[str]) -> np.ndarray:
    texts = Texts.of(words)
    return texts.hash_words(texts.words(ALPHANUMERIC))
