"""Batches of texts stored in a contiguous byte buffer for vectorized tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from starload.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_weight,
    unpack_binary,
)

CHUNK_BYTES = 2**21


def byte_table(byte_values: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` lookup table that maps the given bytes to 1 and all others to 0."""
    byte_set = set(byte_values)
    return bytes(byte in byte_set for byte in range(256))


NON_SPACE = byte_table(set(range(256)) - set(b" \t\n\v\f\r"))
# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC = byte_table(
    byte for byte in range(256) if byte > 127 or bytes([byte]).isalnum()
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a :class:`Texts`. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_parent_indices(self.counts)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``. Null text is treated as empty."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray | list[str]) -> Texts:
        data, offsets = unpack_binary(
            pa.array(texts, pa.string()) if isinstance(texts, list) else texts, np.uint8
        )
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def classify(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self, word_table: bytes, standalone_table: bytes | None = None) -> Words:
        """Split each text into maximal runs of ``word_table`` bytes. Each ``standalone_table`` byte is its own word."""
        in_word = self.classify(word_table).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        if standalone_table is not None:
            in_word = in_word | self.classify(standalone_table).view(bool)
        starts = np.flatnonzero(in_word > continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word > continues_word[1:])
        return Words(
            starts, inclusive_ends + 1 - starts, np.searchsorted(starts, self.bounds)
        )

    def hash_words(self, words: Words) -> np.ndarray:
        return self.hash_ranges(words.starts, words.lengths)

    def hash_ranges(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        uint64_view = sliding_uint64_view(self.raw)
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_ranges = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ranges] - 1) // 8
        range_ids = np.repeat(long_ranges, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_values = (
            uint64_view[starts[range_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
        )
        np.add.at(
            hashes, range_ids, mix64(mix64(tail_values) + offsets.astype(np.uint64))
        )
        return mix64(hashes)


def sliding_uint64_view(raw: bytes) -> np.ndarray:
    """Return an array whose element ``i`` is ``raw[i:i + 8]`` as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


def hash_word_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first word index of every ``width``-word n-gram. N-grams never cross text boundaries."""
    ngram_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0)
    )
    rolling_hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += word_hashes[step : step + len(rolling_hashes)]
    return mix64(rolling_hashes[ngram_starts]), ngram_starts


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, sized so that their intermediate arrays fit in memory."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of a text column as an Arrow UDF. Other columns never leave the JVM."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in chunks(texts, chunk_bytes)]
            or [function(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text_col)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, so other input columns cannot collide with an operator's columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
