"""Linear-time greedy longest-match (WordPiece) token counting, without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in which each state stores
a failure link to follow when no edge matches, and the number of tokens emitted by following it (failure pops).
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starload.llm.arrays import lengths_to_offsets, factorize, build_struct_array
from starload.llm.texts import NON_SPACE, Texts, select_id_and_text, map_texts

WORD_START = b" "
DEFAULT_VOCABULARY = "piece_bpe_32k.model"

_ROOT, _NO_LINK = 0, -1


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Load tokens from a SentencePiece ``.model``, or a text file with one per line and ``##`` marking continuations.

    Word-initial tokens are prefixed with ``WORD_START``. The default file is in the directory given by the
    ``TOKENIZER_DIR`` environment variable. The file is read once, on the driver.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if file.suffix != ".model":
        return [
            token[2:] if token.startswith(b"##") else WORD_START + token
            for token in file.read_bytes().split()
        ]
    model = SentencePieceProcessor(model_file=str(file))
    tokens_by_id = {
        token_id: model.id_to_piece(token_id) for token_id in range(len(model))
    }
    return [
        (
            bytes([int(token[1:-1], 16)])
            if model.is_byte(token_id)
            else token.replace("▁", " ").encode()
        )
        for token_id, token in tokens_by_id.items()
        if not model.is_control(token_id) and not model.is_unknown(token_id)
    ]


class LongestMatchAutomaton:
    """A byte-level trie with failure links. Edges are keyed by ``256 * state + byte``."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self._edges: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[]]
        terminal_states = set()
        for token in vocabulary:
            state = _ROOT
            for byte in token:
                if 256 * state + byte not in self._edges:
                    self._edges[256 * state + byte] = len(children)
                    children[state].append((byte, len(children)))
                    children.append([])
                state = self._edges[256 * state + byte]
            terminal_states.add(state)

        self._links = [_NO_LINK] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, state in children[parent]:
                failure = (
                    (_ROOT, 1) if state in terminal_states else self._fail(parent, byte)
                )
                self._links[state], self._popped[state] = failure
                queue.append(state)

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching cannot tokenize it."""
        get_edge = self._edges.get
        state = _ROOT
        n_tokens = 0
        for byte in WORD_START + word:
            if (next_state := get_edge(256 * state + byte)) is None:
                next_state, n_popped = self._fail(state, byte)
                if next_state == _NO_LINK:
                    return 0
                n_tokens += n_popped
            state = next_state
        while state > _ROOT:
            state, n_tokens = self._links[state], n_tokens + self._popped[state]
        return n_tokens if state == _ROOT else 0

    def _fail(self, state: int, byte: int) -> tuple[int, int]:
        """Follow failure links until an edge matches ``byte``. Return the next state and the emitted token count."""
        n_popped = 0
        while (link := self._links[state]) != _NO_LINK:
            state, n_popped = link, n_popped + self._popped[state]
            if (next_state := self._edges.get(256 * state + byte)) is not None:
                return next_state, n_popped
        return _NO_LINK, 0


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row, in one scan with no shuffle.

    Words are split on ASCII whitespace. A word that cannot be tokenized counts as one unknown token. Null or blank
    text has zero counts, and texts and words are never truncated. Rows are processed independently, so null and
    duplicate ids pass through. Empty input produces an empty result.
    """
    count_batch = partial(_count_batch_tokens, LongestMatchAutomaton(vocabulary))
    counts_col = map_texts(
        count_batch,
        "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>",
        "text",
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", counts_col.alias("counts"))
        .select("doc_id", "counts.*")
    )


def _count_batch_tokens(automaton: LongestMatchAutomaton, batch: pa.Array) -> pa.Array:
    texts = Texts.of(batch)
    words = texts.words(NON_SPACE)
    codes, unique_indices = factorize(texts.hash_words(words))
    spans = zip(
        words.starts[unique_indices].tolist(),
        (words.starts + words.lengths)[unique_indices].tolist(),
        strict=True,
    )
    token_counts = np.array(
        [automaton.count(texts.raw[start:end]) for start, end in spans], np.int64
    )[codes]
    n_known, n_unknown = (
        np.diff(lengths_to_offsets(values)[words.bounds])
        for values in (token_counts, token_counts == 0)
    )
    return build_struct_array(
        n_words=words.counts, n_tokens=n_known + n_unknown, n_unknown=n_unknown
    )
