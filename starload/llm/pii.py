"""PII detection and masking with a semi-Markov conditional random field (CRF).

The model scores candidate spans using shape, checksum and context features, and jointly predicts their boundaries and
entity types. Strict regex matches are always retained, and the model adds what they miss: national phone number
formats, obfuscated email addresses, IPv6 addresses, social security numbers, credentials, and names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from starload.llm.arrays import lengths_to_offsets
from starload.llm.pii_examples import generate_synthetic_examples
from starload.llm.pii_features import Tokens
from starload.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from starload.llm.semi_crf import OUTSIDE, Segments, SemiCrf, fit_semi_crf
from starload.llm.texts import Texts, select_id_and_text, map_texts

KINDS = (*PATTERN_KINDS, "ssn", "secret", "name")
MAX_EXAMPLES = 5_000

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def train_span_model(
    examples: Iterable[tuple[str, list[Span]]], max_examples: int = MAX_EXAMPLES
) -> SemiCrf:
    """Train the model on the first ``max_examples`` sentence-length snippets and their ground-truth spans."""
    snippets, spans = zip(*islice(examples, max_examples), strict=True)
    tokens = _TokensWithOffsets(list(snippets))
    batches = list(tokens.free_candidates([]))
    segments = Segments(
        *map(
            np.concatenate,
            zip(*((b.starts, b.ends, b.features) for b in batches), strict=True),
        )
    )
    span_labels = {
        (row, start, end): KINDS.index(kind)
        for row, row_spans in enumerate(spans)
        for kind, start, end in row_spans
    }
    key_columns = (
        tokens.owners[segments.starts],
        tokens.first_points[segments.starts],
        tokens.end_points[segments.ends - 1],
    )
    labels = [
        span_labels.get(key, OUTSIDE)
        for key in zip(*(column.tolist() for column in key_columns), strict=True)
    ]
    return fit_semi_crf(segments, np.array(labels), len(KINDS), tokens.words.bounds)


@cache
def default_span_model() -> SemiCrf:
    """Return a cached model trained on synthetic examples. Training takes a few seconds."""
    return train_span_model(generate_synthetic_examples(MAX_EXAMPLES))


def find_personal_data(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Detect PII and return ``doc_id`` and ``spans`` for each input row, in a single scan with no shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` code point offsets, and a ``by_pattern`` flag. Spans are
    sorted by kind, in ``KINDS`` order, and then by start. Spans predicted by the model never overlap other spans.

    Null or empty texts have no spans, and long texts are not truncated. Rows are processed independently, so null
    and duplicate ids pass through, and an empty input gives an empty result.
    """
    spans = map_texts(partial(_list_spans, model), _SPANS_TYPE, make_valid_utf8("text"))
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def mask_personal_data(text: Column | str, model: SemiCrf) -> Column:
    """Replace each PII span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged and nulls are preserved."""
    return map_texts(partial(_mask_texts, model), "string", make_valid_utf8(text))


class _TokensWithOffsets(Tokens):
    """Tokens with start and end code point offsets relative to their source text."""

    def __init__(self, strings: list[str]) -> None:
        # Append a sentinel token that no entity can include, so each text is segmented independently of the next.
        texts = Texts.of([f"{text} ;" for text in strings])
        super().__init__(texts)
        continuation_offsets = np.flatnonzero(texts.data >> 6 == 2)
        self.origins, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (texts.bounds, self.starts, self.ends)
        )
        self.first_points, self.end_points = (
            starts - self.origins[self.owners],
            ends - self.origins[self.owners],
        )

    def free_candidates(self, excluded_spans: list[list[Span]]) -> Iterator[Segments]:
        """Return batches of candidates that overlap neither ``excluded_spans`` nor a sentinel token."""
        covered = np.zeros(self.origins[-1], bool)
        covered[self.origins[1:] - 1] = True
        for text_offset, spans in zip(
            self.origins.tolist(), excluded_spans, strict=False
        ):
            for span in spans:
                covered[text_offset + span.start : text_offset + span.end] = True
        prefix_sums = lengths_to_offsets(covered)
        text_offsets = self.origins[self.owners]
        return self.candidates(
            prefix_sums[text_offsets + self.end_points]
            > prefix_sums[text_offsets + self.first_points]
        )


def _find_spans(
    model: SemiCrf, column: pa.Array
) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """Yield ``(row index, text, pattern spans, model spans)`` for each text with at least one span."""
    strings = column.fill_null("").to_pylist()
    pattern_spans = [find_pattern_spans(text) for text in strings]
    model_spans = [[] for _ in strings]
    tokens = _TokensWithOffsets(strings)
    for start, end, kind in model.decode(tokens.free_candidates(pattern_spans)):
        span = Span(
            KINDS[kind],
            int(tokens.first_points[start]),
            int(tokens.end_points[end - 1]),
        )
        model_spans[tokens.owners[start]].append(span)
    return (
        result
        for result in zip(
            range(len(strings)), strings, pattern_spans, model_spans, strict=True
        )
        if result[2] or result[3]
    )


def _list_spans(model: SemiCrf, column: pa.Array) -> pa.Array:
    spans_by_row = [[] for _ in range(len(column))]
    for row, _, pattern_spans, model_spans in _find_spans(model, column):
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in model_spans
        ]
        spans_by_row[row] = sorted(
            spans, key=lambda span: (KINDS.index(span[0]), span[1])
        )
    return pa.array(spans_by_row, pa.list_(_ARROW_SPAN))


def _mask_texts(model: SemiCrf, column: pa.Array) -> pa.Array:
    has_pii = np.zeros(len(column), bool)
    masked_texts = []
    for row, text, pattern_spans, model_spans in _find_spans(model, column):
        parts, cursor = [], 0
        for span in sorted(
            pattern_spans + model_spans, key=lambda span: (span.start, -span.end)
        ):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        has_pii[row] = True
        masked_texts.append("".join(parts) + text[cursor:])
    return pc.replace_with_mask(column, has_pii, pa.array(masked_texts, column.type))
