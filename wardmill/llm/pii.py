"""Detect and mask personally identifiable information (PII).

Regex patterns with validation handle the simple cases. A conditional random field (CRF) over word shapes detects
context-dependent or free-form PII: names, street addresses, national phone numbers, ID numbers and secrets.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.llm.crf import Field, fit_crf
from wardmill.llm.pii_patterns import PATTERN_KINDS, is_valid, find_pattern_spans
from wardmill.llm.texts import (
    Texts,
    clean_text,
    get_packed_column,
    pack_columns,
    unpack_columns,
    with_text_columns,
)
from wardmill.llm.word_shapes import tokenize_with_shapes, build_type_features

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


class Span(NamedTuple):
    """A PII span covering the code point range ``[start, end)`` of a text."""

    kind: str
    start: int
    end: int
    by_pattern: bool


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger with BIO labels: 0 is non-PII, ``2k + 1`` begins kind ``k``, ``2k + 2`` continues it."""

    kinds: Sequence[str]
    field: Field

    def find(self, texts: Texts) -> list[list[Span]]:
        """Return each text's spans sorted by kind and start. Regex kinds come first, then the rest alphabetically."""
        strings = texts.strings()
        tagged = [[] for _ in strings]
        for text_idx, span in self._tag(texts):
            if is_valid(span.kind, strings[text_idx][span.start : span.end]):
                tagged[text_idx].append(span)
        kind_order = [*PATTERN_KINDS, *self.kinds]
        merged = map(_merge_pattern_matches, strings, tagged)
        return [
            sorted(
                spans,
                key=lambda span: (kind_order.index(span.kind), span.start, span.end),
            )
            for spans in merged
        ]

    def _tag(self, texts: Texts) -> Iterator[tuple[int, Span]]:
        chunk_offset = 0
        for chunk in texts.parts(before=b"\n"):
            code_points = chunk.code_points()
            yield from self._tag_lines(code_points, chunk_offset)
            chunk_offset += len(code_points.units)

    def _tag_lines(
        self, code_points: Texts, chunk_offset: int
    ) -> Iterator[tuple[int, Span]]:
        tokenized = tokenize_with_shapes(code_points)
        labels = self.field.decode(tokenized.lines)
        kind_ids = (labels - 1) // 2
        is_continuation = (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        is_continuation[tokenized.lines.tokens[tokenized.lines.first]] = False
        first = np.flatnonzero((labels > 0) & ~is_continuation)
        last = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        text_indices = np.searchsorted(tokenized.tokens.offsets, first, "right") - 1
        text_offsets = code_points.offsets[text_indices] - chunk_offset
        starts = tokenized.tokens.starts[first] - text_offsets
        ends = tokenized.tokens.ends[last] - text_offsets
        for text_idx, kind_id, start, end in zip(
            text_indices.tolist(),
            kind_ids[first].tolist(),
            starts.tolist(),
            ends.tolist(),
        ):
            yield text_idx, Span(self.kinds[kind_id], start, end, False)


def train_tagger(
    train_df: DataFrame,
    max_rows: int = 5000,
    penalty: float = 0.1,
    tolerance: float = 1e-3,
) -> Tagger:
    """Train a tagger on short ``text`` values labeled with ``spans`` (``kind``, ``start``, ``end`` in code points).

    Samples at most ``max_rows`` rows by text hash. Null texts and span lists are treated as empty.
    ``penalty`` and ``tolerance`` are passed to ``crf.fit_crf``.
    """
    spans = F.transform(
        "spans",
        lambda span: F.struct(*(span[name].alias(name) for name in Span._fields[:3])),
    )
    examples_df = train_df.select(
        clean_text("text").alias("text"), spans.alias("spans")
    )
    rows = examples_df.orderBy(F.xxhash64("text"), "spans").limit(max_rows).collect()
    annotations = [
        (i, *span)
        for i, row in enumerate(rows)
        for span in row.spans or ()
        if None not in tuple(span)
    ]
    kinds = sorted({kind for _, kind, _, _ in annotations})

    code_points = Texts.of([row.text for row in rows]).code_points()
    tokenized = tokenize_with_shapes(code_points)
    labels = np.zeros(len(tokenized.tokens.starts), np.int64)
    for i, kind, start, end in annotations:
        start, end = np.clip(
            code_points.offsets[i] + [start, end], *code_points.offsets[i : i + 2]
        )
        span_labels = labels[
            tokenized.tokens.ends.searchsorted(
                start, "right"
            ) : tokenized.tokens.starts.searchsorted(end)
        ]
        span_labels[:] = 2 * kinds.index(kind) + 2
        span_labels[:1] -= 1
    return Tagger(
        kinds,
        fit_crf(
            tokenized.lines,
            labels,
            2 * len(kinds) + 1,
            build_type_features(),
            penalty,
            tolerance,
        ),
    )


def with_pii_spans(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add a ``pii_spans`` column containing each text's spans, ordered as in ``Tagger.find``.

    All regex matches are kept, and spans of different kinds may overlap. CRF spans are added unless they fail
    validation or are contained in a regex match. Null or empty texts have no spans. Each row is processed
    independently and in full, without a shuffle. An existing column with the same name is replaced.
    """
    return with_text_columns(
        docs, [text], f"pii_spans {_SPANS_TYPE}", lambda texts: [tagger.find(texts)]
    )


def mask_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace each span that ``with_pii_spans`` detects with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans collapse into the first span's placeholder. No rows are dropped. Null texts, texts without
    PII and all other columns are unchanged.
    """

    def mask_batch(texts: Texts) -> list:
        texts_with_spans = zip(texts.strings(), tagger.find(texts))
        return [
            [
                _mask_spans(string, spans) if spans else None
                for string, spans in texts_with_spans
            ]
        ]

    masked_df = with_text_columns(
        pack_columns(docs), [get_packed_column(docs, text)], "masked string", mask_batch
    )
    return unpack_columns(
        masked_df, docs, **{text: F.coalesce("masked", get_packed_column(docs, text))}
    )


def _merge_pattern_matches(text: str, tagged: list[Span]) -> list[Span]:
    matches = [Span(*span, by_pattern=True) for span in find_pattern_spans(text)]
    intervals = sorted((match.start, match.end) for match in matches)
    starts = [start for start, _ in intervals]
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    return matches + [
        span for span in tagged if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
