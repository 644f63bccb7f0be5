"""PII detection and redaction for text columns.

Regex matches take precedence. Tagger spans are added only if they overlap no regex match, and cover names,
addresses, national phone and identity numbers, bank accounts, birth dates and secrets.

Edge cases: null and empty texts have no spans, and redaction leaves them unchanged. Long texts are never
truncated. Both functions return a column that depends only on each row's text, so ids, duplicate rows and
other columns do not affect the result.
"""

from bisect import bisect_left
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from nextbuy.llm.batches import apply_text_udf
from nextbuy.llm.pii.patterns import find_pattern_spans
from nextbuy.llm.pii.tagger import SpanTagger

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)

Span = tuple[str, int, int, bool]


def detect_pii(text: Column, tagger: SpanTagger) -> Column:
    """Return PII spans ``(kind, start, end, by_pattern)``, sorted by start and then pattern order.

    Offsets are in code points, and ``end`` is exclusive.
    """
    return apply_text_udf(
        lambda texts: pa.array(
            _detect_spans_batch(tagger, texts), pa.list_(_SPAN_TYPE)
        ),
        _SPANS_SCHEMA,
        text,
    )


def redact_pii(text: Column, tagger: SpanTagger) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged."""
    return F.when(
        text.isNotNull(), apply_text_udf(partial(_redact_batch, tagger), "string", text)
    )


def _detect_spans_batch(tagger: SpanTagger, texts: pa.Array) -> list[list[Span]]:
    spans_by_text: list[list] = [[] for _ in range(len(texts))]
    for text_index, *span in tagger.spans(texts):
        spans_by_text[text_index].append(span)
    return [
        _combine_spans(find_pattern_spans(text), tagger_spans)
        for text, tagger_spans in zip(texts.to_pylist(), spans_by_text)
    ]


def _combine_spans(pattern_spans: list, tagger_spans: list) -> list[Span]:
    spans = sorted(((*span, True) for span in pattern_spans), key=lambda span: span[1])
    starts = [span[1] for span in spans]
    max_ends = list(accumulate((span[2] for span in spans), max, initial=0))
    spans += [
        (kind, start, end, False)
        for kind, start, end in tagger_spans
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sorted(spans, key=lambda span: span[1])


def _redact_batch(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_pylist(), _detect_spans_batch(tagger, texts)):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        results.append("".join(parts) + text[cursor:])
    return pa.array(results, pa.string())
