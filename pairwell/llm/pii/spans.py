"""Text spans: arrays of ``(start, end, kind, replacement)`` in code points, end exclusive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_sort,
    concat,
    element_at,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from pairwell.llm.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<start int, end int, kind string, replacement string>>"

Excerpt = Callable[[Column, Column], Column]

_CHUNK_SIZE = 256


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def span(match: Column, kind: Column, replacement: Column) -> Column:
    """Build a span struct from a match returned by ``find_matches``."""
    fields = {
        "start": match.start,
        "end": match.end,
        "kind": kind,
        "replacement": replacement,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``(start, end, value)`` for each non-overlapping match, from left to right.

    The pattern must never match the empty string. Offsets are the cumulative sum of the lengths of
    the matches and the gaps before them.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            prefix_scan(lengths, lambda acc, length: acc + length),
            values,
            lambda end, value: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the order of ties."""
    return array_sort(spans, lambda left, right: left.start - right.start)


def running_max_ends(sorted_spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    ends = transform(sorted_spans, lambda text_span: text_span.end)
    return prefix_scan(array_prepend(ends, 0), greatest)


def with_excerpts(text: Column, body: Callable[[Excerpt], Column]) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` extracts a substring of the text.

    ``substring`` scans from the start of the string, which takes quadratic time for a long text
    with many spans. The text is therefore chunked once, and each excerpt reads only its own chunks.
    """

    def apply_body(chunks: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            first, last = (
                (pos / _CHUNK_SIZE).cast("int") for pos in (start, greatest(start, end))
            )
            chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substring(chunk_text, start % _CHUNK_SIZE + 1, end - start)

        return body(excerpt)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0), apply_body
    )


def replace_spans(text: Column, sorted_spans: Column) -> Column:
    """Replace each span in the text, skipping spans that are fully covered by earlier ones."""

    def rebuild_text(max_ends: Column, excerpt: Excerpt) -> Column:
        def build_segment(text_span: Column, i: Column) -> Column:
            prefix = excerpt(max_ends[i], text_span.start)
            return when(
                text_span.end > max_ends[i], concat(prefix, text_span.replacement)
            )

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    return let(
        running_max_ends(sorted_spans),
        lambda max_ends: with_excerpts(text, partial(rebuild_text, max_ends)),
    )
