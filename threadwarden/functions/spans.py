"""Text spans, represented as structs with ``start_index`` and ``end_index``.

Indices are zero-based code point offsets, and the end is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    sequence,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from threadwarden.functions.arrays import bind


def span_matches(text: Column, start: Column, end: Column, expected: Column) -> Column:
    """Return whether the span is non-empty, in bounds and equal to ``expected``. Never null."""
    in_bounds = (start >= 0) & (start < end) & (end <= length(text))
    matches = when(in_bounds, substring(text, start + 1, end - start) == expected)
    return coalesce(matches, lit(False))


def span_mask(start: Column, end: Column, width: int) -> Column:
    """Return the span's positions below ``width``, as the indices of a sparse binary mask."""
    stop = least(end, lit(width))
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())


def find_token_spans(tokens: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the spans of tokens matching ``predicate``, for text split on single spaces.

    Each span also includes its token as ``abb``.
    """

    def build_span(i: Column) -> Column:
        token = get(tokens, i)
        return bind(
            length(array_join(F.slice(tokens, 1, i), "")) + i,
            lambda start: struct(
                token.alias("abb"),
                start.alias("start_index"),
                (start + length(token)).alias("end_index"),
            ),
        )

    return array_compact(
        transform(tokens, lambda token, i: when(predicate(token), build_span(i)))
    )


def drop_overlapping_spans(spans: Column) -> Column:
    """Scan spans in order, dropping any that starts before the last retained span ends."""
    return aggregate(
        spans,
        F.slice(spans, 1, 0),
        lambda acc, span: when(span.start_index < _last_end(acc), acc).otherwise(
            concat(acc, array(span))
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace sorted, disjoint spans with their ``origin``. Offsets refer to the input text."""

    def build_segment(span: Column, i: Column) -> Column:
        prev_end = coalesce(get(spans, i - 1).end_index, lit(0))
        return concat(
            substring(text, prev_end + 1, span.start_index - prev_end), span.origin
        )

    return concat(
        array_join(transform(spans, build_segment), ""),
        substr(text, _last_end(spans) + 1),
    )


def _last_end(spans: Column) -> Column:
    return coalesce(try_element_at(spans, lit(-1)).end_index, lit(0))
