"""Column expressions that process full texts in time roughly linear in the text length."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def one_based_range(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is below 1."""
    return when(count >= 1, sequence(lit(1), count)).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes. ``combine`` must have identity 0."""

    def scan_step(acc: Column, level: Column) -> Column:
        distance = call_function("shiftleft", lit(1), level - 1)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - distance), lit(0)))
        )

    def scan(numbers: Column) -> Column:
        return aggregate(
            one_based_range(length(F.bin(size(numbers)))), numbers, scan_step
        )

    return let(values, scan)


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each window of ``width`` values by combining two subwindows, which may overlap."""
    if width == 1:
        return values
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        count = greatest(size(halves) - shift, lit(0))
        left_halves = F.slice(halves, 1, count)
        right_halves = F.slice(halves, shift + 1, count)
        return zip_with(
            left_halves, right_halves, lambda left, right: combine(left, right)
        )

    return let(sliding_reduce(values, width - shift, combine), combine_halves)


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each regex match.

    Offsets are in code points, zero-based and end-exclusive.
    """

    def build_span(end: Column, value: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        gaps = when(size(values) > 0, gaps).otherwise(values)
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(prefix_scan(lengths, add), values, build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so ``slice_fixed_width`` can slice without scanning from the start."""
    return encode(text, "UTF-32")


def slice_fixed_width(encoded_text: Column, start: Column, end: Column) -> Column:
    """Return the zero-based code point range ``[start, end)`` of a ``to_fixed_width`` text."""
    sliced = substring(encoded_text, 4 * start + 1, 4 * greatest(end - start, lit(0)))
    return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), sliced), "UTF-32")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``, skipping spans fully covered by earlier ones.

    Spans have ``start`` and ``end`` fields, must be sorted by ``start``, and may overlap.
    """

    def rewrite(sorted_spans: Column, encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(
                slice_fixed_width(encoded, prev_end, span["start"]), span["replacement"]
            )
            return when(span["end"] > prev_end, segment)

        suffix = slice_fixed_width(encoded, element_at(max_ends, -1), length(text))
        return concat_ws("", transform(sorted_spans, build_segment), suffix)

    def rewrite_if_needed(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        rewritten = let(
            to_fixed_width(text),
            lambda encoded: let(max_ends, partial(rewrite, sorted_spans, encoded)),
        )
        return when(size(sorted_spans) > 0, rewritten).otherwise(text)

    return let(spans, rewrite_if_needed)
