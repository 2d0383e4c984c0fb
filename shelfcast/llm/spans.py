"""Regex matching with match offsets, using only built-in column functions.

Spans are arrays of structs with zero-based code point offsets ``start`` and ``end`` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    element_at,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

CONTEXT_CHARS = 40


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often a lambda references it."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Prefix-scan non-negative integers with ``combine``, by recursive doubling in O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        distance = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda total, i: combine(total, coalesce(get(acc, i - distance), lit(0))),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(steps, array, scan_step)

    return bind(values.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must never match an empty string.

    Each match has ``start``, ``end``, ``value`` and ``before``: up to ``CONTEXT_CHARS`` of
    preceding text, stopping at the previous match. Offsets are prefix sums of gap and match
    lengths, since searching the text for each match would be quadratic in the text length.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = bind(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(F.array())

    return bind(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the max ``end`` before each span, then the overall max."""
    ends = concat(F.array(lit(0)), transform(spans, lambda span: span["end"]))
    return prefix_scan(ends, lambda a, b: greatest(a, b))


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, sorted by start, with ``[kind]``. Overlapping spans merge into the first."""

    def build_redacted_text(max_end: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = substr(text, max_end[i] + 1, span["start"] - max_end[i])
            return when(
                span["start"] >= max_end[i], format_string("%s[%s]", gap, span["kind"])
            )

        tail = substr(text, element_at(max_end, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), tail)

    return bind(running_max_end(spans), build_redacted_text)
