"""Column expressions for arrays of spans: structs with a 0-based ``start`` and exclusive ``end``.

All operate within a row, so they need no shuffle, and none takes quadratic time on long texts.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 32

_UTF32_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it repeatedly or in nested lambdas."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda item, i: F.when(i < offset, item).otherwise(
                combine(item, acc[i - offset])
            ),
        )

    def scan(items: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        )
        return F.aggregate(steps, items, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a Java regex.

    The regex must never produce an empty match. Each match has a ``start`` and ``end`` in code
    points, its ``value``, and the context ``before`` and ``after`` it, truncated at neighbouring
    matches. A null text has no matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(end_deltas, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return spans_when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(values, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def spans_when(condition: Column, spans: Column) -> Column:
    """Evaluate ``spans`` only where ``condition`` is true; otherwise return an empty array."""
    return F.when(condition, spans).otherwise(F.array())


def make_span(
    span: Column, rank: Column, kind: Column, **extra_fields: Column
) -> Column:
    """Build a span struct that sorts by ``start``, then by the ``rank`` of its kind."""
    fields = {
        "start": span["start"],
        "rank": rank,
        "end": span["end"],
        "kind": kind,
        **extra_fields,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""

    def merge(items: Column, max_ends: Column) -> Column:
        def starts_group(i: Column) -> Column:
            return F.coalesce(
                F.get(items, i)["start"] > F.get(max_ends, i - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(items, lambda _, i: starts_group(i)),
            F.filter(max_ends, lambda _, i: starts_group(i + 1)),
            lambda first, end: F.struct(
                first["start"].alias("start"), end.alias("end")
            ),
        )

    def scan_and_merge(items: Column) -> Column:
        return let(
            prefix_scan(items["end"], F.greatest),
            lambda max_ends: merge(items, max_ends),
        )

    return let(spans, scan_and_merge)


def between(
    spans: Column, length: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``extract(start, count)`` to each gap that merged ``spans`` leave in ``0..length``."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length),
        lambda start, end: extract(start, end - start),
    )


def redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each range covered by the sorted ``spans`` with ``mask``. Nulls stay null."""

    def extract_gaps(utf32_bytes: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan the text.
        def slice_text(start: Column, count: Column) -> Column:
            segment = F.substring(utf32_bytes, start * 4 + 1, count * 4)
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        return let(
            merge_spans(spans),
            lambda merged: between(merged, F.length(text), slice_text),
        )

    masked = F.array_join(let(F.encode(text, "UTF-32"), extract_gaps), mask)
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Keep the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
