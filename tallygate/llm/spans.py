"""Column expressions for arrays of text spans, each with a ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_overlapping(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(bounds: Column) -> Column:
        # With starts and ends sorted, there is a gap wherever a start exceeds the previous end.
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind(
        span(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_sorted
    )


def between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged spans in a text of the given length."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["start"], F.array(length)),
        span,
    )


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Find leftmost non-overlapping matches as ``start``, ``end`` and a capture group's ``value``.

    Offsets refer to the full match and are measured in code points.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        ends = F.when(F.size(matches) > 0, bind(steps, _prefix_sums)).otherwise(
            F.array()
        )
        return F.zip_with(
            F.zip_with(
                matches, ends, lambda match, end: span(end - F.length(match), end)
            ),
            F.when(F.size(matches) > 0, values).otherwise(matches),
            lambda match_span, value: match_span.withField("value", value),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the array."""

    def append_block(sums: Column, block_start: Column) -> Column:
        block_sums = F.aggregate(
            F.slice(steps, block_start, _SUM_BLOCK),
            F.array(F.element_at(sums, -1)),
            lambda acc, step: F.array_append(acc, F.element_at(acc, -1) + step),
        )
        return F.concat(sums, F.slice(block_sums, 2, _SUM_BLOCK))

    block_starts = F.sequence(F.lit(1), F.size(steps), F.lit(_SUM_BLOCK))
    return F.slice(
        F.aggregate(block_starts, F.array(F.lit(0)), append_block), 2, F.size(steps)
    )
