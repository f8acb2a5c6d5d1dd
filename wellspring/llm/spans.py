"""Places of pattern matches in texts, with SQL functions only.

A span is a struct of start and end (code points from 0, end exclusive), the
matched value and the few characters before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
CONTEXT = 24
BLOCK = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in a text that is not null.

    Splitting by the same pattern gives what lies between the matches, and the
    lengths of both add up to the places. Patterns must not match the empty string.
    Spans are gathered in blocks, as adding to one long array copies it each time.
    """
    nothing = F.array().cast(SPANS)

    def place(found: Column) -> Column:
        def add(state: Column, i: Column, gaps: Column) -> Column:
            start = state["at"] + F.length(F.get(gaps, i))
            end = start + F.length(F.get(found, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"),
                            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def add_block(state: Column, first: Column, gaps: Column) -> Column:
            block = F.aggregate(F.sequence(first, F.least(first + BLOCK, F.size(found)) - 1),
                                F.struct(state["at"].alias("at"), nothing.alias("spans")), lambda s, i: add(s, i, gaps))
            return let(block, lambda b: F.struct(b["at"].alias("at"), F.concat(state["blocks"], F.array(b["spans"])).alias("blocks")))

        located = let(F.split(text, pattern, -1), lambda gaps: F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK)),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks")),
            lambda state, first: add_block(state, first, gaps), lambda state: F.flatten(state["blocks"])))
        return F.when(F.size(found) > 0, located).otherwise(nothing)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def replace_matches(text: Column, pattern: str, chosen: Callable[[Column, Column], Column], mark: str) -> Column:
    """``text`` with ``mark`` in place of those matches of ``pattern`` that ``chosen`` takes.

    ``chosen`` gets a match and the text since the match before. Matches and what
    lies between them are put together again, so the work grows with the text alone.
    """
    def put_together(found: Column) -> Column:
        parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.concat(
            gap, F.when(match.isNull(), "").when(chosen(match, gap), mark).otherwise(match)))
        return F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(text)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), put_together)


def labelled(kind: str, spans: Column) -> Column:
    """``kind:start:end`` for each span."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with one of the others."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def by_start(kinds: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans, by start, then in the order of the kinds, joined by commas."""
    def ranked(rank: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("name")))

    merged = F.concat(*[ranked(rank, *item) for rank, item in enumerate(kinds.items())])
    return F.array_join(F.transform(F.array_sort(merged), lambda s: s["name"]), ",")
