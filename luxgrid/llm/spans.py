"""Spans in texts as SQL expressions: where a pattern matches, digests and replacement."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,value:string>>"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
STRETCH = 256       # items handled together where the work grows with the square of their number


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    The optimizer may copy a column's expression to every place that names the column,
    even into the steps of a higher-order function; a lambda's variable it leaves alone."""
    return F.element_at(F.transform(F.array(value), use), 1)


def ascii_lower(text: Column) -> Column:
    """Lower case in which no letter beyond A-Z turns into an ASCII letter."""
    return F.lower(F.when(text.rlike("[Kİ]"), F.regexp_replace(text, "[Kİ]", "ı"))
                   .otherwise(text))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step`` of each whole number of an array and all before it, for example running sums.

    Appending to an array copies it, so this is done in stretches, whose last results are
    carried on by themselves: a text may have hundreds of thousands of matches."""
    nothing = F.array().cast("array<int>")

    def carried(items: Column) -> Column:
        return F.aggregate(items, nothing, lambda done, v: F.concat(done, F.array(F.coalesce(step(F.get(done, F.size(done) - 1), v), v))))

    def joined(parts: Column) -> Column:
        return let(carried(F.transform(parts, lambda p: F.element_at(p, -1))), lambda ends: F.flatten(F.transform(
            parts, lambda part, i: let(F.get(ends, i - 1), lambda before: F.transform(part, lambda v: F.coalesce(step(before, v), v))))))

    def of_all(v: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / STRETCH).cast("int")),
                            lambda i: carried(F.slice(v, i * STRETCH + 1, STRETCH)))
        return F.when(F.size(v) > STRETCH, let(parts, joined)).when(F.size(v) > 0, carried(v)).otherwise(nothing)
    return let(values, of_all)


def matches(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches with their offsets in code points, end exclusive.

    The pattern must not match the empty string.  The text between matches gives the
    distance from one to the next."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def placed(found: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), found, lambda gap, value: F.length(gap) + F.length(value))
        return F.zip_with(running(steps, lambda done, length: done + length), found, lambda end, value: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(
        F.size(found) > 0, placed(found)).otherwise(F.array().cast(MATCHES)))


def as_spans(found: Column, rank: int, kind: str) -> Column:
    """Matches of one kind; ``rank`` orders kinds that start at the same place."""
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 m["end"].alias("end"), F.lit(kind).alias("kind"),
                                                 m["value"].alias("value")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in square brackets; spans that
    overlap count as one, named after the first.  ``spans`` must be sorted by start."""
    def merged(reach: Column) -> Column:
        """The first span of each overlapping group, up to where the group reaches."""
        def first(span: Column, i: Column) -> Column:
            return F.struct(span["start"].alias("start"), F.coalesce(F.get(reach, i - 1), F.lit(0)).alias("before"), span["kind"].alias("kind"))
        heads = F.filter(F.transform(spans, first), lambda s: (s["start"] >= s["before"]))
        return let(heads, lambda h: F.transform(h, lambda s, i: F.struct(
            s["start"].alias("start"), F.coalesce(F.get(h, i + 1)["before"], F.element_at(reach, -1)).alias("end"), s["kind"].alias("kind"))))

    def rebuilt(m: Column) -> Column:
        def stretch(at: Column) -> Column:
            """The text of some spans and before them; finding a place in a short text is quick."""
            part = F.slice(m, at * STRETCH + 1, STRETCH)
            begin = F.coalesce(F.get(m, at * STRETCH - 1)["end"], F.lit(0))
            end = F.get(m, F.least((at + 1) * STRETCH, F.size(m)) - 1)["end"]
            return let(F.struct(begin.alias("begin"), part.alias("spans"), F.substring(text, begin + 1, end - begin).alias("text")), pieces)

        def pieces(own: Column) -> Column:
            def piece(span: Column, i: Column) -> Column:
                done = F.when(i > 0, F.get(own["spans"], i - 1)["end"]).otherwise(own["begin"])
                return F.concat(F.substring(own["text"], done - own["begin"] + 1, span["start"] - done),
                                F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.array_join(F.transform(own["spans"], piece), "")

        stretches = F.sequence(F.lit(0), F.floor((F.size(m) - 1) / STRETCH).cast("int"))
        return F.concat(F.array_join(F.transform(stretches, stretch), ""),
                        F.substring(text, F.element_at(m, -1)["end"] + 1, F.length(text)))

    reach = running(F.transform(spans, lambda s: s["end"]), lambda done, end: F.when(done > end, done).otherwise(end))
    return F.when(F.size(spans) > 0, let(let(reach, merged), rebuilt)).otherwise(text)
