"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = "struct<start:int,end:int,match:string,before:string>"
_BLOCK = 100


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int,match:string>>")


def running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item of an array: ``step(state, item)``, from ``start`` on.

    Appending copies an array, so states are gathered in blocks: long arrays take time in line with their length.
    """

    def inside(block: Column, state: Column) -> Column:
        states = F.aggregate(block, F.array(state), lambda done, item: F.concat(done, F.array(step(done[F.size(done) - 1], item))))
        return F.slice(states, 2, _BLOCK)

    def last(blocks: Column) -> Column:
        return F.element_at(F.element_at(blocks, -1), -1)

    def over(found: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(found), F.lit(1)) - 1) / _BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda n: F.slice(found, n * _BLOCK + 1, F.lit(_BLOCK)))
        states = F.aggregate(blocks, F.array(F.array(start)), lambda done, block: F.concat(done, F.array(inside(block, last(done)))))
        return F.flatten(F.slice(states, F.lit(2), F.size(blocks)))

    return F.transform(F.array(items), over)[0]  # evaluates ``items`` once


def find_spans(
    text: Column,
    pattern: str,
    accept: Callable[[Column], Column],
    hint: str | None = None,
    context_chars: int = 0,
    overlapping: bool = False,
) -> Column:
    """Accepted matches of a Java pattern, leftmost first and without overlap: ``(start, end, match)``.

    Positions count code points; ``end`` is exclusive. The text between matches gives
    their places. ``hint`` is a string that every match holds; texts without it aren't searched.
    With ``context_chars``, spans also have ``before``, at most so many characters before the match.
    With ``overlapping``, a match may start inside the one before it.
    """
    # A match that is only looked at takes one character, so that the search goes on right after its start.
    searched, group = (rf"(?=({pattern}))(?s:.)", 1) if overlapping else (pattern, 0)
    # There is one more piece between matches than there are matches; it goes with an empty match.
    pairs = F.arrays_zip(
        F.split(text, searched, -1).alias("gap"), F.regexp_extract_all(text, F.lit(searched), F.lit(group)).alias("match")
    )

    def step(span: Column, pair: Column) -> Column:
        taken = F.left(span["match"], F.lit(1)) if overlapping else span["match"]
        begin, match = span["start"] + F.length(taken) + F.length(pair["gap"]), F.coalesce(pair["match"], F.lit(""))
        fields = [begin.alias("start"), (begin + F.length(match)).alias("end"), match.alias("match")]
        if context_chars:
            before = F.concat(span["before"], taken, pair["gap"])
            fields.append(F.right(before, F.lit(context_chars)).alias("before"))
        return F.struct(*fields)

    start = [F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("match"), F.lit("").alias("before")]
    spans = running(pairs, F.struct(*start[: 4 if context_chars else 3]), step)
    found = F.filter(spans, lambda span: (span["match"] != "") & accept(span["match"]))
    worth = text.rlike(pattern) if hint is None else F.contains(text, F.lit(hint)) & text.rlike(pattern)
    return F.when(worth, found).otherwise(F.array().cast(f"array<{_SPAN}>") if context_chars else no_spans())


def clear_of(spans: str | Column, others: str | Column) -> Column:
    """The ``spans`` (with ``before``) that overlap none of ``others``, by start."""

    def entries(of: Column, own: bool) -> Column:
        span = (lambda s: s) if own else (lambda s: F.lit(None).cast(_SPAN))
        return F.transform(
            of, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), span(s).alias("span"))
        )

    def edges(ordered: Column) -> Column:
        # How far the others before a span reach, and where the next one after it starts.
        reach = running(ordered, F.lit(0), lambda edge, e: F.when(e["own"], edge).otherwise(F.greatest(edge, e["end"])))
        following = running(F.reverse(ordered), F.lit((1 << 31) - 1), lambda edge, e: F.when(e["own"], edge).otherwise(e["start"]))
        return F.arrays_zip(ordered.alias("entry"), reach.alias("reach"), F.reverse(following).alias("following"))

    def is_clear(e: Column) -> Column:
        return e["entry"]["own"] & (e["reach"] <= e["entry"]["start"]) & (e["entry"]["end"] <= e["following"])

    ordered = F.array_sort(F.concat(entries(others, False), entries(spans, True)))
    found = F.transform(F.array(ordered), edges)[0]
    return F.transform(F.filter(found, is_clear), lambda e: e["entry"]["span"])


def best_apart(spans: Column) -> Column:
    """Those of ``spans`` (with a positive ``weight``) that don't overlap and together weigh most, by start."""

    def chosen(given: Column) -> Column:
        def weigh(state: Column, e: Column) -> Column:
            def most(place: Column) -> Column:
                """The largest weight of spans that end by ``place``."""
                return F.aggregate(
                    state["recent"], F.lit(0.0), lambda top, r: F.when(r["end"] <= place, F.greatest(top, r["total"])).otherwise(top)
                )

            def reached(end: Column, total: Column) -> Column:
                return F.array(F.struct(end.alias("end"), total.alias("total")))

            with_it, without = e["weight"] + most(e["start"]), most(e["end"])
            oldest = e["end"] - given["longest"]  # no later span starts before this place
            recent = F.filter(state["recent"], lambda r: r["end"] > oldest)
            recent = F.concat(reached(oldest, most(oldest)), recent, reached(e["end"], F.greatest(with_it, without)))
            return F.struct((with_it > without).alias("gains"), recent.alias("recent"))

        def take(state: Column, e: Column) -> Column:
            taken = e["state"]["gains"] & (e["entry"]["end"] <= state["limit"])
            return F.struct(F.when(taken, e["entry"]["start"]).otherwise(state["limit"]).alias("limit"), taken.alias("taken"))

        none = F.array().cast("array<struct<end:int,total:double>>")
        states = running(given["ordered"], F.struct(F.lit(False).alias("gains"), none.alias("recent")), weigh)
        backwards = F.reverse(F.arrays_zip(given["ordered"].alias("entry"), states.alias("state")))
        last = F.struct(F.lit((1 << 31) - 1).alias("limit"), F.lit(False).alias("taken"))
        return F.transform(
            F.array(backwards), lambda b: F.arrays_zip(b.alias("of"), running(b, last, take).alias("choice"))
        )[0]

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["end"].alias("end"), s["start"].alias("start"), s["weight"].alias("weight"), s.alias("span"))))
    longest = lambda o: F.array_max(F.transform(o, lambda e: e["end"] - e["start"]))
    given = F.transform(F.array(ordered), lambda o: F.struct(o.alias("ordered"), longest(o).alias("longest")))
    found = F.filter(F.transform(given, chosen)[0], lambda c: c["choice"]["taken"])
    return F.reverse(F.transform(found, lambda c: c["of"]["entry"]["span"]))


def merged(by_kind: dict[str, Column]) -> Column:
    """All spans as ``(start, rank, end, kind)``, by start and then by the order of kinds."""

    def ranked(rank: int, kind: str) -> Column:
        place = lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        return F.transform(by_kind[kind], place)

    parts = [ranked(rank, kind) for rank, kind in enumerate(by_kind)]
    return F.array_sort(F.concat(*parts))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of merged spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
