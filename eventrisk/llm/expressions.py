"""Column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(values: Column) -> Column:
    """Sums of an integer array up to and including each element.

    Appending to an array copies it, so the sums are built in blocks of about
    the square root of the length and the blocks are then shifted.
    """
    kind = "array<int>"

    def short(block: Column) -> Column:
        return F.aggregate(
            block,
            F.array().cast(kind),
            lambda done, v: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + v)),
        )

    def shifted(blocks: Column) -> Column:
        ends = short(F.transform(blocks, lambda b: F.element_at(b, -1)))
        before = F.concat(F.array(F.lit(0)), ends)
        return F.flatten(
            F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, shift: F.transform(b, lambda v: v + shift))
        )

    def blocks(numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        starts = F.sequence(F.lit(1), F.size(numbers), width)
        return bound(F.transform(starts, lambda at: short(F.slice(numbers, at, width))), shifted)

    return bound(values, lambda v: F.when(F.size(v) > 0, blocks(v)).otherwise(F.array().cast(kind)))


def spans(text: Column, pattern: str, context: int = 24) -> Column:
    """Leftmost, non-overlapping matches as (start, end, value, before).

    Places are in code points, the end exclusive; ``before`` is the text just
    before the match, at most ``context`` characters and up to the last match.
    """
    kind = "array<struct<start: int, end: int, value: string, before: string>>"

    def pieces(found: Column) -> Column:
        return F.zip_with(
            found,
            F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
            lambda value, gap: F.struct(
                value.alias("value"),
                (F.length(gap) + F.length(value)).alias("length"),
                F.right(gap, F.lit(context)).alias("before"),
            ),
        )

    def placed(pieces: Column) -> Column:
        return F.zip_with(
            pieces,
            running_sums(F.transform(pieces, lambda p: p["length"])),
            lambda p, end: F.struct(
                (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"), p["before"].alias("before")
            ),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(kind)
    return F.coalesce(bound(found, lambda f: F.when(F.size(f) > 0, bound(pieces(f), placed))), none)
