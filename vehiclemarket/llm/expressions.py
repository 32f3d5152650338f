"""Array and pattern expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def total(values: Column) -> Column:
    """Sum of an array of longs; 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running_totals(values: Column) -> Column:
    """Sum of each element and those before it. Blocks of elements are summed
    first, so the work for an array doesn't grow with its length squared."""

    def from_blocks(values: Column, blocks: Column) -> Column:
        bases = F.transform(blocks, lambda _, b: total(F.slice(blocks, F.lit(1), b)))
        return let(
            bases,
            lambda before: F.transform(
                values,
                lambda _, i: F.get(before, F.floor(i / _BLOCK).cast("int"))
                + total(F.slice(values, i - i % _BLOCK + 1, i % _BLOCK + 1)),
            ),
        )

    def blocks(values: Column) -> Column:
        count = F.ceil(F.size(values) / _BLOCK).cast("int")
        starts = F.slice(F.sequence(F.lit(0), count), F.lit(1), count)
        return F.transform(starts, lambda b: total(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))

    return let(values, lambda v: let(blocks(v), lambda b: from_blocks(v, b)))


def match_spans(text: Column, pattern: Column, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, which must not match
    the empty string: an array of ``start`` and ``end`` (in characters, end
    exclusive) and ``value``, the text of ``group``."""

    def placed(matches: Column, values: Column, between: Column) -> Column:
        steps = F.transform(matches, lambda m, i: (F.char_length(F.get(between, i)) + F.char_length(m)).cast("long"))
        return let(
            running_totals(steps),
            lambda ends: F.transform(
                matches,
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.char_length(m)).alias("start"), F.get(ends, i).alias("end"), F.get(values, i).alias("value")
                ),
            ),
        )

    return let(
        F.struct(
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("m"),
            F.regexp_extract_all(text, pattern, F.lit(group)).alias("v"),
            F.split(text, pattern, -1).alias("s"),
        ),
        lambda x: placed(x["m"], x["v"], x["s"]),
    )
