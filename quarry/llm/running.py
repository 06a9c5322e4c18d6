"""Running totals over the entries of an array column.

A list that grows entry by entry is copied at every step, which costs the square
of its length.  Here only the totals of whole blocks are gathered that way, so
each running total adds up no more than one block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries of a block, as a power of two.
_BLOCK_BITS = 6


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used.

    Spark's analysis takes twice as long for each of these within another, so
    longer chains are better written as columns of their own.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, add: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """The total of the entries before each entry, and at the end that of all; null for a null array.

    ``values`` are non-negative whole numbers, and ``add`` is a sum or a maximum.
    """
    block = 1 << _BLOCK_BITS

    def total(entries: Column, start: Column, count: Column) -> Column:
        # ``F.slice`` copies the whole array first, so it only cuts the short list of places.
        places = F.slice(F.sequence(F.lit(0), F.lit(block - 1)), F.lit(1), count)
        return F.aggregate(places, F.lit(0).cast("bigint"), lambda a, k: add(a, F.coalesce(F.get(entries, start + k), F.lit(0))).cast("bigint"))

    def of(entries: Column) -> Column:
        # ``F.array_size`` is null for null, whatever the session's settings.
        numbers = F.sequence(F.lit(0), F.shiftright(F.array_size(entries), _BLOCK_BITS))
        more = lambda heads, k: F.array_append(heads, add(F.element_at(heads, -1), total(entries, F.shiftleft(k, _BLOCK_BITS), F.lit(block)))).cast("array<bigint>")
        heads = F.aggregate(numbers, F.array(F.lit(0)).cast("array<bigint>"), more)
        rest = lambda i: i.bitwiseAND(block - 1)
        entry = lambda heads: lambda i: add(F.get(heads, F.shiftright(i, _BLOCK_BITS)), total(entries, i - rest(i), rest(i)))
        return let(heads, lambda heads: F.transform(F.sequence(F.lit(0), F.array_size(entries)), entry(heads)))

    return let(values, of)
