"""Array and set expressions over list columns (tags, tokens, vectors)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def at(c: Column, index: int) -> Column:
    """Element at a 0-based index, negative from the end; null when out of range."""
    return F.try_element_at(c, F.lit(index + 1 if index >= 0 else index))


def head(c: Column, n: int) -> Column:
    """The first ``n`` elements (``xs[:n]``)."""
    return F.slice(c, 1, n)


def set_element(c: Column, index: int, value: Column) -> Column:
    """Copy of the array with the 0-based ``index`` replaced; unchanged when out of range."""
    return F.transform(c, lambda x, i: F.when(i == F.lit(index), value).otherwise(x))


def as_set(c: Column) -> Column:
    """Distinct elements as a sorted list (code point order)."""
    return F.array_sort(F.array_distinct(c))


def set_add(c: Column, values: Sequence[str]) -> Column:
    """Set union with literal values, sorted."""
    return F.array_sort(F.array_union(F.array_distinct(c), F.array(*[F.lit(v) for v in values])))


def set_remove(c: Column, value: str) -> Column:
    """Set without one value, sorted."""
    return F.array_remove(as_set(c), value)


def as_doubles(c: Column) -> Column:
    """Widen every element to double."""
    return F.transform(c, lambda x: x.cast("double"))


def elementwise(a: Column, b: Column, op) -> Column:
    """Combine two equally long arrays position by position with ``op(x, y)``."""
    return F.zip_with(a, b, op)


def array_total(c: Column) -> Column:
    """Sum of the non-null elements as double (0 for an empty array, null for a null array)."""
    return F.aggregate(c, F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equally long numeric arrays."""
    sq = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, x: acc + x))
