"""Map expressions: lookup, lookup with default, sorted keys and entry overwrite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(m: Column, key: str) -> Column:
    """Value under ``key`` or null."""
    return F.try_element_at(m, F.lit(key))


def lookup_or(m: Column, key: str, default) -> Column:
    """Value under ``key`` when the key is present (even if null), else ``default``."""
    return F.when(F.map_contains_key(m, F.lit(key)), F.try_element_at(m, F.lit(key))).otherwise(F.lit(default))


def sorted_keys(m: Column) -> Column:
    """The map's keys in ascending order."""
    return F.array_sort(F.map_keys(m))


def put(m: Column, key: str, value) -> Column:
    """Copy of the map with ``key`` set to ``value`` (added when absent)."""
    kept = F.map_filter(m, lambda k, v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), F.lit(value).cast(_value_type_hint(value))))


def _value_type_hint(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    return "string"
