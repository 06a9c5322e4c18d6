"""Row and column cleaning: projections, derived columns, filters and fills.

Each function is a thin, named composition of built-in expressions so that the
whole chain stays inside one whole-stage-codegen span and filters on stored
columns reach the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed ``{new_name: source_column}``, in mapping order."""
    return df.select(*[F.col(src).alias(new) for new, src in mapping.items()])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    return df.toDF(*names)


def filter_compare(df: DataFrame, equals: Mapping[str, Any], greater: Mapping[str, Any]) -> DataFrame:
    """Rows where every ``col == value`` and every ``col > value`` holds (null tests drop the row)."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in greater.items():
        cond = cond & (F.col(c) > F.lit(v))
    return df.filter(cond)


def filter_sql(df: DataFrame, predicate: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows matching a Spark SQL predicate with named parameters (``:name``).

    Values are bound by Spark, never pasted into the text.  A list value is
    bound element by element: its marker ``:xs`` becomes ``:xs_0, :xs_1, ...``,
    so ``col IN (:xs)`` tests membership of the list.
    """
    bound: dict[str, Any] = {}
    text = predicate
    for k, v in (args or {}).items():
        if isinstance(v, (list, tuple)):
            markers = ", ".join(f":{k}_{i}" for i in range(len(v)))
            text = re.sub(rf":{k}(?![A-Za-z0-9_])", markers, text)
            bound.update({f"{k}_{i}": x for i, x in enumerate(v)})
        else:
            bound[k] = v
    return df.sparkSession.sql(f"SELECT * FROM {{src}} WHERE {text}", args=bound, src=df)


def is_missing(column: str, dtype: str | None = None) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(column)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is missing."""
    dtype = dict(df.dtypes)[column]
    return df.filter(is_missing(column, dtype))


def filter_even(df: DataFrame, column: str) -> DataFrame:
    """Rows whose integer ``column`` is even (bit test)."""
    return df.filter(F.col(column).bitwiseAND(F.lit(1)) == 0)


def update_where(df: DataFrame, column: str, condition: Column, value: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` is true; false or null keeps the value."""
    new = F.when(F.coalesce(condition, F.lit(False)), value).otherwise(F.col(column))
    return df.withColumn(column, new.cast(dict(df.dtypes)[column]))


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is null stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def fill_missing(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with a default per column; nothing else changes, NaN included."""
    fill = lambda name, kind: F.coalesce(name, F.lit(defaults[name]).cast(kind)).alias(name) if name in defaults else F.col(name)
    return df.select(*(fill(name, kind) for name, kind in df.dtypes))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any (or any listed) column; NaN is a value."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in subset or df.columns)))


def label_by_threshold(column: str, rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First matching rule gives the label; a null input gives null."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(default))
    return F.when(F.col(column).isNull(), F.lit(None).cast("string")).otherwise(expr)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct full row once (nulls compare equal)."""
    return df.distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack by column name, keeping duplicates; columns missing on one side are null."""
    return a.unionByName(b, allowMissingColumns=True)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack by column name and keep each distinct row once."""
    return union_all(a, b).distinct()
