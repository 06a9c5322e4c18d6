"""Typed user functions: vectorised Python functions and functions callable by name from SQL.

Built-in expressions are preferred everywhere; these exist for the jobs whose
point is a user's own function.  Scalar functions are Arrow-batched pandas UDFs
(one call per batch, not per row).  A function that is plain arithmetic is
registered as a SQL function, which Spark inlines like any expression.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import ship_package


def vectorised(func: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[[Column], Column]:
    """Wrap a Series -> Series function as a typed, Arrow-batched column function."""
    ship_package()
    return F.pandas_udf(func, return_type)


def square_as_double(s: pd.Series) -> pd.Series:
    """The value times itself, as double (missing stays missing)."""
    x = s.astype("float64")
    return x * x


def register_sql_function(spark: SparkSession, name: str, params: str, return_type: str, body: str) -> None:
    """A temporary SQL function, e.g. ``dividend(price DOUBLE) RETURNS DOUBLE RETURN price * 0.2``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {return_type} RETURN {body}")


def flat_map(df: DataFrame, func: Callable, schema: str, columns: list[str]) -> DataFrame:
    """Zero or more output rows per input row from a Python generator ``func(*values)``.

    Runs per Arrow batch with ``mapInPandas``; prefer ``explode`` of a built-in
    array expression whenever the split can be written as one.
    """

    def run(batches):
        for pdf in batches:
            out = [row for values in pdf[columns].itertuples(index=False, name=None) for row in func(*values)]
            names = [f.split()[0].strip("`") for f in schema.split(",")]
            yield pd.DataFrame(out, columns=names)

    ship_package(df.sparkSession)
    return df.select(*columns).mapInPandas(run, schema)


def register_python_function(spark: SparkSession, name: str, func: Callable, return_type: str):
    """Register a Python function for SQL; its rows are passed in Arrow batches."""
    ship_package(spark)
    return spark.udf.register(name, F.udf(func, return_type, useArrow=True))


def words_table_function():
    """A table function ``words(text)`` giving ``(position, word)`` per white-space-separated word.

    Use from SQL with ``LATERAL``: ``SELECT t.id, w.* FROM t, LATERAL words(t.text) w``.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="position int, word string", useArrow=True)
    class Words:
        def eval(self, text: str | None):
            if text is None:
                return
            for i, w in enumerate(text.split()):
                yield i, w

    return Words


def register_words_function(spark: SparkSession, name: str = "words") -> None:
    """Register the words table function for SQL under ``name``."""
    ship_package(spark)
    spark.udtf.register(name, words_table_function())
