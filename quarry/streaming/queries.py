"""Transformations used by the streaming jobs; each works on a batch or a streaming frame alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.udfs import register_sql_function


def tokens_on_single_spaces(lines: DataFrame, column: str = "value") -> DataFrame:
    """One ``word`` row per piece of each line split on every single space (empty pieces kept)."""
    return lines.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))


def running_word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, count)`` over all lines so far."""
    return tokens_on_single_spaces(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def plus_to_space(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every literal '+' becomes one space; nothing else changes."""
    return lines.withColumn(column, F.replace(F.col(column), F.lit("+"), F.lit(" ")))


def running_counts(rows: DataFrame, key: str, name: str = "n_rows") -> DataFrame:
    """Rows per key value so far (null is a key of its own)."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def with_event_time_watermark(rows: DataFrame, column: str, delay: str = "0 seconds") -> DataFrame:
    """Declare an event-time watermark; without a timed operator no row is dropped."""
    return rows.withWatermark(column, delay)


def with_counter_output(counter: DataFrame) -> DataFrame:
    """``(value, output = value + 1)`` from a counter stream, without its generation time."""
    return counter.select(F.col("value"), (F.col("value") + 1).alias("output"))


def supplier_dividends(feed: DataFrame, view: str) -> DataFrame:
    """Each contact with a dividend of one fifth of the share price, through SQL and a named function."""
    spark = feed.sparkSession
    register_sql_function(spark, "dividend", "price DOUBLE", "DOUBLE", "price * 0.2")
    feed.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT feed_row_id, supplier_contact, company, email, dividend(CAST(share_price AS DOUBLE)) AS dividend "
        f"FROM {view}"
    )
