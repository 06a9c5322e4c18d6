"""Flat order lines split into a star: one fact table, and customer, product, place and date dimensions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.plans.orders import orders
from quarry.workspace import scratch_dir, scratch_name

DIMENSIONS = {
    "customer": ["customer_id", "segment"],
    "product": ["product_id", "category", "sub_category"],
    "place": ["region", "state", "city"],
    "date": ["order_day"],
}
KEYS = [f"{name}_key" for name in DIMENSIONS]
LINE, MEASURES = ["row_id", "order_id", "line_no"], ["quantity", "discount", "sales", "profit"]


def load_star(lines: DataFrame, name: str) -> None:
    """Replaces the tables ``<name>_customer``, ``_product``, ``_place``, ``_date`` and ``_fact``.

    A dimension holds each combination of its values once, null being a value
    like any other.  Its keys are given while it is written and read from there
    ever after.  All five tables are built under other names first, so a load that
    fails leaves the old star as it was.
    """
    spark = lines.sparkSession
    stage = scratch_dir(spark, "star") + "/lines"
    values = [c for columns in DIMENSIONS.values() for c in columns]
    lines.withColumn("order_day", utc_day(F.col("order_ts"))).select(*LINE, *values, *MEASURES).distinct().write.parquet(stage)
    facts = staged = spark.read.parquet(stage)
    built = {part: scratch_name(f"{name}_{part}_new") for part in [*DIMENSIONS, "fact"]}
    for part, columns in DIMENSIONS.items():
        staged.select(columns).distinct().select(F.monotonically_increasing_id().alias(f"{part}_key"), *columns).write.saveAsTable(built[part])
        members = spark.table(built[part]).withColumnsRenamed({c: f"__{c}" for c in columns})
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns))
        facts = facts.join(members, same).drop(*(f"__{c}" for c in columns))
    facts.select(*LINE, *KEYS, *MEASURES).write.saveAsTable(built["fact"])
    for part, table in built.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}_{part}")
        spark.sql(f"ALTER TABLE {table} RENAME TO {name}_{part}")


def read_star(spark: SparkSession, name: str) -> DataFrame:
    """The fact table's lines with the values that their keys stand for."""
    facts = spark.table(f"{name}_fact")
    for part in DIMENSIONS:
        facts = facts.join(spark.table(f"{name}_{part}"), f"{part}_key")
    return facts.select(*LINE, *KEYS, *(c for columns in DIMENSIONS.values() for c in columns), *MEASURES)


def sales_star_schema_load(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Loads the order lines as a star and returns them as read back from it."""
    name = name or scratch_name("sales_star")
    load_star(orders(spark, data_dir), name)
    return read_star(spark, name)


#: The lines without their keys, which are free to choose.
STAR_LINES_SQL = """
SELECT DISTINCT row_id, order_id, line_no, customer_id, segment, product_id, category, sub_category, region, state, city,
       CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_day, quantity, discount, sales, profit
FROM store_orders
"""
