"""A table of daily sales that follows its loads: late lines correct the days they were ordered on.

Order lines arrive in loads, one for each day, and most loads hold a few lines of
earlier days.  Two tables are kept:

* ``<name>_loads`` is a log of what each load adds to each order day;
* ``<name>`` has the daily sales, partitioned by order day.

A load counts its own lines only, finds the order days that it touches, and
rebuilds these from the log.  No earlier order line is read again.  Of a load
that ran more than once, the last run counts.  So a repeated load changes
nothing, and one that was corrected takes back what it no longer holds.  A load
that stops half-way can simply run again, as the log is written last.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import in_interval, utc_day
from quarry.operators import tables
from quarry.workspace import read_table, scratch_dir, scratch_name

COLUMNS = ["order_day", "n_lines", "total_sales", "last_load_day"]


def create_daily_tables(spark: SparkSession, name: str) -> None:
    """Both tables, empty, unless they exist."""
    tables.create_table_if_absent(spark, name, "n_lines long, total_sales double, last_load_day date, order_day date", ["order_day"])
    tables.create_table_if_absent(spark, f"{name}_loads", "order_day date, load_day date, n_lines long, total_sales double, run long")


def _current(log: DataFrame) -> DataFrame:
    """What the last run of each load added."""
    last = log.groupBy("load_day").agg(F.max("run").alias("run"))
    return log.join(last, ["load_day", "run"], "left_semi")


def load_daily_sales(lines: DataFrame, name: str) -> None:
    """Brings the daily table up to date with one or more whole loads of order lines.

    Copies of a line have its ``row_id`` and count once.
    """
    spark = lines.sparkSession
    create_daily_tables(spark, name)
    lines = lines.select("row_id", "sales", utc_day(F.col("order_ts")).alias("order_day"), utc_day(F.col("loaded_at")).alias("load_day"))
    stage = scratch_dir(spark, "daily-load")
    added = lines.distinct().groupBy("order_day", "load_day").agg(F.count("*").alias("n_lines"), F.sum("sales").alias("total_sales"))
    added.write.mode("overwrite").parquet(stage)
    added = spark.read.parquet(stage)
    # These lists hold one entry for each day of the calendar at most.
    load_days = [r[0] for r in added.select("load_day").distinct().collect()]
    if not load_days:
        return
    log = spark.table(f"{name}_loads")
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    earlier = _current(log).drop("run")
    again = F.col("load_day").isin(load_days)
    touched = [r.asDict() for r in added.select("order_day").union(earlier.where(again).select("order_day")).distinct().collect()]
    known = earlier.where(~again).unionByName(added).where(F.col("order_day").isin([r["order_day"] for r in touched]))
    days = known.groupBy("order_day").agg(F.sum("n_lines").alias("n_lines"), F.sum("total_sales").alias("total_sales"), F.max("load_day").alias("last_load_day"))
    tasks = min(len(touched), spark.sparkContext.defaultParallelism)
    tables.rewrite_partitions(spark, name, ["order_day"], touched, days, tasks)
    # One small file for each load, which appears as a whole or not at all.
    tables.append_by_name(added.withColumn("run", F.lit(run)).coalesce(1), f"{name}_loads")


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def sales_daily_refresh(spark: SparkSession, data_dir: str, table: str | None = None, daily_loads: int = 2) -> DataFrame:
    """Daily sales after all loads, earliest first: the history in one go, then the last ``daily_loads`` days one by one."""
    name = table or scratch_name("daily_sales")
    create_daily_tables(spark, name)
    lines = read_table(spark, data_dir, "store_orders")
    last = lines.agg(utc_day(F.max("loaded_at"))).first()[0]
    if last is not None:
        single = [last - timedelta(days=i) for i in range(daily_loads - 1, -1, -1)]
        first_single = _midnight(single[0] if single else last + timedelta(days=1))
        load_daily_sales(lines.where(F.col("loaded_at") < F.lit(first_single)), name)
        for day in single:
            load_daily_sales(lines.where(in_interval(F.col("loaded_at"), _midnight(day), _midnight(day + timedelta(days=1)))), name)
    return spark.table(name).select(*COLUMNS)


SALES_DAILY_SQL = """
SELECT CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_day, count(*) AS n_lines, sum(sales) AS total_sales,
       max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS last_load_day
FROM (SELECT DISTINCT * FROM store_orders) GROUP BY 1
"""
