"""Arriving order lines streamed into the warehouse's detail table, each line once.

Copies of a line can arrive at any time after it, so no stream state with a time
limit could find them all, and state without one would grow for ever.  Instead
each batch looks its lines up in the table itself, in the partitions of their
order days only.  The same check makes a repeated batch harmless: whatever a
stopped batch had written is found and left out when the batch runs again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.streaming import runner, sources
from quarry.workspace import read_table, scratch_dir

#: Rows of one day that one task writes, at most.
FILE_ROWS = 2_000_000

DETAIL_COLUMNS = [
    "row_id", "order_id", "line_no", "order_day", "order_ts", "customer_id", "product_id", "product_name", "brand", "quantity",
    "sales", "profit", "loaded_at",
]


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their day and the name and brand of their product, null where the catalogue lacks it."""
    named = lines.join(products.select("product_id", "product_name", "brand"), "product_id", "left")
    return named.withColumn("order_day", utc_day(F.col("order_ts"))).select(*DETAIL_COLUMNS)


def file_of_day(rows: dict[date, int], day: str, key: str) -> Column:
    """Number of the file that a row goes to: 0, unless its day has more than ``FILE_ROWS`` rows."""
    large = [F.lit(x) for d, n in rows.items() if n > FILE_ROWS for x in (d, -(-n // FILE_ROWS))]
    files = F.coalesce(F.try_element_at(F.create_map(*large), F.col(day)), F.lit(1)) if large else F.lit(1)
    return F.pmod(F.xxhash64(key), files)


def _tasks(spark: SparkSession, rows: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // FILE_ROWS))


def distinct_by_file(lines: DataFrame, rows: dict[date, int], key: str, day: str) -> DataFrame:
    """One row of ``lines`` for each ``key``, with the rows of one file in one task; ``rows`` counts the rows of each day.

    Copies share their key and day and so their file: the shuffle that lays out the files also brings them together.
    """
    tasks = _tasks(lines.sparkSession, sum(rows.values()))
    by_file = lines.withColumn("__file", file_of_day(rows, day, key)).repartition(tasks, day, "__file")
    # Numbering the copies passes whole rows on; dropDuplicates would aggregate every column, which takes more time.
    copies = Window.partitionBy(day, "__file", key).orderBy(key)
    return by_file.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").select(*lines.columns)


def append_new_rows(folder: str, key: str, day: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the rows whose ``key`` the table in ``folder`` lacks.

    The table is partitioned by ``day``, which equal keys share.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = lambda: spark.read.schema(batch.schema).parquet(folder)
        batch.limit(0).write.mode("append").partitionBy(day).parquet(folder)  # so that the table exists
        rows = batch.persist()
        try:
            # One entry for each day of the calendar at most.
            days = {r[0]: r[1] for r in rows.groupBy(day).count().collect()}
            known = table().where(F.col(day).isin(list(days))).select(key)
            new = rows.join(known, key, "left_anti").select(*batch.columns)
            distinct_by_file(new, days, key, day).write.mode("append").partitionBy(day).parquet(folder)
        finally:
            rows.unpersist()

    return write


def load_detail_stream(lines: DataFrame, products: DataFrame, folder: str, checkpoint: str) -> None:
    """Streams all lines available now into ``folder``; run again with the same folders, it goes on where it stopped."""
    runner.run_available(
        with_products(lines, products), checkpoint, sink="foreachBatch", foreach_batch=append_new_rows(folder, "row_id", "order_day")
    )


def order_stream_warehouse_load(spark: SparkSession, data_dir: str, folder: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The warehouse's detail table after all order lines have arrived."""
    base = scratch_dir(spark, "warehouse-load")
    folder = folder or f"{base}/detail"
    products = read_table(spark, data_dir, "product_catalog")
    lines = sources.table_stream(spark, data_dir, "store_orders")
    load_detail_stream(lines, products, folder, checkpoint or f"{base}/checkpoint")
    return spark.read.schema(with_products(read_table(spark, data_dir, "store_orders"), products).schema).parquet(folder).select(*DETAIL_COLUMNS)


WAREHOUSE_DETAIL_SQL = """
SELECT row_id, order_id, line_no, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_day, order_ts, customer_id, product_id,
       product_name, brand, quantity, sales, profit, loaded_at
FROM (SELECT DISTINCT * FROM store_orders) LEFT JOIN (SELECT product_id, product_name, brand FROM product_catalog) USING (product_id)
"""
