"""A board of every supplier company's current and previous share price, kept up to date as feed files arrive.

The board keeps the quotes of a company's two latest days, with what decides
between quotes of one day.  Adding a file's quotes to it gives the same board in
whatever order files come, and adding them twice changes nothing.  Each arrival
writes a new version of the board from the one before, so a batch that stopped
half-way simply runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.streaming import runner, sources
from quarry.workspace import scratch_dir

_SCHEMA = "company string, quote_date date, quote struct<arrived_at:timestamp,feed_row_id:bigint,share_price:float>"


def quotes(feed: DataFrame) -> DataFrame:
    """Usable quotes: a company, a date and a price of at least 0.  Case and outer spaces of a company don't count."""
    company = F.lower(F.trim("company"))
    usable = (company != "") & F.col("quote_date").isNotNull() & (F.col("share_price") >= 0) & ~F.isnan("share_price")
    return feed.where(usable).select(company.alias("company"), "quote_date", F.struct("arrived_at", "feed_row_id", "share_price").alias("quote"))


def latest_days(found: DataFrame) -> DataFrame:
    """The last quote of each company's two latest days."""
    days = found.groupBy("company", "quote_date").agg(F.max("quote").alias("quote"))
    latest = Window.partitionBy("company").orderBy(F.desc("quote_date"))
    return days.withColumn("__day", F.row_number().over(latest)).where("__day <= 2").drop("__day")


def keep_board(feed: DataFrame, folder: str, checkpoint: str) -> None:
    """Streams all files available now into the board; run again with the same folders, it goes on where it stopped."""
    version = lambda number: f"{folder}/version={number}"
    feed.sparkSession.createDataFrame([], _SCHEMA).write.mode("ignore").parquet(version(-1))

    def update(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.schema(_SCHEMA).parquet(version(batch_id - 1))
        latest_days(before.union(quotes(batch))).write.mode("overwrite").parquet(version(batch_id))

    runner.run_available(feed, checkpoint, sink="foreachBatch", foreach_batch=update)


def read_board(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each company, from the newest version of the board."""
    versions = spark.read.schema(f"{_SCHEMA}, version int").parquet(folder)
    # Each version's number is in its folder's name.  An empty board has no rows to take it from.
    newest = versions.agg(F.max("version")).first()[0]
    days = versions.where(F.col("version") == F.lit(newest)).groupBy("company")
    board = days.agg(F.max(F.struct("quote_date", "quote")).alias("now"), F.min(F.struct("quote_date", "quote")).alias("before"), F.count("*").alias("n"))
    earlier = lambda c: F.when(F.col("n") > 1, F.col(c))
    return board.select(
        "company", F.col("now.quote.share_price").alias("share_price"), F.col("now.quote_date").alias("quote_date"),
        earlier("before.quote.share_price").alias("previous_price"), earlier("before.quote_date").alias("previous_date"),
    )


def supplier_price_board_stream(spark: SparkSession, data_dir: str, folder: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The board after the last file of the supplier feed."""
    base = scratch_dir(spark, "price-board")
    folder = folder or f"{base}/board"
    keep_board(sources.table_stream(spark, data_dir, "supplier_feed"), folder, checkpoint or f"{base}/checkpoint")
    return read_board(spark, folder)


PRICE_BOARD_SQL = """
WITH q AS (SELECT lower(trim(company, ' ')) AS company, quote_date, share_price FROM supplier_feed
           WHERE trim(company, ' ') <> '' AND quote_date IS NOT NULL AND share_price >= 0 AND NOT isnan(share_price)
           QUALIFY row_number() OVER (PARTITION BY lower(trim(company, ' ')), quote_date ORDER BY arrived_at DESC, feed_row_id DESC) = 1)
SELECT company, share_price, quote_date, lead(share_price) OVER w AS previous_price, lead(quote_date) OVER w AS previous_date
FROM q WINDOW w AS (PARTITION BY company ORDER BY quote_date DESC) QUALIFY row_number() OVER w = 1
"""
