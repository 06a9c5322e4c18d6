"""Streaming jobs: running summaries and counts, pass-through copies, cleaning and counters.

Most jobs read their table as a file stream, run until everything available is
processed (``availableNow``), and return what their sink holds; the counter
and the batch-callback run use a fixed processing-time trigger instead.  The
same queries keep running unchanged when new files keep arriving and the
trigger is an interval.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregate import sales_summary
from quarry.plans.pos import revenue_by_item
from quarry.plans.sales import SUMMARY_DIMENSIONS
from quarry.streaming import queries as Q
from quarry.streaming import runner, sources
from quarry.workspace import read_table, scratch_dir, scratch_name


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = scratch_dir(spark, purpose)
    return f"{base}/checkpoint", f"{base}/out"


def complete_table(spark: SparkSession, result: DataFrame, purpose: str) -> DataFrame:
    """Run a complete-mode aggregate over all available input; return the final table."""
    checkpoint, out = _folders(spark, purpose)
    runner.run_available(
        result, checkpoint, sink="foreachBatch", output_mode="complete", foreach_batch=runner.overwrite_each_batch(out)
    )
    return spark.read.parquet(out)


def appended_rows(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Run an append-mode stream into a Parquet folder; return the folder's rows."""
    checkpoint, out = _folders(spark, purpose)
    runner.run_available(rows, checkpoint, sink="parquet", path=out)
    return spark.read.schema(rows.schema).parquet(out)


def sales_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales summary kept up to date as order-line files arrive (stateful, checkpointed)."""
    lines = sources.table_stream(spark, data_dir, "store_orders")
    summary = sales_summary(lines, "sales", SUMMARY_DIMENSIONS)
    return complete_table(spark, summary, "sales-summary-stream")


POS_REVENUE_SQL = """
SELECT item, count(*) AS n_docs, coalesce(sum(price * quantity), 0.0) AS revenue FROM pos_documents GROUP BY item
"""


def pos_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per item over the sale documents, the whole table each batch."""
    docs = sources.table_stream(spark, data_dir, "pos_documents")
    return complete_table(spark, revenue_by_item(docs), "pos-revenue-stream")


RATING_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM rating_lines) GROUP BY word
"""


def rating_stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token counts of the rating lines split on single spaces."""
    lines = sources.table_stream(spark, data_dir, "rating_lines").select("value")
    return complete_table(spark, Q.running_word_count(lines), "rating-word-count")


LINE_PASSTHROUGH_SQL = "SELECT line_id, value FROM rating_lines"


def line_stream_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines passed through a stream unchanged, in append mode."""
    lines = sources.table_stream(spark, data_dir, "rating_lines").select("line_id", "value")
    return appended_rows(spark, lines, "line-passthrough")


ORDER_WATERMARK_SQL = "SELECT row_id, order_ts, customer_id, sales FROM store_orders"


def order_stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines streamed with a zero-delay watermark on order time; every row passes."""
    lines = sources.table_stream(spark, data_dir, "store_orders")
    marked = Q.with_event_time_watermark(lines, "order_ts", "0 seconds")
    return appended_rows(spark, marked.select("row_id", "order_ts", "customer_id", "sales"), "order-watermark")


SUPPLIER_COPY_SQL = """
SELECT feed_row_id, file_name, supplier_contact, company, email, share_price, quote_date, arrived_at FROM supplier_feed
"""


def supplier_stream_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Checkpointed copy of the supplier feed into a Parquet folder; restarts resume without duplicates."""
    feed = sources.table_stream(spark, data_dir, "supplier_feed")
    ck, out = _folders(spark, "supplier-copy")
    runner.run_available(feed, checkpoint or ck, sink="parquet", path=out_dir or out)
    return spark.read.schema(feed.schema).parquet(out_dir or out)


def clean_lines_to_text(lines: DataFrame, text_dir: str, record_dir: str):
    """A ``foreachBatch`` function writing cleaned lines as text plus an id record, per batch.

    Each batch goes to its own sub-folder in overwrite mode, so a retried
    batch replaces its own files and a restart never writes a line twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = Q.plus_to_space(batch)
        cleaned.select("value").write.mode("overwrite").text(f"{text_dir}/batch={batch_id}")
        cleaned.select("line_id", "value").write.mode("overwrite").parquet(f"{record_dir}/batch={batch_id}")

    return write


RATING_CLEAN_SQL = "SELECT line_id, replace(value, '+', ' ') AS value FROM rating_lines"


def rating_lines_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines with every '+' turned into a space, written as text files by a stream."""
    lines = sources.table_stream(spark, data_dir, "rating_lines").select("line_id", "value")
    base = scratch_dir(spark, "rating-clean")
    runner.run_available(
        lines, f"{base}/checkpoint", sink="foreachBatch",
        foreach_batch=clean_lines_to_text(lines, f"{base}/text", f"{base}/records"),
    )
    return spark.read.parquet(f"{base}/records").select("line_id", "value")


#: Values in one batch of the counter stream, at most.
COUNTER_ROWS = 10_000_000

RATE_COUNTER_SQL = "SELECT range AS value, range + 1 AS output FROM range((SELECT count(*) FROM store_orders))"


def rate_counter_stream(spark: SparkSession, data_dir: str, n: int | None = None, batches: int = 4,
                        interval: str = "500 milliseconds") -> DataFrame:
    """A counter stream with ``output = value + 1``, run on a fixed trigger until ``n`` values exist."""
    total = n if n is not None else read_table(spark, data_dir, "store_orders").count()
    per_batch = min(COUNTER_ROWS, max(1, math.ceil(total / batches)))
    counter = Q.with_counter_output(sources.counter_stream(spark, per_batch))
    checkpoint, out = _folders(spark, "rate-counter")
    q = runner.start(counter, checkpoint, sink="parquet", path=out, trigger={"processingTime": interval})
    try:
        # Batches are numbered from 0 and all have the same size.
        while q.lastProgress is None or (q.lastProgress["batchId"] + (q.lastProgress["numInputRows"] > 0)) * per_batch < total:
            if q.exception() is not None:
                raise q.exception()
            time.sleep(0.2)
    finally:
        q.stop()
    return spark.read.schema(counter.schema).parquet(out).filter(F.col("value") < total)


def supplier_company_count_stream_from(feed: DataFrame, query_name: str | None = None) -> DataFrame:
    """Running rows per company, stored after each batch and queryable by name."""
    spark = feed.sparkSession
    name = query_name or scratch_name("supplier_company_counts")
    complete_table(spark, Q.running_counts(feed, "company"), "company-counts").createOrReplaceTempView(name)
    return spark.table(name)


def stream_console_run(spark: SparkSession, data_dir: str, interval: str = "1 second") -> DataFrame:
    """The supplier feed run to a batch-callback sink on a fixed trigger with a checkpoint.

    The callback appends each micro-batch to a Parquet folder named by batch
    id (a retried batch replaces its own folder); the folder is returned.
    """
    feed = sources.table_stream(spark, data_dir, "supplier_feed")
    checkpoint, out = _folders(spark, "console-run")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = runner.start(feed, checkpoint, sink="foreachBatch", foreach_batch=each, trigger={"processingTime": interval})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return spark.read.schema(feed.schema).parquet(out).select(*feed.columns)
