"""Streaming jobs: final results equal batch SQL, and restarts lose or repeat nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregate import sales_summary
from quarry.plans import streams as st
from quarry.streaming import queries as Q
from quarry.streaming import runner, sources
from tests.sql_check import assert_matches_sql, assert_same_rows

SQL_CHECKED = [
    (st.pos_revenue_stream, st.POS_REVENUE_SQL),
    (st.rating_stream_word_count, st.RATING_WORD_COUNT_SQL),
    (st.line_stream_passthrough, st.LINE_PASSTHROUGH_SQL),
    (st.order_stream_watermark, st.ORDER_WATERMARK_SQL),
    (st.supplier_stream_to_parquet, st.SUPPLIER_COPY_SQL),
    (st.rating_lines_clean_stream, st.RATING_CLEAN_SQL),
    (st.stream_console_run, st.SUPPLIER_COPY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_equals_batch(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_rate_counter(spark, odd):
    got = st.rate_counter_stream(spark, odd, n=1000, batches=3, interval="200 milliseconds")
    rows = sorted((r.value, r.output) for r in got.collect())
    assert rows == [(i, i + 1) for i in range(1000)]


def _write_parts(df, folder, n_parts, key):
    """Split a frame into ``n_parts`` files written one after another, as a feed would deliver them."""
    parts = df.withColumn("__p", F.pmod(F.xxhash64(key), F.lit(n_parts)))
    for i in range(n_parts):
        parts.filter(F.col("__p") == i).drop("__p").coalesce(1).write.mode("append").parquet(folder)


def test_summary_state_survives_restart_with_new_files(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/store_orders.parquet")
    first, second = lines.filter(F.col("row_id") % 3 != 0), lines.filter(F.col("row_id") % 3 == 0)
    folder, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    _write_parts(first, folder, 3, "row_id")

    def run():
        stream = sources.parquet_stream(spark, folder, lines.schema)
        runner.run_available(sales_summary(stream), ck, sink="foreachBatch", output_mode="complete",
                             foreach_batch=runner.overwrite_each_batch(out))

    run()
    _write_parts(second, folder, 2, "row_id")
    run()
    assert_same_rows(spark.read.parquet(out), sales_summary(lines).toPandas())


def test_parquet_copy_restarts_without_duplicates(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/supplier_feed.parquet")
    folder, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    _write_parts(feed.filter(F.col("feed_row_id") % 2 == 0), folder, 2, "feed_row_id")
    runner.run_available(sources.parquet_stream(spark, folder, feed.schema), ck, sink="parquet", path=out)
    _write_parts(feed.filter(F.col("feed_row_id") % 2 == 1), folder, 2, "feed_row_id")
    runner.run_available(sources.parquet_stream(spark, folder, feed.schema), ck, sink="parquet", path=out)
    runner.run_available(sources.parquet_stream(spark, folder, feed.schema), ck, sink="parquet", path=out)
    back = spark.read.schema(feed.schema).parquet(out)
    assert back.count() == feed.count()
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_single_space_tokens_keep_empty_pieces(spark):
    lines = spark.createDataFrame([("a  b",), ("",), (" a",)], "value string")
    got = {r.word: r["count"] for r in Q.running_word_count(lines).collect()}
    assert got == {"a": 2, "b": 1, "": 3}


def test_plus_to_space(spark):
    lines = spark.createDataFrame([("a+b++c",), ("...",), ("",)], "value string")
    assert [r.value for r in Q.plus_to_space(lines).collect()] == ["a b  c", "...", ""]


def test_text_stream_source(spark, tmp_path):
    folder = tmp_path / "txt"
    folder.mkdir()
    (folder / "a.txt").write_text("x+y\n\nz\n", encoding="utf-8")
    stream = Q.plus_to_space(sources.text_stream(spark, str(folder)))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    runner.run_available(stream, ck, sink="text", path=out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["", "x y", "z"]


def test_table_stored_as_a_folder(spark, odd, tmp_path):
    data_dir = str(tmp_path / "data")
    feed = spark.read.parquet(f"{odd}/supplier_feed.parquet")
    feed.repartition(3).write.parquet(f"{data_dir}/supplier_feed.parquet")
    got = st.supplier_stream_to_parquet(spark, data_dir)
    assert got.count() == feed.count() and got.exceptAll(feed).count() == 0


def test_revenue_restart_counts_each_document_once(spark, odd, tmp_path):
    from quarry.plans.pos import revenue_by_item

    docs = spark.read.parquet(f"{odd}/pos_documents.parquet")
    folder, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    first = docs.filter(F.col("sold_at") < "2024-01-01")
    _write_parts(first, folder, 2, "doc_id")

    def run():
        stream = sources.parquet_stream(spark, folder, docs.schema)
        runner.run_available(revenue_by_item(stream), ck, sink="foreachBatch", output_mode="complete",
                             foreach_batch=runner.overwrite_each_batch(out))

    run()
    run()
    _write_parts(docs.filter(F.col("sold_at") >= "2024-01-01"), folder, 3, "doc_id")
    run()
    assert_same_rows(spark.read.parquet(out), revenue_by_item(docs).toPandas())


def test_clean_lines_restart_writes_each_line_once(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/rating_lines.parquet").select("line_id", "value")
    folder, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    text, records = str(tmp_path / "text"), str(tmp_path / "records")
    _write_parts(lines.filter(F.col("line_id") % 2 == 0), folder, 2, "line_id")

    def run():
        stream = sources.parquet_stream(spark, folder, lines.schema)
        runner.run_available(stream, ck, sink="foreachBatch", foreach_batch=st.clean_lines_to_text(stream, text, records))

    run()
    _write_parts(lines.filter(F.col("line_id") % 2 == 1), folder, 2, "line_id")
    run()
    run()
    got = spark.read.parquet(records).select("line_id", "value")
    assert got.count() == lines.count()
    assert got.exceptAll(Q.plus_to_space(lines)).count() == 0
    assert spark.read.text(text).count() == lines.count()


def test_csv_dividends_one_file_per_batch_with_restart(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/supplier_feed.parquet")
    folder, ck, out = str(tmp_path / "csv"), str(tmp_path / "ck"), str(tmp_path / "out")
    opts = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    names = sorted(r[0] for r in feed.select("file_name").distinct().collect())

    def deliver(batch):
        for name in batch:
            feed.filter(F.col("file_name") == name).coalesce(1).write.mode("append").options(**opts).csv(folder)

    def run():
        stream = sources.csv_stream(spark, folder, feed.schema, header=True, max_files_per_trigger=1)
        q = runner.run_available(Q.supplier_dividends(stream, "feed_for_dividends"), ck, sink="parquet", path=out)
        return q

    deliver(names[: max(1, len(names) // 2)])
    run()
    deliver(names[max(1, len(names) // 2):])
    q = run()
    got = spark.read.parquet(out)
    assert got.count() == feed.count()
    assert got.select("feed_row_id").distinct().count() == feed.count()
    assert all(p["numInputRows"] <= 500 for p in q.recentProgress)
    ratio = got.join(feed, "feed_row_id").filter(F.col("share_price").isNotNull()).select(
        (F.col("dividend") - F.col("share_price").cast("double") * 0.2).alias("d")).agg(F.max(F.abs("d"))).first()[0]
    assert ratio is None or ratio < 1e-9
