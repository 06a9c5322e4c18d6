"""The daily sales table and the warehouse's detail table: repeated, corrected, late and interrupted loads."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quarry.plans import daily_sales, warehouse
from quarry.workspace import read_table, scratch_name
from tests.sql_check import assert_matches_sql

START = datetime(2024, 3, 1, 22, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_daily_sales_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(daily_sales.sales_daily_refresh(spark, data_dir), daily_sales.SALES_DAILY_SQL, data_dir)


def order_lines(spark, rows):
    """Order lines from (row id, sales, day ordered, day loaded), counted from ``START``."""
    rows = [(i, s, START + timedelta(days=o), START + timedelta(days=l)) for i, s, o, l in rows]
    return spark.createDataFrame(rows, "row_id long, sales double, order_ts timestamp, loaded_at timestamp")


def daily(spark, name):
    first = START.date()
    return {(r.order_day - first).days: (r.n_lines, r.total_sales, (r.last_load_day - first).days) for r in spark.table(name).collect()}


def test_daily_loads_touch_only_their_days(spark):
    name = scratch_name("daily_test")
    daily_sales.load_daily_sales(order_lines(spark, [(1, 5.0, 0, 0), (2, None, 1, 1), (3, 2.0, 1, 1), (3, 2.0, 1, 1)]), name)
    assert daily(spark, name) == {0: (1, 5.0, 0), 1: (2, 2.0, 1)}
    files = lambda day: sorted(f for f in spark.table(name).inputFiles() if str(day) in f)
    untouched = files("2024-03-01")
    late = order_lines(spark, [(4, -1.5, 1, 2), (5, None, 2, 2)])
    for _ in range(2):
        daily_sales.load_daily_sales(late, name)
        assert daily(spark, name) == {0: (1, 5.0, 0), 1: (3, 0.5, 2), 2: (1, None, 2)}
    assert files("2024-03-01") == untouched and len(untouched) == 1
    # The same load again, corrected: line 5 was never sold and line 4 cost more.
    daily_sales.load_daily_sales(order_lines(spark, [(4, -2.0, 1, 2)]), name)
    assert daily(spark, name) == {0: (1, 5.0, 0), 1: (3, 0.0, 2)}


def test_a_load_that_stopped_half_way_can_run_again(spark, monkeypatch):
    name = scratch_name("daily_test")
    daily_sales.load_daily_sales(order_lines(spark, [(1, 5.0, 0, 0)]), name)
    load = order_lines(spark, [(2, 1.0, 0, 1), (3, 1.0, 1, 1)])
    with monkeypatch.context() as patch:
        patch.setattr(daily_sales.tables, "append_by_name", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily_sales.load_daily_sales(load, name)
    daily_sales.load_daily_sales(load, name)
    assert daily(spark, name) == {0: (2, 6.0, 1), 1: (1, 1.0, 1)}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_warehouse_detail_equals_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(warehouse.order_stream_warehouse_load(spark, data_dir), warehouse.WAREHOUSE_DETAIL_SQL, data_dir)


def test_warehouse_load_survives_stops_and_finds_late_copies(spark, odd, tmp_path, monkeypatch):
    lines = read_table(spark, odd, "store_orders").where("row_id % 50 = 0").withColumn("order_ts", F.date_trunc("month", "order_ts"))
    products = read_table(spark, odd, "product_catalog")
    arrivals, table, checkpoint = (f"{tmp_path}/{x}" for x in ("arrivals", "table", "checkpoint"))

    def arrive(rows):
        rows.coalesce(1).write.mode("append").parquet(arrivals)

    def load():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
        warehouse.load_detail_stream(stream, products, table, checkpoint)

    arrive(lines.where("row_id % 100 = 0"))
    load()
    # Copies of old lines arrive with new ones; the batch is written but its end isn't recorded, so it runs twice.
    arrive(lines)
    append = warehouse.append_new_rows

    def stop_after_writing(*args):
        write = append(*args)
        return lambda batch, number: (write(batch, number), 1 / 0)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "append_new_rows", stop_after_writing)
        with pytest.raises(Exception):
            load()
    load()
    found = spark.read.parquet(table)
    want = warehouse.with_products(lines.distinct(), products)
    assert found.count() == want.count() > 0
    assert found.select(want.columns).exceptAll(want).count() == 0
    assert all(name.startswith("order_day=") or name.startswith(("_", ".")) for name in os.listdir(table))


def test_busy_days_are_written_as_several_files(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "FILE_ROWS", 10)
    rows = spark.range(100).withColumn("day", F.when(F.col("id") < 95, F.lit("2024-01-01")).otherwise("2024-01-02").cast("date"))
    days = {r[0]: r[1] for r in rows.groupBy("day").count().collect()}
    spread = rows.groupBy("day").agg(F.countDistinct(warehouse.file_of_day(days, "day", "id")).alias("n")).orderBy("day").collect()
    assert [r.n for r in spread] == [10, 1]


@pytest.mark.parametrize("file_rows", [5, 1000])
def test_copies_are_dropped_in_the_shuffle_that_lays_out_the_files(spark, monkeypatch, file_rows):
    monkeypatch.setattr(warehouse, "FILE_ROWS", file_rows)
    first, second = START.date(), START.date() + timedelta(days=1)
    lines = [(i, first if i % 3 else second, None if i % 4 else f"line {i}") for i in range(40)] + [(None, first, None)]
    rows = spark.createDataFrame([*lines, *lines[::2], *[lines[7]] * 30], "id long, day date, text string")
    days = {r[0]: r[1] for r in rows.groupBy("day").count().collect()}
    found = warehouse.distinct_by_file(rows, days, "id", "day")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, found.collect()), key=str) == sorted(lines, key=str)
    none = warehouse.distinct_by_file(rows.limit(0), {}, "id", "day")
    assert none.columns == rows.columns and none.count() == 0
