"""The published sales summary and detail table: SQL checks, laws and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregate import sales_summary
from quarry.sources import jdbc


def test_summary_ignores_row_order(spark, odd):
    lines = spark.read.parquet(f"{odd}/store_orders.parquet")
    a = sorted(map(tuple, sales_summary(lines).collect()), key=str)
    b = sorted(map(tuple, sales_summary(lines.repartition(7).orderBy(F.rand(3))).collect()), key=str)
    assert [x[:4] for x in a] == [x[:4] for x in b]


def test_null_member_is_its_own_group(spark):
    df = spark.createDataFrame([("a", None, "x", 1.0), ("a", "s", "x", None), (None, "s", "y", 2.0)],
                               "category string, segment string, region string, sales double")
    got = {(r.dimension, r.member): (r.n_lines, r.n_sales, r.total_sales) for r in sales_summary(df).collect()}
    assert got[("all", None)] == (3, 2, 3.0)
    assert got[("category", None)] == (1, 1, 2.0) and got[("segment", None)] == (1, 1, 1.0)
    assert got[("segment", "s")] == (2, 1, 2.0)


def test_a_local_database_opens_below_a_file_url(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jdbc, "_LOCAL_DATABASES", {})
    monkeypatch.setattr(jdbc, "scratch_dir", lambda spark, purpose: f"file://{tmp_path}")
    url, props = jdbc.connection(spark)
    jdbc.create_table(spark.range(3), url, "NUMBERS", props)
    assert jdbc.read_table(spark, url, "NUMBERS", props).count() == 3
