"""Cases that small or tidy tables don't show: wide rows, malformed text, extreme numbers."""

from __future__ import annotations

from pyspark.sql import functions as F
from quarry.functions.strings import plain_decimal
from quarry.operators import aggregate, clean
from quarry.operators.order import with_position
from quarry.operators.vectors import nearest_neighbours
from quarry.plans import responses
from quarry.sources import api, html, jdbc


def test_positions_with_further_columns(spark):
    n = 60_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.concat(F.lit("row "), "id").alias("note"))
    numbered = with_position(rows, [F.col("key")], num_partitions=16)
    got = [(r.key, r.note) for r in numbered.orderBy("position").collect()]
    assert got == [(r.key, r.note) for r in rows.orderBy("key").collect()]
    assert numbered.select("position").distinct().count() == n


def test_error_objects_are_no_records(spark):
    df = spark.createDataFrame(
        [(1, "u", 200, '{"error":"rate limited"}'), (2, "v", 200, '[{"id":5,"name":"x"}]')],
        "response_id long, url string, status int, body string")
    records, rejects = api.employee_records(df)
    assert [r.id for r in records.collect()] == [5] and [r.url for r in rejects.collect()] == ["u"]


def test_numbers_keep_their_digits(spark):
    cases = {0.123456789012: "0.123456789012", 1e-12: "0.000000000001", 1.2e7: "12000000.0", -1234567890.125: "-1234567890.125", 5.0: "5.0", 1e22: "10000000000000000000000.0"}
    df = spark.createDataFrame([(k,) for k in cases], "x double")
    assert {r.x: r.t for r in df.select("x", plain_decimal(F.col("x")).alias("t")).collect()} == cases


def test_reduce_keeps_large_integers_beside_nulls(spark):
    big = (1 << 60) + 1
    df = spark.createDataFrame([("a", big), ("a", None), ("b", None)], "k string, v long")
    assert {r.k: r.reduced for r in aggregate.keyed_reduce(df, "k", "v", max, "long").collect()} == {"a": big, "b": None}


def test_amount_address_has_to_end_there(spark, tmp_path):
    rows = [(1, "http://h/orders/1/amounts", 200, '{"x": 2}'), (2, "http://h/orders/2/amounts?page=2", 200, '{"x": 3}')]
    spark.createDataFrame(rows, "response_id long, url string, status int, body string").write.parquet(f"{tmp_path}/api_responses.parquet")
    assert [r.response_id for r in responses.order_amount_total(spark, str(tmp_path)).collect()] == [1]


def test_table_cells_without_end_tags():
    page = "<table><tr><th>A<th><tr><td>1<td>2<tr><td>3<td>4<td>5</table>"
    assert html.tables(page) == [(0, 0, "A", "1"), (0, 0, "", "2"), (0, 1, "A", "3"), (0, 1, "", "4"), (0, 1, "", "5")]


def test_only_nulls_count_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (2, None, "b"), (3, 1.0, None)], "id int, x double, s string")
    filled = {r.id: (r.x, r.s) for r in clean.fill_missing(df, {"x": 0.0, "s": "none"}).collect()}
    assert filled[1][0] != filled[1][0] and filled[2] == (0.0, "b") and filled[3] == (1.0, "none")
    assert [r.id for r in clean.drop_incomplete(df).collect()] == [1]


def test_quantiles_of_the_group_without_a_name(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, v double")
    assert {r.g: r.m for r in aggregate.exact_quantiles(df, "g", "v", [0.5], ["m"]).collect()} == {None: 2.0, "a": 5.0}


def test_keyed_reduce_with_more_keys_than_fit_in_memory(spark, monkeypatch):
    monkeypatch.setattr("quarry.operators.aggregate.KEYS_IN_MEMORY", 7)
    df = spark.range(3000).select((F.col("id") % 500).alias("k"), F.col("id").alias("v"))
    found = {r.k: r.reduced for r in aggregate.keyed_reduce(df, "k", "v", max, "long").collect()}
    assert found == {k: 2500 + k for k in range(500)}


def test_employee_lists_hold_objects_and_nothing_else(spark):
    bodies = ['[{"id":1}]', ' [ ] ', '[{"id":1}] x', '[{"id":1}]]', '[null]', '[{"id":1},null]', '{"id":1}', '[{"id":1}],[{"id":2}]', '[{"id":1}', "5", ""]
    df = spark.createDataFrame([(i, f"u{i}", 200, b) for i, b in enumerate(bodies)], "response_id long, url string, status int, body string")
    records, rejects = api.employee_records(df)
    assert [(r.response_id, r.id) for r in records.collect()] == [(0, 1)]
    assert {r.url for r in rejects.collect()} == {f"u{i}" for i in range(2, len(bodies))}


def test_candidates_are_cut_in_steps(spark, monkeypatch):
    items = spark.range(300).select("id", F.array((F.col("id") * 7 % 300).cast("double"), F.lit(0.0)).alias("v"))
    queries = spark.createDataFrame([(0, [10.2, 0.0]), (1, [299.0, 0.0])], "q long, v array<double>")
    search = lambda size: {(r.q, r["rank"]): r.id for r in nearest_neighbours(queries, items, "q", "v", F.lit(4), "id", "v", 2, block_bytes=size).collect()}
    whole = search(1 << 20)
    monkeypatch.setattr("quarry.operators.vectors.BLOCKS_AT_ONCE", 3)
    assert search(32 * 10) == whole and len(whole) == 8
