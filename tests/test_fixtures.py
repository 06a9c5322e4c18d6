"""Small hand-built tables whose results can be worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from quarry.functions import arrays as A
from quarry.functions import strings as S
from quarry.functions.udfs import flat_map, register_python_function, register_words_function
from quarry.operators import aggregate, clean, order, vectors
from quarry.plans.pos import revenue_by_item
from quarry.plans.products import build_product_vectors
from quarry.streaming.queries import running_word_count


def test_union_update_and_drop(spark):
    a = spark.createDataFrame([("Stapler", 12), ("Binder", 4)], "item string, cost long")
    b = spark.createDataFrame([("Binder", 4), ("Shredder", 90), ("Label", 1)], "item string, cost long")
    assert clean.union_all(a, b).count() == 5 and clean.union_distinct(a, b).count() == 4
    lower = clean.union_distinct(a, b).withColumn("item", F.lower("item"))
    lower = clean.filter_sql(lower, "item IN (:keep)", {"keep": ["stapler", "shredder", "label"]})
    updated = clean.update_where(lower, "cost", F.col("cost") > 10, F.col("cost") - 3)
    kept = clean.drop_where(updated, F.col("item") == "label")
    assert sorted(map(tuple, kept.collect())) == [("shredder", 87), ("stapler", 9)]


def test_sales_documents_by_period(spark):
    utc = timezone.utc
    docs = spark.createDataFrame(
        [("pen", 1.5, 4, datetime(2023, 6, 30, 23, 59, tzinfo=utc)), ("pen", 1.5, 6, datetime(2023, 7, 1, tzinfo=utc)),
         ("desk", 240.0, 1, datetime(2023, 7, 9, 8, tzinfo=utc)), ("pen", 2.0, 3, datetime(2023, 7, 31, 17, tzinfo=utc)),
         ("lamp", 35.0, 2, datetime(2023, 8, 1, tzinfo=utc))],
        "item string, price double, quantity int, sold_at timestamp")
    july = docs.filter((F.col("sold_at") >= datetime(2023, 7, 1, tzinfo=utc)) & (F.col("sold_at") < datetime(2023, 8, 1, tzinfo=utc)))
    assert {r.item: r.revenue for r in revenue_by_item(july).collect()} == {"pen": 15.0, "desk": 240.0}


def test_vector_search_distances(spark):
    items = spark.createDataFrame([(7, [0.0, 3.0]), (8, [4.0, 0.0]), (9, [-6.0, 8.0])], "id long, v array<double>")
    q = spark.createDataFrame([(0, [0.0, 0.0])], "q long, qv array<double>")
    got = vectors.nearest_neighbours(q, items, "q", "qv", F.lit(3), "id", "v", 2).orderBy("rank").collect()
    assert [(r.id, r.distance) for r in got] == [(7, 3.0), (8, 4.0), (9, 10.0)]


def test_product_text_vectors(spark):
    products = spark.createDataFrame(
        [(1, "Laptop Pro", "fast light metal case", 1000), (2, "Desk Lamp", "warm bright steady glow", 50)],
        "product_id long, product_name string, product_description string, product_price int")
    got = {r.product_id: r.vector for r in build_product_vectors(products).collect()}
    for pid, vec in got.items():
        assert np.allclose(np.abs(vec[:4]).max(), 1 / math.sqrt(2)) or min(vec[:4]) == 0
        assert len(vec) == 5
    assert got[1][4] == 1.0 and got[2][4] == 0.0


def test_dot_plot_positions(spark):
    df = spark.createDataFrame([(i, i % 7 // 3) for i in range(30)], "seq int, data int")
    ranked = order.rank_in_group(df, "data", [F.col("seq")])
    top = {r.data: r.top for r in ranked.groupBy("data").agg(F.max("position").alias("top")).collect()}
    assert top == {0: 14, 1: 12, 2: 4}


def test_matrix_sums_and_row_plus_matrix(spark):
    m = spark.createDataFrame([(0, [2, -2, 9]), (1, [10, 0, 1])], "r int, v array<long>")
    assert [r.t for r in m.select(A.array_total(F.col("v")).alias("t")).orderBy("t").collect()] == [9.0, 11.0]
    per_pos = m.select(F.posexplode("v")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    assert [r.s for r in per_pos] == [12, -2, 10]
    plus = m.select("r", A.elementwise(F.col("v"), F.array(*[F.lit(x) for x in (5, 5, -1)]), lambda a, b: a + b).alias("s"))
    assert [r.s for r in plus.orderBy("r").collect()] == [[7, 3, 8], [15, 5, 0]]


def test_sample_text_tokens(spark):
    lines = spark.createDataFrame([("hello world  ",), ("spark streams ",)], "value string")
    ws = lines.select(F.explode(F.regexp_extract_all("value", F.lit(r"(?U)\S+"), 0)).alias("w"))
    assert ws.count() == 4
    assert sum(r["count"] for r in running_word_count(lines).collect()) == 7


def test_split_part_and_python_functions(spark):
    df = spark.createDataFrame([("58 lines #Ann Lee",), ("cover",), (None,)], "alt string")
    got = [tuple(r) for r in df.select(S.split_part(F.col("alt"), " #", 0), S.split_part(F.col("alt"), " #", 1)).collect()]
    assert got == [("58 lines", "Ann Lee"), ("cover", None), (None, None)]
    register_python_function(spark, "twice", lambda x: None if x is None else 2 * x, "int")
    assert spark.sql("SELECT twice(21) AS y").first().y == 42


def test_table_function_matches_flat_map(spark):
    # Made-up product names for the test, with a no-break space and padding.
    names = spark.createDataFrame([(1, "  Desk Lamp  pro "), (2, ""), (3, None)], "id long, name string")
    register_words_function(spark)
    names.createOrReplaceTempView("names_for_words")
    sql_rows = spark.sql("SELECT n.id, w.position, w.word FROM names_for_words n, LATERAL words(n.name) w").collect()
    mapped = flat_map(names, lambda i, s: [(i, p, w) for p, w in enumerate((s or "").split())],
                      "id long, position int, word string", ["id", "name"]).collect()
    expect = [(1, 0, "Desk"), (1, 1, "Lamp"), (1, 2, "pro")]
    assert sorted(map(tuple, sql_rows)) == expect and sorted(map(tuple, mapped)) == expect


def test_short_vocabulary_is_padded(spark):
    products = spark.createDataFrame([(1, "lamp", None, 5), (2, "lamp", None, 5)],
                                     "product_id long, product_name string, product_description string, product_price int")
    got = [r.vector for r in build_product_vectors(products).collect()]
    assert got == [[1.0, 0.0, 0.0, 0.0, 0.0]] * 2


def test_positional_rename(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert clean.rename_positional(df, ["id", "name"]).columns == ["id", "name"]


def test_command_line_runs_a_job(spark, odd, tmp_path):
    from quarry.__main__ import main, resolve
    from quarry.plans import orders

    assert resolve("plans.orders.customer_sales_sum") is orders.customer_sales_sum
    out = str(tmp_path / "sums")
    main(["plans.orders.customer_sales_sum", odd, "--out", out])
    assert spark.read.parquet(out).count() == orders.customer_sales_sum(spark, odd).count()


def test_words_split_like_python(spark):
    from quarry.plans.products import words

    texts = ["a b", " lead  trail ", "x\x1cy", "tab\tand\nnewline", "", None, "zero​width"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(words(F.col("t")).alias("w")).collect()]
    assert got == [t.split() if t is not None else [] for t in texts]
