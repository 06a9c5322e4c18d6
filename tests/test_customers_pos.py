"""Customer and point-of-sale jobs: SQL comparisons and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quarry.functions import strings as S
from quarry.operators import charts
from quarry.operators.order import with_position
from quarry.plans import customers as c
from quarry.plans import pos as p
from tests.sql_check import assert_matches_sql

SQL_CHECKED = [
    (c.customer_age_band, c.CUSTOMER_AGE_BAND_SQL),
    (c.customer_name_slices, c.CUSTOMER_NAME_SLICES_SQL),
    (c.customer_age_box, c.CUSTOMER_AGE_BOX_SQL),
    (c.customer_age_series, c.CUSTOMER_AGE_SERIES_SQL),
    (c.customer_active_export, c.CUSTOMER_ACTIVE_EXPORT_SQL),
    (c.customer_greeting_template, c.CUSTOMER_GREETING_TEMPLATE_SQL),
    (c.customer_numeric_histogram, c.CUSTOMER_NUMERIC_HISTOGRAM_SQL),
    (p.item_rank_in_group, p.ITEM_RANK_IN_GROUP_SQL),
    (p.document_tag_arrays, p.DOCUMENT_TAG_ARRAYS_SQL),
    (p.document_tag_sets, p.DOCUMENT_TAG_SETS_SQL),
    (p.pos_revenue_by_item, p.POS_REVENUE_BY_ITEM_SQL),
    (p.pos_daily_count, p.POS_DAILY_COUNT_SQL),
    (p.pos_document_append, p.POS_DOCUMENT_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_name_slices_edge_rows(spark):
    df = spark.createDataFrame([("ab",), ("",), (None,), ("Øster",)], "s string")
    s = F.col("s")
    got = df.select(S.char_at(s, 0), S.last_chars(s, 3), S.drop_last(s, 1)).collect()
    assert [tuple(r) for r in got] == [("a", "ab", "a"), ("", "", ""), (None, None, None), ("Ø", "ter", "Øste")]


def test_template_renders_nulls_empty_and_numbers_plainly(spark):
    df = spark.createDataFrame([("Ana", None, 12345678.9, "Corporate"), ("Bo", "Li", 0.0, None)],
                               "given_name string, surname string, balance double, segment string")
    values = {"given_name": F.col("given_name"), "surname": F.col("surname"),
              "account": F.struct(F.col("segment").alias("segment")), "balance": S.plain_decimal(F.col("balance"))}
    got = [r[0] for r in df.select(S.render_template(c.GREETING, values)).collect()]
    assert got == ["Dear Ana , your Corporate balance is 12345678.9.", "Dear Bo Li, your  balance is 0.0."]


def test_box_stats_by_hand(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100, None]], "age int")
    r = charts.box_stats(df, "age").first()
    assert (r.n, r.q1, r.median, r.q3) == (9, 3.0, 5.0, 7.0)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1, 8, 1)


def test_box_stats_empty(spark):
    r = charts.box_stats(spark.createDataFrame([(None,)], "age int"), "age").first()
    assert (r.n, r.q1, r.lower_whisker, r.n_outliers) == (0, None, None, 0)


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 5), (10.0, 5), (5.0, 5), (None, None)], "x double, k int")
    rows = charts.histogram(df, ["x", "k"], 10).orderBy("column_name", "bin").collect()
    xs = [r for r in rows if r.column_name == "x"]
    assert [r["count"] for r in xs] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]
    ks = [r for r in rows if r.column_name == "k"]
    assert ks[0].lower_edge == 4.5 and ks[-1].upper_edge == 5.5 and sum(r["count"] for r in ks) == 3
    assert [r["count"] for r in ks][5] == 3


def test_series_buckets(spark):
    df = spark.createDataFrame([(f"C{i:03d}", i) for i in range(10)] + [("C005", 5)], "customer_id string, age int")
    rows = charts.series_points(df, "customer_id", "age", width=4).orderBy("bucket").collect()
    assert [(r.bucket, r.n_rows) for r in rows] == [(0, 4), (1, 4), (2, 3)]


def test_positions_survive_a_hot_key(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)] + [("hot", 5)] * 3
    df = spark.createDataFrame(rows, "item string, t int").repartition(5)
    got = with_position(df, [F.col("t")], by=["item"], num_partitions=6).collect()
    hot = sorted(r.position for r in got if r.item == "hot")
    assert hot == list(range(1, 3004))
    by_t = {}
    for r in got:
        if r.item == "hot":
            by_t.setdefault(r.t, []).append(r.position)
    assert sorted(by_t[5]) == [6, 7, 8, 9]
    assert sorted(r.position for r in got if r.item == "cold") == list(range(1, 8))


def test_revenue_skips_missing_quantity(spark):
    docs = spark.createDataFrame(
        [Row(item="a", price=2.5, quantity=2), Row(item="a", price=1.0, quantity=None), Row(item="b", price=7.5, quantity=None)]
    )
    got = {r.item: (r.n_docs, r.revenue) for r in p.revenue_by_item(docs).collect()}
    assert got == {"a": (2, 5.0), "b": (1, 0.0)}


def test_stack_extracts(spark):
    a = spark.createDataFrame([("1", "x", 3, 1.0), ("2", "y", 4, None)], "customer_id string, surname string, age int, balance double")
    b = spark.createDataFrame([(4, "y", "2"), (4, "y", "2")], "age int, surname string, customer_id string")
    got = c.stack_extracts(a, b).collect()
    assert sum(1 for r in got if r.kind == "all") == 4
    distinct = sorted((r.customer_id, r.balance) for r in got if r.kind == "distinct")
    assert distinct == [("1", 1.0), ("2", None)]


def test_generated_people_are_repeatable(spark, odd):
    a = c.generate_people(spark, odd, n=500, seed=7)
    b = c.generate_people(spark, odd, n=500, seed=7).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    assert all(20 <= r.age < 100 and r.email.count("@") == 1 and r.email.split("@")[0] and r.email.split("@")[1] for r in rows)


def test_positions_without_exchange_reuse(spark):
    rows = [("hot", i % 50) for i in range(2000)] + [("cold", 3)]
    df = spark.createDataFrame(rows, "item string, t int").repartition(4)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_position(df, [F.col("t")], by=["item"], num_partitions=5).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert sorted(r.position for r in got if r.item == "hot") == list(range(1, 2001))
    ordered = sorted((r.position, r.t) for r in got if r.item == "hot")
    assert [t for _, t in ordered] == sorted(t for _, t in ordered)


def test_positions_with_many_ranges(spark):
    rows = [("hot", i % 97) for i in range(3000)] + [(None, 1), ("cold", 2)]
    df = spark.createDataFrame(rows, "item string, t int")
    got = with_position(df, [F.col("t")], by=["item"], num_partitions=37).collect()
    assert sorted(r.position for r in got if r.item == "hot") == list(range(1, 3001))
    assert [r.position for r in got if r.item is None] == [1]


def test_scale_settings_size_the_shuffle():
    from quarry.session import scale_settings

    s = scale_settings(100 * 2**40)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600 and s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "200"
