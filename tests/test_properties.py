"""Property tests: distributed operators agree with plain Python on random inputs.

Inputs mix ties, nulls and one hot key; each example is also repartitioned at
random, so results must not depend on how rows are split.
"""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import aggregate, charts
from quarry.operators.order import with_position

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

values = st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=60)
keyed = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.one_of(st.none(), st.integers(-9, 9))),
                 min_size=0, max_size=80)


def _linear_quantile(xs, p):
    xs = sorted(xs)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@SETTINGS
@given(rows=keyed, parts=st.integers(1, 7), ranges=st.integers(1, 9))
def test_positions_number_each_group(spark, rows, parts, ranges):
    df = spark.createDataFrame(rows or [("x", 0)], "k string, v int").repartition(parts)
    got = with_position(df, [F.col("v").asc_nulls_first()], by=["k"], num_partitions=ranges).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.k, []).append((r.position, r.v))
    for k, items in groups.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        vs = [v for _, v in items]
        assert vs == sorted(vs, key=lambda v: (v is not None, v if v is not None else 0))


@SETTINGS
@given(xs=values, parts=st.integers(1, 5))
def test_exact_quantiles_equal_linear_interpolation(spark, xs, parts):
    df = spark.createDataFrame([("c", x) for x in xs] or [("c", None)], "g string, v int").repartition(parts)
    long_df = df.select("g", F.col("v").cast("double").alias("v"))
    got = aggregate.exact_quantiles(long_df, "g", "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["a", "b", "c", "d", "e"]).collect()
    present = [x for x in xs if x is not None]
    if not present:
        assert got == []
        return
    row = got[0]
    for name, p in zip("abcde", [0.0, 0.25, 0.5, 0.9, 1.0]):
        assert abs(row[name] - _linear_quantile(present, p)) < 1e-9


@SETTINGS
@given(xs=st.lists(st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False)), max_size=50))
def test_histogram_counts_every_value_once(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs] or [(None,)], "x double")
    rows = charts.histogram(df, ["x"], 10).collect()
    present = [x for x in xs if x is not None]
    if not present:
        assert rows == []
        return
    assert sorted(r.bin for r in rows) == list(range(1, 11))
    assert sum(r["count"] for r in rows) == len(present)
    for r in rows:
        inside = [x for x in present if r.lower_edge <= x < r.upper_edge or (r.bin == 10 and x == r.upper_edge)]
        assert r["count"] == len(inside)


@SETTINGS
@given(rows=keyed, parts=st.integers(1, 6))
def test_keyed_reduce_equals_python_fold(spark, rows, parts):
    df = spark.createDataFrame(rows or [("x", None)], "k string, v int").repartition(parts)
    got = {r.k: r.reduced for r in aggregate.keyed_reduce(df, "k", "v", lambda a, b: a + b, "bigint").collect()}
    expect = {}
    for k, v in rows or [("x", None)]:
        expect.setdefault(k, None)
        if v is not None:
            expect[k] = v if expect[k] is None else expect[k] + v
    assert got == expect


@SETTINGS
@given(xs=st.lists(st.integers(0, 100), min_size=1, max_size=40))
def test_box_stats_match_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "age int")
    r = charts.box_stats(df, "age").first()
    q1, med, q3 = (float(np.percentile(xs, p, method="linear")) for p in (25, 50, 75))
    iqr = q3 - q1
    lw = min(x for x in xs if x >= q1 - 1.5 * iqr)
    uw = max(x for x in xs if x <= q3 + 1.5 * iqr)
    assert (r.n, r.lower_whisker, r.upper_whisker) == (len(xs), lw, uw)
    assert abs(r.q1 - q1) < 1e-9 and abs(r.median - med) < 1e-9 and abs(r.q3 - q3) < 1e-9
    assert r.n_outliers == sum(1 for x in xs if x < lw or x > uw)


@SETTINGS
@given(seed=st.integers(0, 10_000), n_items=st.integers(1, 40), n_queries=st.integers(1, 8), k=st.integers(1, 12))
def test_nearest_equals_brute_force(spark, seed, n_items, n_queries, k):
    from quarry.operators.vectors import nearest_neighbours

    rng = np.random.default_rng(seed)
    base = rng.integers(-2, 3, size=(max(1, n_items // 2), 3)).astype(float)
    items = [(i, base[i % len(base)].tolist()) for i in range(n_items)]
    queries = [(j, rng.integers(-2, 3, size=3).astype(float).tolist()) for j in range(n_queries)]
    x = spark.createDataFrame(items, "id long, v array<double>")
    q = spark.createDataFrame(queries, "q long, qv array<double>")
    got = sorted((r.q, r.rank, r.id) for r in nearest_neighbours(q, x, "q", "qv", F.lit(k), "id", "v", 3).collect())
    expect = []
    for j, qv in queries:
        order = sorted(items, key=lambda it: (math.dist(qv, it[1]), it[0]))[:k]
        expect += [(j, rank + 1, it[0]) for rank, it in enumerate(order)]
    assert got == sorted(expect)


@SETTINGS
@given(xs=st.lists(st.one_of(st.none(), st.integers(-20, 20), st.just(7)), min_size=1, max_size=300))
def test_quantiles_with_a_common_value(spark, xs):
    df = spark.createDataFrame([("c", x) for x in xs] + [("d", 1), ("d", 2)], "g string, v int").repartition(3)
    long_df = df.select("g", F.col("v").cast("double").alias("v"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.g: r for r in aggregate.exact_quantiles(long_df, "g", "v", probs, names).collect()}
    present = [x for x in xs if x is not None]
    if present:
        for name, p in zip(names, probs):
            assert abs(got["c"][name] - _linear_quantile(present, p)) < 1e-9
    assert abs(got["d"]["q3"] - 1.5) < 1e-9


@SETTINGS
@given(xs=values)
def test_quantiles_of_a_single_group(spark, xs):
    df = spark.createDataFrame([("c", x) for x in xs] or [("c", None)], "g string, v int")
    long_df = df.select("g", F.col("v").cast("double").alias("v"))
    got = aggregate.exact_quantiles(long_df, "g", "v", [0.25, 0.5], ["a", "b"]).collect()
    present = [x for x in xs if x is not None]
    if not present:
        assert got == []
        return
    assert abs(got[0]["a"] - _linear_quantile(present, 0.25)) < 1e-9
    assert abs(got[0]["b"] - _linear_quantile(present, 0.5)) < 1e-9


@SETTINGS
@given(xs=st.lists(st.one_of(st.none(), st.sampled_from(["b", "a", "B", "a ", "Z", "é"])), max_size=60),
       parts=st.integers(1, 5))
def test_value_counts_order_and_positions(spark, xs, parts):
    from collections import Counter

    df = spark.createDataFrame([(x,) for x in xs] or [(None,)], "c string").repartition(parts)
    got = sorted((r.position, r.c, r.n) for r in aggregate.value_counts(df, "c").collect())
    counts = Counter(x for x in xs if x is not None)
    expect = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(expect)]


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from(["s", "t", None]),
                               st.sampled_from(["r1", "r2"]), st.one_of(st.none(), st.integers(-50, 50))),
                     max_size=60))
def test_sales_summary_equals_python(spark, rows):
    df = spark.createDataFrame(rows or [("x", "s", "r1", None)],
                               "category string, segment string, region string, sales int")
    rows = rows or [("x", "s", "r1", None)]
    got = {(r.dimension, r.member): (r.n_lines, r.n_sales, r.total_sales) for r in aggregate.sales_summary(df).collect()}
    expect = {}
    for dim, idx in [("all", None), ("category", 0), ("segment", 1), ("region", 2)]:
        for row in rows:
            key = (dim, None if idx is None else row[idx])
            n, ns, tot = expect.get(key, (0, 0, None))
            s = row[3]
            expect[key] = (n + 1, ns + (s is not None), tot if s is None else (s if tot is None else tot + s))
    assert got == expect


BODIES = ['{"name": "N1"}', '{}', '{"name": null}', '{"price": 5}', '{"name": "N2", "brand": "x"}', '{"name": "N3"',
          None, '[1]', '{"name": "Lamp", "description": "d", "price": 12}']


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(ops=st.lists(st.tuples(st.sampled_from(["insert", "update", "delete", "update"]),
                              st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(BODIES), st.integers(0, 5)),
                    min_size=1, max_size=30))
def test_change_requests_equal_sequential_replay(spark, ops):
    import datetime

    import pandas as pd

    from quarry.operators import changes as C
    from tests.test_responses_pages_changes import _replay

    # Made-up catalogue and change requests for the test; some ids are unknown (5, 6).
    catalog_rows = [(1, "a", "x", 1), (2, "b", None, 2), (3, None, "z", None), (4, "d", "w", 4)]
    columns = ["product_id", "product_name", "product_description", "product_price"]
    catalog = pd.DataFrame(catalog_rows, columns=columns, dtype=object)
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(i, base + datetime.timedelta(hours=t), op, pid if op != "insert" else None, body if op != "delete" else None)
            for i, (op, pid, body, t) in enumerate(ops)]
    changes = spark.createDataFrame(rows, "change_id long, received_at timestamp, op string, product_id long, body string")
    cat = spark.createDataFrame(catalog_rows,
                                "product_id long, product_name string, product_description string, product_price int")
    assessed = C.product_change_status(changes, cat.select("product_id"))
    status, final = _replay(changes.toPandas(), catalog)
    assert {r.change_id: r.status for r in assessed.collect()} == status
    got = [tuple(r) for r in C.apply_product_changes(cat, assessed).collect()]

    def norm(rs):
        return [((None if k is None else int(k)), n, d, None if p is None or p != p else int(p)) for k, n, d, p in rs]

    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(norm(got), key=key) == sorted(norm(final), key=key)
