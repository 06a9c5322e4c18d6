"""Product, vector and encoding jobs: SQL comparisons, brute-force checks and hand-built cases."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.encoders import HashingEncoder
from quarry.operators import vectors as V
from quarry.plans import products as p
from tests.sql_check import assert_matches_sql, duckdb_result

SQL_CHECKED = [
    (p.product_sort_rows, p.PRODUCT_SORT_ROWS_SQL),
    (p.product_top_k, p.PRODUCT_TOP_K_SQL),
    (p.product_price_udf_map, p.PRODUCT_PRICE_UDF_MAP_SQL),
    (p.product_name_flat_map, p.PRODUCT_NAME_FLAT_MAP_SQL),
    (p.description_word_count, p.DESCRIPTION_WORD_COUNT_SQL),
    (p.product_vector_load, p.PRODUCT_VECTOR_LOAD_SQL),
    (p.product_nearest_search, p.PRODUCT_NEAREST_SEARCH_SQL),
    (p.embedding_axis_sums, p.EMBEDDING_AXIS_SUMS_SQL),
    (p.embedding_heatmap_cells, p.EMBEDDING_HEATMAP_CELLS_SQL),
    (p.embedding_elementwise, p.EMBEDDING_ELEMENTWISE_SQL),
    (p.catalog_rows_to_json, p.CATALOG_ROWS_TO_JSON_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_rows_to_json_round_trip(spark, odd):
    got = p.catalog_rows_to_json(spark, odd).collect()
    src = duckdb_result("SELECT product_id, product_name, product_description, product_price FROM product_catalog", odd)
    src = src.set_index("product_id")
    assert len(got) == len(src)
    for r in got:
        obj = json.loads(r.json)
        row = src.loc[r.product_id]
        assert set(obj) == {"name", "description", "price"}
        assert obj["name"] == row.product_name
        assert obj["description"] == (None if pd.isna(row.product_description) else row.product_description)
        price = row.product_price
        assert obj["price"] == (None if pd.isna(price) else int(price))


def test_tfidf_by_hand(spark):
    rows = [(1, "apple apple pear"), (2, "pear plum"), (3, None), (4, "a b")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r.id: r.weights for r in V.with_tfidf(df, "t", 2).collect()}
    n = 4
    idf = lambda dfreq: math.log((1 + n) / (1 + dfreq)) + 1
    # top-2 by total count: apple (2), pear (2); plum (1) is cut.  Order: apple, pear.
    w1 = np.array([2 * idf(1), 1 * idf(2)])
    w2 = np.array([0.0, 1 * idf(2)])
    assert np.allclose(got[1], w1 / np.linalg.norm(w1))
    assert np.allclose(got[2], w2 / np.linalg.norm(w2))
    assert got[3] == [0.0, 0.0] and got[4] == [0.0, 0.0]


def test_product_vectors_shape_and_price_scale(spark, odd):
    rows = p.product_vector_build(spark, odd).collect()
    n = duckdb_result("SELECT count(*) c FROM product_catalog", odd).c[0]
    assert len(rows) == n
    assert all(len(r.vector) == 5 for r in rows)
    prices = [r.vector[4] for r in rows]
    assert min(prices) == 0.0 and max(prices) == 1.0
    for r in rows:
        for pair in (r.vector[0:2], r.vector[2:4]):
            norm = math.hypot(*pair)
            assert norm == 0.0 or abs(norm - 1.0) < 1e-9


def test_vector_load_rejects_and_continues_ids(spark, tmp_path):
    # Made-up products for the test: one valid, one without a name, one short vector, one unknown product.
    cands = spark.createDataFrame(
        [(3, "Desk", [1.0, 2.0], True), (1, None, [1.0, 2.0], True), (2, "Lamp", [1.0], True), (9, None, [0.0, 0.0], False),
         (5, "Shelf", [0.5, 0.5], True)],
        "product_id long, product_name string, vector array<double>, has_product boolean",
    )
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    first = p.load_vectors(cands, table, rejects, 2).orderBy("vector_row_id").collect()
    assert [(r.vector_row_id, r.product_id) for r in first] == [(1, 3), (2, 5)]
    reasons = {r.product_id: r.reason for r in spark.read.parquet(rejects).collect()}
    assert reasons == {1: "missing name", 2: "vector length is not 2: 1", 9: "no catalog product"}
    again = p.load_vectors(cands.filter("product_id = 3"), table, rejects, 2).orderBy("vector_row_id").collect()
    assert [(r.vector_row_id, r.product_id) for r in again] == [(1, 3), (2, 5), (3, 3)]


def test_nearest_search_is_the_same_in_any_blocks(spark):
    rng = np.random.default_rng(3)
    items = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(300)] + [(300, [0.0, 0.0, 0.0, 0.0]),
                                  (301, [0.0, 0.0, 0.0, 0.0])], "id long, v array<double>")
    qs = spark.createDataFrame([(j, rng.normal(size=4).tolist(), j % 7) for j in range(40)] + [(99, [0.0] * 4, 3)],
                               "q long, qv array<double>, k int")
    a = V.nearest_neighbours(qs, items, "q", "qv", F.col("k"), "id", "v", 4)
    b = V.nearest_neighbours(qs, items, "q", "qv", F.col("k"), "id", "v", 4, block_bytes=2000)
    ra = sorted((r.q, r.rank, r.id, round(r.distance, 12)) for r in a.collect())
    rb = sorted((r.q, r.rank, r.id, round(r.distance, 12)) for r in b.collect())
    assert ra == rb
    assert [(r[2]) for r in ra if r[0] == 99][:2] == [300, 301]
    assert len(ra) == sum(j % 7 for j in range(40)) + 3


def test_nearest_search_meets_over_many_partitions(spark):
    """Text keys, and number keys, when small partitions aren't joined into one."""
    items = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(40)], "id long, v array<double>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for kind, size in [("string", 4 << 20), ("long", 4 << 20), ("string", 100), ("long", 100)]:
            qs = spark.createDataFrame([(i, [i + 0.1, 0.0]) for i in range(30)], "q long, qv array<double>").withColumn("q", F.col("q").cast(kind))
            rows = V.nearest_neighbours(qs, items, "q", "qv", F.lit(1), "id", "v", 2, block_bytes=size).collect()
            assert sorted((int(r.q), r.id) for r in rows) == [(i, i) for i in range(30)]
    finally:
        spark.conf.set(setting, before)


def test_elementwise_by_hand(spark, odd):
    rows = {r.product_id: r for r in p.embedding_elementwise(spark, odd).collect()}
    src = duckdb_result("SELECT product_id, vector FROM product_embeddings WHERE len(vector) = 16 ORDER BY product_id", odd)
    base = np.array(src.vector[0], dtype="float32").astype("float64")
    for pid, vec in zip(src.product_id, src.vector):
        v = np.array(vec, dtype="float32").astype("float64")
        assert np.allclose(rows[pid].shifted, v + np.arange(16))
        exp = [None if b == 0 else x / b for x, b in zip(v, base)]
        assert all((e is None and g is None) or abs(e - g) < 1e-9 for e, g in zip(exp, rows[pid].ratio))


def test_generated_vectors(spark, odd):
    a = p.generate_vectors(spark, odd, n=50, d=8, seed=1).collect()
    b = p.generate_vectors(spark, odd, n=50, d=8, seed=1).repartition(3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(len(r["values"]) == 8 and all(0.0 <= x < 1.0 for x in r["values"]) for r in a)


def test_embedding_is_batched_and_deterministic(spark, odd):
    got = p.embed_text(spark, odd, dim=32).collect()
    enc = HashingEncoder(32)
    src = duckdb_result("SELECT product_id, product_description FROM product_catalog", odd).set_index("product_id")
    for r in got[:50]:
        text = src.loc[r.product_id].product_description
        exp = enc.encode([text])[0]
        assert (exp is None and r.vector is None) or np.allclose(exp, r.vector)


def test_semantic_search_returns_k_per_query(spark, odd):
    got = p.description_semantic_search(spark, odd, k=3, dim=32)
    counts = got.groupBy("query_text").count().collect()
    assert counts and all(c["count"] == 3 for c in counts)


def _python_tfidf(texts: dict, k: int) -> dict:
    import re
    from collections import Counter

    term = re.compile(r"[^\W]{2,}")
    counts = {key: Counter(term.findall(t.lower())) if t is not None else Counter() for key, t in texts.items()}
    total, df = Counter(), Counter()
    for c in counts.values():
        total.update(c)
        df.update(set(c))
    vocab = sorted(sorted(total, key=lambda t: (-total[t], t))[:k])
    n = len(texts)
    out = {}
    for key, c in counts.items():
        w = np.array([c[t] * (math.log((1 + n) / (1 + df[t])) + 1) for t in vocab] + [0.0] * (k - len(vocab)))
        norm = np.linalg.norm(w)
        out[key] = (w / norm if norm > 0 else w).tolist()
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_vectors_equal_a_python_version(spark, data_root, folder):
    src = spark.read.parquet(f"{data_root}/{folder}/product_catalog.parquet").toPandas()
    names = _python_tfidf(dict(zip(src.product_id, src.product_name)), 2)
    descs = _python_tfidf(dict(zip(src.product_id, [None if pd.isna(d) else d for d in src.product_description])), 2)
    prices = src.product_price.dropna()
    lo, hi = prices.min(), prices.max()
    got = {r.product_id: r.vector for r in p.build_product_vectors(spark.read.parquet(
        f"{data_root}/{folder}/product_catalog.parquet")).collect()}
    assert len(got) == len(src)
    for pid, price in zip(src.product_id, src.product_price):
        scaled = 0.0 if pd.isna(price) or hi == lo else (price - lo) / (hi - lo)
        assert np.allclose(got[pid], names[pid] + descs[pid] + [scaled], atol=1e-9)
