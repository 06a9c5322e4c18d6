"""Text features and vectors: TF-IDF on a top-k vocabulary, scaling, assembly, loading and search.

* ``with_tfidf`` keeps the ``k`` most frequent terms of a text column and
  weights each row's counts by a smoothed inverse document frequency, then
  L2-normalises the row.  Only counts of terms are shuffled, after partial
  aggregation, so neither a hot term nor a long text lands in one task.
* ``nearest_neighbours`` is an exact k-nearest search.  Queries and searched
  vectors are cut into blocks by their size, and each pair of blocks is compared
  in NumPy through a cogroup, so no task or driver ever holds a whole table.  Only the ``k``
  best candidates per query and block leave a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.arrays import as_doubles
from quarry.operators.order import with_position
from quarry.workspace import ship_package

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(text: Column) -> Column:
    """Lower-cased runs of two or more Unicode letters, digits or underscores (empty for null text)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0), F.array().cast("array<string>"))


def with_tfidf(df: DataFrame, text: str, k: int, name: str = "weights") -> DataFrame:
    """``df`` with each row's TF-IDF weights over the ``k`` terms with the highest total count.

    Ties at the cut are broken alphabetically and the kept terms are ordered
    alphabetically.  A term's weight is ``count x (ln((1 + N) / (1 + df)) + 1)``
    with ``N`` the number of rows and ``df`` the rows containing it; the row's
    weights are divided by their Euclidean norm and stay 0 when all are 0.

    One aggregate finds the terms.  They are a scalar subquery of at most ``k``
    entries, so each row's weights need no join.
    """
    found = df.select(F.array_sort(terms(F.col(text))).alias("found"))
    cells = F.transform("found", lambda t, i: F.struct(t.alias("term"), (~t.eqNullSafe(F.get("found", i - 1))).alias("first")))
    stats = found.select(F.inline(cells)).groupBy("term").agg(F.count("*").alias("total"), F.count_if("first").alias("df"))
    n_rows = df.agg(F.count("*").cast("double")).scalar()
    idf = F.ln((F.lit(1.0) + n_rows) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    kept = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(k).select("term", idf.alias("idf"))
    vocabulary = kept.agg(F.array_sort(F.collect_list(F.struct("term", "idf")))).scalar()
    # Subqueries may not sit inside functions of arrays, so the vocabulary becomes a column first.
    rows = df.withColumns({"__kept": vocabulary, "__terms": terms(F.col(text))})
    rows = rows.withColumn("__raw", F.transform("__kept", lambda v: F.size(F.filter("__terms", lambda t: t == v["term"])) * v["idf"]))
    norm = F.sqrt(F.aggregate("__raw", F.lit(0.0), lambda total, x: total + x * x))
    weights = F.when(norm == 0, F.col("__raw")).otherwise(F.transform("__raw", lambda x: x / norm))
    return rows.withColumn(name, weights).drop("__kept", "__terms", "__raw")


def min_max_scaled(df: DataFrame, column: str) -> Column:
    """``(x - min) / (max - min)`` over non-null values; 0 when max = min or x is null."""
    rng = df.agg(F.struct(F.min(column).alias("lo"), F.max(column).alias("hi"))).scalar()
    lo, hi = rng.getField("lo").cast("double"), rng.getField("hi").cast("double")
    x = F.col(column).cast("double")
    return F.when(x.isNull() | (hi == lo), F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def assemble(*parts: Column) -> Column:
    """Concatenate array and scalar parts into one double vector."""
    arrays = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat(*arrays)


def pad_to(vec: Column, dim: int) -> Column:
    """Zero-pad a vector to ``dim`` elements; longer vectors are kept whole."""
    return F.concat(vec, F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(dim) - F.size(vec))))


def valid_vectors(vec: str, dim: int) -> Column:
    """The vector is present and has exactly ``dim`` elements."""
    return F.col(vec).isNotNull() & (F.size(vec) == dim)


# -- loading --------------------------------------------------------------------------------------

def vector_rejects_reason(has_product: Column, name: Column, vec: Column, dim: int) -> Column:
    """Why a row may not enter the vector table, or null when it may."""
    return (
        F.when(~has_product, F.lit("no catalog product"))
        .when(name.isNull(), F.lit("missing name"))
        .when(vec.isNull(), F.lit("missing vector"))
        .when(F.size(vec) != dim, F.concat(F.lit(f"vector length is not {dim}: "), F.size(vec).cast("string")))
    )


def number_after(df: DataFrame, key: str, start_after: Column, name: str) -> DataFrame:
    """Serial ids ``start_after + 1, ...`` in ascending ``key``."""
    numbered = with_position(df, [F.col(key).asc()], name="__serial")
    return numbered.withColumn(name, (F.col("__serial") + start_after).cast("long")).drop("__serial")


# -- exact k-nearest search -----------------------------------------------------------------------

def _top_k_kernel(q_ids, q_vecs, q_ks, x_ids, x_mat, budget_bytes: int = 64 << 20):
    """Exact top-k per query by Euclidean distance, ties by item id.

    Squared distances for a chunk of queries come from one matrix product
    (``|q|^2 + |x|^2 - 2 q.x``), with the chunk sized so the distance matrix
    stays within ``budget_bytes``.  Every item within a small tolerance of the
    k-th such distance is then measured exactly, so rounding in the product
    can never change which items are returned or in what order.
    """
    import numpy as np

    out_q, out_i, out_d, out_k = [], [], [], []
    m = len(x_ids)
    if m == 0 or len(q_ids) == 0:
        return out_q, out_i, out_d, out_k
    order_ids = np.asarray(x_ids)
    xn = np.einsum("ij,ij->i", x_mat, x_mat)
    chunk = max(1, budget_bytes // (8 * m))
    for s in range(0, len(q_ids), chunk):
        qm = np.stack(q_vecs[s : s + chunk])
        qn = np.einsum("ij,ij->i", qm, qm)
        approx = qn[:, None] + xn[None, :] - 2.0 * (qm @ x_mat.T)
        for r in range(qm.shape[0]):
            k = min(int(q_ks[s + r]), m)
            if k <= 0:
                continue
            row = approx[r]
            kth = np.partition(row, k - 1)[k - 1]
            tol = 1e-9 * (qn[r] + xn.max() + 1.0)
            cand = np.nonzero(row <= kth + tol)[0]
            diff = x_mat[cand] - qm[r]
            exact = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            ranked = np.lexsort((order_ids[cand], exact))[:k]
            pick, best = cand[ranked], exact[ranked]
            out_q.extend([q_ids[s + r]] * len(pick))
            out_i.extend(order_ids[pick].tolist())
            out_d.extend(best.tolist())
            out_k.extend([int(q_ks[s + r])] * len(pick))
    return out_q, out_i, out_d, out_k


#: Blocks whose candidates for one query are compared in one task.
BLOCKS_AT_ONCE = 256


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    query_key: str,
    query_vec: str,
    k: Column,
    item_key: str,
    item_vec: str,
    dim: int,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """``(query_key, rank, item_key, distance)``: the ``k`` nearest items per query, exactly.

    Only vectors of length ``dim`` take part.  Items are ordered by distance,
    then item key; rank starts at 1.
    """
    spark = queries.sparkSession
    q = queries.filter(valid_vectors(query_vec, dim)).select(
        F.col(query_key).alias("__q"), as_doubles(F.col(query_vec)).alias("__qv"), k.cast("int").alias("__k")
    )
    x = items.filter(valid_vectors(item_vec, dim)).select(
        F.col(item_key).cast("long").alias("__i"), as_doubles(F.col(item_vec)).alias("__xv")
    )
    ship_package(spark)
    qtype = dict(queries.dtypes)[query_key]
    cand_schema = f"__q {qtype}, __i long, __d double, __k int, __b long"
    blocks = lambda frame: max(1, math.ceil(frame.count() * (dim * 8 + 16) / block_bytes))
    left = blocks(x)
    ranked = _blocked_search(q, x, cand_schema, blocks(q), left)
    # Each block gives a query k candidates.  They are cut to k for every BLOCKS_AT_ONCE blocks, until one group is left.
    while True:
        left = -(-left // BLOCKS_AT_ONCE)
        w = Window.partitionBy("__q", "__b").orderBy(F.col("__d").asc(), F.col("__i").asc())
        ranked = ranked.withColumn("__b", F.floor(F.col("__b") / BLOCKS_AT_ONCE)).withColumn("rank", F.row_number().over(w))
        ranked = ranked.filter(F.col("rank") <= F.col("__k"))
        if left == 1:
            break
    return ranked.select(
        F.col("__q").alias(query_key),
        F.col("rank").cast("int"),
        F.col("__i").alias(item_key),
        F.col("__d").alias("distance"),
    )


def _blocked_search(q: DataFrame, x: DataFrame, schema: str, n_buckets: int, n_blocks: int) -> DataFrame:
    """Block nested-loop search: item blocks x query buckets, matched by cogroup."""
    # Both sides need keys of one type: an int and a long of the same value are dealt to different partitions.
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    xb = x.withColumn("__b", part("__i", n_blocks)).withColumn("__r", every(n_buckets))
    qb = q.withColumn("__r", part("__q", n_buckets)).withColumn("__b", every(n_blocks))

    def search(qpdf, xpdf):
        import numpy as np
        import pandas as pd

        qs, its, ds, ks, block = [], [], [], [], 0
        if len(qpdf) and len(xpdf):
            mat = np.stack([np.asarray(v, dtype="float64") for v in xpdf["__xv"]])
            qs, its, ds, ks = _top_k_kernel(
                qpdf["__q"].tolist(), [np.asarray(v, dtype="float64") for v in qpdf["__qv"]], qpdf["__k"].tolist(),
                xpdf["__i"].to_numpy(), mat,
            )
            block = int(xpdf["__b"].iloc[0])
        # Without a type, an empty list becomes a column of doubles, which can't be returned for text keys.
        return pd.DataFrame({"__q": pd.Series(qs, dtype=object), "__i": its, "__d": ds, "__k": ks, "__b": block})

    return qb.groupBy("__b", "__r").cogroup(xb.groupBy("__b", "__r")).applyInPandas(search, schema)
