"""Jobs over the product catalogue and product vectors.

Ordering and serialisation of products, user functions over prices, word
counts over descriptions, TF-IDF product vectors and their vector table,
nearest-vector search for search requests, vector arithmetic and statistics,
and batch text encoding.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import arrays as A
from quarry.functions.encoders import encode_texts
from quarry.functions.json_text import rows_to_json
from quarry.functions.udfs import square_as_double, vectorised
from quarry.operators import charts, order
from quarry.operators import vectors as V
from quarry.sources import files, generate
from quarry.workspace import output_mode, read_table, scratch_dir

CATALOG = "product_catalog"
EMBEDDINGS = "product_embeddings"
VECTOR_DIM = 16
# Runs of characters that are not white space: Unicode white space (no-break space included)
# and the four information separators U+001C-U+001F, as str.split() treats them.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue table."""
    return read_table(spark, data_dir, CATALOG)


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored product vectors."""
    return read_table(spark, data_dir, EMBEDDINGS)


# -- ordering and serialisation -------------------------------------------------------------------

def product_sort_rows(spark: SparkSession, data_dir: str, ascending: bool = True) -> DataFrame:
    """Products sorted by price (missing prices last either way), ties by id, with positions."""
    src = catalog(spark, data_dir).select("product_id", "product_price")
    out = order.sort_rows(src, "product_price", "product_id", ascending=ascending)
    return out.select(F.col("position").cast("long"), "product_id", "product_price")


PRODUCT_SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY product_price ASC NULLS LAST, product_id) AS position, product_id, product_price
FROM product_catalog
"""


def product_top_k(spark: SparkSession, data_dir: str, k: int = 10, largest: bool = True) -> DataFrame:
    """The ``k`` most expensive (or cheapest) products, ties by id."""
    src = catalog(spark, data_dir).select("product_id", "product_price")
    out = order.top_k(src, "product_price", "product_id", k=k, largest=largest)
    return out.select(F.col("rank").cast("int"), "product_id", "product_price")


PRODUCT_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_price DESC, product_id) AS INTEGER) AS rank, product_id, product_price
FROM product_catalog WHERE product_price IS NOT NULL ORDER BY product_price DESC, product_id LIMIT 10
"""


def catalog_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product as the JSON object an API listing returns (nulls as JSON null)."""
    src = catalog(spark, data_dir)
    return src.select(
        "product_id",
        rows_to_json(
            name=F.col("product_name"), description=F.col("product_description"), price=F.col("product_price")
        ).alias("json"),
    )


CATALOG_ROWS_TO_JSON_SQL = """
SELECT product_id,
       CAST(json_object('name', product_name, 'description', product_description, 'price', product_price) AS VARCHAR)
       AS json
FROM product_catalog
"""


# -- user functions and words ---------------------------------------------------------------------

def product_price_udf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed user function applied to every price: the price squared, as double."""
    squared = vectorised(square_as_double, "double")
    return catalog(spark, data_dir).select("product_id", squared(F.col("product_price")).alias("result"))


PRODUCT_PRICE_UDF_MAP_SQL = """
SELECT product_id, CAST(product_price AS DOUBLE) * CAST(product_price AS DOUBLE) AS result FROM product_catalog
"""


def words(text: F.Column) -> F.Column:
    """Maximal runs of non-white-space characters (no-break space counts as white space)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def product_name_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per white-space-separated word of each product name, with its position."""
    src = catalog(spark, data_dir).select("product_id", "product_name")
    out = src.select("product_id", F.posexplode(words(F.col("product_name"))).alias("position", "word"))
    return out.select("product_id", F.col("position").cast("int"), "word")


PRODUCT_NAME_FLAT_MAP_SQL = """
SELECT product_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT product_id, regexp_extract_all(product_name, '[^\\s\\x{a0}]+') AS w FROM product_catalog)
"""


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """``(word, count)`` over a text column, case and punctuation kept."""
    tokens = texts.select(F.explode(words(F.col(column))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def description_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts over product descriptions, written as ``word<TAB>count`` lines and read back."""
    texts = catalog(spark, data_dir).select("product_description").filter(F.col("product_description").isNotNull())
    counts = word_counts(texts, "product_description")
    out = out_dir or scratch_dir(spark, "description-words")
    files.write_text_lines(counts.select(F.concat_ws("\t", "word", F.col("count").cast("string"))), out,
                           mode=output_mode(out_dir is not None))
    back = files.read_text_lines(spark, out)
    pieces = F.split(F.col("value"), "\t")
    return back.select(pieces[0].alias("word"), pieces[1].cast("long").alias("count"))


DESCRIPTION_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(product_description, '[^\\s\\x{a0}]+')) AS word
  FROM product_catalog WHERE product_description IS NOT NULL)
GROUP BY word
"""


# -- product vectors ------------------------------------------------------------------------------

def build_product_vectors(products: DataFrame, terms_per_text: int = 2) -> DataFrame:
    """``(product_id, vector)``: name TF-IDF, description TF-IDF and min-max scaled price."""
    weighted = V.with_tfidf(products, "product_name", terms_per_text, "__name")
    weighted = V.with_tfidf(weighted, "product_description", terms_per_text, "__description")
    # A text column with fewer distinct terms than asked for still fills its slots, with zeros.
    texts = [V.pad_to(F.col(c), terms_per_text) for c in ("__name", "__description")]
    return weighted.select("product_id", V.assemble(*texts, F.array(V.min_max_scaled(products, "product_price"))).alias("vector"))


def product_vector_build(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Five-element product vectors written to the vector table folder and read back."""
    vecs = build_product_vectors(catalog(spark, data_dir))
    target = table_dir or scratch_dir(spark, "product-vectors")
    vecs.write.mode(output_mode(table_dir is not None)).parquet(target)
    return spark.read.parquet(target)


def load_vectors(candidates: DataFrame, table_dir: str, rejects_dir: str, dim: int) -> DataFrame:
    """Append valid ``(product_id, product_name, vector)`` rows to the vector table with serial ids.

    ``candidates`` carries ``has_product``; rows without a product, with a
    null name, or with a null or wrongly sized vector go to ``rejects_dir``
    with their reason.  Serial ids continue after the table's largest id, in
    ascending product id.  Returns the table as read back.
    """
    spark = candidates.sparkSession
    reason = V.vector_rejects_reason(F.col("has_product"), F.col("product_name"), F.col("vector"), dim)
    assessed = candidates.withColumn("reason", reason)
    assessed.filter(F.col("reason").isNotNull()).select("product_id", "reason").write.mode("append").parquet(rejects_dir)
    accepted = assessed.filter(F.col("reason").isNull()).select(
        "product_id", "product_name", A.as_doubles(F.col("vector")).alias("vector")
    )
    try:
        current = spark.read.parquet(table_dir)
        start = current.agg(F.coalesce(F.max("vector_row_id"), F.lit(0))).scalar()
    except AnalysisException:
        # No table yet (missing or empty folder): serial ids start at 1.
        start = F.lit(0).cast("long")
    numbered = V.number_after(accepted, "product_id", start, "vector_row_id")
    numbered.select("vector_row_id", "product_id", "product_name", "vector").write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir)


def product_vector_load(spark: SparkSession, data_dir: str, table_dir: str | None = None, dim: int = VECTOR_DIM) -> DataFrame:
    """Load the stored product vectors into an empty vector table, rejecting invalid rows."""
    names = catalog(spark, data_dir).select("product_id", "product_name", F.lit(True).alias("has_product"))
    cands = embeddings(spark, data_dir).select("product_id", "vector").join(names, "product_id", "left")
    cands = cands.withColumn("has_product", F.coalesce(F.col("has_product"), F.lit(False)))
    target = table_dir or scratch_dir(spark, "vector-table")
    return load_vectors(cands, target, target.rstrip("/") + "-rejects", dim)


PRODUCT_VECTOR_LOAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e.product_id) AS BIGINT) AS vector_row_id, e.product_id, c.product_name,
       CAST(e.vector AS DOUBLE[]) AS vector
FROM product_embeddings e JOIN product_catalog c USING (product_id)
WHERE c.product_name IS NOT NULL AND e.vector IS NOT NULL AND len(e.vector) = 16
"""


def product_nearest_search(spark: SparkSession, data_dir: str, default_k: int = 5) -> DataFrame:
    """For each search request, the ``top_k`` (default 5) nearest stored product vectors."""
    reqs = read_table(spark, data_dir, "search_requests")
    k = F.coalesce(F.col("top_k"), F.lit(default_k))
    return V.nearest_neighbours(
        reqs, embeddings(spark, data_dir), "request_id", "query_vector", k, "product_id", "vector", VECTOR_DIM
    )


PRODUCT_NEAREST_SEARCH_SQL = """
WITH q AS (SELECT request_id, CAST(query_vector AS DOUBLE[]) AS v, coalesce(top_k, 5) AS k FROM search_requests
           WHERE query_vector IS NOT NULL AND len(query_vector) = 16),
x AS (SELECT product_id, CAST(vector AS DOUBLE[]) AS v FROM product_embeddings
      WHERE vector IS NOT NULL AND len(vector) = 16),
d AS (SELECT q.request_id, q.k, x.product_id,
             sqrt(list_sum(list_transform(list_zip(q.v, x.v), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
      FROM q, x),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, product_id) AS rank FROM d)
SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, distance FROM r WHERE rank <= k
"""


# -- vector arithmetic and statistics -------------------------------------------------------------

def embedding_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector plus the row 0, 1, ..., 15, and divided by the lowest-id product's vector."""
    vecs = embeddings(spark, data_dir).filter(V.valid_vectors("vector", VECTOR_DIM))
    vecs = vecs.select("product_id", A.as_doubles(F.col("vector")).alias("v"))
    # The divisor is one vector (the lowest product id): a scalar subquery, set
    # as a column because subqueries may not sit inside lambdas.
    base = vecs.agg(F.min_by("v", "product_id")).scalar()
    steps = F.transform(F.sequence(F.lit(0), F.lit(VECTOR_DIM - 1)), lambda i: i.cast("double"))
    vecs = vecs.withColumn("__base", base)
    return vecs.select(
        "product_id",
        A.elementwise(F.col("v"), steps, lambda x, y: x + y).alias("shifted"),
        A.elementwise(F.col("v"), F.col("__base"), lambda x, y: F.try_divide(x, y)).alias("ratio"),
    )


EMBEDDING_ELEMENTWISE_SQL = """
WITH v AS (SELECT product_id, CAST(vector AS DOUBLE[]) AS v FROM product_embeddings WHERE len(vector) = 16),
b AS (SELECT v AS b FROM v ORDER BY product_id LIMIT 1)
SELECT product_id, list_transform(range(16), lambda i: v[i + 1] + i) AS shifted,
       list_transform(range(16), lambda i: CASE WHEN b[i + 1] = 0 THEN NULL ELSE v[i + 1] / b[i + 1] END) AS ratio
FROM v, b
"""


def embedding_axis_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the vector matrix per row (product), per element position and overall."""
    vecs = embeddings(spark, data_dir).filter(F.col("vector").isNotNull()).select("product_id", "vector")
    per_row = vecs.select(
        F.lit("row").alias("kind"), F.col("product_id").cast("long").alias("index"), A.array_total(F.col("vector")).alias("total")
    )
    cells = vecs.select(F.posexplode("vector").alias("pos", "x"))
    per_pos = cells.groupBy("pos").agg(F.sum(F.col("x").cast("double")).alias("total")).select(
        F.lit("position").alias("kind"), F.col("pos").cast("long").alias("index"), "total"
    )
    overall = cells.agg(F.coalesce(F.sum(F.col("x").cast("double")), F.lit(0.0)).alias("total")).select(
        F.lit("all").alias("kind"), F.lit(None).cast("long").alias("index"), "total"
    )
    return per_row.unionByName(per_pos).unionByName(overall)


EMBEDDING_AXIS_SUMS_SQL = """
WITH v AS (SELECT product_id, vector FROM product_embeddings WHERE vector IS NOT NULL),
c AS (SELECT generate_subscripts(vector, 1) - 1 AS pos, unnest(vector) AS x FROM v)
SELECT 'row' AS kind, CAST(product_id AS BIGINT) AS index,
       coalesce(list_sum(list_transform(vector, lambda e: CAST(e AS DOUBLE))), 0.0) AS total FROM v
UNION ALL SELECT 'position', CAST(pos AS BIGINT), sum(CAST(x AS DOUBLE)) FROM c GROUP BY pos
UNION ALL SELECT 'all', NULL, coalesce(sum(CAST(x AS DOUBLE)), 0.0) FROM c
"""


def embedding_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map cells of the stored vectors, scaled by the global value range."""
    return charts.heatmap_cells(embeddings(spark, data_dir), "product_id", "vector")


EMBEDDING_HEATMAP_CELLS_SQL = """
WITH u AS (SELECT product_id, generate_subscripts(vector, 1) - 1 AS pos, unnest(vector) AS x
           FROM product_embeddings WHERE vector IS NOT NULL),
c AS (SELECT product_id, CAST(pos AS INTEGER) AS position, CAST(x AS DOUBLE) AS value FROM u),
r AS (SELECT min(value) AS lo, max(value) AS hi FROM c)
SELECT product_id, position, value, CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS intensity
FROM c, r
"""


def generate_vectors(spark: SparkSession, data_dir: str, n: int | None = None, d: int = VECTOR_DIM, seed: int = 42) -> DataFrame:
    """A repeatable n x d uniform matrix, n defaulting to the stored vector count."""
    count = n if n is not None else embeddings(spark, data_dir).count()
    return generate.generate_vectors(spark, count, d, seed)


# -- text encoding --------------------------------------------------------------------------------

def embed_text(spark: SparkSession, data_dir: str, model_name: str | None = None, dim: int = 64) -> DataFrame:
    """One dense vector per product description, encoded in Arrow batches on the executors."""
    src = catalog(spark, data_dir).select("product_id", "product_description")
    return src.select("product_id", encode_texts(F.col("product_description"), model_name, dim).alias("vector"))


def description_semantic_search(
    spark: SparkSession, data_dir: str, k: int = 5, model_name: str | None = None, dim: int = 64
) -> DataFrame:
    """For each distinct product name used as a query text, the ``k`` products with the nearest description."""
    items = embed_text(spark, data_dir, model_name, dim).filter(F.col("vector").isNotNull())
    texts = catalog(spark, data_dir).select(F.col("product_name").alias("query_text")).distinct()
    queries = texts.select("query_text", encode_texts(F.col("query_text"), model_name, dim).alias("qv"))
    return V.nearest_neighbours(queries, items, "query_text", "qv", F.lit(k), "product_id", "vector", dim)
